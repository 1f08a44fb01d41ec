"""Personal data in texts: certain patterns, plus candidates chosen by boosted trees.

Patterns with a check of their own (e-mail and IP addresses, card and phone
numbers) always count.  Two generous generators propose further spans, which may
overlap: code-like tokens and number groups.  Trees over format and context
features, trained on every candidate of the table with labels from clear
context, keep those above a calibrated threshold.  All work is DataFrame
expressions in one pass over the texts, after one pass that trains the trees.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.boosting import BoostedTrees
from funnelscope.llm.storage import free_name

# The quantifiers are possessive and a run of name characters or digits is only
# tried from its start (or where the match before ended), which finds the same
# spans as plain greedy patterns but reads even a huge unbroken text once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "code": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+",
    "number": r"(?<![A-Za-z0-9+])\(?[0-9][ ().0-9-]{6,}[0-9](?![A-Za-z0-9])",
}
CONTEXT = 16  # characters before a span that its features look at
ASSIGNED = r"(?i)(password|passwd|pwd|token|secret|key)\s*[=:]\s*[\"']?$"
SPAN = "array<struct<start:int,end:int,kind:string,value:string,before:string>>"


def find(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost, non-overlapping matches with their code-point offsets."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values,
                       lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    none = F.array().cast(SPAN)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.size(values) > 0, spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _small(part: Column) -> Column:
    """Whether a run of digits is at most 255."""
    short = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return (F.length(short) <= 3) & (F.right(short, F.lit(3)).cast("int") <= 255)


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), _small),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & passes_luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def features(span: Column) -> list[Column]:
    """Format and context of a candidate, each as a small whole number."""
    value, before = span["value"], span["before"]
    length = F.length(value)
    share = lambda left_out: F.floor(8 * (length - F.length(F.regexp_replace(value, left_out, ""))) / length)
    return [c.cast("int") for c in (
        F.when(span["kind"] == "code", 0).otherwise(1),
        F.least(F.floor(length / 4), F.lit(12)),
        share("[0-9]"),
        share("[A-Z]"),
        F.when(value.rlike("^[0-9a-f]+$"), 1).otherwise(0),
        F.when(before.rlike("[=:\"']\\s*$"), 2).when(before.rlike("[A-Za-z0-9]\\s?$"), 1).otherwise(0),
        F.least(F.length(_digits(value)), F.lit(20)),
    )]


def surely_private(span: Column) -> Column:
    """A label from clear signs: an assigned secret, an access key's prefix, a whole phone number."""
    digits = F.length(_digits(span["value"]))
    return (span["before"].rlike(ASSIGNED) | span["value"].rlike("^AKIA[0-9A-Z]{16}$")
            | ((span["kind"] == "number") & digits.between(10, 11) & span["value"].rlike("[ ().-]")))


def _found(docs: DataFrame) -> DataFrame:
    """Checked pattern spans (``_base``) and candidates (``_more``) beside every row of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    passing = lambda kind: lambda span: CHECKS[kind](span["value"])
    checked = [F.filter(find(text, k, p), passing(k)) for k, p in PATTERNS.items()]
    return (docs.withColumn("_base", F.concat(*checked))
            .withColumn("_more", F.concat(*[find(text, k, p) for k, p in CANDIDATES.items()]))
            .withColumn("_more", F.filter("_more", lambda c: ~F.exists(
                "_base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))))


def train(docs: DataFrame, precision: float = 0.95) -> tuple[BoostedTrees, float]:
    """Trees for the candidates, and the lowest log-odds that keeps ``precision`` on held-out ones.

    Reads every candidate, as counts per distinct combination of features.
    """
    candidates = _found(docs.select("text")).select(F.explode("_more").alias("c"))
    names = [f"f{i}" for i in range(len(features(F.col("c"))))]
    rows = (candidates.select(*[f.alias(n) for f, n in zip(features(F.col("c")), names)],
                              surely_private(F.col("c")).alias("private"),
                              (F.pmod(F.xxhash64("c.value"), F.lit(4)) == 0).alias("held_out"))
            .groupBy(*names, "held_out").agg(F.count_if("private").alias("p"), F.count_if(~F.col("private")).alias("n"))
            .collect())
    split = lambda held: np.array([[*(r[n] for n in names), r["p"], r["n"]] for r in rows if r["held_out"] == held],
                                  dtype=float).reshape(-1, len(names) + 2)
    seen, held = split(False), split(True)
    model = BoostedTrees().fit(seen[:, :-2], seen[:, -2], seen[:, -1])
    margins = model.margins(held[:, :-2])
    cut, right, wrong = float("inf"), 0.0, 0.0
    for m in sorted(set(margins), reverse=True):
        right += held[margins == m, -2].sum()
        wrong += held[margins == m, -1].sum()
        if right >= precision * (right + wrong):
            cut = float(m) - 1e-9
    return model, min(cut, 30.0)


def with_private_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans`` added, by start and then by kind.

    ``base_spans`` holds the checked patterns, ``spans`` also the candidates
    that the trees keep.  Offsets count code points, ends are exclusive.  A null
    or empty text has no spans; columns of ``docs`` with these names are replaced.
    """
    model, cut = train(docs)
    rank = lambda s: F.array_position(F.array(*map(F.lit, [*PATTERNS, *CANDIDATES])), s["kind"])
    ordered = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    kept = F.filter("_more", lambda c: model.column(features(c)) >= cut)
    return (_found(docs)
            .withColumn("base_spans", ordered(F.col("_base")))
            .withColumn("spans", ordered(F.concat("_base", kept)))
            .drop("_base", "_more"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans as one."""
    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]),
                         F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(new, F.concat(state["out"], F.array(piece))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; other columns stay as they are."""
    kept = free_name(docs, "kept")
    packed = docs.select("text", F.struct(*docs.columns).alias(kept))
    clean = with_private_spans(packed).withColumn("text", redacted(F.col("text"), F.col("spans")))
    return clean.select(*[F.col("text") if c == "text" else F.col(kept)[c].alias(c) for c in docs.columns])
