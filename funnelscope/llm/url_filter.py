"""URL verdicts from host rules and, where no rule fits, a character model.

Two smoothed variable-order Markov models are counted from the URLs that rules
allow and block.  A URL without a rule is allowed if, per character, the first
model explains it better than the second by more than a calibrated threshold.
Everything is DataFrame expressions over URL shapes (digits read as one digit),
of which there are far fewer than URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.storage import settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 4  # characters of the longest n-gram: up to three of context and the next one
PRIOR = 2.0  # weight of the next shorter context


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, from ``host`` and ``path`` columns.

    A rule is (verdict, ``host/path``); it fits the host and its subdomains if
    the path starts with the rule's.  Null where none fits.
    """
    name = verdict = F.lit(None).cast("string")
    for what, rule in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(what)).otherwise(verdict)
    return name, verdict


def shape_of(host: Column, path: Column) -> Column:
    """Host and path in a small alphabet: digits as 0, other rare characters as ``!``."""
    low = F.translate(F.concat(host, path), UPPER, LOWER)
    return F.regexp_replace(F.translate(low, "123456789", "0" * 9), r"[^a-z0./_-]", "!")


def _grams(shapes: DataFrame) -> DataFrame:
    """One row per character of each shape, with the characters before it."""
    padded = F.concat(F.lit("^" * (ORDER - 1)), F.col("shape"), F.lit("$"))
    at = F.explode(F.sequence(F.lit(1), F.length("shape") + 1))
    return shapes.withColumn("at", at).withColumn("gram", F.substring(padded, F.col("at"), F.lit(ORDER)))


def gram_ratios(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference of each n-gram's last character under both models.

    ``grams`` has gram, allow and block counts.  The alphabet bounds the number
    of n-grams whatever the number of URLs.  Each order is smoothed by the next
    shorter one, the shortest by an even spread over the alphabet.
    """
    counts = grams.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    total = counts.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
    logs = []
    for side in ("allow", "block"):
        p = F.lit(1 / 40)
        for n in range(1, ORDER + 1):
            seen = F.sum(side).over(Window.partitionBy(F.substring("gram", ORDER - n + 1, n)))
            context = F.lit(float(total[side] or 0)) if n == 1 else F.sum(side).over(
                Window.partitionBy(F.substring("gram", ORDER - n + 1, n - 1)))
            p = (seen + F.lit(PRIOR) * p) / (context + F.lit(PRIOR))
        logs.append(F.log(p))
    return counts.select("gram", (logs[0] - logs[1]).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The ratio that best separates held-out allowed from blocked URLs (balanced accuracy)."""
    bins = (scored.where("held_out").groupBy(F.round(F.greatest(F.lit(-10), F.least(F.lit(10), "ratio")), 2).alias("at"))
            .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).orderBy("at").collect())
    allow, block = sum(b["allow"] for b in bins), sum(b["block"] for b in bins)
    if not allow or not block:
        return 0.0
    best, cut, missed, caught = -1.0, 0.0, 0, 0
    for b, following in zip(bins, [*bins[1:], None]):
        missed, caught = missed + b["allow"], caught + b["block"]
        if (right := caught / block - missed / allow) > best:
            best, cut = right, (b["at"] + (following["at"] if following else b["at"])) / 2
    return cut


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, rule, verdict and the model's ratio of every row's ``url``.

    A null URL or one without ``://`` has an empty host and path.  Without any
    ruled URL the models know nothing and allow what no rule blocks.  Repeated
    rows are judged alike; an empty table gives an empty result; other columns
    of ``pages`` are ignored.
    """
    rule, ruled = longest_rule(rules)
    urls = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .select("page_id", "host", "path", rule.alias("rule"), ruled.alias("ruled"),
                    shape_of(F.col("host"), F.col("path")).alias("shape")))
    shapes = settled(urls.groupBy("shape").agg(
        F.count_if(F.col("ruled") == "allow").alias("allow"),
        F.count_if(F.col("ruled") == "block").alias("block"),
    ).withColumn("held_out", F.pmod(F.xxhash64("shape"), F.lit(5)) == 0))
    taught = _grams(shapes.select("shape", *[F.when(F.col("held_out"), 0).otherwise(F.col(c)).alias(c)
                                             for c in ("allow", "block")]))
    ratios = settled(gram_ratios(taught))
    scored = settled(
        _grams(shapes).join(ratios, "gram").groupBy("shape", "allow", "block", "held_out")
        .agg(F.avg("ratio").alias("ratio")))
    cut = _threshold(scored)
    return (urls.join(scored.select("shape", "ratio"), "shape", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("ratio") >= cut, "allow").otherwise("block")).alias("verdict"),
                    "ratio"))
