"""Shards of near-equal bytes by a k-d tree over document metadata.

The table is split again and again at the weighted median of the dimension in
which the part's documents are spread widest, so documents of one language,
source and length end up together while every shard gets the same share of the
bytes.  Medians come from histograms of bounded size, refined where the median
lies; no row leaves its task before the final numbering.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.storage import settled

# A dimension's values are whole numbers from 0 to this; a fraction made from
# the document's id spreads equal values, so any part can be cut anywhere.
SCALE = 1 << 20
BINS = 1024
ROWS_PER_RUN = 50_000


@dataclass
class Part:
    """A node of the tree: ``shards`` leaves below it; cut at ``at`` along ``by``."""

    shards: int
    first: int = 0
    by: str | None = None
    at: float = 0.0
    low: Part | None = None
    high: Part | None = None

    def leaves(self) -> list[Part]:
        return [self] if self.by is None else self.low.leaves() + self.high.leaves()

    def place(self) -> Column:
        """The leaf (by its first shard) that a row falls into."""
        if self.by is None:
            return F.lit(self.first)
        return F.when(F.col(self.by) < self.at, self.low.place()).otherwise(self.high.place())


def metadata(docs: DataFrame) -> DataFrame:
    """Per document its size, text checksum and place along each dimension.

    The size is the text's UTF-8 bytes plus 1; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    spread = (F.xxhash64("doc_id") / F.lit(2.0**64)) + F.lit(0.5)
    named = lambda c: F.pmod(F.xxhash64(F.col(c).cast("string")), F.lit(SCALE)) + spread
    return (
        docs.select("doc_id", "lang", "source",
                    (F.octet_length(text).cast("long") + 1).alias("size"),
                    F.crc32(text).alias("text_crc32"))
        .select("doc_id", "size", "text_crc32",
                named("lang").alias("d_lang"), named("source").alias("d_source"),
                (F.floor(F.log2("size") * (SCALE // 64)) + spread).alias("d_length"))
    )


def _cuts(rows: DataFrame, tree: Part, parts: list[Part], tolerance: float) -> None:
    """Cut each of ``parts`` at its weighted median, all in the same passes."""
    dims = [c for c in rows.columns if c.startswith("d_")]
    placed = rows.withColumn("part", tree.place())
    stats = {r["part"]: r for r in placed.groupBy("part").agg(
        F.sum("size").alias("total"),
        *[f(d).alias(f"{n}_{d}") for d in dims for n, f in (("min", F.min), ("max", F.max))]).collect()}
    open_: dict[int, list] = {}  # part -> [dimension, from, to, bytes below, bytes wanted below]
    for p in parts:
        s = stats.get(p.first)
        if s is None:
            p.by, p.at = dims[0], 0.0
        else:
            by = max(dims, key=lambda d: s[f"max_{d}"] - s[f"min_{d}"])
            p.by = by
            open_[p.first] = [by, s[f"min_{by}"], math.nextafter(s[f"max_{by}"], math.inf), 0,
                              s["total"] * (p.shards // 2) / p.shards]
    by_first = {p.first: p for p in parts}
    while open_:
        value = at = width = F.lit(None).cast("double")
        for k, (by, lo, hi, _, _) in open_.items():
            here = F.col("part") == k
            value = F.when(here, F.col(by)).otherwise(value)
            at = F.when(here, F.lit(lo)).otherwise(at)
            width = F.when(here, F.lit((hi - lo) / BINS)).otherwise(width)
        step = F.floor((value - at) / width)
        found: dict[int, dict[int, int]] = {k: {} for k in open_}
        for r in (placed.withColumn("bin", step).where(F.col("bin").between(0, BINS - 1))
                  .groupBy("part", "bin").agg(F.sum("size").alias("bytes")).collect()):
            found[r["part"]][r["bin"]] = r["bytes"]
        for k, (by, lo, hi, below, wanted) in list(open_.items()):
            size, here = (hi - lo) / BINS, 0
            for here in sorted(found[k]):
                if below + found[k][here] >= wanted:
                    break
                below += found[k][here]
            inside = found[k].get(here, 0)
            start, end = lo + here * size, lo + (here + 1) * size
            if inside <= tolerance * max(wanted, 1) or end - start < 1e-9:
                # The nearer edge of the last bin.
                by_first[k].at = start if wanted - below < below + inside - wanted else end
                del open_[k]
            else:
                open_[k] = [by, start, end, below, wanted]


def kd_tree(rows: DataFrame, shards: int, tolerance: float = 0.0005) -> Part:
    """The tree of cuts that gives ``shards`` leaves of near-equal bytes."""
    tree = Part(shards)
    while todo := [p for p in tree.leaves() if p.shards > 1]:
        _cuts(rows, tree, todo, tolerance)
        for p in todo:
            half = p.shards // 2
            p.low, p.high = Part(half, p.first), Part(p.shards - half, p.first + half)
    return tree


def numbered(placed: DataFrame, rows: int, shards: int) -> DataFrame:
    """Add ``slot``, counting each shard's rows from 0 without gaps.

    A shard is numbered in runs of about ``ROWS_PER_RUN`` rows, each starting
    where the one before ends, so no task sorts a whole shard.
    """
    runs = max(64, math.ceil(rows / shards / ROWS_PER_RUN))
    placed = placed.withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(runs)))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")
    return (placed.join(starts, ["shard", "run"])
            .withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
            .drop("start", "run"))


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text, lang, source) in a shard.

    Give the number of ``shards``, or ``target_bytes`` for as many as keep a
    shard's size at or below that.  Returns doc_id, size, text_crc32, shard and
    slot.  Null languages and sources are values of their own; repeated rows
    are placed and numbered one by one; other columns of ``docs`` are ignored;
    an empty table gives an empty result.  A document larger than a shard's
    share makes its shard larger.
    """
    rows = settled(metadata(docs))
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).first()
    if shards is None:
        shards = max(1, math.ceil((total["bytes"] or 0) / target_bytes))
    tree = kd_tree(rows, shards) if total["n"] else Part(shards)
    placed = rows.select("doc_id", "size", "text_crc32", tree.place().cast("int").alias("shard"))
    return numbered(placed, total["n"], shards)
