"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def _share(rows: int, wanted: int) -> float:
    return min(1.0, wanted / rows) if rows else 0.0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    wanted: dict[int, int]) -> tuple[DataFrame, dict[int, int]]:
    """About ``wanted[c]`` documents (doc_id, text, label) of each class c, and all classes' counts.

    ``labels`` rows of the ``held_out`` fold are never read as labels.  The
    sampled ids are few by construction, so they are broadcast and the
    documents stay where they are.
    """
    known = labels.where(fold_of(F.col("doc_id"), folds) != held_out).where(F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    counts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, _share(counts[1], wanted[1])).otherwise(_share(counts[0], wanted[0]))
    few = known.where(chance < share)
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id"), counts


def any_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents (doc_id, text) of the whole table, whatever their labels."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(1 << 30)) / (1 << 30)
    return docs.select("doc_id", "text").where(chance < _share(docs.count(), rows))
