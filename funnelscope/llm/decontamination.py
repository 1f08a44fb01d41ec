"""Documents that contain benchmark items.

An item counts as contained if a document has at least a given share of its
distinct five-word shingles.  Items are grouped by size, and each group gets a
MinHash sketch long enough that a document containing an item must hold one of
the sketch's shingles.  One pass over the documents picks the shingles that any
item has, through a bitmap of fixed size; a join by shingle then finds the
items and confirms the exact share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.shingles import mix, shingle_sets
from funnelscope.llm.storage import settled

BITMAP = 1 << 24  # bits sent to every task, whatever the number of items
ROWS = 1000  # texts handled at once


def item_shingles(items: DataFrame, share: float) -> DataFrame:
    """item_id, size (distinct shingles), shingle and whether the item's sketch holds it."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for item, own in zip(b.column("item_id"), shingle_sets(b.column("text"))):
                if not len(own):
                    continue
                # Items of 2^k to 2^(k+1) - 1 shingles share one sketch length: one more
                # than a containing document may lack.
                largest = 2 ** len(f"{len(own):b}") - 1
                order = np.argsort(mix(own))
                sampled = np.zeros(len(own), bool)
                sampled[order[: int((1 - share) * largest + 1e-9) + 1]] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * len(own), b.schema.field("item_id").type),
                     pa.array(np.full(len(own), len(own))), pa.array(own.view("int64")), pa.array(sampled)],
                    ["item_id", "size", "shingle", "sampled"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        task, f"item_id {kind}, size long, shingle long, sampled boolean").distinct()


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """A byte per eight places; a shingle's place is its value modulo the size."""
    bits = np.zeros(BITMAP // 8, "uint8")
    place = F.pmod(F.col("shingle"), F.lit(BITMAP))
    bytes_ = shingles.groupBy(F.floor(place / 8).alias("byte")).agg(
        F.bit_or(F.pow(F.lit(2), place % 8).cast("int")).alias("bits"))
    for r in bytes_.toLocalIterator():
        bits[r["byte"]] = r["bits"]
    return bits


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """doc_id, item_id and containment for every document holding ``share`` of an item.

    A text of fewer than five words is one shingle, so such an item is found
    only in a document of the same words.  Null and wordless texts contain
    nothing and are contained in nothing.  Repeated rows count once; other
    columns are ignored; without documents or items the result is empty.
    """
    wanted = settled(item_shingles(items, share))
    bits = docs.sparkSession.sparkContext.broadcast(_bitmap(wanted))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bits.value
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                part = b.slice(at, ROWS)
                sets = shingle_sets(part.column("text"))
                all_ = np.concatenate(sets)
                place = (all_ % np.uint64(BITMAP)).astype("int64")
                hit = np.nonzero(known[place >> 3] >> (place & 7).astype("uint8") & 1)[0]
                rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(all_[hit].view("int64"))],
                    ["doc_id", "shingle"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    held = docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, shingle long").distinct()
    return (held.join(wanted, "shingle").groupBy("doc_id", "item_id", "size")
            .agg(F.count(F.lit(1)).alias("held"), F.count_if("sampled").alias("sampled"))
            .where((F.col("sampled") > 0) & (F.col("held") >= share * F.col("size") - 1e-9))
            .select("doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment")))
