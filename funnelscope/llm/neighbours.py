"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under its leaf.  A
query walks the tree best bin first, taking the closest unopened centre from a
priority queue, and visits as many leaves as a calibration against exact search
asks for, or more until these hold enough vectors.  Queries meet a leaf's vectors in blocks of bounded size, so a leaf
that holds a large share of all rows is searched by many tasks.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.storage import settled

BRANCHES = 8
LEAF = 64  # sample vectors that a leaf holds at most
BLOCK = 4096  # vectors searched by one task at a time


@dataclass
class Node:
    """Centres of a node's children; a leaf has a number instead."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def _cluster(x: np.ndarray, rng: np.random.Generator) -> np.ndarray | None:
    """The cluster of each row, or None where the rows can't be told apart."""
    distinct = np.unique(x[: 50 * BRANCHES], axis=0)
    if len(distinct) < 2:
        distinct = np.unique(x, axis=0)
    if len(distinct) < 2:
        return None
    centres = distinct[rng.permutation(len(distinct))[:BRANCHES]]
    for _ in range(10):
        own = _distances(x, centres).argmin(1)
        centres = np.array([x[own == k].mean(0) if (own == k).any() else centres[k] for k in range(len(centres))])
    own = _distances(x, centres).argmin(1)
    return own if len(np.unique(own)) > 1 else None


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances for choosing centres, not for results."""
    return (x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1)


class KMeansTree:
    """The fitted tree; ``visits`` leaves give the calibrated recall."""

    def __init__(self, sample: np.ndarray, near: int, recall: float):
        self.leaves, rng = 0, np.random.default_rng(0)
        self.root = self._grow(sample, rng)
        self.visits = self._calibrated(sample, near, recall, rng)

    def _grow(self, x: np.ndarray, rng: np.random.Generator) -> Node:
        own = _cluster(x, rng) if len(x) > LEAF else None
        if own is None:
            self.leaves += 1
            return Node(leaf=self.leaves - 1)
        groups = [x[own == k] for k in np.unique(own)]
        return Node(centres=np.array([g.mean(0) for g in groups]), children=[self._grow(g, rng) for g in groups])

    def file(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        out = np.zeros(len(x), "int64")

        def down(node: Node, rows: np.ndarray) -> None:
            if node.centres is None:
                out[rows] = node.leaf
            elif len(rows):
                own = _distances(x[rows], node.centres).argmin(1)
                for k, child in enumerate(node.children):
                    down(child, rows[own == k])

        down(self.root, np.arange(len(x)))
        return out

    def visited(self, query: np.ndarray, leaves: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """``leaves`` leaves, the closest unopened bin first, and more until their ``sizes`` add up to ``least``."""
        queue, found, order = [(0.0, 0, self.root)], [], 1
        while queue and (len(found) < leaves or (sizes is not None and sizes[found].sum() < least)):
            _, _, node = heapq.heappop(queue)
            while node.centres is not None:
                away = ((node.centres - query) ** 2).sum(1)
                best = int(away.argmin())
                for k, child in enumerate(node.children):
                    if k != best:
                        heapq.heappush(queue, (float(away[k]), order, child))
                        order += 1
                node = node.children[best]
            found.append(node.leaf)
        return found

    def _calibrated(self, x: np.ndarray, near: int, recall: float, rng: np.random.Generator) -> int:
        """Leaves to visit so that sample queries find ``recall`` of their true neighbours."""
        if self.leaves < 2 or len(x) < 2:
            return self.leaves
        filed, turns = self.file(x), []
        for q in rng.permutation(len(x))[:200]:
            away = ((x - x[q]) ** 2).sum(1)
            away[q] = np.inf
            turn = np.empty(self.leaves, "int64")
            turn[self.visited(x[q], self.leaves)] = np.arange(self.leaves)
            turns.extend(turn[filed[np.argsort(away, kind="stable")[: min(near, len(x) - 1)]]])
        return int(np.quantile(turns, recall, method="higher")) + 1


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, without null or non-finite parts, and not zero."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != math.inf)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([vectors]) if isinstance(vectors, pa.Array) else vectors
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks] or [np.zeros(0)])
    return values.astype("float64").reshape(len(vectors), len(values) // max(1, len(vectors)))


def nearest(vectors: DataFrame, queries: Column, near: int = 10, recall: float = 0.97,
            sample_rows: int = 20_000) -> DataFrame:
    """The ``near`` nearest other rows of each row that ``queries`` selects.

    ``vectors`` has a unique whole vec_id and an embedding.  Returns query_id, rank
    (from 1), vec_id and score, the Euclidean distance in double precision; ties
    go to the smaller vec_id.  Vectors that are null, zero, not finite or of
    another length than most take no part.  Fewer candidates give fewer rows.
    """
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total, size = sizes[0]["count"], sizes[0]["size"]
    rows = rows.where(F.size("embedding") == size)
    chance = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    sample = _matrix(rows.where(chance < sample_rows / total).select("embedding").toArrow()["embedding"])
    tree = KMeansTree(sample, near, recall)

    def file(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id").cast(pa.int64()), b.column("embedding"),
                 pa.array(tree.file(_matrix(b.column("embedding"))))], ["vec_id", "embedding", "leaf"])

    def walk(batches):
        for b in batches:
            turns = [tree.visited(q, tree.visits, sizes, near + 1) for q in _matrix(b.column("embedding"))]
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id").cast(pa.int64()), b.column("embedding"), pa.array(turns, pa.list_(pa.int64()))],
                ["query_id", "query", "leaves"])

    kind = rows.schema["embedding"].dataType.simpleString()
    filed = settled(rows.mapInArrow(file, f"vec_id long, embedding {kind}, leaf long"))
    # A row per leaf of the tree, whose size the sample bounds.
    counts = filed.groupBy("leaf").count().toArrow()
    sizes = np.zeros(tree.leaves, "int64")
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    blocks = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    stored = filed.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    asked = (rows.where(queries).mapInArrow(walk, f"query_id long, query {kind}, leaves array<long>")
             .withColumn("leaf", F.explode("leaves")).join(F.broadcast(blocks), "leaf")
             .select("query_id", "query", "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")))

    def search(key: tuple, wanted: pa.Table, known: pa.Table) -> pa.Table:
        ids, x = known["vec_id"].to_numpy(), _matrix(known["embedding"])
        out = [], [], []
        for query, q in zip(wanted["query_id"].to_numpy(), _matrix(wanted["query"])) if len(ids) else ():
            away = np.sqrt(((x - q) ** 2).sum(1))
            away[ids == query] = np.inf
            best = np.lexsort((ids, away))[:near]
            best = best[np.isfinite(away[best])]
            for column, values in zip(out, (np.full(len(best), query), ids[best], away[best])):
                column.append(values)
        joined = [np.concatenate(c) if c else np.zeros(0) for c in out]
        return pa.table({"query_id": pa.array(joined[0].astype("int64")), "vec_id": pa.array(joined[1].astype("int64")),
                         "score": pa.array(joined[2].astype("float64"))})

    found = asked.groupBy("leaf", "block").cogroup(stored.select("vec_id", "embedding", "leaf", "block").groupBy("leaf", "block"))
    hits = found.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= near).select(
        "query_id", "rank", "vec_id", "score")
