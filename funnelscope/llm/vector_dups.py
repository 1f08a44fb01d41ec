"""Groups of near-duplicate vectors by spherical-cap filters.

A filter is a random direction; it holds all vectors that point far enough its way.
The directions are a product code: each joins one word of a first book with one of a
second, so a vector's filters are listed without trying them all.  Vectors that share
a filter are compared, and each pair counts in the first filter that holds both.  A
vector travels once for all its filters with the same first word, and a crowded word
is split into blocks that meet pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.components import components, least_linked
from funnelscope.llm.neighbours import usable
from funnelscope.llm.storage import settled

# A vector's mean number of filters.  Two vectors of cosine 0.93 then share none about once in a thousand times.
LISTED = 16
WANTED = 256  # vectors that a filter should hold on average
FEWEST = 16  # words of a book; fewer would leave some vectors far from all of them
BLOCK = 8192  # vectors that meet in one task
TILE = 2048  # vectors compared at once
_KEY = ["label", "size", "word", "low", "high"]


def _book(size: int, words: int, rng: np.random.Generator) -> np.ndarray:
    """``words`` directions of ``size`` parts, spread evenly: the axes of random rotations, both ways."""
    axes = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-words // (2 * size)))] if size else []
    return np.concatenate([part for a in axes for part in (a, -a)])[:words] if size else np.zeros((1, 0))


class Caps:
    """The filters for vectors of ``size`` parts; filter ``i * words + j`` joins words i and j."""

    def __init__(self, size: int, words: int):
        rng = np.random.default_rng(size)
        self.words, self.half = words, size - size // 2
        self.books = _book(self.half, words, rng), _book(size - self.half, words, rng)
        first, second = self._scores(rng.standard_normal((200, size)))
        reach = (first[:, :, None] + second[:, None, :]).reshape(200, -1) / (first.max(1) + second.max(1))[:, None]
        self.share = float(np.quantile(reach, max(0.0, 1 - LISTED / reach.shape[1])))

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.half] @ self.books[0].T, x[:, self.half:] @ self.books[1].T

    def listed(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and filters, ascending, of all filters that a row exceeds: by a share of its best filter's score."""
        first, second = self._scores(x)
        need = self.share * (first.max(1) + second.max(1))
        row, i = np.nonzero(first >= (need - second.max(1))[:, None])
        found, j = np.nonzero(second[row] >= (need[row] - first[row, i])[:, None])
        return row[found], i[found] * self.words + j


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as unit rows."""
    x = vectors.flatten().to_numpy().astype("float64").reshape(len(vectors), size)
    x /= np.abs(x).max(1)[:, None]  # squares of very large or small parts would leave the range of doubles
    return x / np.sqrt((x * x).sum(1))[:, None]


def _filed(vectors: DataFrame, words: int) -> DataFrame:
    """``vectors`` with the list of filters of each."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caps = {}
        for b in batches:
            sizes = b.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                caps[size] = caps.get(size) or Caps(size, words)
                alike = b.filter(pa.array(sizes == size))
                step = max(1, 2**21 // words)
                for at in range(0, alike.num_rows, step):
                    part = alike.slice(at, step)
                    row, filters = caps[size].listed(_matrix(part.column("embedding"), size))
                    ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype("int32")
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(filters.astype("int64")))
                    yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "filters"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(task, f"{kinds}, filters array<long>")


def _met_before(a: np.ndarray, b: np.ndarray, at: int) -> np.ndarray:
    """For rows of filters ``a`` and ``b``, whether they share one before filter ``at``."""
    common = np.intersect1d(a[(a >= 0) & (a < at)], b[(b >= 0) & (b < at)])
    if not len(common):
        return np.zeros((len(a), len(b)), bool)

    def held(lists: np.ndarray) -> np.ndarray:
        out = np.zeros((len(lists), len(common)), "float32")
        place = np.minimum(np.searchsorted(common, lists), len(common) - 1)
        row, column = np.nonzero(common[place] == lists)
        out[row, place[row, column]] = 1
        return out

    return held(a) @ held(b).T > 0


def _compare(key: tuple, met: pa.Table, words: int, least: float) -> pa.Table:
    """Links of the vectors that meet: how many each has, and one to the least vector of its group here."""
    _, size, word, low, high = (k.as_py() for k in key)
    met = met.combine_chunks()
    ids, copies, part = (met[c].to_numpy() for c in ("id", "copies", "part"))
    x, lists = _matrix(met["embedding"].combine_chunks(), size), met["filters"].combine_chunks()
    ends = np.cumsum([0, *lists.value_lengths().to_numpy()])
    row = np.repeat(np.arange(len(ids)), np.diff(ends))
    flat = lists.flatten().to_numpy()
    padded = np.full((len(ids), int(np.diff(ends).max())), -1)
    padded[row, np.arange(len(flat)) - ends[row]] = flat

    here = flat // words == word
    order = np.argsort(flat[here], kind="stable")
    filters, starts = np.unique(flat[here][order], return_index=True)
    found = []
    for at, members in zip(filters.tolist(), np.split(row[here][order], starts[1:])):
        sides = [members[part[members] == p] for p in (low, high)]
        for a0 in range(0, len(sides[0]), TILE):
            for b0 in range(a0 if low == high else 0, len(sides[1]), TILE):
                a, b = sides[0][a0: a0 + TILE], sides[1][b0: b0 + TILE]
                near = x[a] @ x[b].T >= least
                same = low == high and a0 == b0
                if same:
                    np.fill_diagonal(near, False)
                a, b, near = a[near.any(1)], b[near.any(0)], near[near.any(1)][:, near.any(0)]
                if not len(a):
                    continue
                # In a square tile, row i and column i are one vector.
                rows, columns = least_linked(near | np.eye(len(a), dtype=bool) if same else near)
                near &= ~_met_before(padded[a], padded[b], at)
                found.append((ids[a], near @ copies[b], ids[a][rows]))
                if not same:
                    found.append((ids[b], copies[a] @ near, ids[a][columns]))
    columns = [np.concatenate(c).astype("int64") for c in zip(*found)] if found else [np.zeros(0, "int64")] * 3
    return pa.table(dict(zip(("id", "links", "other"), columns)))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    ``vectors`` has a unique whole vec_id, an embedding and a label.  Vectors of equal,
    non-null labels are linked if their cosine is at least ``least``.  ``n_links`` is the
    number of other vectors linked directly, ``component_id`` the least vec_id that links
    lead to, and that vector is kept.  Vectors that are null, empty or zero, or hold null
    or non-finite parts, link with nothing; nor do vectors of different lengths.  Equal
    vectors are compared once and counted as often as they occur, repeated rows included.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "embedding", "label", F.xxhash64("embedding").alias("one"),
                          F.xxhash64(F.lit(1), "embedding").alias("two"))
    digest = ["label", "one", "two"]
    usual = rows.where(F.col("label").isNotNull() & usable(F.col("embedding")))
    classes = settled(usual.groupBy(digest).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    words = max(FEWEST, math.ceil(math.sqrt(LISTED * most / WANTED)))

    distinct = (usual.withColumnRenamed("vec_id", "id").join(classes, [*digest, "id"]).dropDuplicates(digest)
                .select("id", "copies", "label", F.size("embedding").alias("size"), "embedding"))
    filed = settled(_filed(distinct, words))
    first = F.explode(F.array_distinct(F.transform("filters", lambda f: F.floor(f / words)))).alias("word")
    blocks = filed.select("label", "size", first).groupBy("label", "size", "word").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    part = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = (filed.select("*", first).join(blocks, ["label", "size", "word"]).withColumn("part", part)
           .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .select("*", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")))
    found = settled(met.groupBy(_KEY).applyInArrow(
        lambda key, table: _compare(key, table, words, least), "id long, links long, other long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("u"), F.col("other").alias("v")))
    named = (classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select(*digest, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id"), F.lit(True).alias("takes_part")))
    part_of = usable(F.col("embedding"))
    return (rows.withColumn("takes_part", part_of).join(named, [*digest, "takes_part"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
