"""Groups of near-duplicate documents by MinHash bands and odd sketches.

Documents are compared as sets of five-word shingles.  Equal sets are one text
from the start.  Texts that share a band of MinHash values are candidates.  Each
band's texts are first compared with its most central one, which joins most of a
large group of copies without all its pairs.  Two texts can be alike though the
centre is too far from one of them.  Texts that bands connect and that are still in
different groups therefore meet in blocks of bounded size, where all are compared and
only the links that join them leave the task.  Sizes and odd sketches (MinHash samples
folded into parity bits) rule out distant pairs, the full sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.components import components, least_linked
from funnelscope.llm.shingles import mix, shingle_sets
from funnelscope.llm.storage import settled

# 36 bands of 5 values miss a pair of similarity 0.8 once in a million times.
BANDS, BAND = 36, 5
SAMPLES = BANDS * BAND
BITS = 512
SLACK = 0.12  # how far a sketch's estimate may lie below the threshold
WIDE_SLACK = 0.2  # the same where no later step finds a pair again; about six standard deviations
VOLUME = 1 << 21  # shingles of one side of a block
TEXT = 1024  # shingles that a text counts for beyond its own, which bounds a block's texts
COLUMNS = 4096  # shingles counted at once
ROWS = 500  # texts handled at once
_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype="uint64")) | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``SAMPLES`` hash functions."""
    least = np.full(SAMPLES, np.iinfo("uint64").max, "uint64")
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[None, at: at + 4096] * _FACTORS[:, None]).min(1))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """``BITS`` parity bits: each sample flips one."""
    at = mix(samples ^ _FACTORS) % np.uint64(BITS)
    parity = np.bincount(at.astype("int64"), minlength=BITS) % 2
    return np.packbits(parity.astype("uint8")).view("int64")


def similarity_of(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two odd sketches."""
    differing = sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(BITS // 64))
    return 1 + BITS / (4 * SAMPLES) * F.log(F.greatest(1 - 2 * differing / BITS, F.lit(1e-9)))


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set, its band keys and odd sketch."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                part = b.slice(at, ROWS)
                sets = shingle_sets(part.column("text"))
                digests, bands, sketches = [], [], []
                for s in sets:
                    samples = minhash(s)
                    weights = np.arange(1, BAND + 1, dtype="uint64")
                    keys = mix((mix(samples.reshape(BANDS, BAND) + weights)).sum(1) + np.arange(BANDS, dtype="uint64"))
                    bands.append(keys.view("int64"))
                    sketches.append(odd_sketch(samples))
                    digests.append(f"{s.sum():x}:{np.bitwise_xor.reduce(mix(s)) if len(s) else 0:x}")
                many = lambda rows: pa.array(rows, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests), many(bands), many(sketches)],
                    ["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        task, "doc_id long, n_shingles long, digest string, bands array<long>, sketch array<long>")


def _shingles(docs: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                part = b.slice(at, ROWS)
                rows = [s.view("int64") for s in shingle_sets(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(rows, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(task, "id long, shingles array<long>")


def _centred(members: DataFrame) -> DataFrame:
    """Pairs (id, other) of every ``key`` that several ids share.

    The other is the key's centre, the id with most company over all keys.
    """
    crowds = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = settled(members.join(crowds, "key"))
    company = crowded.groupBy("id").agg(F.sum("size").alias("company"))
    central = crowded.join(company, "id").groupBy("key").agg(
        F.max(F.struct("company", (-F.col("id")).alias("back"))).alias("top")).select(
        "key", (-F.col("top.back")).alias("other"))
    return crowded.join(central, "key").where("id != other").select("id", "other").distinct()


def _near(a: str, b: str, percent: int) -> Column:
    return similarity_of(F.col(a), F.col(b)) >= percent / 100 - SLACK


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs, as links (u, v), whose full sets are at least ``percent`` alike."""
    both = pairs.join(sets.withColumnsRenamed({"id": "other", "shingles": "others"}), "other").join(sets, "id")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            alike = [_alike(own.values.to_numpy(), others.values.to_numpy(), percent)
                     for own, others in zip(b.column("shingles"), b.column("others"))]
            yield b.select(["u", "v"]).filter(pa.array(alike, pa.bool_()))

    return both.select(F.col("id").alias("u"), F.col("other").alias("v"), "shingles", "others").mapInArrow(
        task, "u long, v long")


def _shared(a: list[np.ndarray], b: list[np.ndarray], same: bool) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b`` (``same``: other than itself)."""
    flat, rows = zip(*((np.concatenate(x), np.repeat(np.arange(len(x)), [len(s) for s in x])) for x in (a, b)))
    values, first, times = np.unique(flat[0], return_index=True, return_counts=True)
    common = times > 1 if same else np.isin(values, flat[1])
    values, first = values[common], first[common]
    out = np.zeros((len(a), len(b)), "float32")
    if not len(values):
        return out
    # Shingles that start in the same text get neighbouring columns, so that few texts share a run of columns.
    column = np.empty(len(values), "int64")
    column[np.argsort(first)] = np.arange(len(values))
    sides = []
    for shingles, row in zip(flat, rows):
        at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
        held = values[at] == shingles
        order = np.argsort(column[at[held]], kind="stable")
        sides.append((column[at[held]][order], row[held][order]))
    for start in range(0, len(values), COLUMNS):
        tables, texts = [], []
        for columns, row in sides:
            part = slice(*np.searchsorted(columns, [start, start + COLUMNS]))
            few, place = np.unique(row[part], return_inverse=True)
            held = np.zeros((len(few), COLUMNS), "float32")
            held[place, columns[part] - start] = 1
            tables.append(held)
            texts.append(few)
        out[np.ix_(*texts)] += tables[0] @ tables[1].T
    return out


def _links_of_block(low: int, high: int, met: pa.Table, percent: int) -> pa.Table:
    """Links that connect the alike texts of parts ``low`` and ``high`` that are in different groups."""
    met = met.combine_chunks()
    ids, sizes, groups, part = (met[c].to_numpy() for c in ("id", "n_shingles", "group", "part"))
    sketches = met["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    signs = 1 - 2 * np.unpackbits(sketches.view("uint8"), axis=1).astype("float32")
    a, b = np.flatnonzero(part == low), np.flatnonzero(part == high)
    agreement = np.maximum(signs[a] @ signs[b].T / BITS, 1e-9)
    near = 1 + BITS / (4 * SAMPLES) * np.log(agreement) >= percent / 100 - WIDE_SLACK
    near &= groups[a][:, None] != groups[b]
    near &= 100 * np.minimum(sizes[a][:, None], sizes[b]) >= percent * np.maximum(sizes[a][:, None], sizes[b])
    a, b, near = a[near.any(1)], b[near.any(0)], near[near.any(1)][:, near.any(0)]
    if not len(a):
        return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64())})
    sets = met["shingles"].combine_chunks()
    known = [[sets[i].values.to_numpy() for i in side.tolist()] for side in (a, b)]
    shared = _shared(*known, low == high).astype("int64")
    near &= 100 * shared >= percent * (sizes[a][:, None] + sizes[b] - shared)
    rows, columns = least_linked(near)
    u, to = np.concatenate([ids[a], ids[b]]), np.concatenate([rows, columns])
    return pa.table({"u": u[to < len(a)], "v": ids[a][to[to < len(a)]]})


def _links_across(texts: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect alike texts that ``groups`` still holds apart.

    Texts that bands connect form a crowd.  A large crowd is split into parts that
    meet pair by pair; the texts of its largest group do not meet each other.
    """
    homes = texts.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "n_shingles", "sketch", "bands", F.coalesce("component", "id").alias("group"))
    members = homes.select("id", "group", F.explode("bands").alias("key"))
    mixed = members.groupBy("key").agg(F.min("id").alias("v"), F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
    crowds = settled(components(members.join(mixed, "key").select(F.col("id").alias("u"), "v")))
    placed = settled(crowds.select(F.col("node").alias("id"), F.col("component").alias("crowd")).union(
        crowds.select("component", "component").distinct()).join(homes.drop("bands"), "id"))

    volume = placed.groupBy("crowd", "group").agg(F.sum(F.col("n_shingles") + TEXT).alias("n"))
    split = volume.groupBy("crowd").agg(F.sum("n").alias("all"), F.max(F.struct("n", "group")).alias("top")).select(
        "crowd", F.when(F.col("all") > VOLUME, F.col("top.group")).alias("largest"),
        F.when(F.col("all") > VOLUME, F.col("top.n")).otherwise(0).alias("rest"), "all").select(
        "crowd", "largest", F.ceil((F.col("all") - F.col("rest")) / VOLUME).alias("parts"),
        F.ceil(F.col("rest") / VOLUME).alias("more"))
    settled_in = F.col("group").eqNullSafe(F.col("largest"))
    spot = F.xxhash64("id")
    met = (placed.join(split, "crowd")
           .withColumn("part", F.when(settled_in, F.col("parts") + F.pmod(spot, "more")).otherwise(F.pmod(spot, "parts")))
           .withColumn("with", F.explode(F.sequence(
               F.lit(0).cast("long"), F.col("parts") + F.when(settled_in, 0).otherwise(F.col("more")) - 1)))
           .select("id", "crowd", "group", "n_shingles", "sketch", "part",
                   F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
           .join(sets, "id"))
    return met.groupBy("crowd", "low", "high").applyInArrow(
        lambda key, table: _links_of_block(key[1].as_py(), key[2].as_py(), table, percent), "u long, v long")


def links(texts: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect all texts of at least ``percent`` similarity.

    ``texts`` has id, n_shingles, bands and sketch of distinct texts, ``docs`` their words.
    """
    pairs = settled(_centred(texts.select("id", F.explode("bands").alias("key"))))
    involved = pairs.select("id").union(pairs.select("other")).distinct()
    sets = settled(_shingles(docs.join(involved, docs["doc_id"] == involved["id"], "left_semi")))
    sketches = texts.select("id", "sketch")
    near = (pairs.join(sketches, "id").join(sketches.withColumnsRenamed({"id": "other", "sketch": "known"}), "other")
            .where(_near("sketch", "known", percent)).select("id", "other"))
    groups = settled(components(_linked(near, sets, percent)))
    return groups.select(F.col("node").alias("u"), F.col("component").alias("v")).union(
        _links_across(texts, groups, sets, percent))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents whose shingle sets have a similarity of at least ``percent`` are
    linked; a component's id is its least doc_id, and that document is kept.
    A text of fewer than five words is one shingle; a null text, or one without
    words, has none and is linked with nothing.  ``doc_id`` must be a unique
    whole number; other columns are ignored; an empty table gives an empty result.
    """
    signed = settled(signatures(docs))
    copies = F.col("n_shingles"), F.col("digest")
    texts = settled(signed.where("n_shingles > 0").groupBy(*copies).agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("s")
    ).select("n_shingles", "digest", "id", "s.*"))
    groups = components(links(texts.select("id", "n_shingles", "bands", "sketch"), docs, percent))
    named = texts.select("n_shingles", "digest", "id").join(groups, F.col("id") == F.col("node"), "left").select(
        "n_shingles", "digest", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(named, ["n_shingles", "digest"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
