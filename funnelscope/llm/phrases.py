"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted by 64-bit hashes of their words and language, which tell phrases apart.
A phrase can only be frequent if all shorter ones in it are, so phrases of one to five words
are counted in turn where both shorter ones in them are frequent.  Bitmaps of fixed size tell
the tasks which are; a chance hit in one just adds a phrase that is dropped for its count.

The words of a frequent phrase are then taken from few texts instead of all that hold it.
Every text has a level, drawn from its words: half of the texts have level 0, a quarter have 1,
and so on.  The counts also give the highest level at which a phrase occurs, and one or two
texts of that level usually hold it, however frequent it is.  The texts are read again for
each of these steps, which takes less than keeping their hashes.

The counts are streams in two orders.  Sorted by their first words, phrases lie beside
their left parts; sorted by their last words, beside their right parts.  Merge joins that
walk both sides in step, without a hash table, give the counts of the parts and show which
phrases never occur outside a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.shingles import mix
from funnelscope.llm.storage import settled

LONGEST = 5  # words of a phrase
BITS = 1 << 27  # of a bitmap, 16 MB
ROWS = 1000  # texts handled at once
COUNTS = 1 << 20  # counts that a task gathers before it sends their sums
PART = np.uint64(53)  # hashes that agree above this bit are added up together: 2,048 parts
_BREAK = "."  # stands for every mark that ends a piece; no word can hold it
_MARKS = ".,;:!?\n\x0b\x0c\r"

Counts = tuple[np.ndarray, np.ndarray, np.ndarray]  # hashes, their counts and highest levels


def _hashed(names: pa.Array) -> np.ndarray:
    return pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False)


class _Words:
    """The words of some texts in order, each piece followed by a break: numbers in ``names``, hashes and their text's level.

    A hash is the same in every process and depends on the language; a break's is 0.
    """

    def __init__(self, texts: pa.RecordBatch):
        marked = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts["text"], "")), f"[{_MARKS}]", f" {_BREAK} ")
        listed = pc.split_pattern(pc.replace_substring(pc.binary_join_element_wise(marked, _BREAK, " "), "\t", " "), " ")
        coded, langs = listed.flatten().dictionary_encode(), texts["lang"].dictionary_encode()
        codes, self.names, self.langs = coded.indices.to_numpy(), coded.dictionary, langs.dictionary
        text = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
        filled = codes != pc.index(self.names, "").as_py()
        self.codes, text = codes[filled], text[filled]
        self.lang = langs.indices.to_numpy()[text]
        mixed = mix(_hashed(self.names)[self.codes] ^ mix(_hashed(self.langs))[self.lang])
        self.hashes = np.where(self.codes == pc.index(self.names, _BREAK).as_py(), 0, mixed | np.uint64(1))
        drawn = mix(np.add.reduceat(self.hashes, np.searchsorted(text, np.arange(len(listed)))))
        self.level = (64 - np.frexp(drawn.astype("float64"))[1]).astype("uint8")[text]  # zeros before the first bit

    def phrases(self, starts: np.ndarray, hashes: np.ndarray, size: int) -> pa.RecordBatch:
        """hash, lang, words and phrase of the distinct phrases of ``size`` words that begin at ``starts``."""
        hashes, first = np.unique(hashes, return_index=True)
        starts = starts[first]
        own = [self.names.take(pa.array(self.codes[starts + k])) for k in range(size)]
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes.view("int64")), self.langs.take(pa.array(self.lang[starts])),
             pa.array(np.full(len(starts), size, "int32")), pc.binary_join_element_wise(*own, " ")],
            ["hash", "lang", "words", "phrase"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, ROWS):
            yield b.slice(at, ROWS)


def _added(counts: list[Counts]) -> Counts:
    """``counts`` with equal hashes added up, sorted by hash."""
    hashes, f, level = (np.concatenate(column) for column in zip(*counts))
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    if len(first) == 0:
        return hashes, f, level
    return hashes[first], np.add.reduceat(f[order], first), np.maximum.reduceat(level[order], first)


def _summed(counts: Iterator[Counts]) -> Iterator[Counts]:
    """``counts`` added up, as far as they fit in bounded memory."""
    held, size = [], 0
    for some in counts:
        held.append(some)
        size += len(some[0])
        if size > COUNTS:
            held = [_added(held)]
            size = len(held[0][0])
            if size > COUNTS / 2:  # few were equal
                yield held[0]
                held, size = [], 0
    if held:
        yield _added(held)


def _packed(values: np.ndarray) -> bytes:
    """``values`` with all their first bytes, then all second ones and so on: small numbers then compress well."""
    return values.view("uint8").reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, "uint8").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def _in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = True
    for at in (hashes % np.uint64(BITS), (hashes >> np.uint64(32)) % np.uint64(BITS)):
        found &= (bitmap[(at >> np.uint64(6)).astype("int64")] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return found


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the only column, two bits a hash; at most ``BITS / 64`` numbers reach the driver, whatever the table's size."""
    hashes = hashes.toDF("hash").select(F.explode(F.array("hash", F.shiftrightunsigned("hash", 32))).alias("hash"))
    cells = hashes.groupBy(F.floor(F.pmod("hash", F.lit(BITS)) / 64).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(hash, 64) as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITS // 64, "int64")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view("uint64")


def _runs(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the phrases of 1, 2 and up to ``longest`` words that begin at each place; 0 where a piece ends before."""
    runs = words
    for size in range(1, longest + 1):
        if size > 1:
            last = words[size - 1:]
            runs = np.where((runs[:-1] > 0) & (last > 0), mix(runs[:-1] * np.uint64(3) + last) | np.uint64(1), np.uint64(0))
        yield runs


def _spots(hashes: np.ndarray, level: np.ndarray) -> np.ndarray:
    """One hash for each phrase and level."""
    return mix(hashes + level)


def _phrase_counts(docs: DataFrame, size: int, shorter: np.ndarray | None, least: int) -> DataFrame:
    """hash, count ``f`` and ``spot`` of the phrases of ``size`` words that occur ``least`` times.

    ``shorter`` is a bitmap of the frequent phrases that are a word shorter.  Tasks send their sums in sorted blocks.
    """
    held = docs.sparkSession.sparkContext.broadcast(shorter)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for b in _slices(batches):
            words = _Words(b)
            *_, below, runs = [None, *_runs(words.hashes, size)]
            kept = runs > 0
            if size > 1:
                known = _in(held.value, below)
                kept &= known[:-1] & known[1:]
            yield runs[kept], np.ones(kept.sum(), "int64"), words.level[: len(runs)][kept]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, f, level in _summed(counts(batches)):
            parts, first = np.unique(hashes >> PART, return_index=True)
            ranges = [slice(*ends) for ends in zip(first, [*first[1:], len(hashes)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.astype("int32")), pa.array([_packed(np.diff(hashes[r], prepend=np.uint64(0))) for r in ranges], "binary"),
                 pa.array([_packed(f[r]) for r in ranges], "binary"), pa.array([_packed(level[r]) for r in ranges], "binary")],
                ["part", "steps", "f", "level"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(column.to_pylist() for column in b.columns)))
        for _, part in groupby(rows, lambda row: row[0]):
            hashes, f, level = _added([(np.cumsum(_unpacked(steps, "uint64")), _unpacked(f, "int64"), _unpacked(level, "uint8"))
                                       for _, steps, f, level in part])
            kept = f >= least
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[kept].view("int64")), pa.array(f[kept]), pa.array(_spots(hashes, level)[kept].view("int64"))],
                ["hash", "f", "spot"])

    return (docs.mapInArrow(blocks, "part int, steps binary, f binary, level binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(totals, "hash long, f long, spot long"))


def _sizes(docs: DataFrame) -> DataFrame:
    """lang and number of words ``n`` of every text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = pc.count_substring_regex(pc.fill_null(b["text"], ""), f"[^ \t{_MARKS}]+")
            yield pa.RecordBatch.from_arrays([b["lang"], n.cast("int64")], ["lang", "n"])

    return docs.mapInArrow(task, "lang string, n long")


def _spelled(docs: DataFrame, spots: np.ndarray) -> DataFrame:
    """hash, lang, words and phrase of the phrases at ``spots``, a bitmap; once for nearly each, more often for some."""
    held = docs.sparkSession.sparkContext.broadcast(spots)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            words = _Words(b)
            for size, runs in enumerate(_runs(words.hashes, LONGEST), 1):
                starts = np.flatnonzero((runs > 0) & _in(held.value, _spots(runs, words.level[: len(runs)])))
                yield words.phrases(starts, runs[starts], size)

    return docs.mapInArrow(task, "hash long, lang string, words int, phrase string")


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """lang, words, phrase and count ``f`` of all phrases that occur ``least`` times, and each lang's number of words ``n``."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    found, shorter = [], None
    for size in range(1, LONGEST + 1):
        found.append(settled(_phrase_counts(docs, size, shorter, least)))
        shorter = _bitmap(found[-1].select("hash"))
    counts = reduce(DataFrame.unionAll, found)
    spelled = _spelled(docs, _bitmap(counts.select("spot")))
    return (settled(spelled.distinct().join(counts, "hash").select("lang", "words", "phrase", "f")),
            settled(_sizes(docs).groupBy("lang").agg(F.sum("n").alias("n"))))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has a lang (null: ``und``) and a text (null: empty).  Texts are lower-cased
    (A-Z) and cut into pieces at ``.,;:!?`` and line breaks, pieces into words at spaces and
    tabs.  A phrase counts in ``a`` wherever it occurs within a piece, ``least`` times at
    least.  Where it is cut in two, ``l`` and ``r`` count its parts and ``n`` all words;
    score is 1000 a n / (l r), rounded down, for the cut where that is lowest (the first of
    equals).  A phrase that occurs only inside one longer phrase is left out.  Rows are
    ranked by score, then ``a``, then phrase.  Repeated rows count again, other columns
    are ignored, an empty table gives an empty result.
    """
    counts, totals = frequent_phrases(docs, least)
    phrases = counts.where("words > 1")
    # If any longer phrase has the same count, so has one that is longer by a word.
    without = lambda pattern: F.regexp_replace("phrase", pattern, "")
    inside = phrases.where("words > 2").select("lang", "f", F.explode(F.array(without("^[^ ]+ "), without(" [^ ]+$"))).alias("phrase"))
    free = phrases.join(inside.hint("merge"), ["lang", "phrase", "f"], "left_anti")

    cut = free.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"),
                      F.split("phrase", " ").alias("own"))
    part = lambda start, size: F.array_join(F.slice("own", start, size), " ")
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                     part(F.col("k") + 1, F.size("own")).alias("right"))
    known = lambda side, f: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(f)).hint("merge")
    cut = cut.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).join(totals, "lang")

    whole = lambda c, digits: F.col(c).cast(f"decimal({digits},0)")
    cut = cut.withColumn("up", whole("a", 18) * (whole("n", 15) * F.lit(1000).cast("decimal(4,0)"))).withColumn(
        "down", whole("l", 18) * whole("r", 18)).withColumn("score", F.expr("up div down"))
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
