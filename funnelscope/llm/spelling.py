"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Words are arranged in a trie by how often they hold each group of letters, one group a
level.  Two words that differ by one letter have equal counts but for one letter too many,
one too few, or both.  So a depth-first search that may spend one surplus and one deficit
finds all near words, and only the words of the leaves it reaches are compared letter by letter.
The top of the trie, by coarse groups, deals the words out to tasks: a word is searched
for in its own branch and visits those that its budget reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.storage import settled

RUN = "([A-Za-zÀ-ÿ]+)"
COARSE = 4  # letter groups at the top of the trie: code points by their remainder
GROUPS = 32  # letter groups below; a to z are one each, rarer letters share them
BLOCK = 200_000  # words of one branch that meet in one task
OPEN = 1024  # pairs of nodes opened at once
PAIRS = 1 << 18  # pairs of words compared at once
# The steps to branches that one letter more, one less or both lead to; each pair of branches meets in the lower one.
LOWER = [step for step in product((-1, 0, 1), repeat=COARSE)
         if step < (0,) * COARSE and step.count(1) <= 1 and step.count(-1) <= 1]


def words_of(docs: DataFrame) -> DataFrame:
    """doc_id and word of every run of Latin letters in the texts, with A-Z lower-cased."""
    capitals = "".join(map(chr, range(65, 91)))
    lowered = F.translate("text", capitals, capitals.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(RUN), F.lit(1))).alias("word"))


def vocabulary(words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """word and count ``n`` of the words of at least ``letters`` letters that occur ``times`` times or more."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= times)


class _Trie:
    """Words by letter-group counts.  A level's nodes are numbered in order, so a node's children are a range."""

    def __init__(self, letters: np.ndarray):
        groups = np.where(letters > 0, letters % GROUPS, GROUPS)
        counts = np.stack([(groups == g).sum(1) for g in range(GROUPS)], 1)
        self.order = np.lexsort(counts.T[::-1])  # words, leaf by leaf
        counts = counts[self.order]
        new = np.logical_or.accumulate(counts[1:] != counts[:-1], 1)
        self.count, self.start, above = [], [], np.zeros(1, "int64")  # of each node, and of its first child
        for level in range(GROUPS):
            rows = np.concatenate([[0], np.nonzero(new[:, level])[0] + 1])
            self.count.append(counts[rows, level])
            self.start.append(np.append(np.searchsorted(rows, above), len(rows)))
            above = rows
        self.start.append(np.append(above, len(counts)))


def _meetings(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray):
    """All pairs of a child of ``a[i]`` and one of ``b[i]``, and the i of each."""
    wide = b_ends[b + 1] - b_ends[b]
    size = (a_ends[a + 1] - a_ends[a]) * wide
    of = np.repeat(np.arange(len(a)), size)
    at = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
    return a_ends[a][of] + at // wide[of], b_ends[b][of] + at % wide[of], of


def _one_letter_apart(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows differ by one letter; ``longer`` says how many more letters a row of ``a`` has."""
    near = (a != b).sum(1) == 1
    for sign, x, y in ((1, a, b), (-1, b, a)):
        rows = np.nonzero(longer == sign)[0]
        x, y = x[rows], y[rows]
        before = np.logical_and.accumulate(x[:, :-1] == y[:, :-1], 1).sum(1)
        after = np.logical_and.accumulate((x[:, 1:] == y[:, :-1])[:, ::-1], 1).sum(1)
        near[rows] = before + after >= x.shape[1] - 1
    return near


def near_words(home: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``home``, row of ``others``) of words, given as rows of letters, that differ by one letter."""
    if not len(home) or not len(others):
        return np.zeros((2, 0), "int64")
    mine, theirs = _Trie(home), _Trie(others)
    sizes = (home > 0).sum(1), (others > 0).sum(1)
    root = np.zeros(1, "int64")
    stack, found = [(0, root, root, root, root)], []
    while stack:
        level, a, b, more, less = stack.pop()
        if len(a) > OPEN:  # the rest waits, so that few pairs are open at any time
            stack.append((level, *(c[OPEN:] for c in (a, b, more, less))))
        x, y, of = _meetings(a[:OPEN], mine.start[level], b[:OPEN], theirs.start[level])
        if level == GROUPS:
            x, y = mine.order[x], theirs.order[y]
            for at in range(0, len(x), PAIRS):
                i, j = x[at: at + PAIRS], y[at: at + PAIRS]
                near = _one_letter_apart(home[i], others[j], sizes[0][i] - sizes[1][j])
                found.append((i[near], j[near]))
            continue
        surplus = mine.count[level][x] - theirs.count[level][y]
        more, less = more[of] + np.maximum(surplus, 0), less[of] + np.maximum(-surplus, 0)
        keep = (more <= 1) & (less <= 1)
        if keep.any():
            stack.append((level + 1, x[keep], y[keep], more[keep], less[keep]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else np.zeros((2, 0), "int64")


def _dealt(vocabulary: DataFrame) -> DataFrame:
    """Each word in its own branch, to search from there and to be found, and in the lower ones it can reach."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.array([[0] * COARSE, [0] * COARSE, *LOWER])
        for b in batches:
            words = b["word"].to_pylist()
            letters = np.frombuffer("".join(words).encode("utf-32-le"), "uint32")
            of = np.repeat(np.arange(len(words)), [len(w) for w in words])
            own = np.bincount(of * COARSE + letters % COARSE, minlength=len(words) * COARSE).reshape(-1, 1, COARSE)
            reached = own + steps
            row, step = np.nonzero((reached >= 0).all(2))
            branch = pa.FixedSizeListArray.from_arrays(pa.array(reached[row, step].ravel().astype("int32")), COARSE)
            rows = b.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [branch.cast(pa.list_(pa.int32())), rows["word"], rows["n"], pa.array(step == 0), pa.array(step > 1)],
                ["branch", "word", "n", "searches", "visits"])

    return vocabulary.select("word", "n").mapInArrow(
        task, "branch array<int>, word string, n long, searches boolean, visits boolean")


def _search(met: pa.Table) -> pa.Table:
    """For the words that meet in a branch: how many near words each has there, and the most frequent of them."""
    words, n = np.array(met["word"].to_pylist()), met["n"].to_numpy()
    letters = words.view("uint32").reshape(len(words), -1)
    letters = letters.astype(np.min_scalar_type(letters.max()))
    searches, visits = (met[c].to_numpy() for c in ("searches", "visits"))
    home, others = np.nonzero(searches)[0], np.nonzero(~searches)[0]
    i, j = near_words(letters[home], letters[others])
    i, j = home[i], others[j]
    # Words of the branch itself find each other from both sides.
    word, near = np.concatenate([i, j[visits[j]]]), np.concatenate([j, i[visits[j]]])
    ranked = np.lexsort((words, -n))
    rank = np.empty(len(words), "int64")
    rank[ranked] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, word, rank[near])
    count = np.bincount(word, minlength=len(words))
    held = np.nonzero(count)[0]
    form = ranked[best[held]]
    return pa.table({"word": met["word"].take(pa.array(held)), "near": pa.array(count[held]),
                     "form": met["word"].take(pa.array(form)), "form_n": pa.array(n[form])})


def _near(vocabulary: DataFrame) -> DataFrame:
    """word, n_near, and its near word ``form`` of largest count ``form_n`` (ties: the first in code-point order)."""
    dealt = _dealt(vocabulary)
    blocks = dealt.groupBy("branch").agg(
        F.ceil(F.count_if("searches") / BLOCK).alias("here"), F.ceil(F.count_if(~F.col("searches")) / BLOCK).alias("there"))
    # Every block of searching words meets every block of the others.
    count = lambda wide: F.sequence(F.lit(1).cast("long"), F.greatest(F.lit(1).cast("long"), wide))
    part = lambda wide: F.array(1 + F.pmod(F.xxhash64("word"), F.greatest(F.lit(1).cast("long"), wide)))
    here, there, searches = F.col("here"), F.col("there"), F.col("searches")
    met = (dealt.join(blocks, "branch")
           .withColumn("from", F.explode(F.when(searches, part(here)).otherwise(count(here))))
           .withColumn("to", F.explode(F.when(searches, count(there)).otherwise(part(there)))))
    found = met.select("branch", "from", "to", "word", "n", "searches", "visits").groupBy("branch", "from", "to").applyInArrow(
        _search, "word string, near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(
        F.struct((-F.col("form_n")).alias("back"), "form")).alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.back")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and ``root``, the last of the forms that lead on from it.

    Counts at least double from form to form, so chains are short; each turn doubles the way covered.
    """
    ways = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = settled(ways.join(further, "root", "left"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return ways
        ways = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """word, form, root, n, n_near and form_n of every distinct word of enough ``letters`` that occurs ``times`` times.

    ``words`` has one row per occurrence; null and short words are left out, other
    columns are ignored, an empty table gives an empty result.  Words are near if one
    inserted, deleted or replaced letter (code point) is all they differ by; ``n_near``
    counts them.  A word's ``form`` is its near word of largest count ``form_n`` (ties: the
    first in code-point order) if that is at least twice its own count ``n``, else null.
    Its ``root`` is where forms lead to in the end, the word itself without a form.
    """
    known = settled(vocabulary(words, letters, times))
    near = _near(known)
    rated = settled(known.join(near, "word", "left").withColumn("variant", F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False))))
    of = lambda c: F.when(F.col("variant"), F.col(c))
    return rated.join(_roots(rated.where("variant")), "word", "left").select(
        "word", of("form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), of("form_n").alias("form_n"))
