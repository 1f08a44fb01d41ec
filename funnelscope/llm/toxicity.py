"""Toxic texts found by averaged subword embeddings and a linear softmax.

A word's vector is the mean of its character n-grams' vectors, a passage's vector
the mean over its words; vectors and softmax are trained together, so a new
spelling is judged by the n-grams it shares with known words.  A text is as toxic
as its most toxic passage, which keeps a few insults in a long text visible.  As
everything after the vectors is linear, a trained n-gram reduces to one number
and scoring needs no matrix work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.labelled import fold_of, labelled_sample
from funnelscope.llm.shingles import mix

BUCKETS = 1 << 18
LENGTHS = (3, 4, 5, 6)  # bytes of an n-gram, word ends included
ROWS = 1000  # texts scored at once
PASSAGE = 40  # words; a shorter passage is averaged as if neutral words filled it


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """The text of each passage, then the passage and number of each word in it, and the numbered words.

    Words are lower-cased and count once per passage, so that repetition says
    nothing; every text has at least one passage.
    """
    if not len(texts):
        return np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, "int64"), []
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    lengths = np.diff(words.offsets.to_numpy()).astype("int64")
    passages = np.maximum(1, -(-lengths // PASSAGE))
    first = np.cumsum(passages) - passages
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # A text's passages are equally long, so none is too short to judge.
    place = np.repeat(first, lengths) + within * np.repeat(passages, lengths) // np.repeat(lengths, lengths)
    names = coded.dictionary.to_pylist()
    once = np.unique(place * len(names) + coded.indices.to_numpy())
    return np.repeat(np.arange(len(texts)), passages), *np.divmod(once, max(1, len(names))), names


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word number and the bucket of every character n-gram of ``words``."""
    data = np.frombuffer("\0".join(f"<{w.replace(chr(0), ' ')}>" for w in words).encode(), "uint8")
    ends = np.cumsum(data == 0)
    at, buckets = [], []
    for n in LENGTHS:
        if len(data) < n:
            continue
        inside = ends[: len(data) - n + 1] == ends[n - 1:]
        inside &= data[: len(data) - n + 1] != 0
        start = np.nonzero(inside)[0]
        code = np.full(len(start), n, "uint64")
        for k in range(n):
            code = code * np.uint64(257) + data[start + k]
        at.append(ends[start])
        buckets.append((mix(code) % np.uint64(BUCKETS)).astype("int64"))
    return (np.concatenate(at), np.concatenate(buckets)) if at else (np.zeros(0, "int64"), np.zeros(0, "int64"))


class SubwordBag:
    """The trained classifier: a number per n-gram bucket and a bias."""

    def __init__(self, size: int = 2, steps: int = 120, rate: float = 4.0, least: int = 8):
        self.size, self.steps, self.rate, self.least = size, steps, rate, least
        self.bias, self.effect = 0.0, np.zeros(BUCKETS, "float32")

    def fit(self, texts: pa.Array, toxic: np.ndarray) -> SubwordBag:
        owner, place, codes, names = words_of(texts)
        at, buckets = ngrams(names)
        per_word = np.maximum(1, np.bincount(at, minlength=len(names)))
        per_passage = np.maximum(PASSAGE, np.bincount(place, minlength=len(owner)))
        # N-grams of few passages would only be learned by heart.
        common = np.bincount(buckets, np.bincount(codes, minlength=len(names))[at], BUCKETS)[buckets] >= self.least
        at, buckets = at[common], buckets[common]
        used, buckets = np.unique(buckets, return_inverse=True)
        starts = np.searchsorted(owner, np.arange(len(texts)))
        rng = np.random.default_rng(0)
        vectors = rng.normal(0, 0.1, (len(used), self.size))
        softmax, bias = rng.normal(0, 0.5, (self.size, 2)), np.zeros(2)
        target = np.stack([1 - toxic, toxic], 1)[owner]
        params = vectors, softmax, bias
        first, second = [np.zeros_like(p) for p in params], [0.0] * len(params)
        total = lambda index, values, n: np.stack([np.bincount(index, v, n) for v in values.T], 1)
        for step in range(1, self.steps + 1):
            word = total(at, vectors[buckets], len(names)) / per_word[:, None]
            passage = total(place, word[codes], len(owner)) / per_passage[:, None]
            p = np.exp(passage @ softmax + bias)
            p /= p.sum(1, keepdims=True)
            if step <= self.steps // 4:  # at first every passage stands for its text
                weight = 1 / np.bincount(owner)[owner]
            else:
                weight = (p[:, 1] == np.maximum.reduceat(p[:, 1], starts)[owner]).astype(float)
            error = (p - target) * weight[:, None] / len(texts)
            to_passage = error @ softmax.T / per_passage[:, None]
            to_word = total(codes, to_passage[place], len(names)) / per_word[:, None]
            grads = total(buckets, to_word[at], len(used)), passage.T @ error, error.sum(0)
            for k, (value, grad) in enumerate(zip(params, grads)):
                # One step size for all vectors: what many texts agree on moves far, chance hardly.
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = max(0.95 * second[k], np.abs(grad).max())
                value -= self.rate * first[k] / (second[k] + 1e-12)
        self.effect[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
        self.bias = float(bias[1] - bias[0])
        return self

    def scores(self, texts: pa.Array) -> np.ndarray:
        owner, place, codes, names = words_of(texts)
        at, buckets = ngrams(names)
        word = np.bincount(at, self.effect[buckets], len(names)) / np.maximum(1, np.bincount(at, minlength=len(names)))
        passage = np.bincount(place, word[codes], len(owner)) / np.maximum(
            PASSAGE, np.bincount(place, minlength=len(owner)))
        margin = np.full(len(texts), -np.inf)
        np.maximum.at(margin, owner, passage + self.bias)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
          toxic_rows: int = 900, longest: int = 5000) -> SubwordBag:
    """Fit on about ``toxic_rows`` toxic and three times as many clean labelled documents.

    The sample takes texts of up to ``longest`` characters, which bounds what
    the driver holds.  Without labels of both kinds the model stays neutral.
    """
    known, counts = labelled_sample(docs.where(F.length("text") <= longest), labels, "toxic", folds, held_out,
                                    {0: 3 * toxic_rows, 1: toxic_rows})
    if not counts[0] or not counts[1]:
        return SubwordBag()
    got = known.select("text", "label").toArrow().combine_chunks()
    if not got.num_rows:
        return SubwordBag()
    texts = got["text"].chunk(0)
    return SubwordBag().fit(texts, got["label"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """doc_id, held_out and score (0 to 1, higher for more toxic texts) of every row.

    Only the text is scored; a null text counts as empty.  Without labels of
    both kinds every score is 0.5.  Repeated rows are scored alike; other
    columns are ignored; an empty table gives an empty result.
    """
    model = train(docs, labels, folds, held_out)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                part = b.slice(at, ROWS)
                scores = model.scores(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())],
                                                 ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, score double").select(
        "doc_id", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), "score")
