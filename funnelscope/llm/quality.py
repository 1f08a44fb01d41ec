"""Text quality learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning: a small network over measures of a text's form
minimises the non-negative unbiased risk, which corrects the unlabelled
documents for the good ones among them by the estimated class prior.  The
sample it is fitted on is bounded; every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.llm.labelled import any_sample, fold_of, labelled_sample
from funnelscope.llm.shingles import word_hashes

# Bytes that stand for different kinds of text, counted separately.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" ", "line": b"\n\r", "stop": b".,;:", "loud": b"!?", "bar": b"|_=<>\\/~^",
    "sign": b"#$%&*+@", "bracket": b"()[]{}\"'-",
}
_GROUP = np.full(256, len(BYTE_GROUPS), "int64")
for _i, _chars in enumerate(BYTE_GROUPS.values()):
    _GROUP[list(_chars)] = _i
ROWS = 500  # texts measured at once
MEASURES = len(BYTE_GROUPS) + 1 + 5


def measures(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of byte groups, word lengths, repetition and size."""
    out = np.zeros((len(texts), MEASURES))
    words, offsets = word_hashes(texts)
    for i, text in enumerate(texts):
        data = np.frombuffer((text.as_py() or "").encode(), "uint8")
        own = words[offsets[i]: offsets[i + 1]]
        groups = np.bincount(_GROUP[data], minlength=len(BYTE_GROUPS) + 1) if len(data) else 0
        n = max(1, len(own))
        _, counts = np.unique(own, return_counts=True)
        out[i, : len(BYTE_GROUPS) + 1] = np.sqrt(groups / max(1, len(data)))
        out[i, -5:] = (
            np.log1p(len(data) / n),
            np.mean(own[1:] == own[:-1]) if n > 1 else 0,
            len(counts) / n**0.8,
            (counts.max() if len(counts) else 0) / n,
            np.log1p(n),
        )
    return out


class PositiveUnlabelled:
    """A one-layer network fitted to the non-negative unbiased risk with logistic loss."""

    def __init__(self, hidden: int = 24, steps: int = 800, rate: float = 0.02):
        self.hidden, self.steps, self.rate = hidden, steps, rate

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> PositiveUnlabelled:
        both = np.vstack([good, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 1e-3
        x = (both - self.mean) / self.scale
        rng = np.random.default_rng(0)
        w = [rng.normal(0, 0.3, (x.shape[1], self.hidden)), np.zeros(self.hidden),
             rng.normal(0, 0.3, self.hidden), np.zeros(1)]
        first, second = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
        n, m = len(good), len(unlabelled)
        for step in range(1, self.steps + 1):
            h = np.tanh(x @ w[0] + w[1])
            p = 1 / (1 + np.exp(-np.clip(h @ w[2] + w[3][0], -30, 30)))
            # Loss of calling a text good is -log p, of calling it bad -log(1 - p).
            bad_risk = -np.log(1 - p[n:] + 1e-9).mean() + prior * np.log(1 - p[:n] + 1e-9).mean()
            as_bad = np.concatenate([-prior * p[:n] / n, p[n:] / m])
            as_good = np.concatenate([prior * (p[:n] - 1) / n, np.zeros(m)])
            g = as_good + as_bad if bad_risk >= 0 else -as_bad
            back = g[:, None] * w[2] * (1 - h * h)
            grads = [x.T @ back + 1e-4 * w[0], back.sum(0), h.T @ g + 1e-4 * w[2], np.array([g.sum()])]
            for k, grad in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.999 * second[k] + 0.001 * grad * grad
                w[k] = w[k] - self.rate * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        self.weights = w
        return self

    def scores(self, rows: np.ndarray) -> np.ndarray:
        w = self.weights
        h = np.tanh((rows - self.mean) / self.scale @ w[0] + w[1])
        return 1 / (1 + np.exp(-np.clip(h @ w[2] + w[3][0], -30, 30)))


def _measured(docs: DataFrame) -> np.ndarray:
    """The measures of a bounded sample, on the driver."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                rows = measures(b.column(0).slice(at, ROWS)).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["m"])

    got = docs.select("text").mapInArrow(task, "m array<double>").collect()
    return np.array([r["m"] for r in got], float).reshape(-1, MEASURES)


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
          rows: int = 10_000) -> PositiveUnlabelled | None:
    """Fit on about ``rows`` trusted good and ``rows`` unlabelled documents.

    The class prior is the good share of all labels outside the held-out fold.
    Without good documents there is nothing to learn: None.
    """
    known, counts = labelled_sample(docs, labels, "quality", folds, held_out, {0: 0, 1: rows})
    good = _measured(known)
    if not len(good):
        return None
    prior = counts[1] / (counts[0] + counts[1])
    return PositiveUnlabelled().fit(good, _measured(any_sample(docs, rows)), min(prior, 0.98))


def with_quality(docs: DataFrame, labels: DataFrame, into: str, folds: int = 5, held_out: int = 0) -> DataFrame:
    """``docs`` with each text's score (0 to 1, higher for better texts) in a new column ``into``.

    Only the text is scored; a null text counts as empty.  If ``labels`` holds no
    good document, every score is 0.5.  Repeated rows are scored alike; an empty
    table gives an empty result.
    """
    model = train(docs, labels, folds, held_out)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS):
                part = b.slice(at, ROWS)
                scores = model.scores(measures(part.column("text"))) if model else np.full(part.num_rows, 0.5)
                yield part.append_column(into, pa.array(scores, pa.float64()))

    return docs.mapInArrow(task, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """doc_id, held_out and score of every row; see ``with_quality``."""
    return with_quality(docs.select("doc_id", "text"), labels, "score", folds, held_out).select(
        "doc_id", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), "score")
