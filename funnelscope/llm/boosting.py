"""Small boosted trees over a count table of discrete features.

Training reads one row per distinct feature combination, so its size is bounded
by the features' levels, not by the number of examples; the trees come back as
a column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Tree:
    """A leaf with ``value``, or a cut: ``feature`` at most ``at`` goes to ``low``."""

    value: float = 0.0
    feature: int | None = None
    at: int = 0
    low: Tree | None = None
    high: Tree | None = None

    def column(self, features: list[Column]) -> Column:
        if self.feature is None:
            return F.lit(self.value)
        return F.when(features[self.feature] <= self.at, self.low.column(features)).otherwise(
            self.high.column(features))

    def values(self, x: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.at, self.low.values(x), self.high.values(x))


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, rate: float) -> Tree:
    """The tree of up to ``depth`` cuts that lowers the logistic loss most (second order)."""
    gain_of = lambda g, h: g * g / (h + 1.0)
    total_g, total_h = gradient.sum(), weight.sum()
    best = (1e-6, None, 0)
    for f in range(x.shape[1] if depth else 0):
        for at in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= at
            g, h = gradient[low].sum(), weight[low].sum()
            gain = gain_of(g, h) + gain_of(total_g - g, total_h - h) - gain_of(total_g, total_h)
            best = max(best, (gain, f, int(at)), key=lambda b: b[0])
    if best[1] is None:
        return Tree(float(rate * total_g / (total_h + 1.0)))
    low = x[:, best[1]] <= best[2]
    return Tree(0.0, best[1], best[2], _grow(x[low], gradient[low], weight[low], depth - 1, rate),
                _grow(x[~low], gradient[~low], weight[~low], depth - 1, rate))


class BoostedTrees:
    """Logistic gradient boosting; ``fit`` takes combinations with their counts."""

    def __init__(self, trees: int = 20, depth: int = 3, rate: float = 0.3):
        self.size, self.depth, self.rate = trees, depth, rate
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> BoostedTrees:
        self.base, self.trees = math.log((positive.sum() + 1) / (negative.sum() + 1)), []
        margin = np.full(len(x), self.base)
        for _ in range(self.size if len(x) else 0):
            p = 1 / (1 + np.exp(-margin))
            n = positive + negative
            tree = _grow(x, positive - n * p, n * p * (1 - p), self.depth, self.rate)
            self.trees.append(tree)
            margin = margin + tree.values(x)
        return self

    def margins(self, x: np.ndarray) -> np.ndarray:
        return self.base + sum((t.values(x) for t in self.trees), np.zeros(len(x)))

    def column(self, features: list[Column]) -> Column:
        """The log-odds of a row, as an expression over its feature columns."""
        return sum((t.column(features) for t in self.trees), F.lit(self.base))
