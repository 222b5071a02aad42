"""Histogram gradient-boosted trees for two classes, in plain arrays.

Trees are complete and of one depth, so a whole forest is three flat arrays and a
batch of rows descends all trees with one comparison per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold`` hold the inner nodes of each tree level by level, ``leaf`` its leaf values."""
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), np.int64)
        tree = np.arange(trees)
        line = np.arange(len(rows))[:, None]
        for _ in range(int(inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[line, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 64, rate: float = 0.2,
        smoothing: float = 1.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss.  Without rows every score is 0.5; with one class it is near that class."""
    n, width = rows.shape
    inner = (1 << depth) - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    if n == 0:
        return Forest(feature, threshold, leaf, base)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], "left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    margin = np.full(n, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            where = ((node - first)[:, None] * (width * bins) + cell).ravel()
            sums = [np.bincount(where, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                    for v in (slope, curve)]
            total_slope, total_curve = sums[0][:, :1, -1:], sums[1][:, :1, -1:]
            gain = (sums[0] ** 2 / (sums[1] + smoothing) - total_slope ** 2 / (total_curve + smoothing)
                    + (total_slope - sums[0]) ** 2 / (total_curve - sums[1] + smoothing))
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                f, b = divmod(int(best[k]), bins)
                if b < len(edges[f]) and gain[k, f, b] > 1e-9:
                    feature[t, first + k], threshold[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        place = node - inner
        leaf[t] = rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, curve, inner + 1) + smoothing)
        margin += leaf[t, place]
    return Forest(feature, threshold, leaf, base)
