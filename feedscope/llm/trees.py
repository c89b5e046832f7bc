"""Gradient-boosted decision trees for a yes-or-no question, fitted with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Full binary trees: node k splits ``feature[tree, k]`` at ``cut[tree, k]`` and
    leads to nodes 2k + 1 (at most the cut) and 2k + 2."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < len(feature):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            out += leaf[at - len(feature)]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit by second-order boosting of the logistic loss over binned features."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)], axis=1)
    width, inner = x.shape[1], 2 ** depth - 1
    cell = binned + np.arange(width) * bins
    start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    score = np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            where = ((at - first)[:, None] * width * bins + cell).ravel()
            sums = [np.bincount(where, np.repeat(v, width), n * width * bins).reshape(n, width, bins).cumsum(axis=2)
                    for v in (slope, bend)]
            left, right = sums, [s[:, :, -1:] - s for s in sums]
            gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
            best = gain[:, :, :-1].reshape(n, -1).argmax(axis=1)
            for node, (f, b) in enumerate(zip(*np.divmod(best, bins - 1), strict=True)):
                model.feature[t, first + node] = f
                model.cut[t, first + node] = cuts[f][b] if b < len(cuts[f]) else np.inf
            at = 2 * at + 1 + (x[np.arange(len(x)), model.feature[t, at]] > model.cut[t, at])
        leaf = at - inner
        model.leaf[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += model.leaf[t, leaf]
    return model
