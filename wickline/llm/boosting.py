"""Gradient-boosted regression trees for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees: the node at each inner place asks ``x[feature] > cut``."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for every row."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            at = np.zeros(len(x), dtype=np.int64)
            while len(at) and at[0] < len(feature):  # all rows stand on the same level
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            out += leaf[at - len(feature)]
        return out


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit trees to 0/1 labels by logistic loss with second-order leaf values."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    width, inner = x.shape[1], 2 ** depth - 1
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(x), base)
    features, limits, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        at = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            slot = ((at - first)[:, None] * width + np.arange(width)) * bins + binned
            total = lambda v: np.bincount(slot.ravel(), np.repeat(v, width), n * width * bins).reshape(n, width, bins)
            g, h = total(slope).cumsum(axis=2), total(bend).cumsum(axis=2)
            value = lambda g, h: g * g / (h + 1)
            gain = value(g, h) + value(g[..., -1:] - g, h[..., -1:] - h) - value(g[..., -1:], h[..., -1:])
            best = gain.reshape(n, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(n, -1).max(axis=1) > 1e-6).tolist():
                f, b = divmod(int(best[k]), bins)
                if b < len(cuts[f]):
                    feature[first + k], limit[first + k] = f, cuts[f][b]
            at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > limit[at])
        leaf_at = at - inner
        leaf = rate * np.bincount(leaf_at, slope, 2 ** depth) / (np.bincount(leaf_at, bend, 2 ** depth) + 1)
        margin += leaf[leaf_at]
        features.append(feature)
        limits.append(limit)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(limits), np.array(leaves), base)
