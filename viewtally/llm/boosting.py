"""Gradient-boosted decision trees for two classes, for bounded training samples."""

from __future__ import annotations

import numpy as np

from viewtally.llm.training import sigmoid


class BoostedTrees:
    """Complete trees of equal depth, fitted to logistic loss with second-order steps."""

    def __init__(self, depth: int = 3, trees: int = 50, rate: float = 0.3, bins: int = 24) -> None:
        self.depth, self.trees, self.rate, self.bins = depth, trees, rate, bins
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _leaf(self, x: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return node - (2**self.depth - 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[:-1])) for column in x.T]
        inner, score = 2**self.depth - 1, np.zeros(len(x))
        for _ in range(self.trees):
            p = sigmoid(score)
            g, h = y - p, p * (1 - p) + 1e-6
            feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
            for k in range(inner):
                rows = np.flatnonzero(node == k)
                best = 1e-6
                total_g, total_h = g[rows].sum(), h[rows].sum()
                for f, values in enumerate(cuts):
                    place = np.searchsorted(values, x[rows, f])  # above cut i: place > i
                    left_g = np.cumsum(np.bincount(place, g[rows], len(values) + 1))[:-1]
                    left_h = np.cumsum(np.bincount(place, h[rows], len(values) + 1))[:-1]
                    gain = (left_g**2 / (left_h + 1) + (total_g - left_g) ** 2 / (total_h - left_h + 1)
                            - total_g**2 / (total_h + 1))
                    if gain.max() > best:
                        best, feature[k], cut[k] = gain.max(), f, values[int(gain.argmax())]
                node[rows] = 2 * k + 1 + (x[rows, feature[k]] > cut[k])
            leaf = node - inner
            step = self.rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + 1)
            self.fitted.append((feature, cut, step))
            score += step[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(sum((step[self._leaf(x, feature, cut)] for feature, cut, step in self.fitted), np.zeros(len(x))))
