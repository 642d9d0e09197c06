"""Gradient-boosted decision trees for small yes/no problems, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of a fixed depth on the logistic loss; ``predict`` returns probabilities.

    A tree is three arrays in heap order: the feature and threshold of each inner node,
    and the value of each leaf, so a batch of rows walks all trees level by level.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.n_trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1], method="lower")) for column in x.T]
        for _ in range(self.n_trees):
            chance = 1 / (1 + np.exp(-score))
            tree = self._tree(x, y - chance, chance * (1 - chance), cuts)
            self.trees.append(tree)
            score += self._values(tree, x)
        return self

    def _tree(self, x, slope, bend, cuts):
        """One tree by greedy splits of the largest gain; ``slope`` and ``bend`` are the loss's derivatives."""
        feature, threshold = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, np.inf)
        node = np.zeros(len(x), np.int64)
        for inner in range(len(feature)):
            rows = np.flatnonzero(node == inner)
            best = 1e-6
            if len(rows):
                total, weight = slope[rows].sum(), bend[rows].sum()
                for f, own in enumerate(cuts):
                    bin_of = np.searchsorted(own, x[rows, f], side="left")  # bin b holds values up to own[b]
                    left = np.cumsum(np.bincount(bin_of, slope[rows], len(own) + 1))[:-1]
                    size = np.cumsum(np.bincount(bin_of, bend[rows], len(own) + 1))[:-1]
                    gain = left**2 / (size + 1) + (total - left) ** 2 / (weight - size + 1) - total**2 / (weight + 1)
                    if len(gain) and gain.max() > best:
                        best, feature[inner], threshold[inner] = gain.max(), f, own[gain.argmax()]
                node[rows] = 2 * inner + 1 + (x[rows, feature[inner]] > threshold[inner])
        leaf = node - len(feature)
        n = len(feature) + 1
        return feature, threshold, self.rate * np.bincount(leaf, slope, n) / (np.bincount(leaf, bend, n) + 1)

    def _values(self, tree, x: np.ndarray) -> np.ndarray:
        feature, threshold, leaves = tree
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        return leaves[node - len(feature)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for tree in self.trees:
            score += self._values(tree, x)
        return 1 / (1 + np.exp(-score))
