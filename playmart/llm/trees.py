"""Gradient-boosted trees for two classes, small enough to travel with a job."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of a fixed depth: feature and cut of each inner node, leaf values."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Newton boosting on the logistic loss with cuts at quantiles of each feature."""
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[:-1])) for column in x.T]
    total, model = np.full(len(x), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        inner = 2**depth - 1
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
        for k in range(inner):
            own = node == k
            best = 1e-6
            gs, hs = g[own].sum(), h[own].sum()
            for f, edge in enumerate(edges):
                place = np.searchsorted(edge, x[own, f])  # x > edge[j] for all j below place
                left_g = np.cumsum(np.bincount(place, g[own], len(edge) + 1))[:-1]
                left_h = np.cumsum(np.bincount(place, h[own], len(edge) + 1))[:-1]
                gain = left_g**2 / (left_h + 1) + (gs - left_g)**2 / (hs - left_h + 1) - gs**2 / (hs + 1)
                if len(gain) and gain.max() > best:
                    best, feature[k], cut[k] = gain.max(), f, edge[gain.argmax()]
            node[own] = 2 * k + 1 + (x[own, feature[k]] > cut[k])
        place = node - inner
        leaf = rate * np.bincount(place, g, inner + 1) / (np.bincount(place, h, inner + 1) + 1)
        total += leaf[place]
        model.append((feature, cut, leaf))
    return BoostedTrees(base, *map(np.array, zip(*model)))
