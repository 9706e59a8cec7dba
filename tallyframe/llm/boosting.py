"""Gradient-boosted trees with monotonic constraints, as flat numpy node arrays.

Fitted on a bounded sample that fits in memory; scoring is vectorised and runs
inside Spark tasks. All trees are complete, so a row's way through a tree is
``depth`` array look-ups, whatever the tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Node i of a tree has children 2i + 1 (value <= threshold) and 2i + 2."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def margin(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:  # all rows reach the leaves together
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, monotone: Sequence[int],
    trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, min_rows: int = 10, ridge: float = 1.0,
) -> BoostedTrees:
    """Trees for P(y = 1). ``monotone`` has 1, -1 or 0 for each column of x:
    the probability never falls, never rises, or is free as the column grows.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], axis=1)
    inner = 2**depth - 1
    base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    margin = np.full(len(y), base)
    model = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = p - y, p * (1 - p)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        value, bounds = np.zeros(2 * inner + 1), [(-np.inf, np.inf)] * (2 * inner + 1)
        node = np.zeros(len(y), dtype=np.int64)
        value[0] = -slope.sum() / (curve.sum() + ridge)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            split = _best_split(codes[rows], slope[rows], curve[rows], edges, monotone, bounds[i], min_rows, ridge)
            left, right = 2 * i + 1, 2 * i + 2
            if split is None:  # everything goes left and keeps its value
                node[rows], value[left], value[right] = left, value[i], value[i]
                bounds[left] = bounds[right] = bounds[i]
                continue
            j, cut, value[left], value[right] = split
            feature[i], threshold[i] = j, edges[j][cut]
            node[rows] = np.where(codes[rows, j] > cut, right, left)
            low, high = bounds[i]
            middle = (value[left] + value[right]) / 2
            bounds[left] = (low, middle) if monotone[j] > 0 else (middle, high) if monotone[j] < 0 else bounds[i]
            bounds[right] = (middle, high) if monotone[j] > 0 else (low, middle) if monotone[j] < 0 else bounds[i]
        leaf = rate * value[inner:]
        margin += leaf[node - inner]
        model.append((feature, threshold, leaf))
    return BoostedTrees(base, *(np.stack(part) for part in zip(*model, strict=True)))


def _best_split(codes, slope, curve, edges, monotone, bounds, min_rows, ridge):
    """(feature, bin, left value, right value) with the largest gain, or None."""
    best, found = 1e-6, None
    if len(slope) < 2 * min_rows:
        return None
    whole = slope.sum() ** 2 / (curve.sum() + ridge)
    for j, edge in enumerate(edges):
        size = len(edge) + 1
        n, g, h = (np.cumsum(np.bincount(codes[:, j], w, size))[:-1] for w in (None, slope, curve))
        left = np.clip(-g / (h + ridge), *bounds)
        right = np.clip(-(slope.sum() - g) / (curve.sum() - h + ridge), *bounds)
        gain = g**2 / (h + ridge) + (slope.sum() - g) ** 2 / (curve.sum() - h + ridge) - whole
        gain[(n < min_rows) | (len(slope) - n < min_rows) | (monotone[j] * (right - left) < 0)] = 0
        if len(gain) and gain.max() > best:
            cut = int(gain.argmax())
            best, found = gain[cut], (j, cut, left[cut], right[cut])
    return found
