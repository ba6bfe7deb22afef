"""Gradient-boosted trees with monotonic constraints, kept as flat arrays.

Training takes a bounded sample that fits in memory.  Every tree is complete
(all leaves at one depth) and stored breadth first, so node ``i`` has its
children at ``2 i + 1`` and ``2 i + 2`` and scoring is a few array lookups for
all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``limit`` per tree and inner node, ``value`` per leaf."""

    bias: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        score = np.full(len(rows), self.bias)
        inner = self.feature.shape[1]
        each = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def _best_splits(binned: np.ndarray, node: np.ndarray, grad: np.ndarray, hess: np.ndarray,
                 low: np.ndarray, high: np.ndarray, signs: np.ndarray, bins: int,
                 ridge: float) -> list[tuple[int, int, float, float]]:
    """(feature, bin, left value, right value) of the largest gain in each node."""
    n_nodes = len(low)
    best = [(0, bins, 0.0, 0.0)] * n_nodes
    gains = np.full(n_nodes, 1e-6)
    for f in range(binned.shape[1]):
        cell = node * bins + binned[:, f]
        g = np.bincount(cell, grad, n_nodes * bins).reshape(n_nodes, bins).cumsum(1)
        h = np.bincount(cell, hess, n_nodes * bins).reshape(n_nodes, bins).cumsum(1)
        g_all, h_all = g[:, -1:], h[:, -1:]
        left = np.clip(-g / (h + ridge), low[:, None], high[:, None])
        right = np.clip(-(g_all - g) / (h_all - h + ridge), low[:, None], high[:, None])
        whole = np.clip(-g_all / (h_all + ridge), low[:, None], high[:, None])

        def saved(v: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
            return -(g * v + 0.5 * (h + ridge) * v * v)

        gain = saved(left, g, h) + saved(right, g_all - g, h_all - h) - saved(whole, g_all, h_all)
        gain[(h < 1) | (h_all - h < 1) | (signs[f] * (right - left) < 0)] = -1
        at = gain.argmax(1)
        for k in np.flatnonzero(gain[np.arange(n_nodes), at] > gains):
            gains[k] = gain[k, at[k]]
            best[k] = (f, int(at[k]), float(left[k, at[k]]), float(right[k, at[k]]))
    return best


def fit(rows: np.ndarray, labels: np.ndarray, signs: list[int], trees: int = 40,
        depth: int = 3, bins: int = 32, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit to logistic loss.

    ``signs`` has 1 for a feature that may only raise the score, -1 for one
    that may only lower it and 0 for a free one.  A split on a constrained
    feature bounds everything below it by the midpoint of its two sides, so
    the order holds for whole trees.  Without both labels in the sample the
    model is the sample's share of label 1 throughout.
    """
    inner = 2 ** depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(bias, np.zeros((0, inner), np.int64), np.zeros((0, inner)),
                            np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1]))
             for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    sign = np.asarray(signs)
    score = np.full(len(rows), bias)
    grown = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = p - labels, p * (1 - p)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        low, high, value = np.full(1, -np.inf), np.full(1, np.inf), np.zeros(1)
        value[0] = -grad.sum() / (hess.sum() + ridge)
        for level in range(depth):
            found = _best_splits(binned, node, grad, hess, low, high, sign, bins, ridge)
            lows, highs, values = np.repeat(low, 2), np.repeat(high, 2), np.repeat(value, 2)
            chosen = np.array([f for f, *_ in found])
            cut = np.array([b for _, b, *_ in found])
            for k, (f, b, left, right) in enumerate(found):
                if b == bins:
                    continue
                feature[2 ** level - 1 + k], limit[2 ** level - 1 + k] = f, edges[f][b]
                values[2 * k:2 * k + 2] = left, right
                if sign[f]:
                    middle = (left + right) / 2
                    (highs if sign[f] > 0 else lows)[2 * k] = middle
                    (lows if sign[f] > 0 else highs)[2 * k + 1] = middle
            node = 2 * node + (binned[np.arange(len(rows)), chosen[node]] > cut[node])
            low, high, value = lows, highs, values
        score += rate * value[node]
        grown.append((feature, limit, rate * value))
    return BoostedTrees(bias, *(np.stack(x) for x in zip(*grown, strict=True)))
