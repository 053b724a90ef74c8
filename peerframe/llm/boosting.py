"""Gradient-boosted trees for yes/no targets, kept as flat numpy node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees as arrays of shape (trees, nodes).

    A row goes from node i to 2i+1 when its feature is at most the threshold,
    else to 2i+2; a leaf has an infinite threshold and hands its value down.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds for each row of the feature matrix."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node]
        return total


def fit(
    rows: np.ndarray,
    good: np.ndarray,
    monotone: Sequence[int],
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 48,
    least: float = 1.0,
) -> Trees:
    """Fit trees on the logistic loss by Newton steps over histogram bins.

    `monotone` holds -1, 0 or 1 for each feature: the score may then only fall
    or only rise with it. A split whose sides break that order is not taken,
    and the middle of the two sides bounds all that grows below them. With no
    rows, or rows of one kind, the score is a constant.
    """
    n_nodes = 2 ** (depth + 1) - 1
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    if len(rows) == 0 or good.min() == good.max():
        none = np.zeros((0, n_nodes))
        return Trees(none.astype(np.int64), none, none, depth, start)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T, strict=True)], axis=1)
    score = np.full(len(rows), start)
    made = []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = good - p, p * (1 - p)
        feature = np.zeros(n_nodes, np.int64)
        threshold = np.full(n_nodes, np.inf)
        value = np.zeros(n_nodes)
        node = np.zeros(len(rows), np.int64)
        bound = {0: (-np.inf, np.inf)}
        value[0] = slope.sum() / (bend.sum() + least)
        for i in range(2**depth - 1):
            mine = np.flatnonzero(node == i)
            best, sides = 1e-6, (value[i], value[i])
            g, h = slope[mine], bend[mine]
            low, high = bound[i]
            for f, cut in enumerate(cuts):
                if not len(mine) or not len(cut):
                    continue
                left_g = np.bincount(binned[mine, f], g, len(cut) + 1).cumsum()[:-1]
                left_h = np.bincount(binned[mine, f], h, len(cut) + 1).cumsum()[:-1]
                right_g, right_h = g.sum() - left_g, h.sum() - left_h
                left = np.clip(left_g / (left_h + least), low, high)
                right = np.clip(right_g / (right_h + least), low, high)
                gain = left * left_g - left**2 * (left_h + least) / 2
                gain += right * right_g - right**2 * (right_h + least) / 2
                gain -= value[i] * g.sum() - value[i] ** 2 * (h.sum() + least) / 2
                gain[(monotone[f] * (right - left) < 0) | (np.minimum(left_h, right_h) < 1e-3)] = 0
                k = int(gain.argmax())
                if gain[k] > best:
                    best, sides = gain[k], (left[k], right[k])
                    feature[i], threshold[i] = f, cut[k]
            middle = sum(sides) / 2
            order = monotone[feature[i]] if threshold[i] < np.inf else 0
            bound[2 * i + 1] = {0: (low, high), 1: (low, middle), -1: (middle, high)}[order]
            bound[2 * i + 2] = {0: (low, high), 1: (middle, high), -1: (low, middle)}[order]
            value[2 * i + 1 : 2 * i + 3] = sides
            node[mine] = 2 * i + 1 + (rows[mine, feature[i]] > threshold[i])
        value *= rate
        score += value[node]
        made.append((feature, threshold, value))
    return Trees(*(np.stack(x) for x in zip(*made, strict=True)), depth, start)
