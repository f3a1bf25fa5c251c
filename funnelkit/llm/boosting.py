"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays.

The trees are fitted on a small table in one process and then score whole batches at once:
every tree is a complete binary tree of fixed depth, so a row's way through all trees is a
few array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``cut`` hold each tree's inner nodes, ``leaf`` its leaves, in level order."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row of features."""
        total = np.full(len(rows), self.start)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, monotonic: np.ndarray, trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 32, penalty: float = 1.0) -> Trees:
    """Fit boosted trees for the log-odds of ``labels`` (0 or 1).

    ``monotonic`` holds for each feature 1 (a larger value never lowers the score), -1 (never
    raises it) or 0 (free). A split that would break its constraint is not taken, and the value
    between its two sides bounds every leaf below. ``penalty`` shrinks leaves with few rows.
    """
    labels = labels.astype(float)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    total = np.full(len(rows), start)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        feature = np.zeros(2 ** depth - 1, np.int64)
        cut = np.full(2 ** depth - 1, np.inf)
        value = np.zeros(2 ** (depth + 1) - 1)
        bounds = {0: (-np.inf, np.inf)}
        node = np.zeros(len(rows), np.int64)
        for at in range(2 ** depth - 1):
            here = np.flatnonzero(node == at)
            low, high = bounds[at]
            value[at] = np.clip(slope[here].sum() / (bend[here].sum() + penalty), low, high)
            best = _best_split(binned[here], slope[here], bend[here], cuts, monotonic, penalty, (low, high))
            if best is None:
                bounds[2 * at + 1] = bounds[2 * at + 2] = (value[at], value[at])
                node[here] = 2 * at + 1
                continue
            f, b, left, right = best
            feature[at], cut[at] = f, cuts[f][b]
            middle = (left + right) / 2
            bounds[2 * at + 1] = bounds[2 * at + 2] = (low, high)
            if monotonic[f]:
                below, above = (low, middle), (middle, high)
                bounds[2 * at + 1], bounds[2 * at + 2] = (below, above) if monotonic[f] > 0 else (above, below)
            node[here] = 2 * at + 1 + (binned[here, f] > b)
        first = 2 ** depth - 1
        for at in range(first, 2 * first + 1):
            here = node == at
            value[at] = np.clip(slope[here].sum() / (bend[here].sum() + penalty), *bounds[at])
        total += rate * value[node]
        features.append(feature)
        thresholds.append(cut)
        leaves.append(rate * value[first:])
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)


def _best_split(binned, slope, bend, cuts, monotonic, penalty, bounds):
    """The split that gains most: (feature, bin, left value, right value), or None."""
    if len(slope) < 2:
        return None
    best, gain = None, 1e-6
    whole_slope, whole_bend = slope.sum(), bend.sum()
    for f, edges in enumerate(cuts):
        if not len(edges):
            continue
        left_slope = np.cumsum(np.bincount(binned[:, f], slope, len(edges) + 1))[:-1]
        left_bend = np.cumsum(np.bincount(binned[:, f], bend, len(edges) + 1))[:-1]
        right_slope, right_bend = whole_slope - left_slope, whole_bend - left_bend
        left = np.clip(left_slope / (left_bend + penalty), *bounds)
        right = np.clip(right_slope / (right_bend + penalty), *bounds)
        gains = (left_slope ** 2 / (left_bend + penalty) + right_slope ** 2 / (right_bend + penalty)
                 - whole_slope ** 2 / (whole_bend + penalty))
        gains[(monotonic[f] * (right - left) < 0) | (left_bend < 1e-3) | (right_bend < 1e-3)] = 0
        b = int(np.argmax(gains))
        if gains[b] > gain:
            best, gain = (f, b, left[b], right[b]), gains[b]
    return best
