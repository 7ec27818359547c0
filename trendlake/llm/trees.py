"""Gradient-boosted trees for two classes, with monotonic constraints.

Trees are complete binary trees of one depth, stored as flat node arrays, so
that scoring is a few array lookups for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Node ``k`` of a tree has the children ``2k + 1`` and ``2k + 2``; rows above the threshold go to the latter."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_forest(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray,
    trees: int = 40,
    depth: int = 4,
    rate: float = 0.3,
    bins: int = 64,
    smoothing: float = 1.0,
) -> Forest:
    """Fit ``y`` (0 or 1) by boosting with histograms.

    ``monotone`` has 1, -1 or 0 for each feature: with 1, raising the feature
    never lowers the probability.  Each split on such a feature bounds the
    values of its two subtrees by the middle between them.  One class only
    gives a constant forest.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    inner, features = 2**depth - 1, x.shape[1]
    forest = Forest(float(np.log(share / (1 - share))), *(np.zeros((0, n), t) for n, t in ((inner, int), (inner, float), (inner + 1, float))))
    if len(np.unique(y)) < 2:
        return forest
    cuts = np.quantile(x, np.arange(1, bins) / bins, axis=0, method="lower")
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(features)])
    margin, built = np.full(len(y), forest.base), []
    for _ in range(trees):
        guess = 1 / (1 + np.exp(-margin))
        slope, bend = guess - y, guess * (1 - guess)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), int)
        for k in range(inner):
            low[2 * k + 1 : 2 * k + 3], high[2 * k + 1 : 2 * k + 3] = low[k], high[k]
            here = np.flatnonzero(node == k)
            found = _best_split(binned[:, here], slope[here], bend[here], monotone, (low[k], high[k]), bins, smoothing)
            right = np.zeros(len(here), bool)
            if found:
                feature[k], cut, middle = found
                threshold[k] = cuts[cut, feature[k]]
                right = binned[feature[k], here] > cut
                if monotone[feature[k]] > 0:
                    high[2 * k + 1] = low[2 * k + 2] = middle
                elif monotone[feature[k]] < 0:
                    low[2 * k + 1] = high[2 * k + 2] = middle
            node[here] = 2 * k + 1 + right
        leaf = node - inner
        sums = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        value = rate * _weight(*sums, low[inner:], high[inner:], smoothing)
        margin += value[leaf]
        built.append((feature, threshold, value))
    forest.feature, forest.threshold, forest.value = (np.stack(part) for part in zip(*built, strict=True))
    return forest


def _weight(slope, bend, low, high, smoothing: float):
    return np.clip(-slope / (bend + smoothing), low, high)


def _best_split(binned, slope, bend, monotone, bounds, bins: int, smoothing: float):
    """The feature, the last bin on the left and the middle of both sides' values; None if no split gains."""
    best, least = None, 1e-3

    def gain(s, b, w):
        return -(s * w + 0.5 * (b + smoothing) * w * w)

    total = slope.sum(), bend.sum()
    whole = gain(*total, _weight(*total, *bounds, smoothing))
    for f, column in enumerate(binned):
        s, b = (np.cumsum(np.bincount(column, w, bins))[:-1] for w in (slope, bend))
        left, right = _weight(s, b, *bounds, smoothing), _weight(total[0] - s, total[1] - b, *bounds, smoothing)
        gains = gain(s, b, left) + gain(total[0] - s, total[1] - b, right) - whole
        gains[(right - left) * monotone[f] < 0] = 0
        cut = int(gains.argmax())
        if gains[cut] > least:
            best, least = (f, cut, (left[cut] + right[cut]) / 2), gains[cut]
    return best
