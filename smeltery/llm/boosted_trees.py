"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays.

Trees are grown on binned features with second-order gains (Chen and Guestrin, "XGBoost", 2016). A
split on a constrained feature must order its child values in the constraint's direction, and their
midpoint bounds all descendant leaves. This makes every tree, and therefore the ensemble, monotonic
in that feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as flat node arrays. Rows above the threshold go to `children[node, 1]`.

    A leaf's child indices point to itself, so inference is `depth` vectorised steps over all rows
    and trees.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `features`."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.children[nodes, (values > self.threshold[nodes]).view(np.int8)]
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.25,
    min_samples_leaf: int = 5,
) -> Forest:
    """Fit boosted trees with logistic loss. With no training rows, every prediction is 0.5.

    `monotone_constraints` has one entry per feature: 1 for non-decreasing, -1 for non-increasing
    and 0 for unconstrained.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features,
        labels,
        prior,
        np.array(monotone_constraints),
        learning_rate,
        min_samples_leaf,
    )
    roots = np.array([builder.add_tree(max_depth) for _ in range(num_trees)])
    return Forest(prior, max_depth, roots, *map(np.array, zip(*builder.nodes)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds midway between adjacent distinct values.

    Candidates are taken at quantiles, and at evenly spaced points to cover wide gaps.
    """
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    fractions = np.linspace(0, 1, _BINS // 2, endpoint=False)
    candidates = np.append(
        np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)
    )
    upper_idx = np.unique(
        np.searchsorted(distinct, candidates, "right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


class _TreeBuilder:
    """Builds trees as (feature, threshold, children, value) nodes and tracks training margins."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        prior: float,
        monotone_constraints: np.ndarray,
        learning_rate: float,
        min_samples_leaf: int,
    ) -> None:
        self.nodes: list[tuple[int, float, tuple[int, int], float]] = []
        self._labels = labels
        self._margins = np.full(len(labels), prior)
        self._directions = monotone_constraints
        self._learning_rate = learning_rate
        self._leaf_rows = min_samples_leaf
        self._thresholds = [_thresholds(column) for column in features.T]
        self._bins = np.array([*map(np.searchsorted, self._thresholds, features.T)])

    def add_tree(self, max_depth: int) -> int:
        predictions = _sigmoid(self._margins)
        gradients = predictions - self._labels
        hessians = predictions * (1 - predictions)
        grad_stats = np.array([gradients, hessians, np.ones_like(predictions)])
        return self._grow(
            np.arange(len(predictions)), grad_stats, max_depth, -np.inf, np.inf
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        node = len(self.nodes)
        value, loss = _optimal_leaf_value(grad_stats.sum(axis=1), low, high)
        self.nodes.append((0, np.inf, (node, node), self._learning_rate * value))
        split = self._best_split(rows, grad_stats, low, high, loss) if depth else None
        if split is None:
            self._margins[rows] += self._learning_rate * value
            return node
        feature, split_bin, mid = split
        direction = self._directions[feature]
        child_bounds = (
            [(low, mid), (mid, high)][::direction] if direction else [(low, high)] * 2
        )
        right_mask = self._bins[feature, rows] > split_bin
        left, right = (
            self._grow(rows[mask], grad_stats[:, mask], depth - 1, *bounds)
            for mask, bounds in zip((~right_mask, right_mask), child_bounds)
        )
        self.nodes[node] = (
            feature,
            self._thresholds[feature][split_bin],
            (left, right),
            0.0,
        )
        return node

    def _best_split(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        low: float,
        high: float,
        parent_loss: float,
    ) -> tuple[int, int, float] | None:
        """Return (feature, bin, midpoint of child values) for the best valid split, or None."""
        bins = self._bins[:, rows]
        histograms = [
            [np.bincount(column, stat, _BINS) for column in bins] for stat in grad_stats
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        left_value, left_loss = _optimal_leaf_value(left_sums, low, high)
        right_value, right_loss = _optimal_leaf_value(right_sums, low, high)
        is_valid = np.minimum(left_sums[2], right_sums[2]) >= self._leaf_rows
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, parent_loss - left_loss - right_loss, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )


def _optimal_leaf_value(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf value in [low, high] that minimises the second-order loss, and that loss."""
    gradient, hessian = sums[0], sums[1] + _L2_PENALTY
    value = np.clip(-gradient / hessian, low, high)
    return value, gradient * value + hessian * value**2 / 2
