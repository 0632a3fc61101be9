"""Gradient-boosted binary classifier with monotonic constraints, stored as flat tree node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin))


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, tree depth and regularization."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble in flat node arrays. Leaves point to themselves, so traversal is branchless."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row, vectorized over rows and trees."""
        node = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(rows, self.feature[node], 1) <= self.threshold[node]
            )
            node = np.where(goes_left, self.left[node], self.right[node])
        return sigmoid(self.bias + self.value[node].sum(axis=1))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit boosted trees with logistic loss. With no training rows, the model always predicts 0.5.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in those with -1.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    roots, nodes = [], []
    if len(rows):
        builder = _TreeBuilder(rows, labels, bias, np.array(constraints), settings)
        roots = [builder.add_tree() for _ in range(settings.trees)]
        nodes = builder.nodes
    feature, threshold, left, right, value = np.array(nodes, float).reshape(-1, 5).T
    feature, left, right = (index.astype(np.intp) for index in (feature, left, right))
    return BoostedTrees(
        bias,
        settings.depth,
        np.array(roots, np.intp),
        feature,
        threshold,
        left,
        right,
        value,
    )


def _cuts(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return thresholds midway between each quantile and the next larger value, to leave a margin."""
    sorted_values = np.sort(values)
    quantiles = sorted_values[np.arange(1, n_bins) * len(sorted_values) // n_bins]
    next_values = sorted_values.take(
        np.searchsorted(sorted_values, quantiles, "right"), mode="clip"
    )
    return (quantiles + next_values) / 2


class _TreeBuilder:
    """Builds trees by finding splits on gradient histograms over each feature's quantile bins."""

    def __init__(self, rows, labels, bias, constraints, settings):
        self.nodes: list[tuple] = []
        self._labels = labels
        self._directions = constraints
        self._settings = settings
        self._margin = np.full(len(rows), bias)
        self._cuts = np.array([_cuts(values, settings.bins) for values in rows.T])
        self._bins = np.column_stack(list(map(np.searchsorted, self._cuts, rows.T)))

    def add_tree(self) -> int:
        probs = sigmoid(self._margin)
        grad_stats = np.stack(
            [probs - self._labels, probs * (1 - probs), np.ones(len(probs))]
        )
        return self._grow(
            np.arange(len(probs)), grad_stats, self._settings.depth, -np.inf, np.inf
        )

    def _grow(self, row_indices, grad_stats, depth, low, high) -> int:
        """Add a subtree with leaf weights bounded by ``[low, high]`` and return its root index."""
        node = len(self.nodes)
        step, loss = self._newton_step(grad_stats.sum(axis=1), low, high)
        value = self._settings.learning_rate * step
        self.nodes.append((0, 0.0, node, node, value))
        split = (
            self._best_split(row_indices, grad_stats, low, high, loss)
            if depth
            else None
        )
        if split is None:
            self._margin[row_indices] += value
            return node
        feature, split_bin, midpoint = split
        # Bound both children at ``midpoint`` so that deeper splits also preserve monotonicity.
        lower = (low, midpoint)
        upper = (midpoint, high)
        inherited = (low, high)
        child_bounds = {
            1: (lower, upper),
            -1: (upper, lower),
            0: (inherited, inherited),
        }[self._directions[feature]]
        goes_left = self._bins[row_indices, feature] <= split_bin
        left, right = (
            self._grow(row_indices[mask], grad_stats[:, mask], depth - 1, *bounds)
            for mask, bounds in zip((goes_left, ~goes_left), child_bounds)
        )
        self.nodes[node] = (feature, self._cuts[feature, split_bin], left, right, 0.0)
        return node

    def _best_split(self, row_indices, grad_stats, low, high, parent_loss):
        columns = self._bins[row_indices].T.copy()
        n_bins = self._settings.bins
        histograms = [
            [np.bincount(bins, stat, n_bins) for bins in columns] for stat in grad_stats
        ]
        cumulative = np.cumsum(histograms, axis=2)
        left = cumulative[..., :-1]
        right = cumulative[..., -1:] - cumulative[..., :-1]
        left_step, left_loss = self._newton_step(left, low, high)
        right_step, right_loss = self._newton_step(right, low, high)
        is_valid = (np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows) & (
            self._directions[:, None] * (right_step - left_step) >= 0
        )
        gain = np.where(is_valid, parent_loss - left_loss - right_loss, 0.0)
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_step[best] + right_step[best]) / 2)
            if gain[best] > 1e-6
            else None
        )

    def _newton_step(self, stat_sums, low, high):
        """Return the optimal leaf weight in ``[low, high]`` and its second-order loss estimate."""
        gradient = stat_sums[0]
        hessian = stat_sums[1] + self._settings.l2
        step = np.clip(-gradient / hessian, low, high)
        return step, gradient * step + hessian * step**2 / 2
