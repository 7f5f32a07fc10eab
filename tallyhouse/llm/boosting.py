"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.training import log_odds, sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_weight`` is the minimum sum of Hessians in a leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_weight: float = 0.5
    min_gain: float = 0.5


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble with all nodes stored in flat arrays.

    A row moves to node ``left``, or to ``left + 1`` if its ``feature`` is above ``threshold``.
    Leaves point to themselves, so traversal takes ``depth`` vectorised steps over all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.bias + self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(features))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit gradient-boosted trees with logistic loss. With no training rows, the model predicts 0.5.

    ``directions`` sets each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    bias = float(log_odds(labels.sum(), len(labels)))
    grower = _TreeGrower(features, np.asarray(directions), settings)
    margins = np.full(len(labels), bias)
    for _ in range(settings.trees):
        probabilities = sigmoid(margins)
        margins += grower.add_tree(
            probabilities - labels, probabilities * (1 - probabilities)
        )
    columns = [np.array(column) for column in zip(*grower.nodes)]
    return TreeEnsemble(*columns, np.array(grower.roots), settings.depth, bias)


class _TreeGrower:
    """Grows trees using histograms of quantile-binned features."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, settings: BoostingParams
    ) -> None:
        self.settings = settings
        self.directions = directions[:, None]
        self.cuts = [
            _compute_bin_thresholds(column, settings.bins) for column in features.T
        ]
        self.binned = np.column_stack(list(map(np.searchsorted, self.cuts, features.T)))
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self.roots: list[int] = []

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Append a tree fitted to the gradients and Hessians, and return its output for each row."""
        settings = self.settings
        outputs = np.zeros(len(gradients))
        self.roots.append(len(self.nodes))
        self.nodes.append(None)
        stack = [(self.roots[-1], np.arange(len(gradients)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            derivatives = gradients[rows], hessians[rows]
            split = (
                self._best_split(rows, *derivatives, bounds)
                if depth < settings.depth
                else None
            )
            if split is None:
                weight, _ = self._leaf(
                    *(values.sum() for values in derivatives), bounds
                )
                outputs[rows] = settings.learning_rate * weight
                self.nodes[node] = (0, np.inf, node, settings.learning_rate * weight)
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            self.nodes[node] = (feature, self.cuts[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            # Ordering the two children does not ensure monotonicity: bound their subtrees too.
            below = (bounds[0], midpoint)
            above = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (below, above), -1: (above, below)}
            left_bounds, right_bounds = child_bounds[self.directions[feature, 0]]
            goes_left = self.binned[rows, feature] <= split_bin
            stack.append((left, rows[goes_left], depth + 1, left_bounds))
            stack.append((left + 1, rows[~goes_left], depth + 1, right_bounds))
        return outputs

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf weight within ``bounds`` and the resulting loss reduction."""
        regularised_hessian = hessian + self.settings.l2
        weight = np.clip(-gradient / regularised_hessian, *bounds)
        return weight, -(gradient * weight + 0.5 * regularised_hessian * weight**2)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and midpoint of child weights, or None."""
        settings = self.settings
        num_features = self.binned.shape[1]
        bin_indices = (
            self.binned[rows] + np.arange(num_features) * settings.bins
        ).ravel()
        left_gradient, left_hessian = (
            np.bincount(
                bin_indices,
                np.repeat(values, num_features),
                num_features * settings.bins,
            )
            .reshape(num_features, settings.bins)
            .cumsum(axis=1)
            for values in (gradients, hessians)
        )
        right_hessian = hessians.sum() - left_hessian
        left_weight, left_gain = self._leaf(left_gradient, left_hessian, bounds)
        right_weight, right_gain = self._leaf(
            gradients.sum() - left_gradient, right_hessian, bounds
        )
        gains = (
            left_gain
            + right_gain
            - self._leaf(gradients.sum(), hessians.sum(), bounds)[1]
        )
        gains[np.minimum(left_hessian, right_hessian) < settings.min_weight] = -np.inf
        gains[self.directions * (right_weight - left_weight) < 0] = -np.inf
        best = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[best] < settings.min_gain:
            return None
        return (
            int(best[0]),
            int(best[1]),
            float(left_weight[best] + right_weight[best]) / 2,
        )


def _compute_bin_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin thresholds halfway between each quantile and the next distinct value."""
    sorted_values = np.sort(column)
    distinct = np.unique(column)
    if len(distinct) <= max_bins:
        return (distinct[:-1] + distinct[1:]) / 2
    quantiles = sorted_values[np.arange(1, max_bins) * len(sorted_values) // max_bins]
    indices = np.unique(np.searchsorted(distinct, quantiles))
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2
