"""Gradient-boosted decision trees for binary classification, with Platt scaling for calibration."""

from dataclasses import dataclass

import numpy as np

from partledger.llm.learning import sigmoid

_NUM_BINS = 32
_LEAF_PENALTY = 1.0
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. The root is node 1, and node i has children 2i and 2i + 1."""

    split_features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Minimise logistic loss with Newton boosting, growing each tree level-wise using histogram-based splits."""
        edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, features.T)])
        shape = (trees, 1 << depth)
        model = cls(np.zeros(shape, np.intp), np.zeros(shape), np.zeros(shape))
        row_indices = np.arange(len(labels))
        margins = np.zeros(len(labels))
        for tree in range(trees):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            node_ids = np.zeros(len(labels), np.intp)
            for node_count in 1 << np.arange(depth):
                feature, last_left_bin = _find_best_splits(
                    bins, node_ids, node_count, gradients, hessians
                )
                model.split_features[tree, node_count : 2 * node_count] = feature
                model.thresholds[tree, node_count : 2 * node_count] = edges[
                    feature, last_left_bin
                ]
                node_ids = 2 * node_ids + (
                    bins[feature[node_ids], row_indices] > last_left_bin[node_ids]
                )
            grad_sums, hess_sums = (
                np.bincount(node_ids, values, 1 << depth)
                for values in (gradients, hessians)
            )
            model.leaves[tree] = (
                -learning_rate * grad_sums / (hess_sums + _LEAF_PENALTY)
            )
            margins += model.leaves[tree, node_ids]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees. Higher margins favour the positive class."""
        tree_count, leaf_count = self.leaves.shape
        tree_ids = np.arange(tree_count)
        node_ids = np.ones((len(features), tree_count), np.intp)
        for _ in range(leaf_count.bit_length() - 1):
            values = np.take_along_axis(
                features, self.split_features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + (values > self.thresholds[tree_ids, node_ids])
        return self.leaves[tree_ids, node_ids - leaf_count].sum(axis=1)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds, using Platt's smoothed targets."""
    positive_count = labels.sum()
    negative_count = len(labels) - labels.sum()
    targets = np.where(
        labels, (positive_count + 1) / (positive_count + 2), 1 / (negative_count + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ weights)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        weights -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return weights[0], weights[1]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, at midpoints between distinct values. The last bin is unbounded."""
    distinct = np.unique(values)
    edges = (distinct[1:] + distinct[:-1]) / 2
    if len(edges) >= _NUM_BINS:
        edges = np.quantile(edges, np.linspace(0, 1, _NUM_BINS - 1), method="nearest")
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    node_count: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split for each node in a tree level."""
    histogram_indices = bins + node_ids * _NUM_BINS

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(row, values, node_count * _NUM_BINS)
                for row in histogram_indices
            ]
        )
        return histograms.reshape(len(bins), node_count, _NUM_BINS).cumsum(axis=2)

    grad_sums = build_cumulative_histograms(gradients)
    hess_sums = build_cumulative_histograms(hessians)
    left_gain = grad_sums**2 / (hess_sums + _LEAF_PENALTY)
    right_gain = (grad_sums[:, :, -1:] - grad_sums) ** 2 / (
        hess_sums[:, :, -1:] - hess_sums + _LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).swapaxes(0, 1).reshape(node_count, -1).argmax(axis=1),
        _NUM_BINS,
    )
