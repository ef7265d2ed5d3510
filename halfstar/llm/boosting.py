"""Gradient-boosted trees and isotonic calibration, fitted on a feature matrix of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``l2`` regularizes leaf values and ``min_gain`` is the minimum split gain."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    l2: float = 2.0
    min_gain: float = 4.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees in heap order. A row goes right if its feature exceeds the threshold."""

    prior: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margin(self, matrix: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of each row."""
        tree_idx = np.arange(len(self.leaves))[:, None]
        row_idx = np.arange(len(matrix))
        n_internal_nodes = self.features.shape[1]
        node = np.zeros((len(tree_idx), len(row_idx)), np.int32)
        for _ in range(n_internal_nodes.bit_length()):
            goes_right = (
                matrix[row_idx, self.features[tree_idx, node]]
                > self.cuts[tree_idx, node]
            )
            node = 2 * node + 1 + goes_right
        return self.prior + self.leaves[tree_idx, node - n_internal_nodes].sum(axis=0)


def fit_boosted_trees(
    matrix: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> TreeEnsemble:
    """Fit trees that minimize logistic loss, using Newton steps and histogram-based splits."""
    edges = np.stack([_bin_edges(column) for column in matrix.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, matrix.T, strict=True)]
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margin = np.full(len(labels), prior)
    row_idx = np.arange(len(labels))
    trees = []
    for _ in range(config.trees):
        probability = 1 / (1 + np.exp(-margin))
        derivatives = labels - probability, probability * (1 - probability)
        node, features, thresholds = np.zeros(len(labels), np.int64), [], []
        for level in range(config.depth):
            feature, split_bin = _find_best_splits(
                bins, node, 1 << level, derivatives, config
            )
            node = 2 * node + (bins[feature[node], row_idx] > split_bin[node])
            features.extend(feature)
            thresholds.extend(edges[feature, split_bin])
        gradient, hessian = (
            np.bincount(node, derivative, 1 << config.depth)
            for derivative in derivatives
        )
        leaves = config.learning_rate * gradient / (hessian + config.l2)
        margin += leaves[node]
        trees.append((features, thresholds, leaves))
    return TreeEnsemble(prior, *map(np.array, zip(*trees, strict=True)))


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a monotonic margin-to-probability curve and return its knots for ``numpy.interp``.

    Uses the pool adjacent violators algorithm. Each pool becomes one knot at its mean margin
    (centered isotonic regression), so distinct margins mostly keep distinct scores. Empty input
    gives a constant probability of 0.
    """
    values, _, inverse, counts = np.unique_all(margins)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [values * counts, np.bincount(inverse, labels), counts]
    ):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    margin_sums, positives, counts = np.array(pools or [[0.0, 0.0, 1.0]]).T
    return margin_sums / counts, positives / counts


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges, spread evenly over the distinct values so rare values get bins too."""
    values = np.unique(column).astype(float)
    midpoints = (values[1:] + values[:-1]) / 2
    edge_idx = np.linspace(
        0, len(midpoints) - 1, min(len(midpoints), _NUM_BINS - 1)
    ).astype(int)
    return np.pad(
        midpoints[edge_idx], (0, _NUM_BINS - len(edge_idx)), constant_values=np.inf
    )


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    derivatives: tuple,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    If no split reaches ``min_gain``, all of the node's rows go left.
    """
    histogram_idx = bins + node * _NUM_BINS
    gradient, hessian = (
        np.stack(
            [
                np.bincount(idx, derivative, n_nodes * _NUM_BINS).reshape(-1, _NUM_BINS)
                for idx in histogram_idx
            ],
            1,
        )
        for derivative in derivatives
    )
    left = gradient.cumsum(axis=2), hessian.cumsum(axis=2)
    total = left[0][..., -1:], left[1][..., -1:]

    def leaf_score(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + config.l2)

    gains = (
        leaf_score(*left)
        + leaf_score(total[0] - left[0], total[1] - left[1])
        - leaf_score(*total)
    )
    gains = gains.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(
        gains.max(axis=1) >= config.min_gain, split_bin, _NUM_BINS - 1
    )
