"""Gradient-boosted trees for binary classification, small enough to serialize in task closures."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_SHRINKAGE = 0.4
_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order: node ``n`` has children ``2 n`` and ``2 n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, values: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 5
    ) -> BoostedTrees:
        """Minimize the logistic loss with Newton steps. ``values`` has shape ``(num_features, num_samples)``."""
        bin_edges = np.quantile(
            values, np.linspace(0, 1, _NUM_BINS), axis=1, method="lower"
        ).T
        bins = np.array(
            [np.searchsorted(edges, row) for edges, row in zip(bin_edges, values)]
        )
        features = np.zeros((trees, 2**depth), np.int64)
        thresholds = np.full((trees, 2**depth), np.inf, np.float32)
        leaves = np.zeros((trees, 2**depth))
        margins = np.zeros(len(labels))
        sample_indices = np.arange(len(labels))
        for tree in range(trees):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(labels), np.int64)
            for width in (2**level for level in range(depth)):
                feature, split_bin, should_split = _find_best_splits(
                    bins, nodes, width, residuals, hessians
                )
                threshold = np.where(
                    should_split, bin_edges[feature, split_bin], np.inf
                )
                (
                    features[tree, width : 2 * width],
                    thresholds[tree, width : 2 * width],
                ) = (feature, threshold)
                nodes = 2 * nodes + (
                    values[feature[nodes], sample_indices] > threshold[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            leaves[tree] = _SHRINKAGE * residual_sums / (hessian_sums + _REGULARIZATION)
            margins += leaves[tree, nodes]
        return cls(features, thresholds, leaves)

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each column of ``values``."""
        num_samples = values.shape[1]
        width = self.leaves.shape[1]
        flat_values = values.ravel()
        sample_indices = np.arange(num_samples)
        log_odds = np.zeros(num_samples)
        for feature_offsets, thresholds, leaves in zip(
            self.features * num_samples, self.thresholds, self.leaves
        ):
            nodes = np.ones(num_samples, np.int64)
            for _ in range(width.bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_values[feature_offsets[nodes] + sample_indices]
                    > thresholds[nodes]
                )
            log_odds += leaves[nodes - width]
        return log_odds


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node in a level, return the best feature, the left child's last bin and whether to split."""
    histogram_indices = nodes * _NUM_BINS + bins
    residual_sums, hessian_sums = (
        np.array(
            [np.bincount(row, weights, width * _NUM_BINS) for row in histogram_indices]
        )
        .reshape(-1, width, _NUM_BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    gains = residual_sums**2 / (hessian_sums + _REGULARIZATION)
    gains += (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _REGULARIZATION
    )
    gains = (gains - gains[..., -1:]).transpose(1, 0, 2).reshape(width, -1)
    return *np.divmod(gains.argmax(axis=1), _NUM_BINS), gains.max(axis=1) > 0.1
