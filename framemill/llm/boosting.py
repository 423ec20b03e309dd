"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `feature_share` is the fraction of features sampled per tree."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees of equal depth, stored as one array row per tree.

    Node i has children 2i + 1 and 2i + 2. A sample goes right if its feature value exceeds the
    node's threshold. Unsplit nodes have an infinite threshold, so all paths have the same length.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a vectorised, level-wise tree traversal."""
        n_trees, n_internal_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - n_internal_nodes].sum(axis=1)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite if one or both classes are empty."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps. With no samples, predict 0.5."""
    n_internal_nodes = 2**params.depth - 1
    model = BoostedTrees(
        prior_logit(labels),
        np.zeros((params.trees, n_internal_nodes), np.intp),
        np.full((params.trees, n_internal_nodes), np.inf),
        np.zeros((params.trees, n_internal_nodes + 1)),
    )
    if not len(samples):
        return model

    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    rng = np.random.default_rng(params.seed)
    logits = np.full(len(samples), model.base)
    for tree_id in range(params.trees):
        predictions = sigmoid(logits)
        gradients = predictions - labels
        hessians = predictions * (1 - predictions)
        sampled_features = rng.permutation(len(bin_edges))[
            : max(1, round(len(bin_edges) * params.feature_share))
        ]
        nodes = np.zeros(len(samples), np.intp)
        for level in range(params.depth):
            n_nodes = 2**level
            best_indices, bins = _find_best_splits(
                binned[sampled_features], nodes, n_nodes, gradients, hessians, params
            )
            features = sampled_features[best_indices]
            model.features[tree_id, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree_id, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > bins[nodes]
            )

        leaf_gradients = np.bincount(nodes, gradients, n_internal_nodes + 1)
        leaf_hessians = np.bincount(nodes, hessians, n_internal_nodes + 1)
        model.leaves[tree_id] = (
            -params.learning_rate * leaf_gradients / (leaf_hessians + params.l2)
        )
        logits += model.leaves[tree_id, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between distinct values. The last is infinite."""
    unique_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    hist_indices = nodes * params.bins + binned

    def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(indices, weights, n_nodes * params.bins)
                for indices in hist_indices
            ]
        )
        left_sums = (
            histograms.reshape(len(binned), n_nodes, -1).swapaxes(0, 1).cumsum(axis=2)
        )
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])

    scores = (
        compute_child_sums(gradients) ** 2 / (compute_child_sums(hessians) + params.l2)
    ).sum(axis=0)
    is_valid_split = compute_child_sums(None).min(axis=0) >= params.min_leaf_rows
    gains = np.where(is_valid_split, scores - scores[:, :, -1:], 0).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, params.bins - 1)
