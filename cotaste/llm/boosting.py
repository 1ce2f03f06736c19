"""Histogram-based gradient-boosted decision trees for binary classification (Ke et al., 2017)."""

from dataclasses import dataclass

import numpy as np

N_BINS = 256
LEARNING_RATE = 0.2
L2_PENALTY = 1.0
# Fraction of features sampled per tree, so that predictions do not depend on a single feature.
FEATURE_SHARE = 0.5


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored as flat arrays with one row per tree.

    Node ``k`` has children ``2k + 1`` and ``2k + 2``. A row goes to the right child if its feature
    value exceeds the threshold. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees at once, level by level."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), dtype=np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges, placing half at quantiles and half in the widest gaps between values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.linspace(0, len(values), N_BINS // 2, endpoint=False)
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: N_BINS // 2 - 1]
    edges = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)[
        np.union1d(quantile_indices, gap_indices)
    ]
    return np.pad(edges, (0, N_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best column of ``bins`` and the last bin sent left; all bins go left if there is no gain."""
    shape = (n_nodes, bins.shape[1], N_BINS)
    histogram_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * N_BINS + bins
    ).ravel()
    grad_left, hess_left = (
        np.bincount(histogram_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    right_scores = (grad_left[..., -1:] - grad_left) ** 2 / (
        hess_left[..., -1:] - hess_left + L2_PENALTY
    )
    scores = grad_left**2 / (hess_left + L2_PENALTY) + right_scores
    gains = (scores - scores[..., -1:]).reshape(n_nodes, -1)
    split_columns, split_bins = np.divmod(gains.argmax(axis=1), N_BINS)
    return split_columns, np.where(gains.max(axis=1) > 1e-9, split_bins, N_BINS - 1)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    seed: int = 0,
) -> Forest:
    """Fit an ensemble by minimising logistic loss with Newton steps. With no training rows, it always predicts 0.5."""
    n_trees = n_trees if len(rows) else 0
    n_leaves = 2**depth
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((n_trees, n_leaves - 1), dtype=np.int64),
        thresholds=np.zeros((n_trees, n_leaves - 1)),
        leaves=np.zeros((n_trees, n_leaves)),
    )
    edges = np.array([_compute_bin_edges(values) for values in rows.T])
    all_bins = np.array(
        [
            np.searchsorted(*edges_and_values)
            for edges_and_values in zip(edges, rows.T, strict=True)
        ]
    ).T
    rng = np.random.default_rng(seed)
    margins = np.full(len(rows), forest.base)
    for tree in range(n_trees):
        predictions = _sigmoid(margins)
        gradients, hessians = labels - predictions, predictions * (1 - predictions)
        sampled_features = rng.permutation(len(edges))[
            : int(np.ceil(FEATURE_SHARE * len(edges)))
        ]
        bins, nodes = all_bins[:, sampled_features], np.zeros(len(rows), dtype=np.int64)
        for n_nodes in 2 ** np.arange(depth):
            split_columns, split_bins = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level] = sampled_features[split_columns]
            forest.thresholds[tree, level] = edges[
                sampled_features[split_columns], split_bins
            ]
            nodes = 2 * nodes + (
                bins[np.arange(len(rows)), split_columns[nodes]] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, values, n_leaves) for values in (gradients, hessians)
        )
        forest.leaves[tree] = LEARNING_RATE * grad_sums / (hess_sums + L2_PENALTY)
        margins += forest.leaves[tree, nodes]
    return forest
