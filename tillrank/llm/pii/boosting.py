"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise in NumPy."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEARNING_RATE = 0.3
_L2_REGULARISATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` routes to 2i+2 above its threshold, otherwise to 2i+1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 6
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising log loss with one Newton step per tree."""
        quantiles = np.linspace(0, 1, _BINS)
        bin_edges = np.array(
            [
                np.quantile(np.unique(column), quantiles, method="nearest")
                for column in rows.T
            ]
        )
        bins = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, rows.T)])
        n_splits = 2**depth - 1
        model = cls(
            np.zeros((trees, n_splits), int),
            np.zeros((trees, n_splits)),
            np.zeros((trees, n_splits + 1)),
        )
        logits = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for tree in range(trees):
            probs = _sigmoid(logits)
            gradients, hessians = probs - labels, probs * (1 - probs)
            nodes = np.zeros(len(rows), int)
            for level in range(depth):
                features, split_bins = _best_splits(
                    bins, nodes, 2**level, gradients, hessians
                )
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                model.features[tree, level_slice], model.cuts[tree, level_slice] = (
                    features,
                    bin_edges[features, split_bins],
                )
                nodes = 2 * nodes + (
                    bins[features[nodes], row_indices] > split_bins[nodes]
                )
            leaf_grad, leaf_hess = (
                np.bincount(nodes, values, n_splits + 1)
                for values in (gradients, hessians)
            )
            model.leaves[tree] = (
                -_LEARNING_RATE * leaf_grad / (leaf_hess + _L2_REGULARISATION)
            )
            logits += model.leaves[tree, nodes]
        return model

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_splits = self.features.shape
        tree_indices = np.arange(n_trees)
        row_indices = np.arange(len(rows))[:, None]
        nodes = np.zeros((len(rows), n_trees), int)
        for _ in range(n_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    rows[row_indices, self.features[tree_indices, nodes]]
                    > self.cuts[tree_indices, nodes]
                )
            )
        return _sigmoid(self.leaves[tree_indices, nodes - n_splits].sum(axis=1))


def _best_splits(
    bins: np.ndarray, nodes: np.ndarray, n_nodes: int, *derivatives: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the highest-gain split for each node in a level, as its feature and the left child's last bin."""
    hist_indices = bins + _BINS * nodes
    left_grad, left_hess = (
        np.stack(
            [
                np.bincount(row, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
                for row in hist_indices
            ],
            1,
        ).cumsum(axis=2)
        for values in derivatives
    )
    right_grad = left_grad[:, :, -1:] - left_grad
    right_hess = left_hess[:, :, -1:] - left_hess
    gains = left_grad**2 / (left_hess + _L2_REGULARISATION) + right_grad**2 / (
        right_hess + _L2_REGULARISATION
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _BINS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
