"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal rows."""

import math
from dataclasses import dataclass

import numpy as np

_NODE_DTYPE = np.dtype(
    [
        ("feature", int),
        ("low", float),
        ("high", float),
        ("cut", float),
        ("path_length", float),
    ]
)


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, one per row of ``trees``, where node ``i`` has children 2i+1 and 2i+2.

    A node that does not split has an infinite range and threshold, which routes its rows to its leftmost leaf.
    """

    trees: np.ndarray
    tree_rows: int

    @classmethod
    def grow(
        cls, rows: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on a random sample of ``tree_rows`` rows, or on all rows if there are fewer."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        samples = (
            rows[rng.choice(len(rows), tree_rows, replace=False)] for _ in range(trees)
        )
        return cls(np.stack([_grow_tree(sample, rng) for sample in samples]), tree_rows)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: near 1 for outliers, and 0.5 or less for normal rows."""
        if self.tree_rows < 2:
            return np.full(len(rows), 0.5)
        mean_path_length = sum(_path_lengths(tree, rows) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / average_path_length(self.tree_rows))


def average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / size for size in range(2, n_rows + 1))


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    height = math.ceil(math.log2(max(len(sample), 1)))
    tree = np.full(
        2 ** (height + 1) - 1, np.array((0, -np.inf, np.inf, np.inf, 0), _NODE_DTYPE)
    )
    stack = [(0, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        split_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == height or not len(split_features):
            tree["path_length"][((node + 1) << (height - depth)) - 1] = (
                depth + average_path_length(len(rows))
            )
            continue
        feature = split_features[rng.integers(len(split_features))]
        values = rows[:, feature]
        low, high = values.min(), values.max()
        split = rng.uniform(low, high)
        tree[node] = (feature, low, high, split, 0)
        stack += [
            (2 * node + 1, depth + 1, rows[values <= split]),
            (2 * node + 2, depth + 1, rows[values > split]),
        ]
    return tree


def _path_lengths(tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each row's expected path length as if it had been in the tree's training sample.

    A row outside a node's range would have widened that range, and a split in the gap would have isolated the row
    immediately. Accounting for that probability distinguishes extreme outliers from rows at the edge of the sample.
    """
    row_indices = np.arange(len(rows))
    nodes = np.zeros(len(rows), int)
    lengths = np.zeros(len(rows))
    survival_prob = np.ones(len(rows))
    for depth in range(1, len(tree).bit_length()):
        values = rows[row_indices, tree["feature"][nodes]]
        low = tree["low"][nodes]
        high = tree["high"][nodes]
        gap = np.abs(values - values.clip(low, high))
        isolation_prob = survival_prob * gap / (gap + high - low)
        lengths += depth * isolation_prob
        survival_prob -= isolation_prob
        nodes = 2 * nodes + 1 + (values > tree["cut"][nodes])
    return lengths + survival_prob * tree["path_length"][nodes]
