"""Geometry helpers for a Voronoi kNN join (Lu et al., 2012): pivot selection, cell grouping and pruning bounds.

These operate on one row per pivot, so the data stays small regardless of table size.
"""

from dataclasses import dataclass

import numpy as np

# Vector norms are at most 1, so the floating-point error of a distance computed from squares is well below this.
_ROUNDING_TOLERANCE = 1e-6


def pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def choose_pivots(
    sample: np.ndarray, max_pivots: int, iterations: int = 5
) -> np.ndarray:
    """Select up to ``max_pivots`` pivots. K-means keeps the cells compact; results are exact for any pivots."""
    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    pivots = sample[np.sort(unique_indices)[:max_pivots]]
    for _ in range(iterations):
        cell_ids = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [
                sample[cell_ids == cell_id].mean(axis=0)
                for cell_id in np.unique(cell_ids)
            ]
        )
    return pivots


@dataclass(frozen=True)
class CellSummary:
    """Row count and radius (maximum distance from the pivot) of each cell."""

    counts: np.ndarray
    radii: np.ndarray


def group_cells(
    pivot_distances: np.ndarray, query_summary: CellSummary, queries_per_group: int
) -> list[list[int]]:
    """Group neighbouring non-empty query cells, targeting ``queries_per_group`` queries in each group."""
    groups = []
    remaining = np.flatnonzero(query_summary.counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        num_cells = max(
            1,
            np.searchsorted(
                query_summary.counts[remaining].cumsum(),
                queries_per_group,
                side="right",
            ),
        )
        groups.append(remaining[:num_cells].tolist())
        remaining = remaining[num_cells:]
    return groups


def compute_pruning_bounds(
    pivot_distances: np.ndarray,
    query_summary: CellSummary,
    candidate_cells: np.ndarray,
    candidate_distances: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return, per query cell and data cell, the minimum row-to-pivot distance of a possible ``k``-nearest neighbour.

    By the triangle inequality, each query has ``k`` candidates within its cell's radius plus the ``k``-th
    shortest path from query pivot to candidate pivot to candidate. Rows that are provably farther can be pruned.
    """
    if len(candidate_cells) < k:
        return np.full(pivot_distances.shape, -np.inf)
    kth_distances = [
        np.partition(row[candidate_cells] + candidate_distances, k - 1)[k - 1]
        for row in pivot_distances
    ]
    return (
        pivot_distances
        - (2 * query_summary.radii + kth_distances)[:, None]
        - _ROUNDING_TOLERANCE
    )
