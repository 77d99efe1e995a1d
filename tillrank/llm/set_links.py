"""Exact set similarity join: find pairs whose Jaccard similarity is at least ``percent`` percent.

``sets`` has one row per ``node`` with its ``shingles``. Each edge is reported between the known components ``a`` and
``b`` of its two nodes. Edges within a component are never searched for.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    row_number,
    size,
)

from tillrank.llm.union_find import find_components
from tillrank.operators.broadcasting import broadcast_if_small
from tillrank.operators.joins import join_lookup, join_shuffle
from tillrank.operators.ranking import running_total
from tillrank.workspace import written

# Maximum number of candidates in a shingle's bucket for pair generation. Larger buckets are compared in blocks.
MAX_PAIRED = 16

# Approximate total weight of a block. A set's weight is its size plus a fixed overhead, which caps the sets per block.
BLOCK_WEIGHT = 2**19
_SET_WEIGHT = 2**10
_COLUMNS_AT_ONCE = 4096

_COULD_LINK = "other_size <= least(size, room) AND size <= other_room"


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return components ``a`` and ``b`` for pairs whose full ``node`` and ``other`` sets meet the Jaccard threshold."""
    pairs = written(pairs.distinct(), "candidates")

    def lookup_sets(side: str) -> DataFrame:
        aliased_sets = sets.select(
            col("node").alias(side), col("shingles").alias(f"{side}_set")
        )
        return aliased_sets.join(
            broadcast_if_small(pairs.select(side).distinct()), side
        )

    # Each ``node`` appears in few pairs, but the ``other`` join key can be heavily skewed.
    pairs_with_sets = join_shuffle(
        pairs.join(lookup_sets("node").hint("merge"), "node"),
        lookup_sets("other"),
        ["other"],
    )
    intersection_size = size(array_intersect("node_set", "other_set")).cast("bigint")
    size_sum = size("node_set").cast("bigint") + size("other_set")
    return pairs_with_sets.filter(
        _meets_jaccard_threshold(intersection_size, size_sum, percent)
    ).select("a", "b")


def find_cross_component_edges(
    nodes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return enough edges to connect the components of every similar pair in ``nodes``.

    A prefix filter (Xiao et al., 2008) prunes most nodes, including all that only share a passage. Small buckets of
    candidates are verified pair by pair. Large buckets are never expanded into pairs: they are split into blocks,
    and each pair of blocks is compared within a single task.
    """
    candidates = written(
        _filter_candidate_prefixes(
            written(_build_prefixes(nodes, sets, percent), "prefixes")
        ),
        "suspects",
    )
    edges = verified(
        _build_candidate_pairs(candidates.filter(col("fellows") <= MAX_PAIRED)),
        sets,
        percent,
    )
    large_buckets = candidates.filter(col("fellows") > MAX_PAIRED)
    return (
        edges
        if large_buckets.isEmpty()
        else edges.union(_find_edges_in_large_buckets(large_buckets, sets, percent))
    )


def _meets_jaccard_threshold(
    intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    return (100 + percent) * intersection_size >= percent * size_sum


def _build_prefixes(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest one it shares with a similar node.

    With shingles in ascending frequency order, the overlap of two sets is bounded by the suffix starting at their
    rarest shared shingle. ``room`` is the largest size of the other set for which that overlap meets the threshold.
    """
    sets_with_size = sets.join(broadcast_if_small(nodes), "node").withColumn(
        "size", size("shingles").cast("bigint")
    )
    postings = sets_with_size.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    ranked = postings.join(broadcast_if_small(frequencies), "shingle").withColumn(
        "rest", suffix_length.cast("bigint")
    )
    max_other_size = expr(f"rest * {100 + percent} DIV {percent} - size").alias("room")
    return ranked.filter(f"100 * rest >= {percent} * size").select(
        "shingle", "node", "component", "size", max_other_size
    )


def _filter_candidate_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep prefix rows that could form an edge, adding the bucket size (``fellows``) and minimum node (``anchor``).

    ``seeks`` flags rows that could be the larger side of a pair, based on the loosest bounds across all possible
    smaller sides with the same shingle.
    """
    shingle_bounds = (
        prefixes.filter("room >= size")
        .groupBy("shingle")
        .agg(
            F.min("size").alias("other_size"),
            F.max("room").alias("other_room"),
            expr("IF(min(component) = max(component), min(component), NULL)").alias(
                "only_component"
            ),
        )
    )
    is_probe = expr(f"{_COULD_LINK} AND NOT component <=> only_component").alias(
        "seeks"
    )
    flagged = join_lookup(prefixes, shingle_bounds, ["shingle"]).select(
        *prefixes.columns, is_probe
    )
    candidates = flagged.filter("seeks OR room >= size")
    bucket_stats = candidates.groupBy("shingle").agg(
        bool_or("seeks").alias("is_sought"),
        count("*").alias("fellows"),
        F.min("node").alias("anchor"),
    )
    return join_lookup(candidates, bucket_stats.filter("is_sought"), ["shingle"])


def _build_candidate_pairs(candidates: DataFrame) -> DataFrame:
    larger = candidates.filter("seeks").withColumnRenamed("component", "a")
    smaller = candidates.selectExpr(
        "shingle",
        "node AS other",
        "component AS b",
        "size AS other_size",
        "room AS other_room",
    )
    return (
        larger.join(smaller, "shingle")
        .filter(f"a <> b AND {_COULD_LINK}")
        .select("node", "other", "a", "b")
    )


def _find_edges_in_large_buckets(
    large_buckets: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Merge overlapping buckets and find their edges by comparing blocks of sets.

    Each merged bucket's largest component is sorted last, and blocks within it are not compared with each other.
    """
    merged_buckets = find_components(
        large_buckets.selectExpr("node AS a", "anchor AS b")
    ).withColumnRenamed("component", "crowd")
    members = (
        large_buckets.selectExpr("node", "component", f"size + {_SET_WEIGHT} AS weight")
        .distinct()
        .join(merged_buckets, "node")
    )
    members = written(members, "crowds")
    component_weights = members.groupBy("crowd", "component").agg(
        F.sum("weight").alias("mass")
    )
    weighted_members = join_lookup(members, component_weights, ["crowd", "component"])
    cum_weights = running_total(
        weighted_members, "weight", ["mass", "component", "node"], ["crowd"]
    )
    blocks = join_lookup(
        cum_weights,
        component_weights.groupBy("crowd").agg(F.max("mass").alias("largest")),
        ["crowd"],
    ).selectExpr(
        "crowd",
        "node",
        "component",
        f"(running - weight) DIV {BLOCK_WEIGHT} AS block",
        f"(total - largest) DIV {BLOCK_WEIGHT} AS last_mixed",
        f"total DIV {BLOCK_WEIGHT} AS last",
    )
    tiles = (
        blocks.join(sets.hint("merge"), "node")
        .withColumn(
            "partner",
            expr("explode(sequence(0, IF(block <= last_mixed, last, last_mixed)))"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("crowd", "low", "high", "component", "shingles")
    )
    edges = tiles.groupBy("crowd", "low", "high").applyInArrow(
        lambda tile: _find_spanning_edges(tile, percent), "a bigint, b bigint"
    )
    # Materialise so the next Python step is not pipelined into this stage, which would need two workers per core.
    return written(edges, "crowd-links")


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the components connected within a tile, with at most one edge per component."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    adjacency = _meets_jaccard_threshold(
        _compute_intersection_sizes(tile["shingles"], sizes),
        sizes[:, None] + sizes,
        percent,
    )
    components, codes = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(components))
    for neighbours in adjacency:
        neighbour_roots = roots[codes[neighbours]]
        roots[np.isin(roots, neighbour_roots)] = neighbour_roots.min()
    return pa.table({"a": components, "b": components[roots]}).filter(
        roots != np.arange(len(roots))
    )


def _compute_intersection_sizes(sets: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes using matrix products over the shingles that occur at least twice."""
    shingles = pc.list_flatten(sets).to_numpy()
    _, frequencies = np.unique(shingles, return_counts=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(shingles)][
        np.repeat(frequencies > 1, frequencies)
    ]
    n_columns = np.count_nonzero(frequencies > 1)
    columns = np.repeat(np.arange(n_columns), frequencies[frequencies > 1])
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for start in range(0, n_columns, _COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_AT_ONCE, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes
