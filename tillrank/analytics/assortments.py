"""Assortment similarity between stores, estimated from one fixed-size Theta sketch per store.

Overlap is the Jaccard similarity of two stores' item sets: items sold in both divided by items sold in either.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    expr,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillrank.measures import select_sale_lines
from tillrank.operators.ranking import number_rows, validate_limits, top_per_group
from tillrank.workspace import get_shuffle_partitions

# 2**12 hashes (32 KB) per sketch keep the standard error of an overlap estimate below 0.008.
OVERLAP_SKETCH_BITS = 12
# Bounds task memory, since each task buffers the sketches for one side of a tile.
_MAX_TILE_STORES = 1024


def approx_store_assortment_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the assortment overlap for every pair of stores.

    The output has one row per pair, so comparing sketches costs as much as writing it. The pair matrix is partitioned
    into square tiles, roughly one per task, and each sketch is replicated once to every tile in its row and column.
    """
    stores = number_rows(_build_item_sketches(sales), ["store_sk"])
    num_partitions = get_shuffle_partitions(sales.sparkSession)
    store_count = max(stores.count(), 1)
    num_blocks = max(
        math.isqrt(2 * num_partitions), math.ceil(store_count / _MAX_TILE_STORES)
    )
    stores = stores.withColumn(
        "block", expr(f"(place - 1) * {num_blocks} DIV {store_count}")
    )
    block_b_expr = f"explode(sequence(block, {num_blocks - 1})) AS block_b"
    block_a_expr = "explode(sequence(0, block)) AS block_a"
    left = stores.selectExpr(
        "store_sk AS store_a", "items AS items_a", "block AS block_a", block_b_expr
    )
    right = stores.selectExpr(
        "store_sk AS store_b", "items AS items_b", "block AS block_b", block_a_expr
    )
    # The join is small but CPU-heavy; an explicit partition count stops Spark from coalescing it into one task.
    tile_keys = ["block_a", "block_b"]
    return _estimate_overlaps(
        left.join(
            right.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
        ).filter("store_a < store_b")
    )


def most_similar_stores(sales: DataFrame, k: int) -> DataFrame:
    """Return each store's top ``k`` matches by estimated overlap, as ``similar_store_sk`` with rank ``place``.

    All store pairs are compared tile by tile, so the cost is quadratic in the number of stores even though the
    output size is not. Ties are broken by the lowest key.
    """
    validate_limits(k=k)
    symmetric_pairs = approx_store_assortment_overlap(sales).selectExpr(
        "stack(2, store_a, store_b, store_b, store_a) AS (store_sk, similar_store_sk)",
        "overlap_estimate",
    )
    top_matches = top_per_group(
        symmetric_pairs, ["store_sk"], k, [desc("overlap_estimate"), "similar_store_sk"]
    )
    return top_matches.select(
        "store_sk", "place", "similar_store_sk", "overlap_estimate"
    )


def _build_item_sketches(sales: DataFrame) -> DataFrame:
    item_sketch = theta_sketch_agg("item_sk", OVERLAP_SKETCH_BITS).alias("items")
    return (
        select_sale_lines(sales, ["store_sk", "item_sk"])
        .groupBy("store_sk")
        .agg(item_sketch)
    )


def _estimate_overlaps(pairs: DataFrame) -> DataFrame:
    # Restrict the intersection to the union sketch's sample so identical assortments score exactly 1.
    intersection = theta_intersection(
        theta_intersection("items_a", "items_b"), "either"
    )
    overlap = theta_sketch_estimate(intersection) / theta_sketch_estimate("either")
    return pairs.withColumn(
        "either", theta_union("items_a", "items_b", OVERLAP_SKETCH_BITS)
    ).select("store_a", "store_b", overlap.alias("overlap_estimate"))
