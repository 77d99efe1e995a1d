"""Store segmentation and item recommendations based on peer stores in the same segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from tillrank.functions.days import HOURS_PER_DAY, DayRange, hour_of_day, is_time_of_day
from tillrank.measures import item_units, select_sale_lines
from tillrank.operators.clustering import refine_clusters
from tillrank.operators.joins import join_lookup
from tillrank.operators.ranking import (
    number_rows,
    validate_limits,
    top_k,
    top_per_group,
)
from tillrank.workspace import checkpoint

# Start hours of the morning, midday, afternoon and evening dayparts.
DAY_PARTS = (0, 11, 14, 18)


def segment_stores(sales: DataFrame) -> DataFrame:
    """Cluster stores into one ``segment`` per daypart by their hourly distribution of sale lines.

    K-means is initialised by assigning each store to the daypart of its peak hour. Segments are
    numbered from 1 in order of their smallest store key.
    """
    hourly_counts = (
        select_sale_lines(sales, ["store_sk", "sold_time_sk"])
        .filter(is_time_of_day("sold_time_sk"))
        .groupBy("store_sk", hour_of_day("sold_time_sk").alias("hour"))
        .agg(count("*").alias("lines"))
    )
    hourly_shares_sql = f"transform(sequence(0, {HOURS_PER_DAY - 1}), hour -> coalesce(lines[hour], 0) / line_count)"
    peak_hour = array_position("features", array_max("features")) - 1
    profiles = checkpoint(
        hourly_counts.groupBy("store_sk")
        .agg(
            F.sum("lines").alias("line_count"),
            map_from_entries(collect_list(struct("hour", "lines"))).alias("lines"),
        )
        .selectExpr("store_sk", "line_count", f"{hourly_shares_sql} AS features")
        .withColumn(
            "cluster",
            sum((peak_hour >= start_hour).cast("int") for start_hour in DAY_PARTS),
        )
    )
    clustered = refine_clusters(profiles, HOURS_PER_DAY, len(DAY_PARTS))
    min_store_keys = clustered.groupBy("cluster").agg(
        F.min("store_sk").alias("first_store")
    )
    segment_ids = top_k(min_store_keys, len(DAY_PARTS), ["first_store"])
    return clustered.join(broadcast(segment_ids), "cluster").selectExpr(
        "store_sk", "line_count", "int(place) AS segment"
    )


def suggest_replacement_items(
    sales: DataFrame, segments: DataFrame, m: int, date_range: DayRange
) -> DataFrame:
    """Pair each store's ``m`` slowest-selling items with its peers' top ``m`` items that it did not sell.

    ``segments`` maps each ``store_sk`` to one ``segment``, as returned by :func:`segment_stores`. Items are ranked
    by the number of peers that sold them, then by quantity, so a single bulk sale cannot dominate the ranking.
    """
    validate_limits(m=m)
    units = checkpoint(
        join_lookup(
            item_units(sales, date_range),
            segments.select("store_sk", "segment"),
            ["store_sk"],
        )
    )
    demand = units.groupBy("segment", "item_sk").agg(
        count_if(col("quantity") > 0).alias("peer_stores"),
        F.sum("quantity").alias("peer_quantity"),
    )
    ranking_order = [desc("peer_stores"), desc("peer_quantity"), "item_sk"]
    ranked_items = number_rows(
        demand.filter("peer_quantity > 0"), ranking_order, ["segment"], "chart_place"
    )

    # A store's top missing ranks fall within m positions after rank 0 or after the rank of an item it sold.
    # Checking only those generates m rows per item sold instead of one per store and ranked item.
    sold_ranks = join_lookup(units, ranked_items, ["segment", "item_sk"]).select(
        "store_sk", "segment", "chart_place"
    )
    sentinel_ranks = units.select(
        "store_sk", "segment", lit(0).alias("chart_place")
    ).distinct()
    next_ranks = explode(sequence(col("chart_place") + 1, col("chart_place") + m))
    missing_ranks = (
        sold_ranks.unionByName(sentinel_ranks)
        .withColumn("chart_place", next_ranks)
        .subtract(sold_ranks)
    )
    top_missing_ranks = top_per_group(missing_ranks, ["store_sk"], m, ["chart_place"])

    slowest_items = top_per_group(
        units, ["store_sk"], m, ["quantity", "item_sk"]
    ).selectExpr(
        "store_sk", "place", "item_sk AS slow_item_sk", "quantity AS slow_quantity"
    )
    suggested_items = join_lookup(
        top_missing_ranks, ranked_items, ["segment", "chart_place"]
    ).selectExpr(
        "store_sk",
        "place",
        "item_sk AS suggested_item_sk",
        "peer_stores",
        "peer_quantity",
    )
    return slowest_items.join(suggested_items, ["store_sk", "place"])
