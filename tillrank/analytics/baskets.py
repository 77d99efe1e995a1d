"""Market basket analysis. A ticket is the set of distinct items that share a ticket number."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from tillrank.measures import select_sale_lines
from tillrank.operators.cooccurrence import (
    find_frequent_pairs,
    drop_singleton_groups,
    compute_member_degrees,
    count_neighbours,
    page_rank,
)
from tillrank.operators.joins import join_broadcast
from tillrank.workspace import checkpoint, written

_ITEM_SET_SCHEMA = "item_sks array<bigint>, set_size int, ticket_count bigint"


def items_bought_together(sales: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Return item pairs that co-occur on at least ``min_tickets`` tickets. ``lift`` is 1 for independent items."""
    ticket_items = _ticket_items(sales)
    ticket_count = float(_count_tickets(ticket_items))
    return find_frequent_pairs(ticket_items, min_tickets).select(
        col("a").alias("item_a"),
        col("b").alias("item_b"),
        col("shared").alias("shared_tickets"),
        col("groups_a").alias("tickets_a"),
        col("groups_b").alias("tickets_b"),
        (
            col("shared")
            * ticket_count
            / (col("groups_a").cast("double") * col("groups_b"))
        ).alias("lift"),
    )


def item_copurchase_rank(
    sales: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each item's PageRank and neighbour count in the co-purchase graph.

    A low-volume item with a high ``score`` is central to baskets and should not be delisted. Scores sum to 1.
    """
    multi_item_tickets = drop_singleton_groups(_ticket_items(sales))
    scores = page_rank(multi_item_tickets, iterations, damping)
    return (
        count_neighbours(multi_item_tickets)
        .join(scores, "member")
        .withColumnRenamed("member", "item_sk")
    )


def frequent_item_sets(
    sales: DataFrame, min_tickets: int = 5, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return all itemsets, of any size, that meet both the ``min_tickets`` and ``min_support`` thresholds.

    Infrequent items cannot be in a frequent itemset, so they are pruned before baskets are collected. This bounds
    each basket's size by the mean ticket size divided by ``min_support``, regardless of its original size.
    """
    ticket_items = _ticket_items(sales)
    min_count = max(
        min_tickets, math.ceil(_count_tickets(ticket_items) * min_support), 1
    )
    frequent_items = compute_member_degrees(ticket_items).filter(
        col("groups") >= min_count
    )
    baskets = checkpoint(
        join_broadcast(ticket_items, frequent_items, ["member"])
        .groupBy("group")
        .agg(collect_list("member").alias("items"))
    )
    basket_count = baskets.count()
    if basket_count == 0:
        return sales.sparkSession.createDataFrame([], _ITEM_SET_SCHEMA)
    # FP-growth takes support as a fraction and rounds the count up; subtracting 0.5 yields exactly min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / basket_count).fit(
        baskets
    )
    return model.freqItemsets.selectExpr(
        "sort_array(items) AS item_sks",
        "size(items) AS set_size",
        "freq AS ticket_count",
    )


def _ticket_items(sales: DataFrame) -> DataFrame:
    return written(
        select_sale_lines(sales, ["ticket_number", "item_sk"])
        .toDF("group", "member")
        .distinct(),
        "ticket-items",
    )


def _count_tickets(ticket_items: DataFrame) -> int:
    return ticket_items.select("group").distinct().count()
