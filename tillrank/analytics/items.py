"""Item sales analytics per store and across the chain. Ties are always broken by the lowest key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillrank.functions.days import DayRange
from tillrank.functions.pairs import pack_pairs
from tillrank.measures import (
    item_units,
    select_sale_lines,
    sum_units_by_store,
    sum_sales_by_keys,
)
from tillrank.operators.aggregates import collect_bottom_m
from tillrank.operators.broadcasting import MAX_BROADCAST_ROWS
from tillrank.operators.joins import join_broadcast
from tillrank.operators.ranking import (
    lowest_with_ties,
    number_rows,
    running_total,
    top_per_group,
)
from tillrank.reports.rankings import (
    busiest_stores,
    format_key_labels,
    get_item_totals_for_busiest_stores,
)
from tillrank.schemas import MONEY_TOTAL
from tillrank.sources import files
from tillrank.sources.text_output import write_ranking
from tillrank.workspace import checkpoint, written


def items_of_busiest_stores(sales: DataFrame, n: int, days: DayRange) -> DataFrame:
    """Rank all items in the top ``n`` stores by units sold, ordered by store rank and then ascending item units."""
    ranked = number_rows(
        get_item_totals_for_busiest_stores(sales, n, days),
        ["store_place", "quantity", "item_sk"],
    )
    return ranked.select("store_sk", "item_sk", "quantity", "store_quantity", "place")


def item_places_in_store(sales: DataFrame, days: DayRange) -> DataFrame:
    """Rank each store's items by ascending units sold, and include the store's total units."""
    ranked = running_total(
        item_units(sales, days), "quantity", ["quantity", "item_sk"], ["store_sk"]
    )
    return ranked.selectExpr(
        "store_sk", "item_sk", "quantity", "total AS store_quantity", "place"
    )


def weakest_stores_per_item(sales: DataFrame, m: int, days: DayRange) -> DataFrame:
    """Return each item's bottom ``m`` stores by units sold, among the stores that sold it."""
    bottom_stores = top_per_group(
        item_units(sales, days), ["item_sk"], m, ["quantity", "store_sk"]
    )
    return bottom_stores.select("item_sk", "place", "store_sk", "quantity")


def slowest_item_lists(sales: DataFrame, m: int, days: DayRange) -> DataFrame:
    """Return one row per store with its total units and a sorted list of its ``m`` least-sold items."""
    bottom_items = collect_bottom_m(
        item_units(sales, days), "store_sk", "item_sk", "quantity", m
    )
    return bottom_items.selectExpr(
        "store_sk", "total AS store_quantity", "lowest AS slowest_items"
    )


def packed_item_lists(sales: DataFrame) -> DataFrame:
    """Pack item quantities into one delimited string per store and day, sorted by ascending quantity.

    Lines are aggregated first, so list length is the day's distinct item count regardless of the number of lines.
    """
    units = sum_sales_by_keys(
        sales, ["store_sk", "sold_date_sk", "item_sk"], "quantity"
    )
    entries = sort_array(collect_list(struct("quantity", "item_sk")))
    return units.groupBy("store_sk", "sold_date_sk").agg(
        count("*").alias("item_count"), pack_pairs(entries).alias("pairs")
    )


def packed_item_list_parts(sales: DataFrame, max_items: int) -> DataFrame:
    """Like :func:`packed_item_lists`, but split each list into numbered parts of at most ``max_items`` items.

    No task has to hold an entire list. Concatenating the parts in ``part_no`` order reconstructs it.
    """
    if max_items < 1:
        raise ValueError(f"max_items must be at least 1, but is {max_items}")
    group_keys = ["store_sk", "sold_date_sk"]
    ranked = number_rows(
        sum_sales_by_keys(sales, [*group_keys, "item_sk"], "quantity"),
        ["quantity", "item_sk"],
        group_keys,
    )
    entries = sort_array(collect_list(struct("quantity", "item_sk")))
    return ranked.groupBy(
        *group_keys, expr(f"(place - 1) DIV {max_items} + 1").alias("part_no")
    ).agg(count("*").alias("item_count"), pack_pairs(entries).alias("pairs"))


def steepest_item_declines(
    sales: DataFrame, m: int, before: DayRange, after: DayRange
) -> DataFrame:
    """Return each store's top ``m`` items by decline in units between two periods, treating missing sales as 0."""
    in_before = before.holds("sold_date_sk")
    in_after = after.holds("sold_date_sk")
    declines = (
        select_sale_lines(sales, ["store_sk", "item_sk", "quantity", "sold_date_sk"])
        .filter(in_before | in_after)
        .groupBy("store_sk", "item_sk")
        .agg(
            F.sum(when(in_before, col("quantity")).otherwise(0)).alias(
                "quantity_before"
            ),
            F.sum(when(in_after, col("quantity")).otherwise(0)).alias("quantity_after"),
        )
        .withColumn("decline", col("quantity_before") - col("quantity_after"))
        .filter("decline > 0")
    )
    top_declines = top_per_group(
        declines, ["store_sk"], m, [desc("decline"), "item_sk"]
    )
    return top_declines.select(
        "store_sk", "place", "item_sk", "quantity_before", "quantity_after", "decline"
    )


def unsold_items_in_top_stores(
    sales: DataFrame,
    n: int,
    days: DayRange,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """For each of the top ``n`` stores by units, return the items that were sold only in other stores.

    The least-sold report cannot show these, since it only ranks items that have a sale in the store.
    """
    units = written(item_units(sales, days), "item-units")
    top_stores = checkpoint(
        busiest_stores(sum_units_by_store(units), n).select("store_sk", "place")
    )
    item_totals = units.groupBy("item_sk").agg(
        F.sum("quantity").alias("chain_quantity"), count("*").alias("selling_stores")
    )
    # The fan-out is bounded: each candidate either matches a store-item total or becomes an output row.
    candidates = item_totals.withColumn(
        "place", explode(sequence(lit(1), lit(max(top_stores.count(), 1))))
    )
    sold_items = join_broadcast(
        units, top_stores, ["store_sk"], "left_semi", max_broadcast_rows
    )
    return (
        join_broadcast(candidates, top_stores, ["place"], max_rows=max_broadcast_rows)
        .join(sold_items, ["store_sk", "item_sk"], "left_anti")
        .select("store_sk", "item_sk", "chain_quantity", "selling_stores")
    )


def item_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank all items by descending revenue, with the running total and cumulative share of revenue.

    Items with negative revenue due to refunds sort last, so the cumulative share can exceed 1 before the final row.
    """
    ranked = running_total(
        sum_sales_by_keys(sales, ["item_sk"], "net_paid"),
        "net_paid",
        [desc("net_paid"), "item_sk"],
    )
    return ranked.select(
        "item_sk",
        "net_paid",
        "place",
        col("running").cast(MONEY_TOTAL).alias("running_net_paid"),
        expr("try_divide(double(running), double(total))").alias("running_share"),
    )


def least_profitable_items_per_store(
    sales: DataFrame, m: int, days: DayRange
) -> DataFrame:
    """Return each store's ``m`` items with the largest losses, including ties at the cutoff."""
    losses = sum_sales_by_keys(
        sales, ["store_sk", "item_sk"], "net_profit", days
    ).filter("net_profit < 0")
    largest_losses = lowest_with_ties(
        losses, ["store_sk"], m, "net_profit", "loss_rank"
    )
    return largest_losses.select("store_sk", "item_sk", "net_profit", "loss_rank")


def write_full_ranking(sales: DataFrame, days: DayRange, path: str) -> DataFrame:
    """Rank every store-item pair by revenue, write the ranking to the new directory ``path`` and return it.

    The tab-separated files are written in parallel. Reading them in filename order yields rows sorted by ``place``.
    """
    files.require_path_absent(sales.sparkSession, path)
    revenue = sum_sales_by_keys(sales, ["store_sk", "item_sk"], "net_paid", days)
    ranked = number_rows(revenue, [desc("net_paid"), "store_sk", "item_sk"])
    ranking = format_key_labels(
        ranked.select("place", "store_sk", "item_sk", "net_paid")
    )
    write_ranking(ranking, path)
    return ranking
