"""Query plans for item sales analytics at store and chain level."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics import items
from tillrank.plans.fragments import ITEM_UNITS, totals_sql
from tillrank.plans.standard import (
    ASSORTMENT_DAYS,
    ASSORTMENT_STORES,
    ITEMS_PER_PART,
    REPORT_DAYS,
    YEAR_2000,
    YEAR_2001,
    M,
    N,
)
from tillrank.sources.warehouse import read_sales
from tillrank.workspace import make_unique_path


def items_of_busiest_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all items in the top stores by units sold, with store totals, in report order."""
    return items.items_of_busiest_stores(
        read_sales(spark, warehouse), ASSORTMENT_STORES, ASSORTMENT_DAYS
    )


ITEMS_OF_BUSIEST_STORES_SQL = f"""
WITH units AS {totals_sql("quantity", "store_sk item_sk", ASSORTMENT_DAYS)},
busiest AS (
    SELECT store_sk, sum(quantity)::BIGINT AS store_quantity FROM units
    GROUP BY ALL ORDER BY store_quantity DESC, store_sk LIMIT {ASSORTMENT_STORES})
SELECT *, row_number() OVER (ORDER BY store_quantity DESC, store_sk, quantity, item_sk) AS place
FROM units JOIN busiest USING (store_sk)
"""


def item_places_in_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank items within each store by ascending units sold, including the store's total units."""
    return items.item_places_in_store(read_sales(spark, warehouse), REPORT_DAYS)


ITEM_PLACES_IN_STORE_SQL = f"""
SELECT *, (sum(quantity) OVER (PARTITION BY store_sk))::BIGINT AS store_quantity,
       row_number() OVER (PARTITION BY store_sk ORDER BY quantity, item_sk) AS place
FROM {ITEM_UNITS}
"""


def weakest_stores_per_item(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the bottom M stores by units sold for each item."""
    return items.weakest_stores_per_item(read_sales(spark, warehouse), M, REPORT_DAYS)


WEAKEST_STORES_PER_ITEM_SQL = f"""
SELECT item_sk, row_number() OVER (PARTITION BY item_sk ORDER BY quantity, store_sk) AS place, store_sk, quantity
FROM {ITEM_UNITS} QUALIFY place <= {M}
"""


def slowest_item_lists(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row per store with its total units and a sorted array of its M slowest-selling items."""
    return items.slowest_item_lists(read_sales(spark, warehouse), M, REPORT_DAYS)


SLOWEST_ITEM_LISTS_SQL = f"""
SELECT store_sk, sum(quantity)::BIGINT AS store_quantity,
       list(struct_pack(quantity, item_sk) ORDER BY quantity, item_sk)[1:{M}] AS slowest_items
FROM {ITEM_UNITS} GROUP BY store_sk
"""


def packed_item_lists(spark: SparkSession, warehouse: str) -> DataFrame:
    """Serialize item quantities into one delimited string per store and day."""
    return items.packed_item_lists(read_sales(spark, warehouse))


PACKED_ITEM_LISTS_SQL = f"""
SELECT store_sk, sold_date_sk, count(*) AS item_count,
       string_agg(item_sk || ',' || quantity || '|', '' ORDER BY quantity, item_sk) AS pairs
FROM {totals_sql("quantity", "store_sk sold_date_sk item_sk")} GROUP BY ALL
"""


def packed_item_list_parts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Serialize item quantities per store and day into numbered chunks of at most ITEMS_PER_PART items."""
    return items.packed_item_list_parts(read_sales(spark, warehouse), ITEMS_PER_PART)


PACKED_ITEM_LIST_PARTS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_sk, sold_date_sk ORDER BY quantity, item_sk) AS place
    FROM {totals_sql("quantity", "store_sk sold_date_sk item_sk")})
SELECT store_sk, sold_date_sk, (place - 1) // {ITEMS_PER_PART} + 1 AS part_no, count(*) AS item_count,
       string_agg(item_sk || ',' || quantity || '|', '' ORDER BY place) AS pairs
FROM numbered GROUP BY ALL
"""


def steepest_item_declines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the M items per store with the largest decline in units sold from 2000 to 2001."""
    return items.steepest_item_declines(
        read_sales(spark, warehouse), M, YEAR_2000, YEAR_2001
    )


STEEPEST_ITEM_DECLINES_SQL = f"""
WITH years AS (
    SELECT store_sk, item_sk, coalesce(earlier.quantity, 0) AS quantity_before,
           coalesce(later.quantity, 0) AS quantity_after, quantity_before - quantity_after AS decline
    FROM {totals_sql("quantity", "store_sk item_sk", YEAR_2000)} AS earlier
    FULL JOIN {totals_sql("quantity", "store_sk item_sk", YEAR_2001)} AS later USING (store_sk, item_sk))
SELECT store_sk, row_number() OVER (PARTITION BY store_sk ORDER BY decline DESC, item_sk) AS place,
       item_sk, quantity_before, quantity_after, decline
FROM years WHERE decline > 0 QUALIFY place <= {M}
"""


def unsold_items_in_top_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """For each of the top N stores by units sold, return items that sold only in other stores."""
    return items.unsold_items_in_top_stores(
        read_sales(spark, warehouse), N, REPORT_DAYS
    )


UNSOLD_ITEMS_IN_TOP_STORES_SQL = f"""
WITH units AS {ITEM_UNITS},
busiest AS (SELECT store_sk FROM units GROUP BY store_sk ORDER BY sum(quantity) DESC, store_sk LIMIT {N}),
expected AS (
    SELECT unnest((SELECT list(store_sk) FROM busiest)) AS store_sk, *
    FROM (SELECT item_sk, sum(quantity)::BIGINT AS chain_quantity, count(*) AS selling_stores FROM units GROUP BY ALL))
SELECT * FROM expected ANTI JOIN units USING (store_sk, item_sk)
"""


def item_revenue_concentration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank all items by revenue and compute the cumulative revenue share for Pareto analysis."""
    return items.item_revenue_concentration(read_sales(spark, warehouse))


ITEM_REVENUE_CONCENTRATION_SQL = f"""
SELECT *, row_number() OVER ranking AS place, (sum(net_paid) OVER ranking)::DECIMAL(17,2) AS running_net_paid,
       running_net_paid::DOUBLE / nullif(sum(net_paid) OVER (), 0) AS running_share
FROM {totals_sql("net_paid", "item_sk")} WINDOW ranking AS (ORDER BY net_paid DESC, item_sk)
"""


def least_profitable_items_per_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the M items per store with the largest net loss, including ties at the cutoff."""
    return items.least_profitable_items_per_store(
        read_sales(spark, warehouse), M, REPORT_DAYS
    )


LEAST_PROFITABLE_ITEMS_PER_STORE_SQL = f"""
SELECT *, rank() OVER (PARTITION BY store_sk ORDER BY net_profit) AS loss_rank
FROM {totals_sql("net_profit", "store_sk item_sk", REPORT_DAYS)} WHERE net_profit < 0 QUALIFY loss_rank <= {M}
"""


def write_full_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank all store-item pairs by revenue and write the full result in sorted order."""
    return items.write_full_ranking(
        read_sales(spark, warehouse), REPORT_DAYS, make_unique_path(spark, "ranking")
    )


WRITE_FULL_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY net_paid DESC, store_sk, item_sk) AS place,
       'ss_store_sk_' || store_sk AS store, 'ss_item_sk_' || item_sk AS item, net_paid
FROM {totals_sql("net_paid", "store_sk item_sk", REPORT_DAYS)}
"""
