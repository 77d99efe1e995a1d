"""Query plans for basic aggregations and rankings over the report period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillrank import measures
from tillrank.functions.formats import format_money
from tillrank.operators.aggregates import roll_up_totals
from tillrank.operators.joins import join_broadcast, join_lookup
from tillrank.operators.ranking import number_rows, top_k
from tillrank.plans.fragments import FLOOR_SPACES, ITEM_UNITS, STORE_REVENUE, totals_sql
from tillrank.plans.standard import REPORT_DAYS, K, N
from tillrank.reports import rankings
from tillrank.sources.warehouse import read_sales, read_stores


def store_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the exact total revenue for each store."""
    return measures.sum_revenue_by_store(read_sales(spark, warehouse), REPORT_DAYS)


STORE_REVENUE_SQL = f"SELECT * FROM {STORE_REVENUE}"


def item_units(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sum units sold by store and item."""
    return measures.item_units(read_sales(spark, warehouse), REPORT_DAYS)


ITEM_UNITS_SQL = f"SELECT * FROM {ITEM_UNITS}"


def store_units(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll up item totals to units sold per store."""
    return measures.sum_units_by_store(item_units(spark, warehouse))


STORE_UNITS_SQL = f"SELECT store_sk, sum(quantity)::BIGINT AS store_quantity FROM {ITEM_UNITS} GROUP BY ALL"


def over_returned_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find store-item pairs where units returned exceed units sold."""
    units = item_units(spark, warehouse).alias("units")
    return units.filter("units.quantity < 0").selectExpr(
        "units.store_sk", "units.item_sk", "-units.quantity AS excess"
    )


OVER_RETURNED_ITEMS_SQL = f"SELECT store_sk, item_sk, -quantity AS excess FROM {ITEM_UNITS} WHERE quantity < 0"


def printed_day_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return daily revenue including tax as strings in the report currency format."""
    revenue = measures.sum_revenue_by_day(read_sales(spark, warehouse), REPORT_DAYS)
    return revenue.select(
        "sold_date_sk", format_money("net_paid_inc_tax").alias("amount")
    )


PRINTED_DAY_REVENUE_SQL = f"""
SELECT sold_date_sk, net_paid_inc_tax::VARCHAR AS amount
FROM {totals_sql("net_paid_inc_tax", "sold_date_sk", REPORT_DAYS)}
"""


def store_revenue_with_floor_space(spark: SparkSession, warehouse: str) -> DataFrame:
    """Enrich store revenue with floor space using a broadcast join to the small store table."""
    floor_spaces = measures.get_min_floor_spaces(read_stores(spark, warehouse))
    return join_broadcast(store_revenue(spark, warehouse), floor_spaces, ["store_sk"])


STORE_REVENUE_WITH_FLOOR_SPACE_SQL = (
    f"SELECT * FROM {STORE_REVENUE} JOIN {FLOOR_SPACES} USING (store_sk)"
)


def lowest_revenue_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the bottom K items by revenue across all stores."""
    revenue = measures.sum_sales_by_keys(
        read_sales(spark, warehouse), ["item_sk"], "net_paid", REPORT_DAYS
    )
    return top_k(revenue, K, ["net_paid", "item_sk"])


LOWEST_REVENUE_ITEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY net_paid, item_sk) AS place, *
FROM {totals_sql("net_paid", "item_sk", REPORT_DAYS)} QUALIFY place <= {K}
"""


def top_customers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top K customers by total spend across all stores."""
    customer_spend = measures.sum_sales_by_keys(
        read_sales(spark, warehouse), ["customer_sk"], "net_paid", REPORT_DAYS
    )
    return top_k(customer_spend, K, [desc("net_paid"), "customer_sk"])


TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY net_paid DESC, customer_sk) AS place, *
FROM {totals_sql("net_paid", "customer_sk", REPORT_DAYS)} QUALIFY place <= {K}
"""


def largest_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top K stores by floor space among those with sales, breaking ties by revenue."""
    stores = store_revenue_with_floor_space(spark, warehouse)
    return top_k(stores, K, [desc("floor_space"), desc("net_paid"), "store_sk"])


LARGEST_STORES_SQL = f"""
SELECT row_number() OVER (ORDER BY floor_space DESC, net_paid DESC, store_sk) AS place, *
FROM ({STORE_REVENUE_WITH_FLOOR_SPACE_SQL}) QUALIFY place <= {K}
"""


def busiest_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top N stores by units sold."""
    sale_lines = measures.select_sale_lines(
        read_sales(spark, warehouse), ["store_sk", "item_sk", "quantity"], REPORT_DAYS
    )
    return rankings.busiest_stores(measures.sum_units_by_store(sale_lines), N)


BUSIEST_STORES_SQL = f"""
SELECT row_number() OVER (ORDER BY store_quantity DESC, store_sk) AS place, *
FROM ({STORE_UNITS_SQL}) QUALIFY place <= {N}
"""


def store_day_listing(spark: SparkSession, warehouse: str) -> DataFrame:
    """Number daily store revenue rows by descending store total, then ascending daily revenue within each store."""
    daily_revenue = measures.sum_sales_by_keys(
        read_sales(spark, warehouse),
        ["store_sk", "sold_date_sk"],
        "net_paid",
        REPORT_DAYS,
    )
    store_totals = roll_up_totals(
        daily_revenue, ["store_sk"], "net_paid"
    ).withColumnRenamed("net_paid", "store_total")
    sort_keys = [desc("store_total"), "store_sk", "net_paid", "sold_date_sk"]
    return number_rows(
        join_lookup(daily_revenue, store_totals, ["store_sk"]), sort_keys
    ).drop("store_total")


STORE_DAY_LISTING_SQL = f"""
WITH daily AS (
    SELECT *, sum(net_paid) OVER (PARTITION BY store_sk) AS store_total
    FROM {totals_sql("net_paid", "store_sk sold_date_sk", REPORT_DAYS)})
SELECT store_sk, sold_date_sk, net_paid,
       row_number() OVER (ORDER BY store_total DESC, store_sk, net_paid, sold_date_sk) AS place
FROM daily
"""


def item_unit_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank all items by descending units sold across all stores, breaking the frequent ties by item key."""
    units = measures.sum_sales_by_keys(
        read_sales(spark, warehouse), ["item_sk"], "quantity", REPORT_DAYS
    )
    return number_rows(units, [desc("quantity"), "item_sk"])


ITEM_UNIT_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY quantity DESC, item_sk) AS place
FROM {totals_sql("quantity", "item_sk", REPORT_DAYS)}
"""
