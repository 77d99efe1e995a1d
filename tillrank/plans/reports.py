"""Query plans for the ranking reports: file-based, SQL, table-based, bundled and per-request."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.plans.fragments import (
    DELIVERED_SALES,
    DELIVERED_STORES,
    FLOOR_SPACES,
    ITEM_UNITS,
    STORE_REVENUE,
    TOP_STORE_PLACE,
    lowest_stores_report_sql,
    slowest_items_report_sql,
    sold_in,
    top_days_report_sql,
    top_stores_report_sql,
    totals_sql,
)
from tillrank.plans.standard import BEST_DAYS, REPORT_DAYS, K, M, N
from tillrank.reports import bundle, file_jobs, rankings, requests, statements
from tillrank.schemas import STORE, STORE_SALES
from tillrank.sources.catalog import create_external_table
from tillrank.sources.replay import (
    restore_sales_files,
    restore_store_file,
    restore_store_files,
)
from tillrank.sources.warehouse import read_sales, read_stores, read_table
from tillrank.workspace import make_unique_path

_DELIVERED_REVENUE = totals_sql("net_paid", "store_sk", REPORT_DAYS, DELIVERED_SALES)


def lowest_revenue_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read sales files and write a report of the bottom K stores by revenue."""
    sales_path = restore_sales_files(spark, warehouse)
    return file_jobs.lowest_revenue_stores(
        spark, K, *REPORT_DAYS, sales_path, make_unique_path(spark, "report")
    )


LOWEST_REVENUE_STORES_SQL = lowest_stores_report_sql(_DELIVERED_REVENUE, K)


def slowest_items_in_top_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read sales files and write a report of the bottom M items in each of the top N stores by units sold."""
    sales_path = restore_sales_files(spark, warehouse)
    return file_jobs.slowest_items_in_top_stores(
        spark, M, N, *REPORT_DAYS, sales_path, make_unique_path(spark, "report")
    )


SLOWEST_ITEMS_IN_TOP_STORES_SQL = slowest_items_report_sql(
    totals_sql("quantity", "store_sk item_sk", REPORT_DAYS, DELIVERED_SALES), M, N
)


def top_revenue_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read sales files and write a report of the top K days by revenue including tax."""
    sales_path = restore_sales_files(spark, warehouse)
    return file_jobs.top_revenue_days(
        spark, K, *BEST_DAYS, sales_path, make_unique_path(spark, "report")
    )


TOP_REVENUE_DAYS_SQL = top_days_report_sql(
    totals_sql("net_paid_inc_tax", "sold_date_sk", BEST_DAYS, DELIVERED_SALES), K
)


def top_stores_lookup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read sales files and a small store lookup file and write a report of the top K stores by revenue."""
    sales_path = restore_sales_files(spark, warehouse)
    stores_path = restore_store_file(spark, warehouse)
    return file_jobs.top_stores_lookup(
        spark,
        K,
        *REPORT_DAYS,
        sales_path,
        stores_path,
        make_unique_path(spark, "report"),
    )


TOP_STORES_LOOKUP_SQL = top_stores_report_sql(
    f"""{_DELIVERED_REVENUE} JOIN (
        SELECT s_store_sk AS store_sk, s_floor_space AS floor_space FROM {DELIVERED_STORES}
        QUALIFY row_number() OVER (PARTITION BY s_store_sk ORDER BY line_no) = 1
    ) USING (store_sk) WHERE floor_space IS NOT NULL""",
    K,
)


def top_stores_all_listed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the top K stores from sales and store files of any size; stores without sales get zero revenue."""
    sales_path = restore_sales_files(spark, warehouse)
    stores_path = restore_store_files(spark, warehouse)
    return file_jobs.top_stores_all_listed(
        spark,
        K,
        *REPORT_DAYS,
        sales_path,
        stores_path,
        make_unique_path(spark, "report"),
    )


TOP_STORES_ALL_LISTED_SQL = top_stores_report_sql(
    f"""(
        SELECT s_store_sk AS store_sk, coalesce(min(net_paid), 0) AS net_paid, min(s_floor_space) AS floor_space
        FROM {DELIVERED_STORES} LEFT JOIN {_DELIVERED_REVENUE} ON store_sk = s_store_sk
        WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY s_store_sk)""",
    K,
    "net_paid, floor_space",
)


def sql_lowest_revenue_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Query the bottom K stores by revenue, using SQL null semantics."""
    statements.register_tables(read_sales(spark, warehouse))
    return statements.lowest_revenue_stores(spark, K, *REPORT_DAYS)


_SQL_REVENUE = f"""(
    SELECT ss_store_sk AS store_sk, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
    FROM {{sales}} WHERE {sold_in(REPORT_DAYS)} AND ss_store_sk IS NOT NULL GROUP BY ALL)"""

SQL_LOWEST_REVENUE_STORES_SQL = lowest_stores_report_sql(
    _SQL_REVENUE.format(sales="store_sales"), K
)


def sql_slowest_items_in_top_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Query the bottom M items in each of the top N stores by units sold, using SQL null semantics."""
    statements.register_tables(read_sales(spark, warehouse))
    return statements.slowest_items_in_top_stores(spark, M, N, *REPORT_DAYS)


SQL_SLOWEST_ITEMS_IN_TOP_STORES_SQL = slowest_items_report_sql(
    f"""(
        SELECT ss_store_sk AS store_sk, ss_item_sk AS item_sk, sum(ss_quantity)::BIGINT AS quantity
        FROM store_sales WHERE {sold_in(REPORT_DAYS)} GROUP BY ALL)""",
    M,
    N,
)


def sql_top_revenue_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Query the top K days by revenue including tax, using SQL null semantics."""
    statements.register_tables(read_sales(spark, warehouse))
    return statements.top_revenue_days(spark, K, *BEST_DAYS)


SQL_TOP_REVENUE_DAYS_SQL = top_days_report_sql(
    f"""(
        SELECT ss_sold_date_sk AS sold_date_sk, sum(ss_net_paid_inc_tax)::DECIMAL(17,2) AS net_paid_inc_tax
        FROM store_sales WHERE {sold_in(BEST_DAYS)} GROUP BY ALL)""",
    K,
)


def sql_top_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join sales and stores in SQL and return the top K stores by revenue with their floor space."""
    statements.register_tables(
        read_sales(spark, warehouse), read_stores(spark, warehouse)
    )
    return statements.top_stores(spark, K, *REPORT_DAYS)


_JOINED_REVENUE = f"""(
    SELECT ss_store_sk AS store_sk, s_floor_space AS floor_space, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
    FROM {{sales}} JOIN {{stores}} ON ss_store_sk = s_store_sk WHERE {sold_in(REPORT_DAYS)} GROUP BY ALL)"""

SQL_TOP_STORES_SQL = top_stores_report_sql(
    _JOINED_REVENUE.format(sales="store_sales", stores="store"), K
)


def sql_lowest_stores_of_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the lowest-revenue SQL report on an external table over the sales files."""
    create_external_table(
        spark, "delivered_sales", STORE_SALES, restore_sales_files(spark, warehouse)
    )
    return statements.lowest_revenue_stores(spark, K, *REPORT_DAYS, "delivered_sales")


SQL_LOWEST_STORES_OF_FILES_SQL = lowest_stores_report_sql(
    _SQL_REVENUE.format(sales=DELIVERED_SALES), K
)


def sql_top_stores_of_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the top-stores SQL report on external tables over the sales and store files."""
    create_external_table(
        spark, "delivered_sales", STORE_SALES, restore_sales_files(spark, warehouse)
    )
    create_external_table(
        spark, "delivered_stores", STORE, restore_store_files(spark, warehouse)
    )
    return statements.top_stores(
        spark, K, *REPORT_DAYS, "delivered_sales", "delivered_stores"
    )


SQL_TOP_STORES_OF_FILES_SQL = top_stores_report_sql(
    _JOINED_REVENUE.format(sales=DELIVERED_SALES, stores=DELIVERED_STORES), K
)


def top_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top K stores by revenue from the warehouse tables, without deduplicating store rows."""
    return rankings.top_stores(
        read_sales(spark, warehouse), read_stores(spark, warehouse), K, REPORT_DAYS
    )


TOP_STORES_SQL = SQL_TOP_STORES_SQL


def top_stores_broadcast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top K stores by revenue from the warehouse tables, looking up one floor space per store."""
    return rankings.top_stores_lookup(
        read_sales(spark, warehouse), read_stores(spark, warehouse), K, REPORT_DAYS
    )


TOP_STORES_BROADCAST_SQL = top_stores_report_sql(
    f"{STORE_REVENUE} JOIN {FLOOR_SPACES} USING (store_sk)", K
)


def top_stores_shuffle(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top K stores in the store table by revenue; stores without sales get zero revenue."""
    sales = read_sales(spark, warehouse)
    stores = read_stores(spark, warehouse)
    return rankings.top_stores_all_listed(sales, stores, K, REPORT_DAYS)


TOP_STORES_SHUFFLE_SQL = top_stores_report_sql(
    f"""(
        SELECT store_sk, floor_space, coalesce(net_paid, 0) AS net_paid
        FROM {FLOOR_SPACES} LEFT JOIN {STORE_REVENUE} USING (store_sk))""",
    K,
    "net_paid, floor_space",
)


def run_all_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run all four ranking reports as a resumable job, writing each to its own file."""
    settings = bundle.BundleSettings(K, M, N, REPORT_DAYS, BEST_DAYS)
    sales = read_sales(spark, warehouse)
    stores = read_stores(spark, warehouse)
    return bundle.run_all_reports(
        sales, stores, settings, make_unique_path(spark, "reports")
    )


RUN_ALL_REPORTS_SQL = f"""
SELECT report, place, store_sk, item_sk, sold_date_sk, floor_space, total::DECIMAL(17,2) AS total FROM (
    SELECT 'lowest_stores' AS report, row_number() OVER (ORDER BY net_paid, store_sk) AS place,
           store_sk, net_paid AS total
    FROM {STORE_REVENUE} QUALIFY place <= {K}
    UNION ALL BY NAME
    SELECT 'slowest_items' AS report, place, replace(store, 'ss_store_sk_', '')::BIGINT AS store_sk,
           replace(item, 'ss_item_sk_', '')::BIGINT AS item_sk, quantity AS total
    FROM ({slowest_items_report_sql(ITEM_UNITS, M, N)})
    UNION ALL BY NAME
    SELECT 'top_days' AS report, row_number() OVER (ORDER BY net_paid_inc_tax DESC, sold_date_sk) AS place,
           sold_date_sk, net_paid_inc_tax AS total
    FROM {totals_sql("net_paid_inc_tax", "sold_date_sk", BEST_DAYS)} QUALIFY place <= {K}
    UNION ALL BY NAME
    SELECT 'top_stores' AS report, {TOP_STORE_PLACE} AS place, store_sk, floor_space, net_paid AS total
    FROM {STORE_REVENUE} JOIN {FLOOR_SPACES} USING (store_sk) QUALIFY place <= {K})
"""


def lowest_stores_per_request(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the lowest-revenue report for each stored request, writing rejected requests separately."""
    report_requests = read_table(spark, warehouse, "report_requests")
    results = requests.rank_lowest_stores_per_request(
        read_sales(spark, warehouse), report_requests
    )
    return requests.write_request_results(
        results,
        requests.get_rejected_requests(report_requests, ["k"]),
        make_unique_path(spark, "requests"),
    )


LOWEST_STORES_PER_REQUEST_SQL = """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sum(ss_net_paid), ss_store_sk) AS place,
       ss_store_sk AS store_sk, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM report_requests JOIN store_sales ON ss_sold_date_sk BETWEEN start_date_sk AND end_date_sk
WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
GROUP BY request_id, k, ss_store_sk QUALIFY place <= k
"""


def slowest_items_per_request(spark: SparkSession, warehouse: str) -> DataFrame:
    """The slowest-items report for every stored request, with the rejected requests listed apart."""
    report_requests = read_table(spark, warehouse, "report_requests")
    results = requests.rank_slowest_items_per_request(
        read_sales(spark, warehouse), report_requests
    )
    rejected = requests.get_rejected_requests(report_requests, ["k", "m"])
    return requests.write_request_results(
        results, rejected, make_unique_path(spark, "requests")
    )


SLOWEST_ITEMS_PER_REQUEST_SQL = """
WITH units AS (
    SELECT request_id, k, m, ss_store_sk AS store_sk, ss_item_sk AS item_sk, sum(ss_quantity)::BIGINT AS quantity,
           sum(sum(ss_quantity)) OVER (PARTITION BY request_id, ss_store_sk) AS store_quantity
    FROM report_requests JOIN store_sales ON ss_sold_date_sk BETWEEN start_date_sk AND end_date_sk
    WHERE ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
    GROUP BY request_id, k, m, ss_store_sk, ss_item_sk)
SELECT request_id,
       dense_rank() OVER (PARTITION BY request_id ORDER BY store_quantity DESC, store_sk) AS store_place,
       row_number() OVER (PARTITION BY request_id, store_sk ORDER BY quantity, item_sk) AS item_place,
       store_sk, item_sk, quantity
FROM units QUALIFY store_place <= k AND item_place <= m
"""
