"""Query plans that replay archived input through the streaming jobs until all of it is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.measures import select_sale_lines
from tillrank.plans.fragments import (
    DELIVERED_SALES,
    FLOOR_SPACES,
    DEDUPLICATED_MESSAGES,
    SALE_DATE,
    SALES_COLUMNS,
    LATEST_CORRECTIONS,
    lowest_stores_report_sql,
    slowest_items_report_sql,
    sold_in,
    top_days_report_sql,
    top_stores_report_sql,
    totals_sql,
)
from tillrank.plans.standard import REPORT_DAYS, TRADING_DAYS, K, M, N
from tillrank.sources.replay import replay_sales_files, replay_table
from tillrank.sources.warehouse import read_sales, read_stores
from tillrank.streaming import rankings, tables
from tillrank.workspace import make_unique_path


def stream_lowest_revenue_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Incrementally update the lowest-revenue report as sales files arrive in a directory."""
    lines = replay_sales_files(spark, warehouse)
    return rankings.lowest_revenue_stores(
        lines, K, REPORT_DAYS, _new_job_path(spark)
    ).finish()


STREAM_LOWEST_REVENUE_STORES_SQL = lowest_stores_report_sql(
    totals_sql("net_paid", "store_sk", REPORT_DAYS, DELIVERED_SALES), K
)


def stream_slowest_items_in_top_stores(
    spark: SparkSession, warehouse: str
) -> DataFrame:
    """Track the bottom M items in each of the top N stores by units sold from the sales feed."""
    feed = _read_sales_feed(spark, warehouse)
    return rankings.slowest_items_in_top_stores(
        feed, M, N, TRADING_DAYS, _new_job_path(spark)
    ).finish()


STREAM_SLOWEST_ITEMS_IN_TOP_STORES_SQL = slowest_items_report_sql(
    totals_sql("quantity", "store_sk item_sk", TRADING_DAYS, DEDUPLICATED_MESSAGES),
    M,
    N,
)


def stream_top_revenue_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Track the top K days by revenue including tax from the sales feed."""
    return rankings.top_revenue_days(
        _read_sales_feed(spark, warehouse), K, TRADING_DAYS, _new_job_path(spark)
    ).finish()


STREAM_TOP_REVENUE_DAYS_SQL = top_days_report_sql(
    totals_sql("net_paid_inc_tax", "sold_date_sk", TRADING_DAYS, DEDUPLICATED_MESSAGES),
    K,
)


def stream_top_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Track the top K stores by revenue from the sales feed, enriched with floor space."""
    feed = _read_sales_feed(spark, warehouse)
    stores = read_stores(spark, warehouse)
    return rankings.top_stores(
        feed, stores, K, TRADING_DAYS, _new_job_path(spark)
    ).finish()


STREAM_TOP_STORES_SQL = top_stores_report_sql(
    f"{totals_sql('net_paid', 'store_sk', TRADING_DAYS, DEDUPLICATED_MESSAGES)} JOIN {FLOOR_SPACES} USING (store_sk)",
    K,
)


def stream_leaderboard_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Emit daily alerts for stores that enter or leave the top K by cumulative revenue."""
    return rankings.leaderboard_alerts(
        _read_sales_feed(spark, warehouse), K, _new_job_path(spark)
    ).finish()


STREAM_LEADERBOARD_ALERTS_SQL = f"""
WITH sent AS (
    SELECT sent_at::DATE AS day, ss_store_sk AS store_sk, ss_net_paid
    FROM {DEDUPLICATED_MESSAGES} WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL),
standings AS (
    SELECT report_date, store_sk, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid,
           row_number() OVER (PARTITION BY report_date ORDER BY sum(ss_net_paid) DESC, store_sk) <= {K} AS on_board
    FROM (SELECT DISTINCT day AS report_date FROM sent) JOIN sent ON day <= report_date
    GROUP BY report_date, store_sk)
SELECT report_date, store_sk, CASE WHEN on_board THEN 'entered' ELSE 'left' END AS movement, net_paid
FROM standings QUALIFY on_board <> lag(on_board, 1, false) OVER (PARTITION BY store_sk ORDER BY report_date)
"""


def refresh_summary_from_feed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert each sales feed batch into the daily store summary and return the final table."""
    return tables.refresh_summary(
        read_sales(spark, warehouse),
        _read_sales_feed(spark, warehouse),
        _new_job_path(spark),
    ).finish()


REFRESH_SUMMARY_FROM_FEED_SQL = f"""
SELECT ss_sold_date_sk AS sold_date_sk, ss_store_sk AS store_sk, count(*) AS line_count,
       sum(ss_quantity)::BIGINT AS quantity, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid,
       sum(ss_net_paid_inc_tax)::DECIMAL(17,2) AS net_paid_inc_tax
FROM (SELECT * FROM store_sales UNION ALL SELECT {SALES_COLUMNS} FROM {DEDUPLICATED_MESSAGES}) GROUP BY ALL
"""


def stream_append_sales_once(spark: SparkSession, warehouse: str) -> DataFrame:
    """Append each feed message exactly once to the sales or quarantine table, then read both back."""
    appended = tables.append_sales_once(
        _read_sales_feed(spark, warehouse), _new_job_path(spark)
    ).finish()
    output_columns = ["sold_date_sk", "store_sk", "item_sk", "net_paid"]
    return select_sale_lines(
        appended,
        [],
        optional=output_columns,
        keep=["message_id", "destination", "sent_at"],
    )


STREAM_APPEND_SALES_ONCE_SQL = f"""
SELECT message_id,
       CASE WHEN ss_sold_date_sk IS NULL OR ss_item_sk IS NULL OR ss_store_sk IS NULL OR ss_quantity IS NULL
              OR ss_net_paid IS NULL OR ss_net_paid_inc_tax IS NULL THEN 'quarantine' ELSE 'sales' END AS destination,
       sent_at, ss_sold_date_sk AS sold_date_sk, ss_store_sk AS store_sk, ss_item_sk AS item_sk,
       ss_net_paid AS net_paid
FROM {DEDUPLICATED_MESSAGES}
"""


def stream_upsert_corrections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert out-of-order corrections, keeping the latest one for each ticket line."""
    corrections = replay_table(spark, warehouse, "store_sales_corrections")
    latest = tables.upsert_corrections(corrections, _new_job_path(spark)).finish()
    return latest.selectExpr(
        "ss_ticket_number AS ticket_number",
        "ss_item_sk AS item_sk",
        "correction_id",
        "issued_at",
        "voided",
        "ss_quantity AS quantity",
        "ss_net_paid AS net_paid",
    )


STREAM_UPSERT_CORRECTIONS_SQL = f"""
SELECT ss_ticket_number AS ticket_number, ss_item_sk AS item_sk, correction_id, issued_at, voided,
       ss_quantity AS quantity, ss_net_paid AS net_paid
FROM {LATEST_CORRECTIONS}
"""


def stream_hourly_store_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate revenue by store and sale hour, dropping messages sent more than 24 hours after the sale."""
    return tables.hourly_store_revenue(
        _read_sales_feed(spark, warehouse), TRADING_DAYS, _new_job_path(spark)
    ).finish()


STREAM_HOURLY_STORE_REVENUE_SQL = f"""
WITH timed AS MATERIALIZED (
    SELECT * FROM {DEDUPLICATED_MESSAGES}
    WHERE {sold_in(TRADING_DAYS)} AND ss_sold_time_sk BETWEEN 0 AND 86399
      AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL)
SELECT ss_store_sk AS store_sk, ss_sold_date_sk AS sold_date_sk, ss_sold_time_sk // 3600 AS sale_hour,
       count(*) AS line_count, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM timed WHERE sent_at <= {SALE_DATE} + to_seconds(ss_sold_time_sk) + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_ticket_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sessionize feed messages by ticket using a 30-minute inactivity gap."""
    return tables.ticket_sessions(
        _read_sales_feed(spark, warehouse), _new_job_path(spark)
    ).finish()


STREAM_TICKET_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY ss_ticket_number ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM {DEDUPLICATED_MESSAGES} WHERE ss_ticket_number IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ss_ticket_number ORDER BY sent_at) AS session FROM gaps)
SELECT ss_ticket_number AS ticket_number, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS line_count, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM numbered GROUP BY ss_ticket_number, session
"""


def _read_sales_feed(spark: SparkSession, warehouse: str) -> DataFrame:
    return replay_table(spark, warehouse, "store_sales_feed")


def _new_job_path(spark: SparkSession) -> str:
    return make_unique_path(spark, "stream")
