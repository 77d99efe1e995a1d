"""Store sales trends over time."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics import trends
from tillrank.plans.fragments import SALE_DATE, sold_in, totals_sql
from tillrank.plans.standard import BEST_DAYS, REPORT_DAYS, TRADING_DAYS, K
from tillrank.sources.warehouse import read_sales

_VALID_STORE_SALE_FILTER = "ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL"


def monthly_store_rank_movement(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank stores by monthly revenue and compute each store's month-over-month rank change."""
    return trends.monthly_store_rank_movement(
        read_sales(spark, warehouse), TRADING_DAYS
    )


MONTHLY_STORE_RANK_MOVEMENT_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', {SALE_DATE}) AS month, ss_store_sk AS store_sk,
           sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
    FROM store_sales WHERE {sold_in(TRADING_DAYS)} AND {_VALID_STORE_SALE_FILTER} GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_paid DESC, store_sk) AS place FROM monthly)
SELECT strftime(now.month, '%Y%m')::INTEGER AS sales_month, now.store_sk, now.net_paid, now.place,
       earlier.place AS previous_place, earlier.place - now.place AS places_gained
FROM ranked AS now
LEFT JOIN ranked AS earlier ON earlier.store_sk = now.store_sk AND earlier.month = now.month - INTERVAL 1 MONTH
"""


def store_year_over_year(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each store's annual revenue with the previous year."""
    return trends.store_year_over_year(read_sales(spark, warehouse), TRADING_DAYS)


STORE_YEAR_OVER_YEAR_SQL = f"""
WITH yearly AS (
    SELECT ss_store_sk AS store_sk, year({SALE_DATE})::INTEGER AS sales_year,
           sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
    FROM store_sales WHERE {sold_in(TRADING_DAYS)} AND {_VALID_STORE_SALE_FILTER} GROUP BY ALL)
SELECT now.*, earlier.net_paid AS previous_net_paid,
       CASE WHEN earlier.net_paid > 0 THEN (now.net_paid - earlier.net_paid)::DOUBLE / earlier.net_paid END AS growth
FROM yearly AS now
LEFT JOIN yearly AS earlier ON earlier.store_sk = now.store_sk AND earlier.sales_year = now.sales_year - 1
"""


def rolling_store_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each store's daily revenue and its rolling 28-day total."""
    return trends.rolling_store_revenue(read_sales(spark, warehouse), TRADING_DAYS)


ROLLING_STORE_REVENUE_SQL = f"""
WITH daily AS {totals_sql("net_paid", "store_sk sold_date_sk", TRADING_DAYS)}
SELECT today.*, sum(recent.net_paid)::DECIMAL(17,2) AS net_paid_28_days, count(*) AS trading_days
FROM daily AS today
JOIN daily AS recent
  ON recent.store_sk = today.store_sk AND recent.sold_date_sk BETWEEN today.sold_date_sk - 27 AND today.sold_date_sk
GROUP BY ALL
"""


def top_days_per_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each store's top K days by revenue including tax, with each day's chain-wide rank."""
    return trends.top_days_per_store(read_sales(spark, warehouse), K, BEST_DAYS)


TOP_DAYS_PER_STORE_SQL = f"""
WITH chain AS (
    SELECT sold_date_sk, row_number() OVER (ORDER BY net_paid_inc_tax DESC, sold_date_sk) AS chain_place
    FROM {totals_sql("net_paid_inc_tax", "sold_date_sk", BEST_DAYS)})
SELECT store_sk, row_number() OVER (PARTITION BY store_sk ORDER BY net_paid_inc_tax DESC, sold_date_sk) AS place,
       sold_date_sk, net_paid_inc_tax, chain_place
FROM {totals_sql("net_paid_inc_tax", "store_sk sold_date_sk", BEST_DAYS)} JOIN chain USING (sold_date_sk)
QUALIFY place <= {K}
"""


def peak_trading_hours(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the highest-revenue hour for each store and weekday."""
    return trends.peak_trading_hours(read_sales(spark, warehouse), REPORT_DAYS)


PEAK_TRADING_HOURS_SQL = f"""
WITH hourly AS (
    SELECT ss_store_sk AS store_sk, isodow({SALE_DATE})::INTEGER AS weekday_no, ss_sold_time_sk // 3600 AS hour,
           sum(ss_net_paid)::DECIMAL(17,2) AS paid
    FROM store_sales
    WHERE {sold_in(REPORT_DAYS)} AND {_VALID_STORE_SALE_FILTER} AND ss_sold_time_sk BETWEEN 0 AND 86399 GROUP BY ALL)
SELECT store_sk, weekday_no, first(hour ORDER BY paid DESC, hour) AS peak_hour, max(paid) AS peak_net_paid,
       sum(paid)::DECIMAL(17,2) AS net_paid
FROM hourly GROUP BY ALL
"""


def store_sales_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find gaps of seven or more days in which a store had no sales."""
    return trends.store_sales_gaps(read_sales(spark, warehouse), TRADING_DAYS)


STORE_SALES_GAPS_SQL = f"""
SELECT ss_store_sk AS store_sk, ss_sold_date_sk + 1 AS first_date_sk,
       lead(ss_sold_date_sk) OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk) - 1 AS last_date_sk,
       last_date_sk - first_date_sk + 1 AS gap_days
FROM store_sales WHERE {sold_in(TRADING_DAYS)} AND ss_store_sk IS NOT NULL QUALIFY gap_days >= 7
"""
