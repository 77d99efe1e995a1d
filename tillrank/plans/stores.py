"""Query plans for sales by store attribute: floor space, state, company and record version."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics import stores
from tillrank.plans.fragments import (
    FLOOR_SPACES,
    SALE_DATE,
    STORE_REVENUE,
    TOP_STORE_PLACE,
    sold_in,
)
from tillrank.plans.standard import REPORT_DAYS, TRADING_DAYS
from tillrank.sources.warehouse import read_sales, read_stores


def listed_store_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the stores in the store table by revenue; stores without sales get zero revenue."""
    return stores.listed_store_ranking(
        read_sales(spark, warehouse), read_stores(spark, warehouse), REPORT_DAYS
    )


LISTED_STORE_RANKING_SQL = f"""
SELECT *, {TOP_STORE_PLACE} AS place FROM (
    SELECT store_sk, floor_space, coalesce(net_paid, 0) AS net_paid
    FROM {FLOOR_SPACES} LEFT JOIN {STORE_REVENUE} USING (store_sk))
"""


def revenue_per_floor_space(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank stores by revenue per unit of floor space."""
    return stores.revenue_per_floor_space(
        read_sales(spark, warehouse), read_stores(spark, warehouse), REPORT_DAYS
    )


REVENUE_PER_FLOOR_SPACE_SQL = f"""
WITH sized AS (
    SELECT s_store_sk AS store_sk, min(s_floor_space) AS floor_space FROM store WHERE s_floor_space > 0 GROUP BY ALL)
SELECT store_sk, floor_space, net_paid, net_paid::DOUBLE / floor_space AS revenue_per_unit,
       row_number() OVER (ORDER BY (net_paid * 100)::BIGINT / floor_space DESC, store_sk) AS place
FROM {STORE_REVENUE} JOIN sized USING (store_sk)
"""


def daily_state_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate sale line counts and revenue by state and day."""
    return stores.daily_state_revenue(
        read_sales(spark, warehouse), read_stores(spark, warehouse), REPORT_DAYS
    )


DAILY_STATE_REVENUE_SQL = f"""
SELECT nullif(translate(trim(s_state, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS state,
       ss_sold_date_sk AS sold_date_sk, count(*) AS line_count, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM store_sales JOIN store ON ss_store_sk = s_store_sk WHERE {sold_in(REPORT_DAYS)} GROUP BY ALL
"""


def company_revenue_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll up revenue to store, division, company and chain level in one result."""
    return stores.company_revenue_rollup(
        read_sales(spark, warehouse), read_stores(spark, warehouse), REPORT_DAYS
    )


COMPANY_REVENUE_ROLLUP_SQL = f"""
WITH owners AS (
    SELECT * FROM store
    QUALIFY row_number() OVER (PARTITION BY s_store_sk ORDER BY s_company_id NULLS LAST, s_division_id NULLS LAST) = 1)
SELECT CASE grouping(s_company_id, s_division_id, ss_store_sk)
           WHEN 0 THEN 'store' WHEN 1 THEN 'division' WHEN 3 THEN 'company' ELSE 'chain' END AS rollup_level,
       s_company_id AS company_id, s_division_id AS division_id, ss_store_sk AS store_sk,
       count(*) AS line_count, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM store_sales LEFT JOIN owners ON ss_store_sk = s_store_sk
WHERE {sold_in(REPORT_DAYS)} AND ss_net_paid IS NOT NULL
GROUP BY ROLLUP (s_company_id, s_division_id, ss_store_sk) HAVING count(*) > 0
"""


def revenue_by_store_version(spark: SparkSession, warehouse: str) -> DataFrame:
    """Attribute revenue to the SCD Type 2 store version in effect on the sale date."""
    return stores.revenue_by_store_version(
        read_sales(spark, warehouse), read_stores(spark, warehouse), TRADING_DAYS
    )


REVENUE_BY_STORE_VERSION_SQL = f"""
WITH sales AS (
    SELECT ss_store_sk, ss_net_paid, {SALE_DATE} AS sale_date,
           (SELECT min(s_store_id) FROM store WHERE s_store_sk = ss_store_sk) AS store_id
    FROM store_sales WHERE {sold_in(TRADING_DAYS)} AND ss_net_paid IS NOT NULL),
credited AS (
    SELECT *, (
        SELECT s_store_sk FROM store
        WHERE s_store_id = store_id AND s_store_sk IS NOT NULL
          AND sale_date BETWEEN s_rec_start_date AND coalesce(s_rec_end_date, sale_date)
        ORDER BY s_rec_start_date DESC, s_store_sk LIMIT 1) AS version_sk
    FROM sales WHERE store_id IS NOT NULL)
SELECT store_id, version_sk, count(*) AS line_count, count(*) FILTER (ss_store_sk <> version_sk) AS moved_count,
       sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM credited GROUP BY ALL
"""
