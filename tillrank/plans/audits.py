"""Data quality audits for dropped rows, double counting and discrepancies between rankings."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics import audits
from tillrank.plans.fragments import ITEM_UNITS, sold_in
from tillrank.plans.standard import REPORT_DAYS
from tillrank.sources.warehouse import read_sales, read_stores
from tillrank.workspace import make_unique_path


def compare_null_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare how null handling in the file job and the SQL report affects store rankings by quantity sold."""
    return audits.compare_null_rules(read_sales(spark, warehouse), REPORT_DAYS)


COMPARE_NULL_RULES_SQL = f"""
WITH lenient AS (
    SELECT ss_store_sk AS store_sk, sum(ss_quantity)::BIGINT AS sql_quantity,
           row_number() OVER (ORDER BY sum(ss_quantity) DESC NULLS LAST, ss_store_sk NULLS FIRST) AS sql_place
    FROM store_sales WHERE {sold_in(REPORT_DAYS)} GROUP BY ss_store_sk),
complete AS (
    SELECT store_sk, sum(quantity)::BIGINT AS strict_quantity,
           row_number() OVER (ORDER BY sum(quantity) DESC, store_sk) AS strict_place
    FROM {ITEM_UNITS} GROUP BY store_sk)
SELECT *, coalesce(sql_quantity = strict_quantity AND sql_place = strict_place, false) AS agrees
FROM lenient LEFT JOIN complete USING (store_sk)
"""


def compare_join_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare revenue per store across three ways of joining sales to stores."""
    return audits.compare_join_rules(
        read_sales(spark, warehouse), read_stores(spark, warehouse), REPORT_DAYS
    )


COMPARE_JOIN_RULES_SQL = f"""
WITH sales AS (SELECT * FROM store_sales WHERE {sold_in(REPORT_DAYS)}),
stores AS (
    SELECT store_sk,
           (SELECT count(*) FROM store WHERE s_store_sk = store_sk) AS listed_rows,
           (SELECT count(s_floor_space) > 0 FROM store WHERE s_store_sk = store_sk) AS is_sized,
           (SELECT sum(ss_net_paid)::DECIMAL(17,2) FROM sales WHERE ss_store_sk = store_sk) AS total
    FROM (SELECT ss_store_sk AS store_sk FROM sales UNION SELECT s_store_sk FROM store) WHERE store_sk IS NOT NULL)
SELECT store_sk, listed_rows, (total * nullif(listed_rows, 0))::DECIMAL(17,2) AS joined_net_paid,
       CASE WHEN is_sized THEN total END AS lookup_net_paid,
       CASE WHEN is_sized THEN coalesce(total, 0) END AS zero_filled_net_paid,
       coalesce(joined_net_paid = lookup_net_paid AND lookup_net_paid = zero_filled_net_paid, false) AS agrees
FROM stores
"""


def revenue_coverage_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarise which sales a store ranking with floor space includes, and why the rest are excluded."""
    return audits.revenue_coverage_audit(
        read_sales(spark, warehouse), read_stores(spark, warehouse), REPORT_DAYS
    )


REVENUE_COVERAGE_AUDIT_SQL = f"""
WITH judged AS (
    SELECT *,
           CASE WHEN ss_sold_date_sk IS NULL THEN 'no_day'
                WHEN NOT {sold_in(REPORT_DAYS)} THEN 'outside_range'
                WHEN ss_store_sk IS NULL THEN 'no_store'
                WHEN ss_net_paid IS NULL THEN 'no_amount'
                WHEN NOT EXISTS (FROM store WHERE s_store_sk = ss_store_sk) THEN 'unlisted_store'
                WHEN NOT EXISTS (FROM store WHERE s_store_sk = ss_store_sk AND s_floor_space IS NOT NULL)
                    THEN 'no_floor_space'
                ELSE 'counted' END AS outcome
    FROM store_sales)
SELECT outcome, count(*) AS line_count, count(DISTINCT ss_store_sk) AS store_count,
       sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM judged GROUP BY ALL
"""


def sales_amount_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the sales rows with inconsistent amounts, and count validation failures per store and rule."""
    return audits.sales_amount_audit(
        read_sales(spark, warehouse), make_unique_path(spark, "failing-sales")
    )


SALES_AMOUNT_AUDIT_SQL = """
WITH checks(store_sk, rule_name, holds) AS (
    SELECT ss_store_sk, 'ext_sales_price', ss_ext_sales_price = ss_quantity * ss_sales_price FROM store_sales
    UNION ALL SELECT ss_store_sk, 'net_paid', ss_net_paid = ss_ext_sales_price - ss_coupon_amt FROM store_sales
    UNION ALL SELECT ss_store_sk, 'net_paid_inc_tax', ss_net_paid_inc_tax = ss_net_paid + ss_ext_tax FROM store_sales
    UNION ALL SELECT ss_store_sk, 'net_profit', ss_net_profit = ss_net_paid - ss_ext_wholesale_cost FROM store_sales)
SELECT store_sk, rule_name, count(*) FILTER (holds) AS passed_count, count(*) FILTER (NOT holds) AS failed_count,
       count(*) FILTER (holds IS NULL) AS unchecked_count
FROM checks GROUP BY ALL
"""


def repeated_sales_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure how much duplicate sales rows inflate each store's revenue."""
    return audits.repeated_sales_audit(read_sales(spark, warehouse))


REPEATED_SALES_AUDIT_SQL = """
WITH signed AS (
    SELECT *, 1 AS sign FROM store_sales UNION ALL SELECT DISTINCT *, -1 FROM store_sales)
SELECT ss_store_sk AS store_sk, count(*) FILTER (sign = 1) AS line_count, sum(sign)::BIGINT AS surplus_count,
       coalesce(sum(ss_net_paid) FILTER (sign = 1), 0)::DECIMAL(17,2) AS net_paid,
       coalesce(sum(ss_net_paid * sign), 0)::DECIMAL(17,2) AS surplus_net_paid
FROM signed GROUP BY ss_store_sk
"""
