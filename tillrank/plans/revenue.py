"""Query plans for revenue change decomposition and refund matching."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics import revenue
from tillrank.plans.fragments import sold_in
from tillrank.plans.standard import YEAR_2000, YEAR_2001
from tillrank.sources.warehouse import read_sales


def explain_revenue_change(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decompose each store's 2000 to 2001 revenue change into volume, price, new-item and lost-item effects."""
    return revenue.explain_revenue_change(
        read_sales(spark, warehouse), YEAR_2000, YEAR_2001
    )


EXPLAIN_REVENUE_CHANGE_SQL = f"""
WITH items AS (
    SELECT ss_store_sk AS store_sk, ss_item_sk,
           sum(if({sold_in(YEAR_2000)}, ss_quantity, 0)) AS units_before,
           sum(if({sold_in(YEAR_2001)}, ss_quantity, 0)) AS units_after,
           sum(if({sold_in(YEAR_2000)}, ss_net_paid, 0)) AS paid_before,
           sum(if({sold_in(YEAR_2001)}, ss_net_paid, -ss_net_paid)) AS change
    FROM store_sales
    WHERE ({sold_in(YEAR_2000)} OR {sold_in(YEAR_2001)})
      AND ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL AND ss_net_paid IS NOT NULL
    GROUP BY ALL),
split AS (SELECT *, (units_after - units_before) * paid_before::DOUBLE / units_before AS volume FROM items)
SELECT store_sk, sum(change)::DECIMAL(17,2) AS net_paid_change,
       sum(if(units_before > 0 AND units_after > 0, volume, 0)) AS volume_effect,
       sum(if(units_before > 0 AND units_after > 0, change - volume, 0)) AS price_effect,
       sum(if(units_before <= 0 AND units_after > 0, change, 0))::DECIMAL(17,2) AS new_item_effect,
       sum(if(units_before > 0 AND units_after <= 0, change, 0))::DECIMAL(17,2) AS lost_item_effect,
       sum(if(units_before <= 0 AND units_after <= 0, change, 0))::DECIMAL(17,2) AS other_effect
FROM split GROUP BY store_sk
"""


def match_refunds_to_purchases(spark: SparkSession, warehouse: str) -> DataFrame:
    """Match each refund to its most likely original purchase across all stores."""
    return revenue.match_refunds_to_purchases(read_sales(spark, warehouse))


MATCH_REFUNDS_TO_PURCHASES_SQL = """
WITH refunds AS (SELECT *, row_number() OVER () AS refund_no FROM store_sales WHERE ss_quantity < 0),
purchases AS (SELECT * FROM store_sales WHERE ss_quantity > 0)
SELECT r.ss_ticket_number AS ticket_number, r.ss_item_sk AS item_sk, r.ss_customer_sk AS customer_sk,
       r.ss_store_sk AS store_sk, r.ss_sold_date_sk AS sold_date_sk, r.ss_net_paid AS net_paid,
       p.ss_sold_date_sk AS purchase_date_sk, p.ss_ticket_number AS purchase_ticket_number,
       p.ss_store_sk AS purchase_store_sk
FROM refunds r LEFT JOIN purchases p
  ON p.ss_customer_sk = r.ss_customer_sk AND p.ss_item_sk = r.ss_item_sk AND p.ss_sold_date_sk <= r.ss_sold_date_sk
QUALIFY row_number() OVER (
    PARTITION BY refund_no
    ORDER BY p.ss_sold_date_sk DESC, p.ss_ticket_number DESC NULLS LAST, p.ss_store_sk NULLS LAST) = 1
"""
