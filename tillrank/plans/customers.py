"""Plans for customer, ticket, promotion and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics import baskets, customers
from tillrank.plans.fragments import sold_in
from tillrank.plans.standard import REPORT_DAYS, K
from tillrank.sources.warehouse import read_sales

_TICKET_ITEMS = """(
    SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item
    FROM store_sales WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL)"""


def top_customers_per_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top K customers by spend in each store."""
    return customers.top_customers_per_store(
        read_sales(spark, warehouse), K, REPORT_DAYS
    )


TOP_CUSTOMERS_PER_STORE_SQL = f"""
SELECT ss_store_sk AS store_sk,
       row_number() OVER (PARTITION BY ss_store_sk ORDER BY sum(ss_net_paid) DESC, ss_customer_sk) AS place,
       ss_customer_sk AS customer_sk, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid,
       count(DISTINCT ss_ticket_number) AS ticket_count, max(ss_sold_date_sk) AS last_date_sk
FROM store_sales
WHERE {sold_in(REPORT_DAYS)} AND ss_store_sk IS NOT NULL AND ss_customer_sk IS NOT NULL AND ss_net_paid IS NOT NULL
GROUP BY ss_store_sk, ss_customer_sk QUALIFY place <= {K}
"""


def promotion_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank all promotions by profit, with their revenue, discounts and distinct store and item counts."""
    return customers.promotion_ranking(read_sales(spark, warehouse))


PROMOTION_RANKING_SQL = """
SELECT ss_promo_sk AS promo_sk, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid,
       sum(ss_ext_discount_amt)::DECIMAL(17,2) AS discount, sum(ss_net_profit)::DECIMAL(17,2) AS net_profit,
       count(DISTINCT ss_store_sk) AS store_count, count(DISTINCT ss_item_sk) AS item_count,
       row_number() OVER (ORDER BY sum(ss_net_profit) DESC NULLS LAST, ss_promo_sk) AS place
FROM store_sales WHERE ss_promo_sk IS NOT NULL GROUP BY ss_promo_sk
"""


def ticket_statistics_per_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each store's ticket count, mean lines per ticket, and exact median and maximum ticket value."""
    return customers.ticket_statistics_per_store(read_sales(spark, warehouse))


TICKET_STATISTICS_PER_STORE_SQL = """
WITH tickets AS (
    SELECT ss_store_sk AS store_sk, ss_ticket_number, count(*) AS lines, sum(ss_net_paid)::DECIMAL(17,2) AS paid
    FROM store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_ticket_number IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY ALL)
SELECT store_sk, count(*) AS ticket_count, avg(lines) AS mean_lines,
       list(paid ORDER BY paid)[(count(*) + 1) // 2] AS median_value, max(paid) AS max_value
FROM tickets GROUP BY store_sk
"""


def household_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group customers into households by shared addresses, and compute revenue per household."""
    return customers.household_revenue(read_sales(spark, warehouse))


def items_bought_together(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the co-occurrence count and lift of item pairs bought on the same ticket."""
    return baskets.items_bought_together(read_sales(spark, warehouse))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH sold AS (SELECT *, count(*) OVER (PARTITION BY item) AS tickets FROM {_TICKET_ITEMS})
SELECT a.item AS item_a, b.item AS item_b, count(*) AS shared_tickets, a.tickets AS tickets_a, b.tickets AS tickets_b,
       count(*) * (SELECT count(DISTINCT ticket) FROM sold) / (a.tickets * b.tickets) AS lift
FROM sold AS a JOIN sold AS b ON a.ticket = b.ticket AND a.item < b.item
GROUP BY a.item, b.item, a.tickets, b.tickets HAVING count(*) >= 3
"""


def item_copurchase_rank(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each item's centrality in the co-purchase graph."""
    return baskets.item_copurchase_rank(read_sales(spark, warehouse))


def frequent_item_sets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find all frequent itemsets of any size, treating each ticket as a transaction."""
    return baskets.frequent_item_sets(read_sales(spark, warehouse))
