"""Query plans for store and item models."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.models import imputation, peers, regression, seasons
from tillrank.plans.fragments import FLOOR_SPACES, STORE_REVENUE
from tillrank.plans.standard import HISTORY, REPORT_DAYS, M
from tillrank.sources.warehouse import read_sales, read_stores


def floor_space_revenue_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Regress revenue on floor space and return actual and predicted revenue per store."""
    sales = read_sales(spark, warehouse)
    stores = read_stores(spark, warehouse)
    return regression.fit_floor_space_revenue_model(sales, stores, REPORT_DAYS)


FLOOR_SPACE_REVENUE_MODEL_SQL = f"""
SELECT store_sk, floor_space, net_paid,
       CASE WHEN count(DISTINCT floor_space) OVER () > 1 THEN regr_slope(net_paid, floor_space) OVER () END AS slope,
       avg(net_paid) OVER () + slope * (floor_space - avg(floor_space) OVER ()) AS expected_net_paid
FROM {STORE_REVENUE} JOIN {FLOOR_SPACES} USING (store_sk)
"""


def item_price_elasticity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate each item's price elasticity from the quantity and price of its sale lines."""
    return regression.item_price_elasticity(read_sales(spark, warehouse))


ITEM_PRICE_ELASTICITY_SQL = """
SELECT ss_item_sk AS item_sk, count(*) AS line_count,
       regr_slope(ln(ss_quantity), ln(ss_sales_price)) AS elasticity,
       regr_intercept(ln(ss_quantity), ln(ss_sales_price)) AS intercept
FROM store_sales WHERE ss_item_sk IS NOT NULL AND ss_quantity > 0 AND ss_sales_price > 0
GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT ss_sales_price) > 1
"""


def season_adjusted_store_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Adjust each store's revenue for monthly seasonality."""
    return seasons.deseasonalize_store_revenue(
        read_sales(spark, warehouse), REPORT_DAYS
    )


def forecast_store_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return forecast and actual weekly revenue per store for the year after the report period."""
    return seasons.forecast_store_revenue(read_sales(spark, warehouse), HISTORY)


def estimate_missing_net_paid(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate net paid for sale lines where it is missing and for lines after the report period."""
    return imputation.estimate_missing_net_paid(
        read_sales(spark, warehouse), HISTORY.end
    )


def predict_missing_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict the store for tickets where it is missing and for tickets after the report period."""
    return imputation.predict_missing_store(read_sales(spark, warehouse), HISTORY.end)


def store_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Segment stores by their time-of-day sales profile."""
    return peers.segment_stores(read_sales(spark, warehouse))


def suggest_replacement_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recommend best sellers from similar stores to replace each store's M slowest-selling items."""
    sales = read_sales(spark, warehouse)
    return peers.suggest_replacement_items(
        sales, peers.segment_stores(sales), M, REPORT_DAYS
    )
