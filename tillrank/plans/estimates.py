"""Plans for approximate analytics based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics import assortments, bootstrap, estimates
from tillrank.plans.standard import (
    BOOTSTRAP_TRIALS,
    REPORT_DAYS,
    SAMPLE_ONE_IN,
    SAMPLE_SEED,
    K,
)
from tillrank.sources.warehouse import read_sales, read_table
from tillrank.workspace import make_unique_path


def approx_distinct_per_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the number of distinct customers, items and tickets per store."""
    return estimates.approx_distinct_per_store(read_sales(spark, warehouse))


def approx_customers_per_request(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save daily customer sketches, and estimate distinct customers per requested date range from them alone."""
    sketches = estimates.save_daily_customers(
        read_sales(spark, warehouse), make_unique_path(spark, "daily-customers")
    )
    return estimates.approx_customers_per_request(
        sketches, read_table(spark, warehouse, "report_requests")
    )


def approx_sale_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amount paid per line item in each store."""
    return estimates.approx_sale_quantiles(read_sales(spark, warehouse))


def approx_most_sold_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the most frequent items by number of sales rows, with approximate counts."""
    return estimates.approx_most_sold_items(read_sales(spark, warehouse))


def sampled_store_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save a 10% sample of the sales, and estimate each store's revenue from it."""
    sales = read_sales(spark, warehouse)
    path = make_unique_path(spark, "sample")
    sample = estimates.save_sales_sample(
        sales, REPORT_DAYS, path, SAMPLE_ONE_IN, SAMPLE_SEED
    )
    return estimates.sampled_store_revenue(sample, SAMPLE_ONE_IN)


def approx_store_assortment_overlap(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the overlap in items sold for each pair of stores."""
    return assortments.approx_store_assortment_overlap(read_sales(spark, warehouse))


def most_similar_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each store's K nearest neighbours by assortment similarity, with all other stores as candidates."""
    return assortments.most_similar_stores(read_sales(spark, warehouse), K)


def store_rank_confidence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bootstrap each store's tickets to estimate its probability of ranking in the bottom K by revenue."""
    return bootstrap.store_rank_confidence(
        read_sales(spark, warehouse), K, REPORT_DAYS, BOOTSTRAP_TRIALS, SAMPLE_SEED
    )
