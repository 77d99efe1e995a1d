"""Approximate aggregates from mergeable sketches and samples. Shuffle size does not grow with sales volume."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from tillrank.functions.days import DayRange
from tillrank.ingest.summaries import save_summary
from tillrank.measures import select_sale_lines
from tillrank.reports.requests import DATE_RANGE_KEYS, expand_date_ranges
from tillrank.schemas import MONEY, MONEY_TOTAL
from tillrank.workspace import checkpoint

# 2**14 registers: at most 16 KB per HyperLogLog sketch, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Merge frequent-item sketches across this many tasks to avoid a single-task bottleneck.
_MERGE_TASKS = 256


def approx_distinct_per_store(sales: DataFrame) -> DataFrame:
    """Return each store's exact line count and approximate distinct counts of customers, items and tickets."""
    key_by_alias = {
        "customer_estimate": "customer_sk",
        "item_estimate": "item_sk",
        "ticket_estimate": "ticket_number",
    }
    estimates = [
        hll_sketch_estimate(_distinct_sketch(key)).alias(name)
        for name, key in key_by_alias.items()
    ]
    lines = select_sale_lines(sales, ["store_sk"], optional=list(key_by_alias.values()))
    return lines.groupBy("store_sk").agg(count("*").alias("line_count"), *estimates)


def save_daily_customers(sales: DataFrame, output_dir: str) -> DataFrame:
    """Write one customer sketch and line count per day, replacing the previous summary, and read them back."""
    daily_customers = (
        select_sale_lines(sales, ["sold_date_sk", "customer_sk"])
        .groupBy("sold_date_sk")
        .agg(
            count("*").alias("line_count"),
            _distinct_sketch("customer_sk").alias("customers"),
        )
    )
    return save_summary(daily_customers, output_dir)


def approx_customers_per_request(
    daily_customers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count lines and estimate distinct customers for each requested date range, using only the daily sketches."""
    per_range = (
        daily_customers.join(
            expand_date_ranges(daily_customers, requests), "sold_date_sk"
        )
        .groupBy(*DATE_RANGE_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )
    results = requests.join(per_range, DATE_RANGE_KEYS, "left").select(
        "request_id", "line_count", "customer_estimate"
    )
    return results.fillna(0, ["line_count", "customer_estimate"])


def approx_sale_quantiles(sales: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each store's median, 90th and 99th percentile of the amount paid per line.

    Each estimate is an observed amount whose rank is off by at most ``rank_error`` times the store's line count.
    """
    cents = (col("net_paid") * 100).cast("bigint")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        cents, list(probabilities.values()), math.ceil(1 / rank_error)
    )
    amounts = [
        (col("cents")[index] / 100).cast(MONEY).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return (
        select_sale_lines(sales, ["store_sk", "net_paid"])
        .groupBy("store_sk")
        .agg(count("*").alias("line_count"), quantiles.alias("cents"))
        .select("store_sk", "line_count", *amounts)
    )


def approx_most_sold_items(
    sales: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return heavy hitters (items on at least ``min_share`` of sale lines) with their estimated line counts.

    Estimates are off by at most ``error`` times the total line count, so false positives may have a share as low
    as ``min_share - 2 * error``. These bounds are deterministic, not probabilistic.
    """
    # A frequent-items sketch has a maximum error of 3.5 / capacity times its input row count.
    capacity = math.ceil(3.5 / error)
    shards = checkpoint(
        select_sale_lines(sales, ["item_sk"])
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_TASKS)).alias("shard"))
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k(item_sk, {capacity}, {capacity})").alias("top"),
        )
    )
    return (
        shards.select(inline("top"))
        .groupBy(col("item").alias("item_sk"))
        .agg(F.sum("count").alias("line_estimate"))
        .filter(
            col("line_estimate")
            >= shards.agg(F.sum("lines")).scalar() * (min_share - error)
        )
    )


def save_sales_sample(
    sales: DataFrame, days: DayRange, path: str, sampling_factor: int, seed: int
) -> DataFrame:
    """Write a Bernoulli sample of the sales that count towards store revenue to a new table and read it back.

    Each row is sampled with probability ``1 / sampling_factor``. The sample is reproducible given the same seed,
    input files and read settings.
    """
    population = sales.filter(days.holds("ss_sold_date_sk")).filter(
        "ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL"
    )
    population.sample(fraction=1 / sampling_factor, seed=seed).write.parquet(path)
    return sales.sparkSession.read.schema(sales.schema).parquet(path)


def sampled_store_revenue(sample: DataFrame, sampling_factor: int) -> DataFrame:
    """Count sampled lines per store and estimate its total revenue by scaling by ``sampling_factor``."""
    return sample.groupBy(col("ss_store_sk").alias("store_sk")).agg(
        count("*").alias("sampled_lines"),
        (F.sum("ss_net_paid") * sampling_factor)
        .cast(MONEY_TOTAL)
        .alias("net_paid_estimate"),
    )


def _distinct_sketch(key: str) -> Column:
    return hll_sketch_agg(key, DISTINCT_SKETCH_BITS)
