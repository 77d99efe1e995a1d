"""Pre-aggregated summary tables that reports can query instead of the raw sales."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillrank.functions.days import DayRange
from tillrank.measures import select_sale_lines
from tillrank.operators.aggregates import roll_up_totals
from tillrank.sources import files

DAILY_KEYS = ["sold_date_sk", "store_sk"]
DAILY_MEASURES = ["quantity", "net_paid", "net_paid_inc_tax"]

_VERSION_DIGITS = 9


def save_summary(summary: DataFrame, table_dir: str) -> DataFrame:
    """Atomically replace the table at ``table_dir`` with ``summary`` and read it back.

    The summary is written to a hidden staging directory, then published as the partition ``copy=<number>``.
    The previous version is removed only afterwards, so it can be an input to the new one, and a failure at any
    point leaves a complete version for :func:`read_summary`. Other files in the directory are left untouched.
    """
    spark = summary.sparkSession
    previous_paths = _copies(spark, table_dir)
    version = int(previous_paths[-1].rpartition("=")[2]) + 1 if previous_paths else 1
    staging_dir = f"{table_dir}/.draft-{uuid.uuid4().hex}"
    summary.write.parquet(staging_dir)
    files.publish(spark, staging_dir, f"{table_dir}/copy={version:0{_VERSION_DIGITS}d}")
    for path in previous_paths:
        files.unpublish_folder(spark, path)
    return read_summary(spark, table_dir)


def read_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest version of the summary at ``table_dir``."""
    version_paths = _copies(spark, table_dir)
    if not version_paths:
        raise FileNotFoundError(f"no summary has been saved at {table_dir}")
    return spark.read.parquet(files.escape_glob(version_paths[-1]))


def _copies(spark: SparkSession, table_dir: str) -> list[str]:
    return files.glob_paths(spark, table_dir, "copy=" + "[0-9]" * _VERSION_DIGITS)


def daily_store_summary(sales: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and revenue by day and store. Null keys are kept, so no sale is dropped."""
    lines = select_sale_lines(sales, [], optional=DAILY_KEYS + DAILY_MEASURES)
    sums = [F.sum(measure).alias(measure) for measure in DAILY_MEASURES]
    return lines.groupBy(*DAILY_KEYS).agg(count("*").alias("line_count"), *sums)


def add_up_daily_summaries(parts: DataFrame) -> DataFrame:
    """Merge partial daily summaries into one row per day and store."""
    return roll_up_totals(parts, DAILY_KEYS, "line_count", *DAILY_MEASURES)


def totals_from_summary(
    summary: DataFrame, key: str, measure: str, day_range: DayRange
) -> DataFrame:
    """Sum ``measure`` by store or day over ``day_range``, using the daily summary instead of the raw sales."""
    return roll_up_totals(
        summary.filter(day_range.holds("sold_date_sk")).dropna(subset=[key, measure]),
        [key],
        measure,
    )
