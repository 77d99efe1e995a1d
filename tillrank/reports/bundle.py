"""Run all four ranking reports as a single resumable job."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillrank.functions.days import DayRange
from tillrank.measures import get_min_floor_spaces, sum_revenue_by_store
from tillrank.operators.fingerprints import fingerprint
from tillrank.operators.ranking import validate_limits
from tillrank.operators.unions import union_tagged
from tillrank.reports import rankings
from tillrank.schemas import MONEY_TOTAL
from tillrank.sources import files
from tillrank.sources.sales_files import ALL_REPORT_COLUMNS
from tillrank.sources.text_output import TAB, write_report
from tillrank.workspace import checkpoint

# Report name -> DDL schema of its output file.
REPORT_SCHEMAS = {
    "lowest_stores": "place bigint, store_sk bigint, total decimal(17,2)",
    "slowest_items": "place bigint, store_sk bigint, item_sk bigint, total bigint",
    "top_days": "place bigint, sold_date_sk int, total decimal(17,2)",
    "top_stores": "place bigint, store_sk bigint, floor_space int, total decimal(17,2)",
}


@dataclass(frozen=True)
class BundleSettings:
    """Report settings: ``k`` stores or days, ``m`` items in each of ``n`` stores. Top days use ``best_days``."""

    k: int
    m: int
    n: int
    days: DayRange
    best_days: DayRange

    def __post_init__(self):
        validate_limits(k=self.k, m=self.m, n=self.n)


def run_all_reports(
    sales: DataFrame, stores: DataFrame, settings: BundleSettings, output_dir: str
) -> DataFrame:
    """Write each report to ``output_dir/<report>``, then read them all back as one DataFrame.

    A report's directory only exists once it is complete, so a rerun computes just the missing reports. An output
    directory initialized with different settings, or different data in the columns the reports use, is rejected.
    """
    spark = sales.sparkSession
    k, days = settings.k, settings.days
    sales_in_range = sales.filter(
        days.holds("ss_sold_date_sk") | settings.best_days.holds("ss_sold_date_sk")
    )
    input_fingerprints = fingerprint(
        sales_in_range.select("ss_sold_date_sk", *ALL_REPORT_COLUMNS)
    ), fingerprint(get_min_floor_spaces(stores))
    files.claim_output_folder(
        spark,
        output_dir,
        "all_reports",
        k,
        settings.m,
        settings.n,
        *days,
        *settings.best_days,
        *input_fingerprints,
    )

    @cache
    def get_store_revenue() -> DataFrame:
        return checkpoint(sum_revenue_by_store(sales, days))

    builders = {
        "lowest_stores": lambda: rankings.rank_lowest_stores(get_store_revenue(), k),
        "slowest_items": lambda: rankings.slowest_items_in_top_stores(
            sales, settings.m, settings.n, days
        ),
        "top_days": lambda: rankings.top_revenue_days(sales, k, settings.best_days),
        "top_stores": lambda: rankings.rank_top_stores(
            get_store_revenue().join(get_min_floor_spaces(stores), "store_sk"), k
        ),
    }
    for name, build in builders.items():
        if not files.exists(spark, f"{output_dir}/{name}"):
            write_report(build(), f"{output_dir}/{name}", with_place=True)
    return read_all_reports(spark, output_dir)


def read_all_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union the reports in ``output_dir``. Columns missing from a report are null."""
    reports = {
        name: spark.read.csv(f"{output_dir}/{name}", schema, sep=TAB)
        for name, schema in REPORT_SCHEMAS.items()
    }
    return union_tagged(reports, "report").select(
        "report",
        "place",
        "store_sk",
        "item_sk",
        "sold_date_sk",
        "floor_space",
        col("total").cast(MONEY_TOTAL),
    )
