"""Jobs that read pipe-delimited files and write ranking reports.

Each job parses only its required fields, in a single pass, and drops lines missing any of them. It writes
``output_path`` as a directory with one headerless tab-separated file, and fails fast if
that path exists or a limit is negative. It returns the written rows with their rank in ``place``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillrank.functions.days import DayRange
from tillrank.operators.ranking import first_per_key, validate_limits
from tillrank.reports import rankings
from tillrank.sources import files
from tillrank.sources.delimited import scan_with_line_order, scan_positional
from tillrank.sources.sales_files import (
    DAY_REVENUE_COLUMNS,
    FLOOR_SPACE_FIELDS,
    ITEM_UNIT_COLUMNS,
    STORE_REVENUE_COLUMNS,
    parse_sales_in_range,
)
from tillrank.sources.text_output import write_report
from tillrank.workspace import checkpoint


def lowest_revenue_stores(
    spark: SparkSession, k: int, start: int, end: int, sales_path: str, output_path: str
) -> DataFrame:
    """Report the K stores with the lowest revenue."""
    _validate_arguments(spark, output_path, k=k)
    days = DayRange(start, end)
    sales = parse_sales_in_range(
        spark.read.text(sales_path), days, STORE_REVENUE_COLUMNS
    )
    report = rankings.lowest_revenue_stores(sales, k, days)
    return _write_report_output(rankings.format_key_labels(report), output_path)


def slowest_items_in_top_stores(
    spark: SparkSession,
    m: int,
    n: int,
    start: int,
    end: int,
    sales_path: str,
    output_path: str,
) -> DataFrame:
    """Report the M least-sold items in each of the N stores that sold the most units."""
    _validate_arguments(spark, output_path, m=m, n=n)
    days = DayRange(start, end)
    sales = parse_sales_in_range(spark.read.text(sales_path), days, ITEM_UNIT_COLUMNS)
    report = rankings.slowest_items_in_top_stores(sales, m, n, days, one_pass=True)
    return _write_report_output(rankings.format_key_labels(report), output_path)


def top_revenue_days(
    spark: SparkSession, k: int, start: int, end: int, sales_path: str, output_path: str
) -> DataFrame:
    """Report the K days with the highest revenue including tax."""
    _validate_arguments(spark, output_path, k=k)
    days = DayRange(start, end)
    sales = parse_sales_in_range(spark.read.text(sales_path), days, DAY_REVENUE_COLUMNS)
    report = rankings.top_revenue_days(sales, k, days)
    return _write_report_output(rankings.format_key_labels(report), output_path)


def top_stores_lookup(
    spark: SparkSession,
    k: int,
    start: int,
    end: int,
    sales_path: str,
    store_path: str,
    output_path: str,
) -> DataFrame:
    """Report the K stores with the highest revenue, looking up floor space in a small store file.

    Stores are deduplicated by keeping their first line; if that line has no floor space, the store is excluded.
    """
    _validate_arguments(spark, output_path, k=k)
    days = DayRange(start, end)
    sales = parse_sales_in_range(
        spark.read.text(sales_path), days, STORE_REVENUE_COLUMNS
    )
    store_lines = scan_with_line_order(spark, store_path, FLOOR_SPACE_FIELDS)
    stores = first_per_key(store_lines, ["s_store_sk"], ["line_order"])
    return _write_report_output(
        rankings.top_stores_lookup(sales, stores, k, days), output_path
    )


def top_stores_all_listed(
    spark: SparkSession,
    k: int,
    start: int,
    end: int,
    sales_path: str,
    store_path: str,
    output_path: str,
) -> DataFrame:
    """Report the K listed stores with the highest revenue, using zero for stores without sales.

    The store files may be of any size. Duplicate stores use their minimum floor space.
    """
    _validate_arguments(spark, output_path, k=k)
    days = DayRange(start, end)
    sales = parse_sales_in_range(
        spark.read.text(sales_path), days, STORE_REVENUE_COLUMNS
    )
    stores = scan_positional(spark, store_path, FLOOR_SPACE_FIELDS)
    return _write_report_output(
        rankings.top_stores_all_listed(sales, stores, k, days), output_path
    )


def _validate_arguments(spark: SparkSession, output_path: str, **limits: int) -> None:
    validate_limits(**limits)
    files.require_path_absent(spark, output_path)


def _write_report_output(report: DataFrame, output_path: str) -> DataFrame:
    # Checkpoint the small ranked result so that later actions do not rescan the sales.
    report = checkpoint(report)
    write_report(report, output_path)
    return report
