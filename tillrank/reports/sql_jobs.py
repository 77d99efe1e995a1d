"""File-based SQL report jobs. Each reads pipe-delimited text and writes one tab-separated report.

These follow SQL null semantics, whereas ``file_jobs`` drops incomplete sales. ``output_path`` must not exist.
"""

from pyspark.sql import DataFrame, SparkSession

from tillrank.reports import statements
from tillrank.schemas import STORE, STORE_SALES
from tillrank.sources import files
from tillrank.sources.delimited import scan_delimited
from tillrank.sources.text_output import write_report
from tillrank.workspace import checkpoint


def lowest_revenue_stores(
    spark: SparkSession, k: int, start: int, end: int, sales_path: str, output_path: str
) -> DataFrame:
    """Report the K stores with the lowest revenue using SQL. Null totals sort first."""
    register_files(spark, sales_path)
    return _write_report_output(
        statements.lowest_revenue_stores(spark, k, start, end), output_path
    )


def slowest_items_in_top_stores(
    spark: SparkSession,
    m: int,
    n: int,
    start: int,
    end: int,
    sales_path: str,
    output_path: str,
) -> DataFrame:
    """Report the M least-sold items in the N busiest stores using SQL. A null store key can occupy a rank."""
    register_files(spark, sales_path)
    return _write_report_output(
        statements.slowest_items_in_top_stores(spark, m, n, start, end), output_path
    )


def top_revenue_days(
    spark: SparkSession, k: int, start: int, end: int, sales_path: str, output_path: str
) -> DataFrame:
    """Report the K days with the highest revenue including tax using SQL. Null totals sort last."""
    register_files(spark, sales_path)
    return _write_report_output(
        statements.top_revenue_days(spark, k, start, end), output_path
    )


def top_stores(
    spark: SparkSession,
    k: int,
    start: int,
    end: int,
    sales_path: str,
    store_path: str,
    output_path: str,
) -> DataFrame:
    """Report the top K stores by revenue, with floor space, using SQL. Duplicate store rows double-count sales."""
    register_files(spark, sales_path, store_path)
    return _write_report_output(
        statements.top_stores(spark, k, start, end), output_path
    )


def register_files(
    spark: SparkSession, sales_path: str, store_path: str | None = None
) -> None:
    """Register text files as temp views under the default table names used by the SQL statements."""
    stores = scan_delimited(spark, store_path, STORE) if store_path else None
    statements.register_tables(scan_delimited(spark, sales_path, STORE_SALES), stores)


def _write_report_output(report: DataFrame, output_path: str) -> DataFrame:
    files.require_path_absent(report.sparkSession, output_path)
    report = checkpoint(report)
    write_report(report, output_path)
    return report
