"""The ranking reports as parameterised SQL statements, with SQL null semantics.

The statements are loaded from ``sql/``. They run on any catalog table or view with the sales or store
columns, such as temp views from :func:`register_tables` or external tables from ``sources.catalog``.
Limits, dates and table names are bound as parameters, never interpolated into the SQL.
"""

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillrank.operators.ranking import validate_limits

SALES_TABLE = "store_sales"
STORE_TABLE = "store"

# LIMIT takes a 32-bit integer. The clause is omitted for larger limits to avoid truncating the result early.
_MAX_LIMIT = 2**31 - 1


def register_tables(sales: DataFrame, stores: DataFrame | None = None) -> None:
    """Register DataFrames as temp views under the default table names used by the SQL statements."""
    sales.createOrReplaceTempView(SALES_TABLE)
    if stores is not None:
        stores.createOrReplaceTempView(STORE_TABLE)


def lowest_revenue_stores(
    spark: SparkSession, k: int, start: int, end: int, sales_table: str = SALES_TABLE
) -> DataFrame:
    """Return the K stores with the lowest revenue. Null totals sort first."""
    return _run(
        spark,
        "lowest_revenue_stores",
        {"k": k},
        start=start,
        end=end,
        sales=sales_table,
    )


def slowest_items_in_top_stores(
    spark: SparkSession,
    m: int,
    n: int,
    start: int,
    end: int,
    sales_table: str = SALES_TABLE,
) -> DataFrame:
    """Return the M least-sold items in the N busiest stores. A null store key can occupy one of the N ranks."""
    return _run(
        spark,
        "slowest_items_in_top_stores",
        {"m": m, "n": n},
        start=start,
        end=end,
        sales=sales_table,
    )


def top_revenue_days(
    spark: SparkSession, k: int, start: int, end: int, sales_table: str = SALES_TABLE
) -> DataFrame:
    """Return the K days with the highest revenue including tax. Null totals sort last."""
    return _run(
        spark, "top_revenue_days", {"k": k}, start=start, end=end, sales=sales_table
    )


def top_stores(
    spark: SparkSession,
    k: int,
    start: int,
    end: int,
    sales_table: str = SALES_TABLE,
    store_table: str = STORE_TABLE,
) -> DataFrame:
    """Return the top K stores by revenue with their floor space. Duplicate store rows double-count sales."""
    return _run(
        spark,
        "top_stores",
        {"k": k},
        start=start,
        end=end,
        sales=sales_table,
        stores=store_table,
    )


def _run(
    spark: SparkSession,
    query_name: str,
    limits: dict[str, int],
    **parameters: int | str,
) -> DataFrame:
    validate_limits(**limits)
    template = (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    query = re.sub(
        r"LIMIT :(\w+)",
        lambda match: match[0] if limits[match[1]] <= _MAX_LIMIT else "",
        template,
    )
    return spark.sql(query, args=parameters | limits)
