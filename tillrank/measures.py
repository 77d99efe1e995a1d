"""Sales filters, projections and aggregations shared across jobs.

Downstream code uses unprefixed column names: ``ss_store_sk`` and ``s_store_sk`` both become ``store_sk``.
Duplicate rows and negative amounts (refunds) are always included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillrank.functions.days import DayRange
from tillrank.operators.aggregates import sum_by_keys


def all_not_null(columns: Sequence[str], prefix: str = "ss_") -> Column:
    """Build a predicate that all ``columns`` are non-null. Unlike ``dropna``, it is pushed down to Parquet."""
    return expr(
        " AND ".join(f"{prefix}{name} IS NOT NULL" for name in columns) or "true"
    )


def filter_complete_sales(
    sales: DataFrame, required: Sequence[str], date_range: DayRange | None = None
) -> DataFrame:
    """Return sales with no nulls in the ``required`` columns, optionally limited to ``date_range``."""
    is_complete = all_not_null(required)
    return sales.filter(
        is_complete
        if date_range is None
        else date_range.holds("ss_sold_date_sk") & is_complete
    )


def select_sale_lines(
    sales: DataFrame,
    required: Sequence[str],
    date_range: DayRange | None = None,
    optional: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select columns from :func:`filter_complete_sales` and strip their prefix; ``keep`` columns pass through."""
    select_exprs = [f"ss_{name} AS {name}" for name in (*required, *optional)]
    return filter_complete_sales(sales, required, date_range).selectExpr(
        *keep, *select_exprs
    )


def select_store_rows(
    stores: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select store columns and strip their prefix, dropping rows with a null in any ``required`` column."""
    select_exprs = [f"s_{name} AS {name}" for name in (*required, *optional)]
    return stores.filter(all_not_null(required, "s_")).selectExpr(*select_exprs)


def sum_sales_by_keys(
    sales: DataFrame,
    keys: Sequence[str],
    measure: str,
    date_range: DayRange | None = None,
) -> DataFrame:
    """Sum ``measure`` by ``keys``, excluding sales with a null key or measure."""
    return sum_by_keys(
        select_sale_lines(sales, [*keys, measure], date_range), keys, measure
    )


def sum_revenue_by_store(sales: DataFrame, date_range: DayRange) -> DataFrame:
    """Sum ``net_paid`` by ``store_sk``."""
    return sum_sales_by_keys(sales, ["store_sk"], "net_paid", date_range)


def sum_revenue_by_day(sales: DataFrame, date_range: DayRange) -> DataFrame:
    """Sum ``net_paid_inc_tax`` by ``sold_date_sk``, including sales with a null store key."""
    return sum_sales_by_keys(sales, ["sold_date_sk"], "net_paid_inc_tax", date_range)


def item_units(sales: DataFrame, date_range: DayRange) -> DataFrame:
    """Sum ``quantity`` by ``store_sk`` and ``item_sk``."""
    return sum_sales_by_keys(sales, ["store_sk", "item_sk"], "quantity", date_range)


def sum_units_by_store(units: DataFrame) -> DataFrame:
    """Sum the ``quantity`` of sale lines or item totals into ``store_quantity`` per ``store_sk``."""
    return units.groupBy("store_sk").agg(F.sum("quantity").alias("store_quantity"))


def get_min_floor_spaces(stores: DataFrame) -> DataFrame:
    """Return the minimum ``floor_space`` per ``store_sk``, omitting stores that have none."""
    floor_spaces = select_store_rows(stores, ["store_sk", "floor_space"])
    return floor_spaces.groupBy("store_sk").agg(
        F.min("floor_space").alias("floor_space")
    )
