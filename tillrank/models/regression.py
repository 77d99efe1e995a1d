"""Least-squares linear regression using Spark's single-pass regression aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ln,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tillrank.functions.days import DayRange
from tillrank.measures import (
    get_min_floor_spaces,
    select_sale_lines,
    sum_revenue_by_store,
)
from tillrank.workspace import checkpoint


def fit_floor_space_revenue_model(
    sales: DataFrame, stores: DataFrame, date_range: DayRange
) -> DataFrame:
    """Regress revenue on floor space across all stores and return each store's actual and expected revenue."""
    store_metrics = checkpoint(
        get_min_floor_spaces(stores).join(
            sum_revenue_by_store(sales, date_range), "store_sk"
        )
    )
    coefficients = store_metrics.agg(
        _fit_linear_regression(col("net_paid"), col("floor_space"))
    ).scalar()
    return store_metrics.withColumn("line", coefficients).selectExpr(
        "store_sk",
        "floor_space",
        "net_paid",
        "line.slope AS slope",
        "line.intercept + line.slope * floor_space AS expected_net_paid",
    )


def item_price_elasticity(sales: DataFrame, min_lines: int = 10) -> DataFrame:
    """Regress log quantity on log price per item. At ``elasticity`` -2, a 1% discount sells 2% more per sale.

    Uses only lines with positive quantity and price, and only items sold at two or more distinct prices.
    """
    coefficients = _fit_linear_regression(ln("quantity"), ln("sales_price"))
    return (
        select_sale_lines(sales, ["item_sk", "quantity", "sales_price"])
        .filter("quantity > 0 AND sales_price > 0")
        .groupBy("item_sk")
        .agg(count("*").alias("line_count"), coefficients.alias("line"))
        .filter((col("line_count") >= min_lines) & col("line").isNotNull())
        .selectExpr(
            "item_sk",
            "line_count",
            "line.slope AS elasticity",
            "line.intercept AS intercept",
        )
    )


def _fit_linear_regression(y: Column, x: Column) -> Column:
    """Build an aggregate that returns a struct of ``slope`` and ``intercept``, or null if ``x`` is constant."""
    coefficients = struct(
        regr_slope(y, x).alias("slope"), regr_intercept(y, x).alias("intercept")
    )
    return when(F.min(x) < F.max(x), coefficients)
