"""Store sales trends over time.

Sales are pre-aggregated by store and period, so each store's window partition has at most
one row per day in the requested range, regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    expr,
    lag,
    max_by,
    month,
    struct,
    when,
    year,
)

from tillrank.functions.days import (
    DayRange,
    hour_of_day,
    is_time_of_day,
    month_start,
    to_date,
    weekday_no,
)
from tillrank.measures import select_sale_lines, sum_sales_by_keys
from tillrank.operators.aggregates import sum_by_keys, roll_up_totals
from tillrank.operators.joins import join_lookup
from tillrank.operators.ranking import number_rows, top_k, top_per_group
from tillrank.reports.rankings import top_day_ordering
from tillrank.schemas import MONEY_TOTAL
from tillrank.workspace import checkpoint


def monthly_store_revenue(sales: DataFrame, days: DayRange) -> DataFrame:
    """Sum ``net_paid`` by ``store_sk`` and ``month``, where ``month`` is the first date of the month."""
    return _revenue_by_period(sales, days, "month", month_start("sold_date_sk"))


def monthly_store_rank_movement(sales: DataFrame, days: DayRange) -> DataFrame:
    """Return each store's monthly revenue rank and its change from the previous calendar month."""
    ranked = number_rows(
        monthly_store_revenue(sales, days), [desc("net_paid"), "store_sk"], ["month"]
    )
    store_window = Window.partitionBy("store_sk").orderBy("month")
    is_consecutive_month = lag("month").over(store_window) == add_months("month", -1)
    return ranked.select(
        (year("month") * 100 + month("month")).alias("sales_month"),
        "store_sk",
        "net_paid",
        "place",
        when(is_consecutive_month, lag("place").over(store_window)).alias(
            "previous_place"
        ),
    ).withColumn("places_gained", col("previous_place") - col("place"))


def store_year_over_year(sales: DataFrame, days: DayRange) -> DataFrame:
    """Return each store's yearly revenue and ``growth``, which is null unless prior-year revenue was positive."""
    yearly_revenue = _revenue_by_period(
        sales, days, "sales_year", year(to_date("sold_date_sk"))
    )
    prior_year_window = (
        Window.partitionBy("store_sk").orderBy("sales_year").rangeBetween(-1, -1)
    )
    growth_sql = "IF(previous_net_paid > 0, double(net_paid - previous_net_paid) / double(previous_net_paid), NULL)"
    return yearly_revenue.withColumn(
        "previous_net_paid", F.max("net_paid").over(prior_year_window)
    ).withColumn("growth", expr(growth_sql))


def rolling_store_revenue(
    sales: DataFrame, days: DayRange, window_days: int = 28
) -> DataFrame:
    """Return each store's daily revenue, with rolling revenue and trading days over the last ``window_days`` days."""
    rolling_window = (
        Window.partitionBy("store_sk")
        .orderBy("sold_date_sk")
        .rangeBetween(1 - window_days, 0)
    )
    return sum_sales_by_keys(
        sales, ["store_sk", "sold_date_sk"], "net_paid", days
    ).select(
        "*",
        F.sum("net_paid")
        .over(rolling_window)
        .cast(MONEY_TOTAL)
        .alias(f"net_paid_{window_days}_days"),
        count("*").over(rolling_window).alias("trading_days"),
    )


def top_days_per_store(sales: DataFrame, k: int, days: DayRange) -> DataFrame:
    """Return each store's top ``k`` days by revenue including tax, with each day's chain-wide rank.

    Sales with a null store key are included in the chain totals.
    """
    lines = select_sale_lines(
        sales, ["sold_date_sk", "net_paid_inc_tax"], days, optional=["store_sk"]
    )
    daily_totals = checkpoint(
        sum_by_keys(lines, ["store_sk", "sold_date_sk"], "net_paid_inc_tax")
    )
    chain_totals = roll_up_totals(daily_totals, ["sold_date_sk"], "net_paid_inc_tax")
    chain_ranks = top_k(
        chain_totals, days.day_count, top_day_ordering(), "chain_place"
    ).drop("net_paid_inc_tax")
    top_days = top_per_group(
        daily_totals.filter("store_sk IS NOT NULL"), ["store_sk"], k, top_day_ordering()
    )
    return join_lookup(top_days, chain_ranks, ["sold_date_sk"]).select(
        "store_sk", "place", "sold_date_sk", "net_paid_inc_tax", "chain_place"
    )


def peak_trading_hours(sales: DataFrame, days: DayRange) -> DataFrame:
    """Return the peak revenue hour (the earliest on a tie) and total revenue for each store and weekday."""
    hourly_revenue = (
        select_sale_lines(
            sales, ["store_sk", "sold_date_sk", "sold_time_sk", "net_paid"], days
        )
        .filter(is_time_of_day("sold_time_sk"))
        .groupBy(
            "store_sk",
            weekday_no("sold_date_sk").alias("weekday_no"),
            hour_of_day("sold_time_sk").alias("hour"),
        )
        .agg(F.sum("net_paid").alias("net_paid"))
    )
    return hourly_revenue.groupBy("store_sk", "weekday_no").agg(
        max_by("hour", struct("net_paid", -col("hour"))).alias("peak_hour"),
        F.max("net_paid").alias("peak_net_paid"),
        F.sum("net_paid").cast(MONEY_TOTAL).alias("net_paid"),
    )


def store_sales_gaps(sales: DataFrame, days: DayRange, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days without sales between two trading days of a store.

    Such gaps often indicate missing data, which understates the store's revenue in rankings.
    """
    trading_days = select_sale_lines(
        sales, ["store_sk", "sold_date_sk"], days
    ).distinct()
    previous_day = lag("sold_date_sk").over(
        Window.partitionBy("store_sk").orderBy("sold_date_sk")
    )
    return trading_days.select(
        "store_sk",
        (previous_day + 1).alias("first_date_sk"),
        (col("sold_date_sk") - 1).alias("last_date_sk"),
        (col("sold_date_sk") - previous_day - 1).alias("gap_days"),
    ).filter(col("gap_days") >= min_days)


def _revenue_by_period(
    sales: DataFrame, days: DayRange, period_col: str, period_expr: Column
) -> DataFrame:
    lines = select_sale_lines(sales, ["store_sk", "sold_date_sk", "net_paid"], days)
    return sum_by_keys(
        lines.withColumn(period_col, period_expr), ["store_sk", period_col], "net_paid"
    )
