"""Multiplicative seasonal models: revenue is a per-store level times a chain-wide seasonal factor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    median,
    pmod,
    posexplode,
)

from tillrank.analytics.trends import monthly_store_revenue
from tillrank.functions.days import DayRange
from tillrank.measures import select_sale_lines
from tillrank.models.closures import has_closed
from tillrank.operators.aggregates import sum_by_keys
from tillrank.schemas import MONEY_TOTAL
from tillrank.workspace import checkpoint

WEEKS_PER_YEAR = 52
# Average a new store's revenue over at least this many weeks so that one large ticket cannot inflate its level.
MIN_WEEKS_OPEN = 26
# Weeks with chain revenue above this multiple of the median are outliers, e.g. from a reloaded day.
SPIKE_THRESHOLD = 3


def deseasonalize_store_revenue(
    sales: DataFrame, date_range: DayRange, iterations: int = 10
) -> DataFrame:
    """Estimate seasonally adjusted monthly revenue, so that stores open in different months are comparable.

    Store levels and month factors are fitted alternately to the positive monthly totals (iterative
    proportional fitting), starting from factors of 1.
    """
    # Each store's cells array and the factor map hold at most one entry per month in the range.
    store_revenue = checkpoint(
        monthly_store_revenue(sales, date_range)
        .filter("net_paid > 0")
        .groupBy("store_sk")
        .agg(
            count("*").alias("month_count"),
            F.sum("net_paid").cast(MONEY_TOTAL).alias("net_paid"),
            expr(
                "sort_array(collect_list(struct(month, double(net_paid) AS revenue)))"
            ).alias("cells"),
        )
    )
    levels = store_revenue.withColumn("level", expr("double(net_paid) / month_count"))
    for _ in range(iterations - 1):
        levels = store_revenue.withColumn(
            "factors", _estimate_month_factors(levels)
        ).selectExpr(
            *store_revenue.columns,
            "net_paid / aggregate(cells, 0D, (total, cell) -> total + factors[cell.month]) AS level",
        )
    mean_factor_sql = "aggregate(map_values(factors), 0D, (total, factor) -> total + factor) / size(factors)"
    return levels.withColumn("factors", _estimate_month_factors(levels)).selectExpr(
        "store_sk",
        "month_count",
        "net_paid",
        f"level * {mean_factor_sql} AS monthly_level",
    )


def _estimate_month_factors(levels: DataFrame) -> Column:
    """Return a map from each month to its revenue divided by the summed levels of its contributing stores."""
    store_months = levels.selectExpr("level", "inline(cells)")
    month_factors = store_months.groupBy("month").agg(
        expr("sum(revenue) / sum(level) AS factor")
    )
    return checkpoint(
        month_factors.coalesce(1).selectExpr(
            "map_from_entries(collect_list(struct(month, factor)))"
        )
    ).scalar()


def forecast_store_revenue(sales: DataFrame, history: DayRange) -> DataFrame:
    """Forecast revenue for the 52 weeks after ``history`` for each store with sales in its last 52 weeks.

    The forecast is the store's level in that final year times the chain's seasonal factor for the week, or 0
    for a store detected as closed. Later sales never leak into the forecast; they only populate ``net_paid``,
    the actual revenue used for evaluation.
    """
    extended_range = DayRange(history.start, history.end + 7 * WEEKS_PER_YEAR)
    lines = select_sale_lines(
        sales, ["store_sk", "sold_date_sk", "net_paid"], extended_range
    )
    # Week 0 is the first forecast week; historical weeks have negative offsets.
    week_offset = floor((col("sold_date_sk") - history.end - 1) / 7).cast("int")
    weekly_revenue = checkpoint(
        sum_by_keys(
            lines.withColumn("week", week_offset), ["store_sk", "week"], "net_paid"
        )
    )
    weekly_history = weekly_revenue.filter("week < 0")
    forecasts = (
        _estimate_store_levels(
            weekly_history, _estimate_week_factors(weekly_history, history.day_count)
        )
        .select(
            "store_sk", "level", posexplode("factors.usual").alias("week", "factor")
        )
        .join(weekly_revenue, ["store_sk", "week"], "left")
    )
    return forecasts.select(
        "store_sk",
        (col("week") + 1).alias("week_no"),
        coalesce("net_paid", lit(0)).cast(MONEY_TOTAL).alias("net_paid"),
        (col("level") * col("factor")).alias("forecast"),
    )


def _estimate_week_factors(weekly_history: DataFrame, history_days: int) -> DataFrame:
    """Return one row with two arrays of 52 weekly seasonal factors, both relative to an average week.

    ``usual`` is based on the chain's median revenue for that week across years, or is 1 if the week has no sales.
    ``recent`` is the same but retains last year's spikes, which would otherwise inflate the store levels.
    If the history starts mid-week, the partial week's revenue is scaled up to seven days.
    """
    weekly_stats = (
        weekly_history.groupBy("week")
        .agg(
            expr(
                f"greatest(double(sum(net_paid)), 0D) * 7 / least({history_days} + 7 * week + 7, 7) AS revenue"
            )
        )
        .groupBy(pmod("week", lit(WEEKS_PER_YEAR)).alias("week_of_year"))
        .agg(
            median("revenue").alias("usual"),
            expr(f"max(IF(week >= -{WEEKS_PER_YEAR}, revenue, NULL)) AS last_year"),
        )
        .withColumn(
            "recent",
            expr(f"IF(last_year > {SPIKE_THRESHOLD} * usual, last_year, usual)"),
        )
    )

    def build_factors_sql(column: str) -> str:
        week_map_sql = f"map_from_entries(collect_list(struct(week_of_year, {column})))"
        return f"transform(sequence(0, {WEEKS_PER_YEAR - 1}), w -> coalesce(try_divide({week_map_sql}[w], avg(usual)), 1D)) AS {column}"

    return weekly_stats.selectExpr(
        f"struct({build_factors_sql('usual')}, {build_factors_sql('recent')})"
    )


def _estimate_store_levels(weekly_history: DataFrame, factors: DataFrame) -> DataFrame:
    """Return each store's seasonally adjusted weekly revenue for the last year, with ``factors`` attached."""
    store_stats = weekly_history.groupBy("store_sk").agg(
        expr(
            f"least(greatest(-min(week), {MIN_WEEKS_OPEN}), {WEEKS_PER_YEAR}) AS weeks_open"
        ),
        expr(
            f"double(sum(IF(week >= -{WEEKS_PER_YEAR}, net_paid, NULL))) AS last_year"
        ),
        has_closed("week", last_period=-1).alias("is_closed"),
    )
    exposure_sql = f"aggregate(slice(factors.recent, -weeks_open, {WEEKS_PER_YEAR}), 0D, (total, factor) -> total + factor)"
    level_sql = (
        f"IF(is_closed, 0D, greatest(try_divide(last_year, {exposure_sql}), 0D))"
    )
    return (
        store_stats.filter("last_year IS NOT NULL")
        .withColumn("factors", checkpoint(factors).scalar())
        .selectExpr("store_sk", "factors", f"{level_sql} AS level")
    )
