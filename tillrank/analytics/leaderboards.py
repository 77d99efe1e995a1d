"""Track stores entering and leaving the top K by cumulative revenue, without a store-by-date cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, last, lead, unix_date

from tillrank.operators.ranking import top_per_group
from tillrank.schemas import MONEY_TOTAL
from tillrank.workspace import checkpoint


def leaderboard_movements(daily_revenue: DataFrame, k: int) -> DataFrame:
    """Return changes to the cumulative top ``k``, given ``net_paid`` per ``report_date`` and ``store_sk``."""
    store_window = Window.partitionBy("store_sk").orderBy("day")
    running_totals = checkpoint(
        daily_revenue.withColumn("day", unix_date("report_date").cast("bigint")).select(
            "store_sk",
            "day",
            lead("day").over(store_window).alias("until"),
            F.sum("net_paid").over(store_window).cast(MONEY_TOTAL).alias("net_paid"),
        )
    )
    # The unpartitioned window is safe: there is at most one row per calendar date.
    days = (
        running_totals.select("day")
        .distinct()
        .withColumn("next_day", lead("day").over(Window.orderBy("day")))
    )
    changes = (
        _daily_top_k(running_totals, days, k)
        .selectExpr("store_sk", "stack(2, day, 1, next_day, -1) AS (day, change)")
        .groupBy("store_sk", "day")
        .agg(F.sum("change").alias("change"))
        .filter("day IS NOT NULL AND change <> 0")
    )
    return (
        running_totals.unionByName(changes, allowMissingColumns=True)
        .withColumn("net_paid", last("net_paid", ignorenulls=True).over(store_window))
        .filter("change IS NOT NULL")
        .selectExpr(
            "date_from_unix_date(day) AS report_date",
            "store_sk",
            "IF(change > 0, 'entered', 'left') AS movement",
            "net_paid",
        )
    )


def _daily_top_k(running_totals: DataFrame, days: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` stores by running total for each day.

    A total is valid from its day until the store's next total. As in a segment tree, that interval is split into
    aligned blocks of 2**level days, each keeping its own top ``k``. Each day then merges one block per level.
    """
    ordering = [desc("net_paid"), "store_sk"]
    end, span = (
        days.selectExpr(sql).scalar()
        for sql in ("max(day) + 1", "max(day) + 1 - min(day)")
    )
    blocks = (
        running_totals.withColumn("until", coalesce("until", end))
        .withColumn("level", expr("explode(sequence(0, length(bin(until - day)) - 1))"))
        .selectExpr(
            "*", "-shiftright(-day, level) AS low", "shiftright(until, level) AS high"
        )
        .filter("low < high")
        .withColumn(
            "block",
            expr(
                "explode(array(IF(low & 1 = 1, low, NULL), IF(high & 1 = 1, high - 1, NULL)))"
            ),
        )
        .filter("block IS NOT NULL")
        .select("level", "block", "store_sk", "net_paid")
    )
    day_blocks = (
        days.withColumn("span", span)
        .withColumn("level", expr("explode(sequence(0, length(bin(span)) - 1))"))
        .withColumn("block", expr("shiftright(day, level)"))
    )
    candidates = day_blocks.join(
        top_per_group(blocks, ["level", "block"], k, ordering), ["level", "block"]
    )
    return top_per_group(candidates, ["day"], k, ordering)
