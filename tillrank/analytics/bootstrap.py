"""Estimate the uncertainty of store rankings with a Poisson bootstrap over tickets."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    stddev,
    when,
    xxhash64,
    zeroifnull,
)

from tillrank.functions.days import DayRange
from tillrank.measures import select_sale_lines
from tillrank.operators.ranking import top_per_group
from tillrank.schemas import MONEY_TOTAL
from tillrank.workspace import checkpoint, get_shuffle_partitions

# Poisson(1) CDF at 0, 1, 2, ..., truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(17))
)
# Identical lines with a null ticket number are distributed across tasks in batches of this size.
_BATCH_SIZE = 10_000


def store_rank_confidence(
    sales: DataFrame, k: int, days: DayRange, trials: int, seed: int
) -> DataFrame:
    """Return each store's revenue, bottom-``k`` frequency (``lowest_share``) and standard error (``spread``).

    Each trial assigns every ticket a Poisson(1) weight. Weights are derived by hashing the seed, ticket and
    trial, so results are reproducible regardless of partitioning. Trials are aggregated map-side, so each task
    shuffles only one total per store and trial.
    """
    if trials < 2:
        raise ValueError(f"at least 2 trials are needed, not {trials}")
    # Trial 0 is the observed data, without resampling.
    weight = when(col("trial") == 0, 1).otherwise(
        _poisson_weight(xxhash64("ticket", "trial"))
    )
    totals = checkpoint(
        _aggregate_tickets(sales, days, seed)
        .withColumn("trial", explode(sequence(lit(0), lit(trials))))
        .groupBy("store_sk", "trial")
        .agg(F.sum(col("cents") * weight).alias("cents"))
    )
    is_resampled = col("trial") > 0
    bottom_k_counts = (
        top_per_group(totals.filter(is_resampled), ["trial"], k, ["cents", "store_sk"])
        .groupBy("store_sk")
        .count()
    )
    store_stats = totals.groupBy("store_sk").agg(
        (min_by("cents", "trial").cast("decimal(20,0)") / 100)
        .cast(MONEY_TOTAL)
        .alias("net_paid"),
        stddev(when(is_resampled, col("cents") / 100)).alias("spread"),
    )
    share = (zeroifnull("count") / trials).alias("lowest_share")
    return store_stats.join(bottom_k_counts, "store_sk", "left").select(
        "store_sk", "net_paid", share, "spread"
    )


def _aggregate_tickets(sales: DataFrame, days: DayRange, seed: int) -> DataFrame:
    """Return each ticket's store, value in ``cents`` and seeded hash.

    Each line with a null ticket number is treated as a separate ticket.
    """
    lines = select_sale_lines(
        sales, ["store_sk", "net_paid"], days, optional=["ticket_number"]
    ).selectExpr(
        "store_sk",
        "ticket_number",
        "bigint(net_paid * 100) AS cents",
        "ticket_number IS NULL AS is_loose",
    )
    return (
        lines.groupBy(
            "store_sk",
            "ticket_number",
            "is_loose",
            expr("IF(is_loose, cents, NULL) AS loose_cents"),
        )
        .agg(F.sum("cents").alias("cents"), expr("IF(is_loose, count(*), 1) AS copies"))
        .withColumn("first", expr(f"explode(sequence(1, copies, {_BATCH_SIZE}))"))
        .repartition(
            get_shuffle_partitions(sales.sparkSession),
            "store_sk",
            "ticket_number",
            "loose_cents",
            "first",
        )
        .withColumn(
            "copy",
            expr(f"explode(sequence(first, least(first + {_BATCH_SIZE - 1}, copies)))"),
        )
        .select(
            "store_sk",
            coalesce("loose_cents", "cents").alias("cents"),
            xxhash64(
                lit(seed),
                "store_sk",
                "is_loose",
                "ticket_number",
                "loose_cents",
                "copy",
            ).alias("ticket"),
        )
    )


def _poisson_weight(hash_value: Column) -> Column:
    uniform = shiftrightunsigned(hash_value, 11) / 2.0**53
    weight = when(uniform < _POISSON_CDF[0], 0)
    for value, cumulative_prob in enumerate(_POISSON_CDF[1:], 1):
        weight = weight.when(uniform < cumulative_prob, value)
    return weight.otherwise(len(_POISSON_CDF))
