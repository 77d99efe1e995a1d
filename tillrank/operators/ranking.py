"""Top-k, full ranking and running total operators that avoid sorting an entire group in a single task.

``order_by`` is a list of column names and sort expressions such as ``F.desc("net_paid")``. End it with a
unique key to break ties deterministically. Row numbers start at 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillrank.operators.broadcasting import broadcast_if_small
from tillrank.workspace import checkpoint

Ordering = Sequence[Column | str]

# The largest k for which top-k uses a per-task heap. Larger values fall back to filtering a full ranking.
MAX_HEAP_ROWS = 100_000

_MAX_BIGINT = 2**63 - 1


def validate_limits(**limits: int) -> None:
    """Reject negative limits. Zero is allowed and yields no rows."""
    for name, limit in limits.items():
        if limit < 0:
            raise ValueError(f"{name} must not be negative, but is {limit}")


def top_k(df: DataFrame, k: int, order_by: Ordering, place: str = "place") -> DataFrame:
    """Return the first ``k`` rows in sort order, with the row number ``place`` as the first column."""
    validate_limits(k=k)
    if k > MAX_HEAP_ROWS:
        return checkpoint(
            _filter_to_limit(number_rows(df, order_by, place=place), place, k).select(
                place, *df.columns
            )
        )
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(row_number.alias(place), "*")


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest per-group limit that Spark pushes down to each task before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    m: int,
    order_by: Ordering,
    place: str = "place",
) -> DataFrame:
    """Return the first ``m`` rows of each group, with their row number within the group.

    Above :func:`get_window_group_limit_threshold`, a window would shuffle each entire group to a single
    task, so larger limits fall back to filtering a full ranking.
    """
    validate_limits(m=m)
    if m > get_window_group_limit_threshold(df.sparkSession):
        return _filter_to_limit(number_rows(df, order_by, group_keys, place), place, m)
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return _filter_to_limit(df.withColumn(place, row_number), place, m).withColumn(
        place, col(place).cast("bigint")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order."""
    return top_per_group(df, keys, 1, order_by, "_place").drop("_place")


def lowest_with_ties(
    df: DataFrame, group_keys: Sequence[str], m: int, measure: str, rank_col: str
) -> DataFrame:
    """Return the rows of each group whose rank by ascending ``measure`` is at most ``m``.

    Tied rows share a rank, as in SQL ``RANK``. Only distinct values are ranked, so tied rows stay distributed
    however many there are. Group keys and measure must not be null.
    """
    value_counts = df.groupBy(*group_keys, measure).agg(count("*").alias("_rows"))
    lowest = top_per_group(value_counts, group_keys, m, [measure], "_place")
    ranks = lowest.select(
        *group_keys,
        measure,
        (_sum_preceding("_rows", group_keys, measure) + 1).alias(rank_col),
    )
    return df.join(
        ranks.filter(col(rank_col) <= m).hint("rebalance"), [*group_keys, measure]
    )


def number_rows(
    df: DataFrame,
    order_by: Ordering,
    group_keys: Sequence[str] = (),
    place: str = "place",
) -> DataFrame:
    """Assign row numbers within each group, or globally if ``group_keys`` is empty.

    The data is sorted into balanced range partitions, so a large group spans many tasks. Each row number is
    the row's position in its group within the partition, plus the group's row count in preceding partitions.
    Without group keys, the output partitions and rows are physically sorted.
    """
    sorted_df = _sort_into_partitions(df, order_by, group_keys)
    offsets = _aggregate_runs(sorted_df, group_keys).select(
        *group_keys, "_slice", _shift(group_keys)
    )
    return _join_runs(sorted_df, offsets, group_keys).select(*df.columns, _place(place))


def running_total(
    df: DataFrame, measure: str, order_by: Ordering, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Assign row numbers as in :func:`number_rows`, and add ``running`` and ``total`` columns.

    ``running`` is the cumulative sum of ``measure`` through the current row, and ``total`` is its sum over
    the group. ``measure`` must not contain nulls.
    """
    sorted_df = _sort_into_partitions(df, order_by, group_keys)
    offsets = _aggregate_runs(
        sorted_df, group_keys, F.sum(measure).alias("_sum")
    ).select(
        *group_keys,
        "_slice",
        _shift(group_keys),
        _sum_preceding("_sum", group_keys, "_slice").alias("_carried"),
        F.sum("_sum").over(Window.partitionBy(*group_keys)).alias("total"),
    )
    partition_cumsum = F.sum(measure).over(
        _cumulative_window([*group_keys, "_slice"], "_position", Window.currentRow)
    )
    return _join_runs(sorted_df, offsets, group_keys).select(
        *df.columns,
        _place("place"),
        (col("_carried") + partition_cumsum).alias("running"),
        "total",
    )


def _filter_to_limit(ranked_df: DataFrame, place: str, limit: int) -> DataFrame:
    return ranked_df.filter(col(place) <= min(limit, _MAX_BIGINT))


def _sort_into_partitions(
    df: DataFrame, order_by: Ordering, group_keys: Sequence[str]
) -> DataFrame:
    # Range partition boundaries are sampled. Checkpointing fixes them, so partition row counts and
    # row numbers stay consistent even if a stage is retried.
    sorted_df = df.orderBy(*group_keys, *order_by)
    return checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )


def _aggregate_runs(
    sorted_df: DataFrame, group_keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate each run (a group's contiguous rows within a partition) into one row."""
    return sorted_df.groupBy(*group_keys, "_slice").agg(
        count("*").alias("_rows"), F.min("_position").alias("_first"), *agg_exprs
    )


def _shift(group_keys: Sequence[str]) -> Column:
    return (_sum_preceding("_rows", group_keys, "_slice") - col("_first") + 1).alias(
        "_shift"
    )


def _place(name: str) -> Column:
    return (col("_position") + col("_shift")).alias(name)


def _join_runs(
    sorted_df: DataFrame, runs: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    if not group_keys:
        # Safe to broadcast: there is only one row per shuffle partition.
        return sorted_df.join(broadcast(runs), "_slice")
    # Wrap the group keys in a struct to make the join null-safe.
    join_key = struct(*group_keys, "_slice")
    keyed_runs = runs.withColumn("_run", join_key).drop(*group_keys, "_slice")
    return sorted_df.withColumn("_run", join_key).join(
        broadcast_if_small(keyed_runs), "_run"
    )


def _cumulative_window(
    group_keys: Sequence[str], order_col: str, frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*group_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _sum_preceding(measure: str, group_keys: Sequence[str], order_col: str) -> Column:
    return coalesce(
        F.sum(measure).over(_cumulative_window(group_keys, order_col, -1)), lit(0)
    )
