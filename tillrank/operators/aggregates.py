"""Exact aggregations. Map-side partial aggregation reduces a hot key to one row per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from tillrank.operators.joins import join_lookup
from tillrank.operators.ranking import top_per_group


def sum_by_keys(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum each measure by ``keys``, keeping its column name. The sum is null if all values are null."""
    return df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def roll_up_totals(totals: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Roll up totals to a coarser grain. Unlike a plain sum, this does not widen decimal types again."""
    schema = totals.schema
    return totals.groupBy(*keys).agg(
        *(
            F.sum(measure).cast(schema[measure].dataType).alias(measure)
            for measure in measures
        )
    )


def sum_after_join(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    keys: Sequence[str],
    measure: str,
) -> DataFrame:
    """Compute ``line_count`` and the sum of ``measure`` over an inner join, grouped by columns of either side.

    The row-level join is never materialised. Both sides are pre-aggregated and duplicate dimension rows become
    a multiplier, so only aggregates are shuffled.
    """

    def group_by_keys(df: DataFrame):
        return df.groupBy(
            *on, *(key for key in keys if key in df.columns and key not in on)
        )

    fact_totals = group_by_keys(facts).agg(
        count("*").alias("_lines"), F.sum(measure).alias(measure)
    )
    dim_counts = group_by_keys(dim).agg(count("*").alias("_copies"))
    total_type = fact_totals.schema[measure].dataType
    return (
        join_lookup(fact_totals, dim_counts, on)
        .groupBy(*keys)
        .agg(
            F.sum(col("_lines") * col("_copies")).alias("line_count"),
            F.sum(col(measure) * col("_copies")).cast(total_type).alias(measure),
        )
    )


def collect_bottom_m(
    totals: DataFrame, group_col: str, member_col: str, measure: str, m: int
) -> DataFrame:
    """Return each non-null group's ``total`` and its bottom ``m`` members as the sorted array ``lowest``.

    Members are ranked before they are collected, so no array exceeds ``m`` elements.
    """
    entry = struct(measure, member_col)
    bottom_members = (
        top_per_group(totals, [group_col], m, [measure, member_col])
        .groupBy(group_col)
        .agg(sort_array(collect_list(entry)).alias("lowest"))
    )
    return (
        roll_up_totals(totals, [group_col], measure)
        .withColumnRenamed(measure, "total")
        .join(bottom_members, group_col)
    )
