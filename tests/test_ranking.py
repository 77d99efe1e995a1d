"""Compare ranking operators with window functions on skewed data, where one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    rank,
    row_number,
    spark_partition_id,
)

from tests.support import (
    LARGE_DATA_CONF,
    executed_plan,
    sorted_rows,
    collect_rows,
    settings,
)
from tillrank.operators.ranking import (
    MAX_HEAP_ROWS,
    first_per_key,
    lowest_with_ties,
    number_rows,
    running_total,
    top_k,
    top_per_group,
)

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield spark.range(0, NUM_ROWS, 1, 5).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 > 0 THEN id % 40 END AS team",
            "pmod(hash(id), 25) - 5 AS score",
            "id",
        )


def ranking_order():
    return [desc("score"), "id"]


def with_window_row_number(df, partition_cols):
    return df.withColumn(
        "place",
        row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*ranking_order())
        ),
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_number_rows_matches_window_row_number(skewed, within):
    assert sorted_rows(number_rows(skewed, ranking_order(), within)) == sorted_rows(
        with_window_row_number(skewed, within)
    )


def test_global_ranking_is_distributed_and_sorted(skewed):
    ranked_rows = (
        number_rows(skewed, ranking_order())
        .withColumn("partition", spark_partition_id())
        .collect()
    )
    assert [row.place for row in ranked_rows] == list(range(1, NUM_ROWS + 1))
    assert len({row.partition for row in ranked_rows}) == 8


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, skewed):
    ranked_df = number_rows(skewed.repartition(7), ranking_order(), ["team"])
    original_rows = sorted_rows(ranked_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted_rows(ranked_df)
        == original_rows
        == sorted_rows(with_window_row_number(skewed, ["team"]))
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_total_accumulates_across_partitions(skewed, within):
    window = Window.partitionBy(*within)
    expected_df = with_window_row_number(skewed, within).select(
        "*",
        F.sum("score").over(window.orderBy(*ranking_order())),
        F.sum("score").over(window),
    )
    assert sorted_rows(
        running_total(skewed, "score", ranking_order(), within)
    ) == sorted_rows(expected_df)


@pytest.mark.parametrize("k", [0, 1, 300, MAX_HEAP_ROWS + 1, 2**40])
def test_top_k_breaks_ties_at_any_limit(skewed, k):
    expected_df = (
        with_window_row_number(skewed, [])
        .filter(col("place") <= k)
        .select("place", *skewed.columns)
    )
    assert collect_rows(top_k(skewed, k, ranking_order())) == collect_rows(expected_df)


@pytest.mark.parametrize("m", [0, 3, 1500])
def test_top_per_group_at_any_limit(skewed, m):
    expected_df = with_window_row_number(skewed, ["team"]).filter(col("place") <= m)
    assert sorted_rows(
        top_per_group(skewed, ["team"], m, ranking_order())
    ) == sorted_rows(expected_df)


def test_group_limit_is_applied_before_shuffle(skewed):
    after_shuffle, before_shuffle = executed_plan(
        top_per_group(skewed, ["team"], 3, ranking_order())
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Window [" in after_shuffle


@pytest.mark.parametrize("m", [0, 1, 8])
def test_lowest_with_ties_keeps_all_ties_at_cutoff(skewed, m):
    teams_df = skewed.filter("team IS NOT NULL")
    expected_df = teams_df.withColumn(
        "rank", rank().over(Window.partitionBy("team").orderBy("score"))
    )
    actual_df = lowest_with_ties(teams_df, ["team"], m, "score", "rank")
    assert sorted_rows(actual_df) == sorted_rows(expected_df.filter(col("rank") <= m))


def test_first_per_key_preserves_entire_row(spark):
    df = spark.sql(
        "VALUES (1, NULL, 'a'), (1, 5, 'z'), (1, 6, 'b'), (2, NULL, 'c')"
    ).toDF("key", "size", "name")
    assert sorted_rows(first_per_key(df, ["key"], [asc_nulls_last("size")])) == [
        (1, 5, "z"),
        (2, None, "c"),
    ]


def test_negative_limits_are_rejected(skewed):
    with pytest.raises(ValueError, match="k must not be negative"):
        top_k(skewed, -1, ["id"])
    with pytest.raises(ValueError, match="m must not be negative"):
        top_per_group(skewed, ["team"], -1, ["id"])
