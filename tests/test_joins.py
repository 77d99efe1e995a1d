import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tests.support import LARGE_DATA_CONF, executed_plan, sorted_rows, settings
from tillrank.operators.aggregates import collect_bottom_m, sum_after_join
from tillrank.operators.joins import (
    join_broadcast,
    join_first_match,
    join_lookup,
    join_ranges,
    join_shuffle,
    join_top_groups,
    join_zero_fill,
)
from tillrank.operators.unions import union_tagged


@pytest.fixture
def facts(spark):
    return spark.sql(
        "VALUES (1, 10), (1, 10), (1, NULL), (2, 5), (3, 7), (NULL, 9)"
    ).toDF("key", "amount")


@pytest.fixture
def dim(spark):
    return spark.sql(
        "VALUES (1, 'b'), (1, 'a'), (1, 'a'), (2, NULL), (4, 'd'), (NULL, 'n')"
    ).toDF("key", "name")


@pytest.mark.parametrize(
    "max_rows, strategy", [(6, "BroadcastHashJoin"), (5, "SortMergeJoin")]
)
def test_join_broadcast_respects_row_threshold(spark, facts, dim, max_rows, strategy):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_broadcast(facts, dim, ["key"], max_rows=max_rows)
        assert strategy in executed_plan(joined_df)
        assert sorted_rows(joined_df) == sorted_rows(facts.join(dim, "key"))


@pytest.mark.parametrize("join", [join_lookup, join_shuffle])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_partition_is_split_when_joining_to_aggregate(spark, join, how):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS amount"
    )
    lookup_df = spark.range(300_000).groupBy((col("id") % 200_000).alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, LARGE_DATA_CONF | skew_conf):
        assert "skew=true" in executed_plan(
            join(skewed_df, lookup_df, ["key"], how).agg(
                F.sum("amount"), F.sum("count")
            )
        )


def test_join_first_match_does_not_duplicate_fact_rows(facts, dim):
    joined_df = join_first_match(facts, dim, ["key"], ["name"])
    assert sorted_rows(joined_df) == [
        (1, 10, "a"),
        (1, 10, "a"),
        (1, None, "a"),
        (2, 5, None),
    ]


def test_join_zero_fill_keeps_dimension_rows_and_drops_unmatched_totals(spark):
    keys = spark.sql("VALUES (1), (2), (3)").toDF("key")
    totals = spark.sql("VALUES (1, 2.50), (2, NULL), (9, 1.00)").toDF("key", "paid")
    assert sorted_rows(join_zero_fill(keys, totals, ["key"], "paid")) == [
        (1, "2.50"),
        (2, "0.00"),
        (3, "0.00"),
    ]


def test_join_top_groups_adds_group_total_and_rank(facts):
    group_totals = (
        facts.groupBy("key")
        .agg(F.sum("amount").alias("total"))
        .filter("key IS NOT NULL")
    )
    joined_df = join_top_groups(
        facts.dropna(), group_totals, ["key"], 2, [desc("total")], "place"
    )
    assert sorted_rows(joined_df) == [(1, 10, 1, 20), (1, 10, 1, 20), (3, 7, 2, 7)]


def test_pre_aggregation_matches_join_then_aggregate(facts, dim):
    expected = facts.join(dim, "key").groupBy("name").agg(count("*"), F.sum("amount"))
    assert sorted_rows(
        sum_after_join(facts, dim, ["key"], ["name"], "amount")
    ) == sorted_rows(expected)


def test_group_total_includes_members_outside_bottom_m(spark):
    totals = spark.sql("VALUES (1, 10, 2), (1, 9, 2), (1, 3, 8), (2, 4, -1)").toDF(
        "store", "item", "units"
    )
    bottom_items = collect_bottom_m(totals, "store", "item", "units", 2)
    assert sorted_rows(bottom_items) == [(1, 12, [(2, 9), (2, 10)]), (2, -1, [(-1, 4)])]


def test_join_ranges_matches_brute_force_and_uses_equi_join(spark):
    rng = random.Random(3)
    values = sorted(
        {
            -(2**31),
            2**31 - 1,
            *range(-9, 9),
            *(rng.randrange(-5000, 5000) for _ in range(60)),
        }
    )
    bounds = [(values[0], values[-1]), (4, 4)] + [
        (rng.choice(values), rng.choice(values)) for _ in range(200)
    ]
    points = spark.createDataFrame([(value,) for value in values], "point int")
    ranges = spark.createDataFrame([*bounds, (None, 4)], "low int, high int")
    joined_df = join_ranges(points, "point", ranges, "low", "high")
    expected = [
        (value, low, high)
        for value in values
        for low, high in bounds
        if low <= value <= high
    ]
    assert sorted_rows(joined_df) == sorted_rows(expected)
    assert "NestedLoop" not in executed_plan(
        joined_df
    ) and "Cartesian" not in executed_plan(joined_df)


def test_union_tagged_keeps_duplicates_and_fills_missing_columns(facts, dim):
    combined_df = union_tagged(
        {"f": facts.filter("amount = 10"), "d": dim.filter("key = 4")}
    )
    assert combined_df.columns == ["tag", "key", "amount", "name"]
    assert sorted_rows(combined_df) == [
        ("d", 4, None, "d"),
        ("f", 1, 10, None),
        ("f", 1, 10, None),
    ]
