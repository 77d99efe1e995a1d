"""Check that report plans scale to large tables: few scans, column pruning and no single-task bottlenecks."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import LARGE_DATA_CONF, executed_plan, settings, count_shuffled_rows
from tillrank.ingest.layout import cluster_by_day
from tillrank.operators.joins import bloom_anti_join
from tillrank.plans.standard import REPORT_DAYS
from tillrank.reports import rankings, requests, statements
from tillrank.schemas import STORE_SALES
from tillrank.sources.catalog import create_external_table
from tillrank.sources.replay import restore_sales_files
from tillrank.sources.sales_files import ITEM_UNIT_COLUMNS, parse_sales_in_range
from tillrank.sources.upserts import UpsertTable
from tillrank.sources.warehouse import read_sales, read_stores


@pytest.fixture
def sales(spark, warehouse):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield read_sales(spark, warehouse)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("as_sql", [False, True])
def test_ranking_uses_pruned_scan_single_shuffle_and_take_ordered(spark, sales, as_sql):
    statements.register_tables(sales)
    if as_sql:
        plan = executed_plan(statements.lowest_revenue_stores(spark, 10, *REPORT_DAYS))
    else:
        plan = executed_plan(rankings.lowest_revenue_stores(sales, 10, REPORT_DAYS))
    assert (
        "ReadSchema: struct<ss_sold_date_sk:int,ss_store_sk:bigint,ss_net_paid:decimal(7,2)>"
        in plan
    )
    assert (
        f"GreaterThanOrEqual(ss_sold_date_sk,{REPORT_DAYS.start})" in plan
        and "IsNotNull(ss_store_sk)" in plan
    )
    assert "partial_sum" in plan and "TakeOrderedAndProject(limit=10" in plan
    assert count_shuffles(plan) == 1


def test_store_and_item_totals_share_one_scan_and_parse_each_field_once(
    spark, warehouse
):
    lines = spark.read.text(restore_sales_files(spark, warehouse))
    parsed_sales = parse_sales_in_range(lines, REPORT_DAYS, ITEM_UNIT_COLUMNS)
    plan = executed_plan(
        rankings.slowest_items_in_top_stores(
            parsed_sales, 3, 2, REPORT_DAYS, one_pass=True
        )
    )
    assert (
        plan.count("FileScan") == 1
        and "ReusedExchange" in plan
        and "WindowGroupLimit" in plan
    )
    assert plan.count("RLIKE") == 4 and "Python" not in plan


def test_sql_null_semantics_use_at_most_one_scan(sales):
    plan = executed_plan(
        rankings.slowest_items_in_top_stores(
            sales, 3, 2, REPORT_DAYS, nulls="sql", one_pass=True
        )
    )
    assert plan.count("FileScan") <= 1


def test_two_pass_plan_aggregates_items_only_for_top_stores(sales):
    _, below_join = executed_plan(
        rankings.slowest_items_in_top_stores(sales, 3, 2, REPORT_DAYS)
    ).split("HashJoin")
    assert not re.search(r"hashpartitioning\([^)]*item_sk", below_join)


def test_external_table_splits_lines_once_and_parses_only_required_columns(
    spark, warehouse
):
    create_external_table(
        spark, "planned_sales", STORE_SALES, restore_sales_files(spark, warehouse)
    )
    plan = executed_plan(
        statements.top_revenue_days(spark, 10, *REPORT_DAYS, "planned_sales")
    )
    assert plan.count("split(") == 1
    assert set(re.findall(r"_pieces#\d+\[(\d+)\]", plan)) == {"0", "21"}


@pytest.mark.parametrize(
    "report, join",
    [
        (rankings.top_stores, "SortMergeJoin"),
        (rankings.top_stores_lookup, "BroadcastHashJoin"),
        (rankings.top_stores_all_listed, "SortMergeJoin"),
    ],
)
def test_sales_are_aggregated_before_store_join(spark, warehouse, sales, report, join):
    _, below_join = executed_plan(
        report(sales, read_stores(spark, warehouse), 10, REPORT_DAYS)
    ).split(join)
    assert "partial_sum(UnscaledValue(net_paid" in below_join


def test_upsert_table_filters_to_requested_keys_before_merging(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for value in range(2):
        table.upsert(spark.range(100).selectExpr("id", f"{value} AS value"))
    above_merge, _, below_merge = executed_plan(
        table.rows_for(spark.range(3))
    ).rpartition("WindowGroupLimit")
    assert "LeftSemi" in below_merge and "LeftSemi" not in above_merge


def test_cluster_by_day_orders_files_by_date_and_splits_skewed_duplicates(
    sales, tmp_path
):
    duplicates = sales.sparkSession.range(0, 10_000, 1, 16).selectExpr(
        "2451600 AS ss_sold_date_sk"
    )
    row_count = cluster_by_day(
        sales.unionByName(duplicates, allowMissingColumns=True), str(tmp_path / "out")
    ).count()
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in sorted((tmp_path / "out").glob("part-*"))
    ]
    bounds = [
        day
        for group in row_groups
        for day in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert bounds == sorted(bounds)
    assert max(group.num_rows for group in row_groups) < row_count / 4


def test_bloom_anti_join_shuffles_few_fact_rows_above_broadcast_threshold(spark):
    facts = spark.range(100_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id AS payload"
    )
    keys = spark.range(1, 6000, 3).toDF("key")
    with settings(spark, LARGE_DATA_CONF):
        unmatched_df = bloom_anti_join(facts, keys, ["key"], max_rows=100)
        assert sorted(row.payload for row in unmatched_df.collect()) == [
            n for n in range(100_000) if n % 3 != 1 or n > 6000
        ]
    assert 2 * 2000 <= count_shuffled_rows(unmatched_df) < 3 * 2000


def test_sales_are_aggregated_before_joining_overlapping_requests(spark, sales):
    rows = [
        (request_id, 2, 3, REPORT_DAYS.start + request_id, REPORT_DAYS.end)
        for request_id in range(20)
    ]
    requests_df = spark.createDataFrame(
        rows, "request_id bigint, k int, m int, start_date_sk int, end_date_sk int"
    )
    plan = executed_plan(requests.rank_slowest_items_per_request(sales, requests_df))
    _, below_join = re.split(r"Join \[store_sk#\d+L, stretch", plan)
    assert (
        "partial_sum(quantity" in below_join and plan.count("store_sales.parquet") == 1
    )


@pytest.mark.parametrize("m, has_lanes", [(1000, False), (1001, True)])
def test_sql_ranking_adds_salted_prefilter_only_for_large_limits(
    spark, sales, m, has_lanes
):
    statements.register_tables(sales)
    plan = executed_plan(
        statements.slowest_items_in_top_stores(spark, m, 2, *REPORT_DAYS)
    )
    assert ("lane_place" in plan, "WindowGroupLimit" in plan) == (
        has_lanes,
        not has_lanes,
    )
