"""Test the four reports, including row order, on a handcrafted table with one example of each edge case."""

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    sorted_rows,
    collect_rows,
    make_sales_df,
    settings,
    make_stores_df,
)
from tillrank.analytics.items import unsold_items_in_top_stores
from tillrank.functions.days import DayRange
from tillrank.plans.standard import REPORT_DAYS
from tillrank.reports import rankings, requests, statements
from tillrank.sources.warehouse import read_sales, read_stores

DAYS = DayRange(2451146, 2451148)
REVERSED_DAYS = DayRange(2451148, 2451146)


@pytest.fixture
def sales(spark):
    rows = [
        (2451146, 10, 1, 200, "100.00", "108.00"),  # on the start date
        (
            2451147,
            9,
            1,
            200,
            "50.00",
            "54.00",
        ),  # ties with item 10, and sorts before it
        (2451148, 11, 1, 5, "50.00", "54.00"),  # on the end date
        (2451146, 10, 2, 7, "120.00", "129.60"),  # store 2 ties with store 1 on revenue
        (2451147, 9, 2, 7, "80.00", "86.40"),
        (
            2451148,
            10,
            3,
            3,
            "200.00",
            "216.00",
        ),  # store 3 ties with store 2 on floor space too
        (2451147, 10, 4, 4, None, None),  # store with only null amounts
        (
            2451147,
            10,
            None,
            900,
            "70.00",
            "75.60",
        ),  # null store key has the highest quantity
        (None, 10, 1, 1, "999.00", "999.00"),
        (2451145, 10, 1, 1, "999.00", "999.00"),  # one day before the range
        (2451149, 10, 1, 1, "999.00", "999.00"),  # one day after the range
        (2451148, 12, 2, None, "0.00", "0.00"),  # item with null quantity
        (2451146, 10, 5, 2, "30.00", "32.40"),  # store with null floor space
        (
            2451146,
            10,
            99,
            1,
            "10.00",
            "10.80",
        ),  # store missing from the dimension table
        (2451148, None, 1, 1, "0.00", "0.00"),
    ]
    return make_sales_df(
        spark, "sold_date_sk item_sk store_sk quantity net_paid net_paid_inc_tax", rows
    )


@pytest.fixture
def stores(spark):
    return make_stores_df(
        spark,
        "store_sk floor_space",
        [(1, 5000), (2, 7000), (3, 7000), (4, 4000), (5, None), (6, 9000)],
    )


def collect_ranked_rows(report_df):
    rows = collect_rows(report_df)
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def test_lowest_revenue_stores(sales):
    expected = [
        (99, "10.00"),
        (5, "30.00"),
        (1, "200.00"),
        (2, "200.00"),
        (3, "200.00"),
    ]
    assert (
        collect_ranked_rows(rankings.lowest_revenue_stores(sales, 10, DAYS)) == expected
    )
    assert (
        collect_ranked_rows(rankings.lowest_revenue_stores(sales, 3, DAYS))
        == expected[:3]
    )
    assert collect_ranked_rows(
        rankings.lowest_revenue_stores(sales, 10, DAYS, nulls="sql")
    ) == [(4, None), *expected]


@pytest.mark.parametrize("one_pass", [False, True])
def test_slowest_items_in_top_stores(sales, one_pass):
    without_nulls = [
        (1, 11, 5),
        (1, 9, 200),
        (1, 10, 200),
        (2, 9, 7),
        (2, 10, 7),
        (4, 10, 4),
    ]
    with_nulls = [
        (1, None, 1),
        (1, 11, 5),
        (1, 9, 200),
        (2, 12, None),
        (2, 9, 7),
        (2, 10, 7),
    ]
    assert (
        collect_ranked_rows(
            rankings.slowest_items_in_top_stores(sales, 3, 3, DAYS, "drop", one_pass)
        )
        == without_nulls
    )
    assert (
        collect_ranked_rows(
            rankings.slowest_items_in_top_stores(sales, 3, 3, DAYS, "sql", one_pass)
        )
        == with_nulls
    )


@pytest.mark.parametrize("nulls", ["drop", "sql"])
def test_top_revenue_days(sales, nulls):
    expected = [(2451146, "280.80"), (2451148, "270.00"), (2451147, "216.00")]
    assert (
        collect_ranked_rows(rankings.top_revenue_days(sales, 10, DAYS, nulls))
        == expected
    )


def test_top_stores_variants_include_different_stores(sales, stores):
    tied_rows = [(2, 7000, "200.00"), (3, 7000, "200.00"), (1, 5000, "200.00")]
    assert collect_ranked_rows(rankings.top_stores(sales, stores, 10, DAYS)) == [
        *tied_rows,
        (5, None, "30.00"),
        (4, 4000, None),
    ]
    assert (
        collect_ranked_rows(rankings.top_stores_lookup(sales, stores, 10, DAYS))
        == tied_rows
    )
    assert collect_ranked_rows(
        rankings.top_stores_all_listed(sales, stores, 10, DAYS)
    ) == [
        (store, net_paid, floor_space)
        for store, floor_space, net_paid in [
            *tied_rows,
            (6, 9000, "0.00"),
            (4, 4000, "0.00"),
        ]
    ]


def test_duplicate_store_key_doubles_revenue_only_in_sql_join(sales, stores):
    duplicated_stores = stores.union(stores.filter("s_store_sk = 1"))
    assert collect_ranked_rows(
        rankings.top_stores(sales, duplicated_stores, 1, DAYS)
    ) == [(1, 5000, "400.00")]
    for report in (rankings.top_stores_lookup, rankings.top_stores_all_listed):
        assert collect_ranked_rows(
            report(sales, duplicated_stores, 10, DAYS)
        ) == collect_ranked_rows(report(sales, stores, 10, DAYS))


def test_reversed_date_range_returns_only_dimension_stores_with_zero_revenue(
    sales, stores
):
    assert (
        collect_ranked_rows(rankings.lowest_revenue_stores(sales, 10, REVERSED_DAYS))
        == []
    )
    assert (
        collect_ranked_rows(
            rankings.slowest_items_in_top_stores(sales, 3, 3, REVERSED_DAYS)
        )
        == []
    )
    assert (
        collect_ranked_rows(rankings.top_revenue_days(sales, 10, REVERSED_DAYS)) == []
    )
    store_rows = collect_ranked_rows(
        rankings.top_stores_all_listed(sales, stores, 10, REVERSED_DAYS)
    )
    assert [row[:2] for row in store_rows] == [
        (store, "0.00") for store in (6, 2, 3, 1, 4)
    ]


@pytest.mark.parametrize("limit", [0, 3, 1500, 2**40])
def test_sql_reports_match_dataframe_reports_with_sql_null_semantics(
    spark, sales, stores, limit
):
    statements.register_tables(sales, stores)
    report_pairs = [
        (
            statements.lowest_revenue_stores(spark, limit, *DAYS),
            rankings.lowest_revenue_stores(sales, limit, DAYS, "sql"),
        ),
        (
            statements.top_revenue_days(spark, limit, *DAYS),
            rankings.top_revenue_days(sales, limit, DAYS, "sql"),
        ),
        (
            statements.slowest_items_in_top_stores(spark, limit, limit, *DAYS),
            rankings.slowest_items_in_top_stores(sales, limit, limit, DAYS, "sql"),
        ),
    ]
    for sql_df, api_df in report_pairs:
        rows = collect_rows(sql_df)
        assert rows == collect_rows(rankings.format_key_labels(api_df)) and bool(
            rows
        ) == bool(limit)
    top_stores_df = rankings.top_stores(sales, stores, limit, DAYS)
    assert collect_rows(statements.top_stores(spark, limit, *DAYS)) == collect_rows(
        top_stores_df
    )


def test_invalid_arguments_are_rejected(spark, sales):
    with pytest.raises(ValueError, match="k must not be negative"):
        statements.top_revenue_days(spark, -1, *DAYS)
    with pytest.raises(ValueError, match="m must not be negative"):
        rankings.slowest_items_in_top_stores(sales, -1, -1, DAYS)
    with pytest.raises(ValueError, match="nulls must be"):
        rankings.lowest_revenue_stores(sales, 1, DAYS, nulls="keep")


def test_tie_breaking_is_independent_of_partitioning(spark, awkward_warehouse):
    stores = read_stores(spark, awkward_warehouse)

    def collect_reports(sales):
        return [
            collect_rows(
                rankings.slowest_items_in_top_stores(sales, 5, 4, REPORT_DAYS)
            ),
            collect_rows(
                rankings.top_stores_all_listed(sales, stores, 20, REPORT_DAYS)
            ),
        ]

    expected = collect_reports(read_sales(spark, awkward_warehouse))
    with settings(spark, LARGE_DATA_CONF):
        assert (
            collect_reports(read_sales(spark, awkward_warehouse).repartition(13))
            == expected
        )


def test_negative_limit_requests_are_rejected_and_valid_requests_processed(
    spark, sales, tmp_path
):
    requests_df = spark.createDataFrame(
        [
            (1, 1, 1, *DAYS),
            (2, -1, -1, *DAYS),
            (3, 1, -2, *DAYS),
            (4, 0, None, *DAYS),
            (5, 1, 1, *REVERSED_DAYS),
        ],
        "request_id bigint, k int, m int, start_date_sk int, end_date_sk int",
    )
    rejected_df = requests.get_rejected_requests(requests_df, ["k", "m"])
    results_df = requests.write_request_results(
        requests.rank_slowest_items_per_request(sales, requests_df),
        rejected_df,
        str(tmp_path),
    )
    assert collect_rows(results_df) == [(1, 1, 1, 1, 11, 5)]
    saved_rejections_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "request_id", "reason"
    )
    assert sorted_rows(saved_rejections_df) == [
        (2, "k is negative; m is negative"),
        (3, "m is negative"),
    ]
    assert sorted_rows(requests.rank_lowest_stores_per_request(sales, requests_df)) == [
        (1, 1, 99, "10.00"),
        (3, 1, 99, "10.00"),
    ]


def test_sql_slowest_items_with_large_limit_matches_full_sort(spark):
    rows = [(DAYS.start, item % 2, item, item * 7 % 101) for item in range(24_000)]
    statements.register_tables(
        make_sales_df(spark, "sold_date_sk store_sk item_sk quantity", rows)
    )
    top_store = max((0, 1), key=lambda store: sum(row[3] for row in rows[store::2]))
    slowest_items = sorted(
        (quantity, item) for _, _, item, quantity in rows[top_store::2]
    )[:5000]
    report_df = statements.slowest_items_in_top_stores(spark, 5000, 1, *DAYS)
    assert [(row.quantity, row.item) for row in report_df.collect()] == [
        (n, f"ss_item_sk_{item}") for n, item in slowest_items
    ]


@pytest.mark.parametrize("n", [0, 5, 2**40])
def test_unsold_items_are_independent_of_broadcast_threshold(spark, sales, n):
    broadcast_rows, fallback_rows = (
        sorted_rows(unsold_items_in_top_stores(sales, n, DAYS, threshold))
        for threshold in (1000, 1)
    )
    assert broadcast_rows == fallback_rows and bool(broadcast_rows) == bool(n)
