"""Check that each estimate is within its stated error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest

from tests.support import duck, sorted_rows, make_sales_df
from tillrank.analytics import assortments, bootstrap, estimates
from tillrank.plans import estimates as plans
from tillrank.plans.fragments import sold_in
from tillrank.plans.standard import REPORT_DAYS
from tillrank.sources.warehouse import read_sales


@pytest.fixture(params=["large_warehouse", "awkward_warehouse"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def query_by_key(warehouse, sql) -> dict:
    return {key: values for key, *values in duck(warehouse).sql(sql).fetchall()}


def is_near(estimate, true):
    return abs(estimate - true) <= 0.05 * true + 2 and (true > 0 or estimate == 0)


def test_distinct_counts_per_store(spark, source):
    count_exprs = "count(*), count(DISTINCT ss_customer_sk), count(DISTINCT ss_item_sk), count(DISTINCT ss_ticket_number)"
    exact = query_by_key(
        source,
        f"SELECT ss_store_sk, {count_exprs} FROM store_sales WHERE ss_store_sk IS NOT NULL GROUP BY 1",
    )
    rows = plans.approx_distinct_per_store(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (store, values[0]) for store, values in exact.items()
    )
    assert all(all(map(is_near, row[2:], exact[row.store_sk][1:])) for row in rows)


def test_daily_sketches_estimate_distinct_customers_per_date_range(spark, source):
    exact = query_by_key(
        source,
        """SELECT request_id, count(ss_customer_sk), count(DISTINCT ss_customer_sk) FROM report_requests
           LEFT JOIN store_sales ON ss_sold_date_sk BETWEEN start_date_sk AND end_date_sk GROUP BY 1""",
    )
    rows = plans.approx_customers_per_request(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (request, values[0]) for request, values in exact.items()
    )
    assert all(is_near(row.customer_estimate, exact[row.request_id][1]) for row in rows)


def test_quantiles_are_observed_amounts_within_rank_error(spark, source):
    exact = query_by_key(
        source,
        """SELECT ss_store_sk, list(ss_net_paid ORDER BY ss_net_paid) FROM store_sales
           WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1""",
    )
    rows = plans.approx_sale_quantiles(spark, source).collect()
    assert len(rows) == len(exact)
    for store, count, *quantiles in rows:
        (amounts,) = exact[store]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_most_sold(estimated: dict, exact: dict):
    total_lines = sum(exact.values())
    assert {
        item for item, count in exact.items() if count >= 0.002 * total_lines
    } <= set(estimated)
    assert estimated and all(exact[item] >= 0.001 * total_lines for item in estimated)
    assert all(
        abs(count - exact[item]) <= 0.0005 * total_lines
        for item, count in estimated.items()
    )


def test_most_sold_items(spark, source):
    exact = duck(source).sql(
        "SELECT ss_item_sk, count(*) FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY 1"
    )
    assert_most_sold(
        dict(plans.approx_most_sold_items(spark, source).collect()),
        dict(exact.fetchall()),
    )


def test_most_sold_items_when_cardinality_exceeds_sketch_capacity(spark):
    sales = spark.range(0, 600_000, 1, 3).selectExpr(
        "IF(id % 3 = 0, -floor(sqrt(id % 20000)), id) AS ss_item_sk"
    )
    exact = dict(sales.groupBy("ss_item_sk").count().toPandas().itertuples(index=False))
    assert_most_sold(dict(estimates.approx_most_sold_items(sales).collect()), exact)


def test_sampled_store_revenue_is_within_error_bounds(spark, source):
    exact = query_by_key(
        source,
        f"""SELECT ss_store_sk, count(*), sum(ss_net_paid), sqrt(sum(ss_net_paid::DOUBLE ** 2)) FROM store_sales
            WHERE {sold_in(REPORT_DAYS)} AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1""",
    )
    rows = plans.sampled_store_revenue(spark, source).collect()
    population_size = sum(count for count, _, _ in exact.values())
    assert (
        abs(sum(row.sampled_lines for row in rows) - population_size / 10)
        <= 1.5 * math.sqrt(population_size) + 1
    )
    estimated = {row.store_sk: row.net_paid_estimate for row in rows}
    num_out_of_bounds = sum(
        abs(estimated.get(store, 0) - total) > 12 * l2_norm
        for store, (_, total, l2_norm) in exact.items()
    )
    assert num_out_of_bounds <= math.ceil(0.05 * len(exact))


def test_sample_is_deterministic_for_given_seed(spark, warehouse, tmp_path):
    def draw_sample(name, seed):
        sales = read_sales(spark, warehouse)
        return sorted_rows(
            estimates.save_sales_sample(
                sales, REPORT_DAYS, str(tmp_path / name), 10, seed
            )
        )

    assert draw_sample("first", 4) == draw_sample("again", 4) != draw_sample("other", 5)


def query_assortments(warehouse) -> dict[int, set]:
    items_by_store = query_by_key(
        warehouse,
        """SELECT ss_store_sk, list(ss_item_sk) FROM store_sales
           WHERE ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL GROUP BY 1""",
    )
    return {store: set(values[0]) for store, values in items_by_store.items()}


def test_assortment_overlap_for_all_store_pairs(spark, source):
    items = query_assortments(source)
    rows = plans.approx_store_assortment_overlap(spark, source).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(items), 2))
    assert (
        max(
            abs(overlap - len(items[a] & items[b]) / len(items[a] | items[b]))
            for a, b, overlap in rows
        )
        <= 0.03
    )


def test_assortment_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    sales = spark.range(0, 90_000, 1, 4).selectExpr(
        "stack(4, 1L, id, 2L, 89999 - id, 3L, id + 30000, 4L, -1 - id) AS (ss_store_sk, ss_item_sk)"
    )
    overlaps = {
        row[:2]: row.overlap_estimate
        for row in assortments.approx_store_assortment_overlap(sales).collect()
    }
    assert (overlaps[1, 2], overlaps[1, 4]) == (1, 0)
    assert overlaps[1, 3] == pytest.approx(0.5, abs=0.03)


def test_most_similar_stores_against_brute_force(spark, source):
    items = query_assortments(source)
    jaccard = {
        a: {
            b: len(items[a] & items[b]) / len(items[a] | items[b])
            for b in items
            if b != a
        }
        for a in items
    }
    top_scores = {
        store: sorted(scores.values())[-10:] for store, scores in jaccard.items()
    }
    rows = plans.most_similar_stores(spark, source).collect()
    assert len(rows) == sum(map(len, top_scores.values()))
    assert all(
        abs(estimate - jaccard[store][neighbor]) <= 0.03
        for store, _, neighbor, estimate in rows
    )
    assert (
        np.mean(
            [
                jaccard[store][neighbor] >= top_scores[store][0]
                for store, _, neighbor, _ in rows
            ]
        )
        >= 0.9
    )


def test_most_similar_stores_has_full_recall_with_low_overlap_and_hot_items(spark):
    rng = np.random.default_rng(0)
    items = {
        store: {-1, -2, *rng.integers(2000, size=rng.integers(5, 80)).tolist()}
        for store in range(300)
    }
    sales = make_sales_df(
        spark,
        "store_sk item_sk",
        [(store, item) for store, store_items in items.items() for item in store_items],
    )
    expected = []
    for a in items:
        ranked = sorted(
            (-len(items[a] & items[b]) / len(items[a] | items[b]), b)
            for b in items
            if b != a
        )
        expected += [
            (a, rank, b, -neg_jaccard)
            for rank, (neg_jaccard, b) in enumerate(ranked[:3], 1)
        ]
    actual = sorted(map(tuple, assortments.most_similar_stores(sales, 3).collect()))
    assert (
        len({(a, b) for a, _, b, _ in expected} - {(a, b) for a, _, b, _ in actual})
        == 0
    )
    assert actual == expected


def test_most_similar_stores_scales_to_thousands_of_stores(spark):
    # The stores in each group of four share 30 of their 40 items.
    sales = spark.range(3000 * 40).selectExpr(
        "xxhash64(id DIV 40) AS ss_store_sk",
        "IF(id % 40 < 30, id DIV 160 * 40 + id % 40, -id) AS ss_item_sk",
    )
    assert (
        assortments.most_similar_stores(sales, 3)
        .where("overlap_estimate = 0.6")
        .count()
        >= 0.99 * 3 * 3000
    )


def test_rank_confidence_matches_reference_poisson_bootstrap(spark, source):
    tickets = query_by_key(
        source,
        f"""WITH lines AS (SELECT *, if(ss_ticket_number IS NULL, row_number() OVER (), 0) AS line FROM store_sales),
            tickets AS (SELECT ss_store_sk AS store, sum(ss_net_paid) AS value FROM lines WHERE {sold_in(REPORT_DAYS)}
                        GROUP BY store, ss_ticket_number, line)
            SELECT store, list(value::DOUBLE), sum(value) FROM tickets
            WHERE store IS NOT NULL AND value IS NOT NULL GROUP BY store ORDER BY store""",
    )
    rng = np.random.default_rng(0)
    resampled_totals = np.array(
        [rng.poisson(1, (1000, len(values))) @ values for values, _ in tickets.values()]
    )
    expected_rates = (
        resampled_totals.argsort(axis=0, kind="stable").argsort(axis=0) < 10
    ).mean(axis=1)
    stores, net_paid, bottom_k_rates, std_errors = zip(
        *sorted(plans.store_rank_confidence(spark, source).collect())
    )
    assert dict(zip(stores, net_paid)) == {
        store: total for store, (_, total) in tickets.items()
    }
    assert bottom_k_rates == pytest.approx(expected_rates, abs=0.15)
    assert sum(bottom_k_rates) == pytest.approx(min(10, len(stores)))
    assert std_errors == pytest.approx(
        [math.hypot(*values) for values, _ in tickets.values()], rel=0.2
    )


def test_duplicate_rows_with_null_ticket_are_resampled_independently_and_deterministically(
    spark,
):
    rows = [(REPORT_DAYS.start, 1, None, 1)] * 22_500 + [
        (REPORT_DAYS.start, 2, 5, 1)
    ] * 100
    sales = make_sales_df(spark, "sold_date_sk store_sk ticket_number net_paid", rows)

    def compute_std_errors(df, seed):
        stores = sorted(
            bootstrap.store_rank_confidence(df, 1, REPORT_DAYS, 200, seed).collect()
        )
        return [round(store.spread, 6) for store in stores]

    assert compute_std_errors(sales, 1) == pytest.approx([150, 100], rel=0.2)
    assert (
        compute_std_errors(sales, 1)
        == compute_std_errors(sales.repartition(3), 1)
        != compute_std_errors(sales, 2)
    )
