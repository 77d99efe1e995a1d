"""Test models with exact results against brute-force references, and learned models on held-out data."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import duck, sorted_rows, make_sales_df
from tillrank.functions.days import DayRange
from tillrank.models import imputation, peers, regression, seasons
from tillrank.plans.fragments import ITEM_UNITS, SALE_DATE, sold_in
from tillrank.plans.standard import HISTORY, REPORT_DAYS
from tillrank.sources.warehouse import read_sales


@pytest.fixture(params=["warehouse", "large_warehouse"])
def realistic_warehouse(request) -> str:
    return request.getfixturevalue(request.param)


def overwrite_future_values(sales, column, value):
    """Return ``sales`` with ``column`` set to ``value`` for all dates after the training period."""
    is_future = col("ss_sold_date_sk") > HISTORY.end
    replacement = lit(value).cast(sales.schema[column].dataType)
    return sales.withColumn(column, when(is_future, replacement).otherwise(col(column)))


def test_seasonal_adjustment_matches_iterative_reference(spark, any_warehouse):
    monthly = (
        duck(any_warehouse)
        .sql(
            f"""SELECT ss_store_sk AS store, date_trunc('month', {SALE_DATE}) AS month, sum(ss_net_paid)::DOUBLE AS paid
            FROM store_sales WHERE {sold_in(REPORT_DAYS)} AND ss_store_sk IS NOT NULL GROUP BY ALL HAVING paid > 0"""
        )
        .df()
    )
    monthly["factor"] = 1.0
    for _ in range(10):
        monthly["level"] = monthly.groupby("store").paid.transform(
            "sum"
        ) / monthly.groupby("store").factor.transform("sum")
        by_month = monthly.groupby("month")
        monthly["factor"] = by_month.paid.transform("sum") / by_month[
            "level"
        ].transform("sum")
    by_store = monthly.groupby("store")
    levels = by_store["level"].first() * monthly.groupby("month").factor.first().mean()

    rows = seasons.deseasonalize_store_revenue(
        read_sales(spark, any_warehouse), REPORT_DAYS
    ).collect()
    assert {row.store_sk: row.month_count for row in rows} == by_store.size().to_dict()
    assert {row.store_sk: float(row.net_paid) for row in rows} == pytest.approx(
        by_store.paid.sum().to_dict(), rel=1e-12
    )
    assert {row.store_sk: row.monthly_level for row in rows} == pytest.approx(
        levels.to_dict(), rel=1e-12
    )


def test_regression_returns_nulls_when_floor_space_is_constant(spark):
    sales = make_sales_df(
        spark, "sold_date_sk store_sk net_paid", [(5, 1, 10), (5, 2, 30)]
    )
    stores = spark.sql("VALUES (1L, 700), (2L, 700)").toDF(
        "s_store_sk", "s_floor_space"
    )
    fitted_df = regression.fit_floor_space_revenue_model(sales, stores, DayRange(1, 9))
    assert sorted_rows(fitted_df) == [
        (1, 700, "10.00", None, None),
        (2, 700, "30.00", None, None),
    ]


def forecast_with_baseline(spark, warehouse):
    baseline = (
        duck(warehouse)
        .sql(
            f"""SELECT ss_store_sk AS store_sk, sum(ss_net_paid) / 52 AS baseline FROM store_sales
            WHERE {sold_in(DayRange(HISTORY.end - 363, HISTORY.end))} AND ss_store_sk IS NOT NULL
              AND ss_net_paid IS NOT NULL GROUP BY 1"""
        )
        .df()
    )
    forecasts = seasons.forecast_store_revenue(
        read_sales(spark, warehouse), HISTORY
    ).toPandas()
    assert sorted(zip(forecasts.store_sk, forecasts.week_no)) == sorted(
        product(baseline.store_sk, range(1, 53))
    )
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    return forecasts.astype({"net_paid": float}).merge(baseline)


def squared_error_ratio(forecasts):
    return ((forecasts.forecast - forecasts.net_paid) ** 2).sum() / (
        (forecasts.baseline - forecasts.net_paid) ** 2
    ).sum()


def test_forecast_outperforms_prior_year_mean_on_holdout(spark, large_warehouse):
    forecasts = forecast_with_baseline(spark, large_warehouse)
    assert squared_error_ratio(forecasts) < 1
    assert squared_error_ratio(forecasts.groupby("week_no").sum()) < 0.6


def test_forecast_does_not_overfit_short_history(spark, warehouse):
    assert squared_error_ratio(forecast_with_baseline(spark, warehouse)) < 1.1


def test_forecast_includes_weekly_actuals(spark, awkward_warehouse):
    actuals = duck(awkward_warehouse).sql(
        f"""SELECT ss_store_sk, (ss_sold_date_sk - {HISTORY.end + 1}) // 7 + 1, sum(ss_net_paid)::DOUBLE AS paid
            FROM store_sales WHERE {sold_in(DayRange(HISTORY.end + 1, HISTORY.end + 364))} GROUP BY ALL"""
    )
    weekly_revenue = {
        (store, week): amount for store, week, amount in actuals.fetchall()
    }
    forecasts = forecast_with_baseline(spark, awkward_warehouse)
    assert list(forecasts.net_paid) == [
        weekly_revenue.get(key) or 0
        for key in zip(forecasts.store_sk, forecasts.week_no)
    ]


def test_forecast_captures_seasonality_and_predicts_zero_for_closed_store(spark):
    open_store_rows = [
        (1 + 7 * week, 1, 300 if week % 52 == 50 else 100) for week in range(104)
    ]
    closed_store_rows = [(1 + 7 * week, 2, "0.01") for week in range(70)]
    sales = make_sales_df(
        spark, "sold_date_sk store_sk net_paid", open_store_rows + closed_store_rows
    )
    forecast_df = seasons.forecast_store_revenue(sales, DayRange(1, 728))
    forecasts = {
        (row.store_sk, row.week_no): row.forecast for row in forecast_df.collect()
    }
    assert (forecasts[1, 50], forecasts[1, 51], forecasts[2, 51]) == pytest.approx(
        (100, 300, 0), rel=1e-3
    )


@pytest.mark.parametrize("spiked_week", [10, 150])
def test_single_outlier_does_not_affect_seasonality_or_level(spark, spiked_week):
    rows = [
        (1 + 7 * week, 1, 9000 if week == spiked_week else 100) for week in range(156)
    ]
    forecast_df = seasons.forecast_store_revenue(
        make_sales_df(spark, "sold_date_sk store_sk net_paid", rows), DayRange(1, 1092)
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([100] * 52)


def test_store_prediction_excludes_closed_stores(spark):
    rows = [(day, day, 7, 1) for day in range(20)] + [
        (99, 99, 7, 2),
        (500, 101, 7, None),
        (501, 101, None, None),
    ]
    sales = make_sales_df(
        spark, "ticket_number sold_date_sk customer_sk store_sk", rows
    )
    assert sorted_rows(imputation.predict_missing_store(sales, 100)) == [
        (500, None, 2),
        (501, None, 2),
    ]


def test_future_sales_do_not_leak_into_models(spark, warehouse):
    sales = read_sales(spark, warehouse)

    def collect_predictions(revenue_input_df, store_input_df):
        forecast_df = seasons.forecast_store_revenue(revenue_input_df, HISTORY)
        return (
            sorted_rows(
                forecast_df.select("store_sk", "week_no", F.round("forecast", 6))
            ),
            sorted_rows(
                imputation.estimate_missing_net_paid(
                    revenue_input_df, HISTORY.end
                ).drop("net_paid")
            ),
            sorted_rows(
                imputation.predict_missing_store(store_input_df, HISTORY.end).drop(
                    "store_sk"
                )
            ),
        )

    perturbed = collect_predictions(
        overwrite_future_values(sales, "ss_net_paid", 1),
        overwrite_future_values(sales, "ss_store_sk", 1),
    )
    assert perturbed == collect_predictions(sales, sales)


def test_net_paid_estimates_outperform_list_price_baseline_on_holdout(
    spark, realistic_warehouse
):
    estimates = imputation.estimate_missing_net_paid(
        read_sales(spark, realistic_warehouse), HISTORY.end
    )
    errors = estimates.selectExpr(
        "sum(abs(estimate - net_paid))",
        "double(sum(abs(quantity * list_price - net_paid)))",
    )
    model_error, baseline_error = errors.first()
    assert model_error < 0.8 * baseline_error


def test_non_training_rows_get_finite_estimates(spark, any_warehouse):
    expected = duck(any_warehouse).sql(
        f"""SELECT ss_ticket_number, ss_item_sk, ss_quantity, ss_list_price, ss_net_paid FROM store_sales
            WHERE ss_quantity IS NOT NULL AND ss_list_price IS NOT NULL
              AND (ss_net_paid IS NULL OR ss_sold_date_sk IS NULL OR ss_sold_date_sk > {HISTORY.end})"""
    )
    rows = imputation.estimate_missing_net_paid(
        read_sales(spark, any_warehouse), HISTORY.end
    ).collect()
    assert Counter(row[:5] for row in rows) == Counter(expected.fetchall())
    assert all(math.isfinite(row.estimate) for row in rows)


def split_tickets(warehouse):
    tickets = duck(warehouse).sql(
        """SELECT ss_ticket_number, min(ss_store_sk), min(ss_customer_sk), min(ss_sold_date_sk)
           FROM store_sales WHERE ss_ticket_number IS NOT NULL GROUP BY 1"""
    )
    training, scoring = {}, {}
    for ticket, store, customer, day in tickets.fetchall():
        is_training = store is not None and day is not None and day <= HISTORY.end
        (training if is_training else scoring)[ticket] = (store, customer)
    return training, scoring


def test_store_prediction_accuracy_is_comparable_to_most_visited_baseline(
    spark, realistic_warehouse
):
    training, scoring = split_tickets(realistic_warehouse)
    visits = defaultdict(Counter)
    for store, customer in training.values():
        for customer_key in {customer, None}:
            visits[customer_key][store] += 1
    most_visited = {
        customer: min(counts, key=lambda store: (-counts[store], store))
        for customer, counts in visits.items()
    }
    labelled_tickets = [
        (store, customer) for store, customer in scoring.values() if store is not None
    ]
    baseline_hits = [
        most_visited.get(customer, most_visited[None]) == store
        for store, customer in labelled_tickets
    ]

    rows = imputation.predict_missing_store(
        read_sales(spark, realistic_warehouse), HISTORY.end
    ).collect()
    model_hits = [
        row.store_sk == row.predicted_store_sk
        for row in rows
        if row.store_sk is not None
    ]
    assert np.mean(model_hits) > np.mean(baseline_hits) - 0.01


def test_non_training_tickets_are_assigned_stores_seen_in_training(
    spark, any_warehouse
):
    training, scoring = split_tickets(any_warehouse)
    rows = imputation.predict_missing_store(
        read_sales(spark, any_warehouse), HISTORY.end
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (ticket, store) for ticket, (store, _) in scoring.items()
    )
    assert {row.predicted_store_sk for row in rows} <= {
        store for store, _ in training.values()
    }


def test_segment_inertia_does_not_exceed_peak_hour_baseline(spark, any_warehouse):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for store, hour, count in (
        duck(any_warehouse)
        .sql(
            """SELECT ss_store_sk, ss_sold_time_sk // 3600, count(*) FROM store_sales
           WHERE ss_store_sk IS NOT NULL AND ss_sold_time_sk BETWEEN 0 AND 86399 GROUP BY ALL"""
        )
        .fetchall()
    ):
        hourly_counts[store][hour] = count
    rows = sorted(peers.segment_stores(read_sales(spark, any_warehouse)).collect())
    assert [row[:2] for row in rows] == [
        (store, hourly_counts[store].sum()) for store in sorted(hourly_counts)
    ]
    assert list(dict.fromkeys(row.segment for row in rows)) == [1, 2, 3, 4]

    profiles = np.array([hourly_counts[row.store_sk] / row.line_count for row in rows])

    def compute_inertia(labels):
        return sum(
            ((profiles[labels == k] - profiles[labels == k].mean(axis=0)) ** 2).sum()
            for k in set(labels)
        )

    peak_hour_labels = np.digitize(profiles.argmax(axis=1), [11, 14, 18])
    assert (
        compute_inertia(np.array([row.segment for row in rows]))
        <= compute_inertia(peak_hour_labels) + 1e-12
    )


@pytest.mark.parametrize(
    "hours, segments",
    [([8, 8, 9], [1, 1, 2]), ([5, 6, 7, 6, 8], [1, 2, 3, 2, 4]), ([8], [1])],
)
def test_segment_stores_separates_distinct_profiles_within_one_daypart(
    spark, hours, segments
):
    sales = make_sales_df(
        spark,
        "store_sk sold_time_sk",
        [(store, 3600 * hour) for store, hour in enumerate(hours)],
    )
    assert [
        row.segment for row in sorted(peers.segment_stores(sales).collect())
    ] == segments


def test_replacement_suggestions_match_brute_force(spark, any_warehouse):
    units_by_store = defaultdict(dict)
    demand = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for store, item, units in duck(any_warehouse).sql(f"FROM {ITEM_UNITS}").fetchall():
        units_by_store[store][item] = units
        demand[store % 3][item][0] += units > 0
        demand[store % 3][item][1] += units
    expected = []
    for store, item_units in units_by_store.items():
        slowest = sorted(item_units.items(), key=lambda entry: entry[::-1])[:3]
        candidates = [
            (item, *counts)
            for item, counts in demand[store % 3].items()
            if item not in item_units and counts[1] > 0
        ]
        candidates.sort(key=lambda entry: (-entry[1], -entry[2], entry[0]))
        expected += [
            (store, rank, *slow, *suggested)
            for rank, (slow, suggested) in enumerate(zip(slowest, candidates), 1)
        ]

    segments = spark.createDataFrame(
        [(store, store % 3) for store in units_by_store], "store_sk bigint, segment int"
    )
    result_df = peers.suggest_replacement_items(
        read_sales(spark, any_warehouse), segments, 3, REPORT_DAYS
    )
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_suggested_items_outsell_replaced_items_on_holdout(spark, large_warehouse):
    history = read_sales(spark, large_warehouse).where(HISTORY.holds("ss_sold_date_sk"))
    rows = peers.suggest_replacement_items(
        history, peers.segment_stores(history), 3, REPORT_DAYS
    ).collect()
    sql = f"SELECT ss_store_sk, ss_item_sk FROM store_sales WHERE ss_sold_date_sk > {HISTORY.end}"
    holdout_pairs = set(duck(large_warehouse).sql(sql).fetchall())
    suggested_hits = sum(
        (row.store_sk, row.suggested_item_sk) in holdout_pairs for row in rows
    )
    replaced_hits = sum(
        (row.store_sk, row.slow_item_sk) in holdout_pairs for row in rows
    )
    assert suggested_hits > 1.25 * replaced_hits


def test_segment_suggestions_outperform_global_baseline(spark, large_warehouse):
    history = read_sales(spark, large_warehouse).where(HISTORY.holds("ss_sold_date_sk"))
    sql = f"SELECT ss_store_sk, ss_item_sk FROM store_sales WHERE ss_sold_date_sk > {HISTORY.end}"
    holdout_counts = Counter(duck(large_warehouse).sql(sql).fetchall())

    def count_holdout_sales(segments):
        rows = peers.suggest_replacement_items(
            history, segments, 3, REPORT_DAYS
        ).collect()
        return sum(holdout_counts[row.store_sk, row.suggested_item_sk] for row in rows)

    segments = peers.segment_stores(history)
    assert count_holdout_sales(segments) > count_holdout_sales(
        segments.withColumn("segment", lit(1))
    )
