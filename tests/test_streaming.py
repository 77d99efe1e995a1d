"""Test streaming jobs with restarts, duplicate messages and late-arriving data."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.support import (
    sorted_rows,
    make_records,
    collect_rows,
    make_sale_line,
    make_sales_df,
    count_shuffled_rows,
    stopped_at,
    table,
)
from tillrank import cli
from tillrank.analytics.leaderboards import leaderboard_movements
from tillrank.functions.days import DayRange
from tillrank.plans.standard import TRADING_DAYS
from tillrank.schemas import SALES_FEED
from tillrank.sources.replay import replay_sales_files, replay_table
from tillrank.sources.warehouse import read_sales, read_stores, read_table
from tillrank.streaming import rankings, tables
from tillrank.streaming.runner import STATE_SETTINGS

NEW_YEAR = datetime(2003, 1, 1)
NEW_YEAR_KEY = 2452641


@pytest.fixture
def jobs(spark, awkward_warehouse):
    sales = read_sales(spark, awkward_warehouse)
    stores = read_stores(spark, awkward_warehouse)
    return {
        "lowest_stores": lambda lines, folder: rankings.lowest_revenue_stores(
            lines, 5, TRADING_DAYS, folder
        ),
        "slowest_items": lambda feed, folder: rankings.slowest_items_in_top_stores(
            feed, 3, 2, TRADING_DAYS, folder
        ),
        "top_stores": lambda feed, folder: rankings.top_stores(
            feed, stores, 5, TRADING_DAYS, folder
        ),
        "top_days": lambda feed, folder: rankings.top_revenue_days(
            feed, 5, TRADING_DAYS, folder
        ),
        "alerts": lambda feed, folder: rankings.leaderboard_alerts(feed, 2, folder),
        "summary": lambda feed, folder: tables.refresh_summary(sales, feed, folder),
        "corrections": tables.upsert_corrections,
        "hourly": lambda feed, folder: tables.hourly_store_revenue(
            feed, TRADING_DAYS, folder
        ),
        "sessions": tables.ticket_sessions,
    }


JOBS = "lowest_stores slowest_items top_stores top_days alerts summary corrections hourly sessions".split()


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_with_failures_before_and_after_commit(
    spark, awkward_warehouse, jobs, tmp_path, name
):
    def make_stream(num_batches):
        if name == "lowest_stores":
            return replay_sales_files(spark, awkward_warehouse, num_batches)
        source = (
            "store_sales_corrections" if name == "corrections" else "store_sales_feed"
        )
        return replay_table(spark, awkward_warehouse, source, num_batches)

    def run_job(stream, folder):
        return sorted_rows(jobs[name](stream, str(tmp_path / folder)).finish())

    stream = make_stream(num_batches=4)
    with stopped_at("create_marker", call=2):
        run_job(stream, "stopped")
    with stopped_at("create_marker", call=2, after=True):
        run_job(stream, "stopped")
    assert (
        run_job(stream, "stopped")
        == run_job(make_stream(num_batches=1), "undisturbed")
        != []
    )

    (tmp_path / "empty").mkdir()
    empty_stream = spark.readStream.schema(stream.schema).parquet(
        str(tmp_path / "empty")
    )
    initial_df = jobs[name](empty_stream, str(tmp_path / "early")).finish()
    assert (
        initial_df.dtypes
        == jobs[name](stream, str(tmp_path / "stopped")).finish().dtypes
    )
    assert initial_df.isEmpty() == (name != "summary")


def test_append_resumes_after_mid_batch_failure(spark, till, folder, tmp_path):
    till.deliver("store_sk", [(1, 0, 1), (2, 0, 1)])
    till.deliver("store_sk", [(2, 0, 1), (3, 0, 1), (4, 0, 1)])
    feed = (
        spark.readStream.schema(SALES_FEED)
        .option("maxFilesPerTrigger", 1)
        .parquet(till.folder)
    )
    failing_feed = feed.withColumn(
        "ss_store_sk", expr("IF(message_id = 4, raise_error('stopped'), ss_store_sk)")
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        tables.append_sales_once(failing_feed, folder).finish()
    assert sorted_rows(
        tables.read_appended_sales(spark, folder).select("message_id")
    ) == [(1,), (2,)]
    resumed_df = tables.append_sales_once(feed, folder).finish()
    assert sorted_rows(resumed_df.select("message_id")) == [(1,), (2,), (3,), (4,)]
    (tmp_path / "empty").mkdir()
    empty_stream = spark.readStream.schema(SALES_FEED).parquet(str(tmp_path / "empty"))
    assert (
        tables.append_sales_once(empty_stream, str(tmp_path / "early"))
        .finish()
        .isEmpty()
    )


def test_replay_emits_each_row_once_across_batches(spark, warehouse, folder):
    job = tables.append_sales_once(
        replay_table(spark, warehouse, "store_sales_feed"), folder
    )
    job.finish()
    batch_sizes = [progress.numInputRows for progress in job.query.recentProgress]
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == read_table(spark, warehouse, "store_sales_feed").count()
    )


class FeedProducer:
    """Write synthetic messages to a streaming source directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)

    def deliver(self, columns, rows):
        """Append a batch and return the feed stream. Rows start with a message ID and send time in minutes after NEW_YEAR."""
        timestamped_rows = [
            (message_id, NEW_YEAR + timedelta(minutes=minutes), *rest)
            for message_id, minutes, *rest in rows
        ]
        messages_df = table(
            self.spark,
            SALES_FEED,
            make_records(f"message_id sent_at {columns}", timestamped_rows),
        )
        messages_df.coalesce(1).write.mode("append").parquet(self.folder)
        return self.spark.readStream.schema(SALES_FEED).parquet(self.folder)


@pytest.fixture
def till(spark, tmp_path):
    return FeedProducer(spark, tmp_path / "feed")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_late_message_merges_two_sessions(till, folder):
    def run_batch(rows):
        sessions_df = tables.ticket_sessions(
            till.deliver("ticket_number net_paid", rows), folder
        ).finish()
        minute = timedelta(minutes=1)
        return sorted(
            ((start - NEW_YEAR) / minute, (end - NEW_YEAR) / minute, *rest)
            for _, start, end, *rest in collect_rows(sessions_df)
        )

    first_batch = [(1, 0, 7, 1), (2, 30, 7, 2), (3, 60.5, 7, None), (4, 45, None, 9)]
    assert run_batch(first_batch) == [(0, 30, 2, "3.00"), (60.5, 60.5, 1, None)]
    assert run_batch([*first_batch, (5, 31, 7, 4), (6, 10, 7, 1)]) == [
        (0, 60.5, 5, "8.00")
    ]


def count_state_writes(job) -> int:
    """Return the number of rows a finished job wrote to the state store."""
    return sum(
        state.numRowsUpdated
        for progress in job.query.recentProgress
        for state in progress.stateOperators
    )


def test_session_merge_deduplicates_batch_once(till, folder):
    columns = "ticket_number net_paid"
    tables.ticket_sessions(till.deliver(columns, [(1, 0, 7, 1)]), folder).finish()
    second_batch = [
        (1, 0, 7, 1),
        (2, 5, 7, 2),
        (2, 5, 7, 2),
        (3, 5, 8, None),
        (4, 5, None, 9),
    ]
    job = tables.ticket_sessions(till.deliver(columns, second_batch), folder)
    sessions = sorted_rows(job.finish())
    assert [(ticket, *totals) for ticket, _, _, *totals in sessions] == [
        (7, 2, "3.00"),
        (8, 1, None),
    ]
    assert count_state_writes(job) == 2
    for noop_batch in (second_batch, []):
        assert (
            sorted_rows(
                tables.ticket_sessions(
                    till.deliver(columns, noop_batch), folder
                ).finish()
            )
            == sessions
        )


def test_slowest_items_accumulate_across_batches_with_only_message_ids_in_state(
    till, folder
):
    def run_batch(rows, expected_state_writes):
        dated_rows = [
            (message_id, 0, NEW_YEAR_KEY, *rest) for message_id, *rest in rows
        ]
        feed = till.deliver("sold_date_sk store_sk item_sk quantity", dated_rows)
        job = rankings.slowest_items_in_top_stores(feed, 2, 1, TRADING_DAYS, folder)
        report_rows = sorted_rows(job.finish())
        assert count_state_writes(job) == expected_state_writes
        return [row[1:] for row in report_rows]

    def make_expected_rows(store, *items):
        return [
            (f"ss_store_sk_{store}", f"ss_item_sk_{item}", quantity)
            for item, quantity in items
        ]

    valid_rows = [
        (1, 1, 10, 5),
        (2, 1, 11, 3),
        (2, 1, 11, 3),
        (3, 1, 12, 4),
        (4, 2, 10, 6),
        (5, 2, 11, 2),
    ]
    incomplete_rows = [(6, None, 10, 99), (7, 2, None, 99), (8, 1, 13, None)]
    assert run_batch(incomplete_rows, 0) == []
    assert run_batch(valid_rows + incomplete_rows, 5) == make_expected_rows(
        1, (11, 3), (12, 4)
    )
    assert run_batch([*valid_rows, (9, 1, 11, 2)], 1) == make_expected_rows(
        1, (12, 4), (10, 5)
    )
    refunds = [(10, 1, 10, -9), (11, 2, 11, -2)]
    assert (
        run_batch(refunds, 2)
        == run_batch([], 0)
        == make_expected_rows(2, (11, 0), (10, 6))
    )


def test_messages_over_one_day_late_are_quarantined_once(spark, till, folder):
    columns = "sold_date_sk sold_time_sk store_sk net_paid"
    rows = [
        (message_id, minutes, NEW_YEAR_KEY, 3600, 1, 5)
        for message_id, minutes in enumerate([0, 25 * 60, 25 * 60 + 0.01])
    ]
    with stopped_at("create_marker", after=True):
        tables.hourly_store_revenue(
            till.deliver(columns, rows), TRADING_DAYS, folder
        ).finish()
    totals_df = tables.hourly_store_revenue(
        till.deliver(columns, rows), TRADING_DAYS, folder
    ).finish()
    assert collect_rows(totals_df) == [(1, NEW_YEAR_KEY, 1, 2, "10.00")]
    assert collect_rows(
        tables.read_late_messages(spark, folder).select("message_id", "ss_net_paid")
    ) == [(2, "5.00")]


def test_each_message_is_appended_once_across_runs(spark, till, folder):
    columns = (
        "sold_date_sk item_sk store_sk quantity net_paid net_paid_inc_tax promo_sk"
    )
    valid_sale = (NEW_YEAR_KEY, 1, 1, 1, 1, 1, 77)
    incomplete_sale = (NEW_YEAR_KEY, 1, None, 1, 1, 1, 88)
    tables.append_sales_once(
        till.deliver(columns, [(1, 0, *valid_sale), (2, 0, *incomplete_sale)]), folder
    ).finish()
    redelivered_feed = till.deliver(
        columns, [(1, 0, *valid_sale), (2, 0, *incomplete_sale), (3, 0, *valid_sale)]
    )
    tables.append_sales_once(redelivered_feed, folder).finish()
    selected_cols = ["message_id", "ss_promo_sk"]
    assert sorted_rows(
        tables.read_appended_sales(spark, folder, "sales").select(selected_cols)
    ) == [(1, 77), (3, 77)]
    assert sorted_rows(
        tables.read_appended_sales(spark, folder, "quarantine").select(selected_cols)
    ) == [(2, 88)]


def test_heavily_duplicated_message_is_deduplicated_before_shuffle(till, folder):
    skewed_rows = [(2**62, 0, NEW_YEAR_KEY, 1)] * 30_000 + [
        (2**62 + 1, 0, NEW_YEAR_KEY, 2)
    ]
    job = rankings.top_revenue_days(
        till.deliver("sold_date_sk net_paid_inc_tax", skewed_rows),
        1,
        TRADING_DAYS,
        folder,
    )
    assert collect_rows(job.finish()) == [
        (1, f"ss_sold_date_sk_{NEW_YEAR_KEY}", "3.00")
    ]
    (dedupe_operator,) = [
        state
        for state in job.query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_summary_ignores_duplicate_batch_and_reads_historical_sales_once(
    spark, till, folder
):
    columns = "sold_date_sk store_sk net_paid"
    historical_df = make_sales_df(
        spark, columns, [(5, 1, 10), (5, 1, 10), (None, None, None), (6, 2, 1)]
    )
    batch = [(1, 0, 5, 1, 3), (2, 0, None, None, 4)]
    expected = [
        (5, 1, 3, None, "23.00", None),
        (6, 2, 1, None, "1.00", None),
        (None, None, 2, None, "4.00", None),
    ]
    assert (
        sorted_rows(
            tables.refresh_summary(
                historical_df, till.deliver(columns, batch), folder
            ).finish()
        )
        == expected
    )
    unreadable_df = historical_df.filter(
        "raise_error('the sales were read again') IS NULL"
    )
    refreshed_df = tables.refresh_summary(
        unreadable_df, till.deliver(columns, batch), folder
    ).finish()
    assert sorted_rows(refreshed_df) == expected


def test_summary_merge_deduplicates_batch_once(spark, till, folder):
    columns = "sold_date_sk store_sk quantity"
    historical_df = make_sales_df(spark, columns, [(5, 1, 10), (5, None, None)])
    batch = [
        (1, 0, 5, 1, 3),
        (1, 0, 5, 1, 3),
        (2, 0, 5, None, None),
        (3, 0, None, 1, -4),
    ]
    expected = [
        (5, 1, 2, 13, None, None),
        (5, None, 2, None, None, None),
        (None, 1, 1, -4, None, None),
    ]
    job = tables.refresh_summary(historical_df, till.deliver(columns, batch), folder)
    assert sorted_rows(job.finish()) == expected
    assert count_state_writes(job) == 3
    assert (
        sorted_rows(
            tables.refresh_summary(
                historical_df, till.deliver(columns, []), folder
            ).finish()
        )
        == expected
    )


def test_late_message_revises_earlier_alerts(till, folder):
    def run_batch(rows):
        return sorted(
            collect_rows(
                rankings.leaderboard_alerts(
                    till.deliver("store_sk net_paid", rows), 1, folder
                ).finish()
            )
        )

    first_day = date(2003, 1, 1)
    third_day = date(2003, 1, 3)
    two_days_in_minutes = 48 * 60
    assert run_batch([(1, 0, 1, 10), (2, two_days_in_minutes, 2, 15)]) == [
        (first_day, 1, "entered", "10.00"),
        (third_day, 1, "left", "10.00"),
        (third_day, 2, "entered", "15.00"),
    ]
    assert run_batch([(3, 5, 1, 5)]) == [(first_day, 1, "entered", "15.00")]


def test_latest_date_batch_skips_earlier_partitions_and_late_refund_recomputes_alerts(
    till, folder, tmp_path
):
    def run_batch(*rows):
        feed = till.deliver(
            "store_sk net_paid",
            [(message_id, days * 24 * 60, *rest) for message_id, days, *rest in rows],
        )
        alerts_df = rankings.leaderboard_alerts(feed, 1, folder).finish()
        return sorted(
            ((day - NEW_YEAR.date()).days, *rest)
            for day, *rest in collect_rows(alerts_df)
        )

    initial_alerts = [(0, 1, "entered", "10.00")]
    assert run_batch((1, 0, 1, 10), (2, 0, 2, 8)) == initial_alerts
    # Corrupt the first date's totals so that any attempt to read them fails.
    for part_file in (tmp_path / "job" / "days").glob("*/_partition=*/part-*"):
        part_file.write_text("not Parquet")
    assert run_batch((3, 90, 2, 3)) == [
        *initial_alerts,
        (90, 1, "left", "10.00"),
        (90, 2, "entered", "11.00"),
    ]
    assert run_batch((4, 40, 1, -5)) == [
        *initial_alerts,
        (40, 1, "left", "5.00"),
        (40, 2, "entered", "8.00"),
    ]


@pytest.mark.parametrize("k", [0, 1, 4])
def test_leaderboard_movements_match_brute_force_daily_comparison(spark, k):
    rng = random.Random(k)
    dates = sorted(
        {date(1969, 11, 1) + timedelta(rng.randrange(200)) for _ in range(60)}
        | {date(9999, 12, 31)}
    )
    daily_rows = [
        (day, store, rng.randint(-4, 5))
        for day in dates
        for store in rng.sample(range(12), 3)
    ]
    expected, totals, previous_leaders = [], Counter(), set()
    for report_date in dates:
        totals.update(
            {store: amount for day, store, amount in daily_rows if day == report_date}
        )
        leaders = set(sorted(totals, key=lambda store: (-totals[store], store))[:k])
        expected += [
            (report_date, s, "entered" if s in leaders else "left", f"{totals[s]}.00")
            for s in leaders ^ previous_leaders
        ]
        previous_leaders = leaders
    actual_df = leaderboard_movements(
        spark.createDataFrame(
            daily_rows, "report_date date, store_sk bigint, net_paid int"
        ),
        k,
    )
    assert sorted_rows(actual_df) == sorted_rows(expected)


def test_leaderboard_movements_avoid_store_date_cross_join(spark):
    daily_df = spark.range(5000).selectExpr(
        "date_from_unix_date(id) AS report_date", "id AS store_sk", "id AS net_paid"
    )
    movements_df = leaderboard_movements(daily_df, 2)
    assert len(movements_df.collect()) == 2 * 5000 - 2
    assert count_shuffled_rows(movements_df) < 50 * 5000


def test_running_job_ingests_new_files(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = spark.readStream.text(str(landing_dir))
    job = rankings.lowest_revenue_stores(
        lines, 1, DayRange(1, 9), folder, {"processingTime": "100 milliseconds"}
    )
    try:
        for filename, store, amount in [("a.dat", 1, "5.00"), ("b.dat", 2, "3.00")]:
            (tmp_path / filename).write_text(
                make_sale_line(sold_date_sk=5, store_sk=store, net_paid=amount)
            )
            (tmp_path / filename).rename(landing_dir / filename)
            job.query.processAllAvailable()
            assert collect_rows(job.read()) == [(1, f"ss_store_sk_{store}", amount)]
    finally:
        job.query.stop()
    assert "rocksdb" in str(job.query.recentProgress).lower()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_scheduled_command_ingests_only_new_messages(till, folder, capsys):
    for message_id, total in [(1, "7.00"), (1, "7.00"), (2, "14.00")]:
        till.deliver(
            "sold_date_sk net_paid_inc_tax", [(message_id, 0, NEW_YEAR_KEY, 7)]
        )
        assert (
            cli.main(
                [
                    "follow-top-days",
                    till.folder,
                    "3",
                    "2003-01-01",
                    "2003-01-31",
                    folder,
                ]
            )
            == 0
        )
        assert f"|ss_sold_date_sk_{NEW_YEAR_KEY}|{total} " in capsys.readouterr().out
    assert (
        cli.main(
            ["follow-top-days", till.folder, "3", "2002-01-01", "2003-01-31", folder]
        )
        == 1
    )
    assert "other arguments" in capsys.readouterr().err


def test_zero_limit_returns_empty_ranking(till, folder):
    for message_id in range(2):
        feed = till.deliver(
            "sold_date_sk net_paid_inc_tax", [(message_id, 0, NEW_YEAR_KEY, 1)]
        )
        assert (
            rankings.top_revenue_days(feed, 0, TRADING_DAYS, folder).finish().collect()
            == []
        )
