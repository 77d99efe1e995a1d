"""Streaming ranking reports, updated as sales arrive.

Each job takes a stream and a dedicated ``folder``, which holds its checkpoint and, in ``folder/table``,
the ranking as of the latest micro-batch. A restarted job resumes from its checkpoint. The date range
cannot change, since the totals cover only that range; a new limit applies from the next micro-batch.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence, zeroifnull

from tillrank.analytics.leaderboards import leaderboard_movements
from tillrank.functions.days import DayRange
from tillrank.measures import get_min_floor_spaces, sum_revenue_by_store
from tillrank.operators.aggregates import sum_by_keys
from tillrank.operators.ranking import validate_limits
from tillrank.reports import rankings
from tillrank.sources.files import claim_output_folder
from tillrank.sources.sales_files import STORE_REVENUE_COLUMNS, parse_sales_in_range
from tillrank.sources.tables import SnapshotTable
from tillrank.sources.upserts import UpsertTable
from tillrank.streaming.feed import get_valid_messages
from tillrank.streaming.runner import (
    StreamingTable,
    Transform,
    Trigger,
    computed_once,
    start_report_stream,
    make_table_reader,
    start_foreach_batch,
)
from tillrank.workspace import checkpoint, get_shuffle_partitions


def lowest_revenue_stores(
    lines: DataFrame, k: int, days: DayRange, folder: str, trigger: Trigger = None
) -> StreamingTable:
    """Maintain the bottom ``k`` stores by revenue from a stream of raw sales file lines."""
    validate_limits(k=k)
    claim_output_folder(lines.sparkSession, folder, "lowest_stores", *days)
    revenue_df = sum_revenue_by_store(
        parse_sales_in_range(lines, days, STORE_REVENUE_COLUMNS), days
    )
    return start_report_stream(
        revenue_df,
        lambda df: rankings.format_key_labels(rankings.rank_lowest_stores(df, k)),
        folder,
        trigger,
    )


def top_revenue_days(
    feed: DataFrame, k: int, days: DayRange, folder: str, trigger: Trigger = None
) -> StreamingTable:
    """Maintain the top ``k`` days by revenue including tax. Late-arriving sales count toward their sale date."""
    validate_limits(k=k)
    claim_output_folder(feed.sparkSession, folder, "top_days", *days)
    revenue_df = _aggregate_feed(feed, ["sold_date_sk"], "net_paid_inc_tax", days)
    return start_report_stream(
        revenue_df,
        lambda df: rankings.format_key_labels(rankings.rank_top_days(df, k)),
        folder,
        trigger,
    )


def top_stores(
    feed: DataFrame,
    stores: DataFrame,
    k: int,
    days: DayRange,
    folder: str,
    trigger: Trigger = None,
) -> StreamingTable:
    """Maintain the top ``k`` stores by revenue, joined with floor space from a static table."""
    validate_limits(k=k)
    claim_output_folder(feed.sparkSession, folder, "top_stores", *days)
    floor_space_df = get_min_floor_spaces(stores)
    revenue_df = _aggregate_feed(feed, ["store_sk"], "net_paid", days)
    return start_report_stream(
        revenue_df,
        lambda df: rankings.rank_top_stores(floor_space_df.join(df, "store_sk"), k),
        folder,
        trigger,
    )


def slowest_items_in_top_stores(
    feed: DataFrame,
    m: int,
    n: int,
    days: DayRange,
    folder: str,
    trigger: Trigger = None,
) -> StreamingTable:
    """Maintain the ``m`` lowest-selling items in each of the top ``n`` stores by units sold.

    Each micro-batch adds its units to the stored totals, so the streaming state holds only message IDs. The report
    selects stores from the store totals, then reads and aggregates only their partitions of the item totals.
    """
    spark = feed.sparkSession
    keys = ["store_sk", "item_sk"]
    validate_limits(m=m, n=n)
    claim_output_folder(spark, folder, "slowest_items_summed", *days)
    partition_sql = f"pmod(hash(store_sk), {get_shuffle_partitions(spark)})"
    store_totals = UpsertTable(
        spark, f"{folder}/stores", ["store_sk"], summed=["quantity"]
    )
    item_totals = UpsertTable(
        spark, f"{folder}/items", keys, partition_sql, summed=["quantity"]
    )
    table = SnapshotTable(spark, f"{folder}/table")

    def build_report(stores: DataFrame, get_item_totals: Transform) -> DataFrame:
        top_stores_df = rankings.busiest_stores(
            stores.selectExpr("store_sk", "quantity AS store_quantity"), n
        )
        top_stores_df = checkpoint(
            top_stores_df.withColumnRenamed("place", "store_place")
        )
        return rankings.format_key_labels(
            rankings.rank_slowest_items(
                get_item_totals(top_stores_df).join(top_stores_df, "store_sk"), m, n
            )
        )

    def process_batch(lines: DataFrame, version: int) -> None:
        with computed_once(sum_by_keys(lines, keys, "quantity")) as units_df:
            store_totals.upsert(
                sum_by_keys(units_df, ["store_sk"], "quantity"), version
            )
            item_totals.upsert(units_df, version)
        table.replace(build_report(store_totals.read(), item_totals.rows_for), version)

    sales_df = get_valid_messages(feed, [*keys, "quantity"], days).select(
        *keys, "quantity"
    )
    reader = make_table_reader(
        table,
        sum_by_keys(sales_df, keys, "quantity"),
        lambda empty_df: build_report(empty_df, lambda _: empty_df),
    )
    return StreamingTable(
        start_foreach_batch(sales_df, "append", process_batch, folder, trigger), reader
    )


def leaderboard_alerts(
    feed: DataFrame, k: int, folder: str, trigger: Trigger = None
) -> StreamingTable:
    """Track the stores that enter or leave the top ``k`` by cumulative revenue each day.

    Late messages revise past alerts. Each micro-batch recomputes alerts only from the earliest date it affects,
    so ``k`` cannot change between runs.
    """
    spark = feed.sparkSession
    keys = ["report_date", "store_sk"]
    validate_limits(k=k)
    claim_output_folder(spark, folder, "leaderboard", k)
    store_totals = UpsertTable(spark, f"{folder}/stores", ["store_sk"])
    daily_totals = UpsertTable(
        spark, f"{folder}/days", keys, "unix_date(report_date) DIV 16"
    )
    table = SnapshotTable(spark, f"{folder}/table")

    def process_batch(updates_df: DataFrame, version: int) -> None:
        with computed_once(updates_df):
            store_totals.upsert(
                updates_df.filter("report_date IS NULL").drop("report_date"), version
            )
            daily_totals.upsert(
                updates_df.filter("report_date IS NOT NULL").select(*keys, "net_paid"),
                version,
            )
            (start_date,) = updates_df.agg(F.min("report_date")).first()
        if start_date is not None:
            alerts_df = _compute_rank_changes_since(
                start_date, store_totals.read(), daily_totals, k
            )
            if table.exists():
                alerts_df = (
                    table.read()
                    .filter(col("report_date") < start_date)
                    .unionByName(alerts_df)
                )
            table.replace(alerts_df, version)

    messages_df = get_valid_messages(feed, ["store_sk", "net_paid"]).withColumn(
        "report_date", col("sent_at").cast("date")
    )
    totals_df = messages_df.groupingSets([keys, ["store_sk"]], *keys).agg(
        F.sum("net_paid").alias("net_paid"),
        F.min("sent_at").cast("date").alias("first_date"),
        F.max("sent_at").cast("date").alias("last_date"),
    )
    reader = make_table_reader(
        table, totals_df, lambda empty_df: leaderboard_movements(empty_df, k)
    )
    return StreamingTable(
        start_foreach_batch(totals_df, "update", process_batch, folder, trigger), reader
    )


def _compute_rank_changes_since(
    start_date: date, stores: DataFrame, daily_totals: UpsertTable, k: int
) -> DataFrame:
    """Compute top-``k`` entries and exits from ``start_date`` onward without reading earlier dates.

    Each store gets an opening balance on the preceding day: its total revenue minus its revenue since ``start_date``.
    """
    dates_df = stores.agg(sequence(lit(start_date), F.max("last_date")).alias("dates"))
    recent_df = daily_totals.rows_for(
        dates_df.select(explode("dates").alias("report_date"))
    )
    recent_revenue_df = recent_df.groupBy("store_sk").agg(
        F.sum("net_paid").alias("came_since")
    )
    opening_balances_df = (
        stores.filter(col("first_date") < start_date)
        .join(recent_revenue_df, "store_sk", "left")
        .select(
            date_sub(lit(start_date), 1).alias("report_date"),
            "store_sk",
            (col("net_paid") - zeroifnull("came_since")).alias("net_paid"),
        )
    )
    return leaderboard_movements(opening_balances_df.unionByName(recent_df), k).filter(
        col("report_date") >= start_date
    )


def _aggregate_feed(
    feed: DataFrame, keys: Sequence[str], measure: str, days: DayRange
) -> DataFrame:
    return sum_by_keys(get_valid_messages(feed, [*keys, measure], days), keys, measure)
