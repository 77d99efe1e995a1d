"""Tables updated incrementally from the till feed and the correction feed.

Each job takes a stream and a dedicated ``folder`` for its checkpoint and tables. A micro-batch reads only the
affected partitions and writes only the changed rows. A restarted job resumes from its checkpoint without
data loss or duplicates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    when,
    window,
)
from pyspark.sql.types import StructField, StructType

from tillrank.functions.days import (
    DayRange,
    hour_of_day,
    is_time_of_day,
    sale_timestamp,
)
from tillrank.ingest.corrections import MERGE_KEYS, winning_corrections
from tillrank.ingest.summaries import (
    DAILY_KEYS,
    add_up_daily_summaries,
    daily_store_summary,
)
from tillrank.measures import filter_complete_sales, all_not_null, select_sale_lines
from tillrank.operators.aggregates import roll_up_totals
from tillrank.schemas import MONEY_TOTAL, SALES_FEED, TEXT
from tillrank.sources.files import claim_output_folder
from tillrank.sources.tables import VersionStore
from tillrank.sources.upserts import UpsertTable
from tillrank.streaming.feed import deduplicate_messages, get_valid_messages
from tillrank.streaming.runner import (
    StreamingTable,
    Trigger,
    computed_once,
    start_upsert_stream,
    merge_batch,
    make_table_reader,
    start_foreach_batch,
    start,
)

# Each of these columns is needed by at least one report, so a message with a null in any of them is quarantined.
REQUIRED_COLUMNS = [
    "sold_date_sk",
    "item_sk",
    "store_sk",
    "quantity",
    "net_paid",
    "net_paid_inc_tax",
]
HOURLY_KEYS = ["store_sk", "sold_date_sk", "sale_hour"]

# Tills assign ticket numbers sequentially, so a micro-batch spans only a few date or ticket ranges.
_DATE_PARTITION_SQL = "sold_date_sk DIV 64"
_TICKETS_PER_PARTITION = 2**22


def append_sales_once(
    feed: DataFrame, folder: str, trigger: Trigger = None
) -> StreamingTable:
    """Append deduplicated messages, with all columns, to the ``sales`` partition, or ``quarantine`` if incomplete."""
    spark = feed.sparkSession
    claim_output_folder(spark, folder, "sales")
    destination = when(all_not_null(REQUIRED_COLUMNS), "sales").otherwise("quarantine")
    routed_df = deduplicate_messages(feed).withColumn("destination", destination)
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", f"{folder}/messages")
    )
    return StreamingTable(
        start(spark, writer, folder, trigger),
        lambda: read_appended_sales(spark, folder),
    )


def read_appended_sales(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Read one ``destination`` written by :func:`append_sales_once`, or both. They are committed together."""
    schema = StructType([*SALES_FEED, StructField("destination", TEXT)])
    messages_df = spark.read.schema(schema).parquet(f"{folder}/messages")
    return (
        messages_df
        if destination is None
        else messages_df.filter(col("destination") == destination)
    )


def refresh_summary(
    sales: DataFrame, feed: DataFrame, folder: str, trigger: Trigger = None
) -> StreamingTable:
    """Maintain the daily summary per store. The historical ``sales`` are read only for the initial load."""
    claim_output_folder(feed.sparkSession, folder, "summary")
    table = UpsertTable(
        feed.sparkSession, f"{folder}/table", DAILY_KEYS, _DATE_PARTITION_SQL
    )
    if not table.exists():
        table.upsert(daily_store_summary(sales), version=0)
    deduplicated_df = deduplicate_messages(
        feed.select("message_id", *(f"ss_{name}" for name in REQUIRED_COLUMNS))
    )
    return start_upsert_stream(
        deduplicated_df.drop("message_id"),
        table,
        daily_store_summary,
        add_up_daily_summaries,
        folder,
        trigger,
    )


def upsert_corrections(
    correction_feed: DataFrame, folder: str, trigger: Trigger = None
) -> StreamingTable:
    """Upsert the highest-precedence correction for each ticket line.

    A void is kept as a tombstone, so an older correction that arrives out of order cannot restore the line.
    """
    claim_output_folder(correction_feed.sparkSession, folder, "corrections")
    partition_sql = f"ss_ticket_number DIV {_TICKETS_PER_PARTITION}"
    table = UpsertTable(
        correction_feed.sparkSession, f"{folder}/table", MERGE_KEYS, partition_sql
    )
    return start_upsert_stream(
        correction_feed,
        table,
        winning_corrections,
        winning_corrections,
        folder,
        trigger,
    )


def hourly_store_revenue(
    feed: DataFrame,
    days: DayRange,
    folder: str,
    max_delay_hours: int = 24,
    trigger: Trigger = None,
) -> StreamingTable:
    """Maintain line counts and revenue per store and sale hour, routing late messages to a separate table.

    A message is late if it was sent more than ``max_delay_hours`` after its sale. This depends only on the
    message, not on its arrival time, so a replay produces the same totals.
    """
    claim_output_folder(feed.sparkSession, folder, "hours", *days, max_delay_hours)
    table = UpsertTable(
        feed.sparkSession, f"{folder}/table", HOURLY_KEYS, _DATE_PARTITION_SQL
    )
    late_versions = VersionStore(feed.sparkSession, f"{folder}/late")
    deadline = sale_timestamp("ss_sold_date_sk", "ss_sold_time_sk") + make_dt_interval(
        hours=lit(max_delay_hours)
    )
    is_late = col("sent_at") > deadline

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with computed_once(batch_df):
            if not late_versions.is_retry(version):
                with late_versions.commit(
                    is_whole=False, number=version
                ) as version_folder:
                    batch_df.filter(is_late).write.parquet(version_folder)
            merge_batch(
                table,
                _compute_hourly_totals(batch_df.filter(~is_late)),
                _merge_hourly_totals,
                version,
            )

    valid_df = filter_complete_sales(feed, ["store_sk", "net_paid"], days).filter(
        is_time_of_day("ss_sold_time_sk")
    )
    query = start_foreach_batch(
        deduplicate_messages(valid_df), "append", process_batch, folder, trigger
    )
    return StreamingTable(
        query, make_table_reader(table, valid_df, _compute_hourly_totals)
    )


def read_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated late messages written by :func:`hourly_store_revenue`, with all their columns."""
    versions = VersionStore(spark, f"{folder}/late").committed()
    return spark.read.schema(SALES_FEED).parquet(
        *(version.folder for version in versions)
    )


def _compute_hourly_totals(on_time: DataFrame) -> DataFrame:
    return (
        select_sale_lines(
            on_time, ["store_sk", "sold_date_sk", "sold_time_sk", "net_paid"]
        )
        .groupBy(
            "store_sk", "sold_date_sk", hour_of_day("sold_time_sk").alias("sale_hour")
        )
        .agg(count("*").alias("line_count"), F.sum("net_paid").alias("net_paid"))
    )


def _merge_hourly_totals(parts: DataFrame) -> DataFrame:
    return roll_up_totals(parts, HOURLY_KEYS, "line_count", "net_paid")


def ticket_sessions(
    feed: DataFrame, folder: str, gap_minutes: int = 30, trigger: Trigger = None
) -> StreamingTable:
    """Sessionize messages by ticket. A session ends after more than ``gap_minutes`` of inactivity.

    The table includes open sessions, and a late message can extend a session or merge two.
    """
    claim_output_folder(feed.sparkSession, folder, "tickets", gap_minutes)
    partition_sql = f"ticket_number DIV {_TICKETS_PER_PARTITION}"
    table = UpsertTable(
        feed.sparkSession, f"{folder}/table", ["ticket_number"], partition_sql
    )
    return start_upsert_stream(
        get_valid_messages(feed, ["ticket_number"], optional=["net_paid"]).drop(
            "message_id"
        ),
        table,
        lambda batch_df: _build_partial_sessions(batch_df, gap_minutes),
        lambda sessions_df: _merge_sessions(sessions_df, gap_minutes),
        folder,
        trigger,
    )


def _build_partial_sessions(messages_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each ticket's messages into tumbling windows of ``gap_minutes``.

    Messages in one window always share a session, so even a very large ticket reduces to a few rows.
    """
    return (
        messages_df.groupBy(
            "ticket_number", window("sent_at", f"{gap_minutes} minutes")
        )
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("line_count"),
            F.sum("net_paid").alias("net_paid"),
        )
        .drop("window")
    )


def _merge_sessions(sessions_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge a ticket's existing and new partial sessions that overlap or are at most ``gap_minutes`` apart."""
    ticket_window = Window.partitionBy("ticket_number").orderBy("first_sent_at")
    max_previous_end = F.max("last_sent_at").over(
        ticket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_sent_at") > max_previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        sessions_df.withColumn("breaks_silence", is_new_session)
        .withColumn("session", count_if("breaks_silence").over(ticket_window))
        .groupBy("ticket_number", "session")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("line_count").alias("line_count"),
            F.sum("net_paid").cast(MONEY_TOTAL).alias("net_paid"),
        )
        .drop("session")
    )
