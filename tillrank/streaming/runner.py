"""Write streams to tables with exactly-once semantics, including across restarts and executor failures."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillrank.sources.tables import SnapshotTable
from tillrank.sources.upserts import UpsertTable
from tillrank.workspace import (
    PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
# None processes all available data and then stops.
Trigger = Mapping[str, str | bool] | None
Transform = Callable[[DataFrame], DataFrame]

# State store defaults, applied only where the session has no value set.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming ``query`` and a ``read`` function that returns its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in ``folder``."""
    defaults = STATE_SETTINGS | {PARTITIONS_SETTING: str(get_shuffle_partitions(spark))}
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, missing_settings):
        writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def make_table_reader(
    table: SnapshotTable | UpsertTable, stream: DataFrame, transform: Transform
) -> Callable[[], DataFrame]:
    """Return a function that reads ``table`` or, before the first commit, applies ``transform`` to an empty batch."""
    return lambda: (
        table.read()
        if table.exists()
        else transform(stream.sparkSession.createDataFrame([], stream.schema))
    )


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch(rows, version)`` for each micro-batch. A retried batch gets the same version.

    Versions start at 1, which reserves version 0 for a table's initial load.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda rows, batch_id: process_batch(rows, batch_id + 1)
    )
    return start(stream.sparkSession, writer, folder, trigger)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Fully materialize a micro-batch and keep it cached for the duration of the ``with`` block.

    Evaluating the batch updates the streaming state, so it must happen exactly once, whether the block
    reads the rows several times or, for an already committed version, not at all.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        # Stateful streams disable adaptive query execution. Re-enable it, as work on the cached rows is stateless.
        with session_settings(
            rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            yield rows
    finally:
        rows.unpersist()


def start_report_stream(
    totals_df: DataFrame, build_report: Transform, folder: str, trigger: Trigger
) -> StreamingTable:
    """After each micro-batch, replace ``folder/table`` with a report on all rows of a small streaming aggregate."""
    table = SnapshotTable(totals_df.sparkSession, f"{folder}/table")

    def process_batch(rows: DataFrame, version: int) -> None:
        with computed_once(rows):
            table.replace(build_report(rows), version)

    return StreamingTable(
        start_foreach_batch(totals_df, "complete", process_batch, folder, trigger),
        make_table_reader(table, totals_df, build_report),
    )


def start_upsert_stream(
    stream: DataFrame,
    table: UpsertTable,
    pre_aggregate: Transform,
    merge: Transform,
    folder: str,
    trigger: Trigger,
) -> StreamingTable:
    """Reduce each micro-batch to the table's schema with ``pre_aggregate``, then upsert it with :func:`merge_batch`.

    Callers must drop the deduplication key from ``stream``. The merge reads the cached rows twice, and for a batch
    partitioned by one of its columns, Spark would miss the cache on the second read and recompute the batch.
    """

    def process_batch(rows: DataFrame, version: int) -> None:
        with computed_once(pre_aggregate(rows)) as aggregated_df:
            merge_batch(table, aggregated_df, merge, version)

    reader = make_table_reader(table, stream, lambda rows: merge(pre_aggregate(rows)))
    return StreamingTable(
        start_foreach_batch(stream, "append", process_batch, folder, trigger), reader
    )


def merge_batch(
    table: UpsertTable, rows: DataFrame, merge: Transform, version: int
) -> None:
    """Union ``rows`` with the existing rows for the same keys, apply ``merge`` and upsert the result."""
    if table.exists():
        rows = table.rows_for(rows).unionByName(rows)
    table.upsert(merge(rows), version)
