"""A unified ledger of units sold across four channels: stored sales, the point-of-sale feed, files and tallies.

The channels report disjoint sales, so records are never deduplicated across channels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillrank.functions.pairs import explode_pairs
from tillrank.measures import all_not_null, select_sale_lines
from tillrank.operators.unions import union_tagged
from tillrank.schemas import STORE_SALES
from tillrank.sources.delimited import parse_fields, get_field_specs
from tillrank.sources.tables import VersionStore

CHANNELS = ("stored", "feed", "file", "tally")

_ENTRY_COLUMNS = ["sold_date_sk", "store_sk", "item_sk", "quantity"]
_STORAGE_SCHEMA = "channel string, sold_date_sk int, store_sk bigint, item_sk bigint, quantity int, destination string"


def channel_entries(
    sales: DataFrame, feed: DataFrame, raw_lines: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Union the day, store, item and quantity of all entries, tagged by ``channel``. Unparseable values are null.

    ``raw_lines`` holds sales file text in ``value``. Redelivered feed messages are deduplicated.
    """
    messages = select_sale_lines(
        feed, [], optional=_ENTRY_COLUMNS, keep=["message_id"]
    ).distinct()
    file_sales = parse_fields(
        raw_lines.select("value"),
        get_field_specs(STORE_SALES, [f"ss_{name}" for name in _ENTRY_COLUMNS]),
    )
    sources = (
        select_sale_lines(sales, [], optional=_ENTRY_COLUMNS),
        messages,
        select_sale_lines(file_sales, [], optional=_ENTRY_COLUMNS),
    )
    entries = (
        source.select(*_ENTRY_COLUMNS) for source in (*sources, explode_pairs(tallies))
    )
    return union_tagged(dict(zip(CHANNELS, entries)), "channel")


class ChannelLedger:
    """A ledger of complete entries and a quarantine of entries with nulls, committed together under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionStore(spark, root)

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the ledger and quarantine with the output of :func:`channel_entries` in a single pass."""
        destination = when(all_not_null(_ENTRY_COLUMNS, prefix=""), "ledger").otherwise(
            "quarantine"
        )
        with self.versions.commit(is_whole=True) as folder:
            entries.withColumn("destination", destination).write.partitionBy(
                "destination"
            ).parquet(folder)

    def ledger(self) -> DataFrame:
        return self._read("ledger")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def item_totals(self) -> DataFrame:
        """Sum ledger quantities by store and item, per channel and overall."""
        channel_sums = [
            expr(f"sum(IF(channel = '{name}', quantity, 0)) AS {name}_quantity")
            for name in CHANNELS
        ]
        return (
            self.ledger()
            .groupBy("store_sk", "item_sk")
            .agg(*channel_sums, F.sum("quantity").alias("quantity"))
        )

    def _read(self, destination: str) -> DataFrame:
        snapshot = self.spark.read.schema(_STORAGE_SCHEMA).parquet(
            self.versions.newest().folder
        )
        return snapshot.filter(col("destination") == destination).drop("destination")
