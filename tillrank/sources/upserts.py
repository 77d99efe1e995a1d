"""A versioned table with upserts by key that access only the partitions affected by a batch."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, rank
from pyspark.sql.types import StructType

from tillrank.sources import files
from tillrank.sources.tables import VersionStore

# A partition with this many layers is compacted by the next upsert that touches it.
MAX_LAYERS = 16
# Partition values are taken modulo this limit, which caps the folders per version regardless of the keys.
MAX_PARTITIONS = 4096


@dataclass
class TableManifest:
    """Table metadata stored with each version. ``layers`` maps each partition to the versions containing its rows."""

    keys: list[str]
    partition_sql: str
    schema: dict | None = None
    layers: dict[str, list[str]] = field(default_factory=dict)
    summed: list[str] = field(default_factory=list)

    def partition(self) -> Column:
        return expr(
            f"string(pmod(coalesce({self.partition_sql}, -1), {MAX_PARTITIONS})) AS _partition"
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        return [
            partition
            for (partition,) in df.select(self.partition()).distinct().collect()
        ]


class UpsertTable:
    """A merge-on-read table partitioned by ``partition_sql``, an integer expression over ``keys``.

    Choose an expression that keeps each batch to a few partitions, such as a range of dates or ticket numbers.
    The first upsert fixes the keys and partitioning in the manifest, so a reader needs only the table path.

    For an aggregate table, list all non-key columns in ``summed``, which is also stored in the manifest. An upsert
    then increments the totals for its keys without a lookup: the layers are summed on read or during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        partition_sql: str = "0",
        summed: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionStore(spark, root)
        self._declared = {
            "keys": list(keys),
            "partition_sql": partition_sql,
            "summed": list(summed),
        }

    def exists(self) -> bool:
        return bool(self.versions.committed())

    def layout(self) -> TableManifest:
        return TableManifest(
            **json.loads(
                files.read_text(
                    self.spark, f"{self.versions.newest().folder}/_layout.json"
                )
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        manifest = self.layout()
        return _get_latest_records(
            self._scan(manifest, manifest.layers), manifest
        ).drop("_version")

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the key columns it contains, using null-safe equality.

        Those key columns must determine the partition. All other partitions are neither read nor shuffled.
        """
        manifest = self.layout()
        join_keys = [key for key in manifest.keys if key in lookup_df.columns]
        lookup_keys_df = lookup_df.selectExpr(
            *(f"{key} AS _wanted_{key}" for key in join_keys)
        )
        join_condition = expr(
            " AND ".join(f"{key} <=> _wanted_{key}" for key in join_keys)
        )
        matched_df = self._scan(manifest, manifest.partitions_of(lookup_df)).join(
            lookup_keys_df, join_condition, "left_semi"
        )
        return _get_latest_records(matched_df, manifest).drop("_version")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key, or adding to their ``summed`` totals.

        The write is skipped if ``version`` is already the latest, so retries are idempotent.
        """
        if version is None:
            version = self.versions.next_number()
        elif self.versions.is_retry(version):
            return
        manifest = (
            self.layout()
            if self.exists()
            else TableManifest(**self._declared, schema=df.schema.jsonValue())
        )
        df = df.withColumn("_version", lit(version).cast("bigint"))
        full_partitions = {
            partition
            for partition, layers in manifest.layers.items()
            if len(layers) >= MAX_LAYERS
        }
        if partitions_to_compact := full_partitions and full_partitions.intersection(
            manifest.partitions_of(df)
        ):
            df = _get_latest_records(
                self._scan(manifest, partitions_to_compact).unionByName(df), manifest
            )
            manifest.layers |= {partition: [] for partition in partitions_to_compact}
        with self.versions.commit(is_whole=False, number=version) as folder:
            partitioned_df = df.select("*", manifest.partition()).hint(
                "rebalance", "_partition"
            )
            partitioned_df.write.partitionBy("_partition").parquet(folder)
            for path in files.glob_paths(self.spark, folder, "_partition=*"):
                manifest.layers.setdefault(path.rpartition("=")[2], []).append(
                    files.basename(folder)
                )
            files.write_text(
                self.spark, f"{folder}/_layout.json", json.dumps(asdict(manifest))
            )

    def superseded(self) -> list[str]:
        """Return the version folders that new readers no longer need, for a retention policy to expire."""
        referenced = {
            name for layers in self.layout().layers.values() for name in layers
        }
        return [
            version.folder
            for version in self.versions.committed()[:-1]
            if files.basename(version.folder) not in referenced
        ]

    def _scan(self, manifest: TableManifest, partitions: Iterable[str]) -> DataFrame:
        paths = (
            files.escape_glob(f"{self.versions.root}/{name}/_partition={partition}")
            for partition in partitions
            for name in manifest.layers.get(partition, [])
        )
        return self.spark.read.schema(
            StructType.fromJson(manifest.schema).add("_version", "long")
        ).parquet(*paths)


def _get_latest_records(df: DataFrame, manifest: TableManifest) -> DataFrame:
    """Return each key's rows from its latest version, or its totals across versions for ``summed`` columns."""
    if manifest.summed:
        sum_exprs = (
            F.sum(name).cast(df.schema[name].dataType).alias(name)
            for name in manifest.summed
        )
        return df.groupBy(*manifest.keys).agg(
            *sum_exprs, F.max("_version").alias("_version")
        )
    version_rank = rank().over(
        Window.partitionBy(*manifest.keys).orderBy(desc("_version"))
    )
    return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
