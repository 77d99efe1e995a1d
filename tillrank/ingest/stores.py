"""Upsert a delivered store export into the store table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, isnull, struct, when

from tillrank.operators.joins import join_lookup
from tillrank.operators.ranking import first_per_key
from tillrank.schemas import STORE
from tillrank.sources.delimited import validate_fields
from tillrank.sources.tables import VersionStore
from tillrank.workspace import written

_MERGE_KEYS = ["s_store_sk"]


class RefreshedStores:
    """Manages a snapshot of the store table and its quarantined export lines under one directory.

    Readers see the previous snapshot until a refresh commits.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionStore(spark, root)

    def refresh(self, stores: DataFrame, export: DataFrame) -> DataFrame:
        """Upsert an export (``line_no``, ``line``) into ``stores``, then commit and return the result.

        The first valid line per key replaces all rows with that key. A line is valid if it has a key and
        all 29 fields, each empty or parseable. Reapplying an export changes only the ``outcome`` column.
        """
        parsed_df = validate_fields(
            export.selectExpr("line_no", "line AS value"), STORE
        )
        reject_reason = coalesce("fault", when(isnull("s_store_sk"), "no_key"))
        validated_df = written(
            parsed_df.withColumn("fault", reject_reason), "store-lines"
        )
        updates = first_per_key(
            validated_df.filter("fault IS NULL"), _MERGE_KEYS, ["line_no"]
        )
        invalid_df = validated_df.filter("fault IS NOT NULL").selectExpr(
            "line_no", "value AS line", "fault"
        )
        with self.versions.commit(is_whole=True) as version_dir:
            invalid_df.write.parquet(f"{version_dir}/quarantine")
            upsert_stores(stores, updates).write.parquet(f"{version_dir}/stores")
        return self.stores()

    def stores(self) -> DataFrame:
        """Return the store table with each row's ``outcome`` from the latest refresh."""
        return self.spark.read.parquet(f"{self.versions.newest().folder}/stores")

    def quarantine(self) -> DataFrame:
        """Return each invalid raw ``line`` of the latest export with its ``line_no`` and ``fault``."""
        return self.spark.read.parquet(f"{self.versions.newest().folder}/quarantine")


def upsert_stores(stores: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must have one row per key, into ``stores``.

    An upserted row's ``outcome`` is ``added`` for a new key, ``unchanged`` if it equals every row it replaces,
    and ``updated`` otherwise. Existing rows without an update are marked ``kept``.
    """
    stores = stores.select(*STORE.names)
    updates = updates.select(*STORE.names)
    row = struct(*STORE.names)
    joined_df = join_lookup(
        stores, updates.select(*_MERGE_KEYS, row.alias("new_row")), _MERGE_KEYS, "left"
    )
    comparison_df = joined_df.groupBy(*_MERGE_KEYS).agg(
        bool_and(row.eqNullSafe(col("new_row"))).alias("all_equal")
    )
    outcome = "CASE all_equal WHEN true THEN 'unchanged' WHEN false THEN 'updated' ELSE 'added' END AS outcome"
    upserted_df = updates.join(comparison_df, _MERGE_KEYS, "left").selectExpr(
        *STORE.names, outcome
    )
    return (
        joined_df.filter("new_row IS NULL")
        .selectExpr(*STORE.names, "'kept' AS outcome")
        .unionByName(upserted_df)
    )
