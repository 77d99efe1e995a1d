"""Apply corrections that upsert or delete ticket lines.

The merge key is ticket and item. Only the latest correction per key is applied, with ties broken by the
highest ID. It deletes all existing rows with that key and, unless voided, inserts its own row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, when

from tillrank.functions.days import DayRange
from tillrank.measures import select_sale_lines
from tillrank.operators.aggregates import sum_by_keys
from tillrank.operators.fingerprints import fingerprint
from tillrank.operators.joins import bloom_anti_join
from tillrank.operators.ranking import first_per_key, number_rows
from tillrank.schemas import KEY, SALES_CORRECTIONS, STORE_SALES
from tillrank.sources.tables import VersionStore
from tillrank.workspace import checkpoint

MERGE_KEYS = ["ss_ticket_number", "ss_item_sk"]


def has_merge_keys() -> Column:
    return col("ss_ticket_number").isNotNull() & col("ss_item_sk").isNotNull()


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each merge key, including voided corrections."""
    return first_per_key(
        corrections.filter(has_merge_keys()),
        MERGE_KEYS,
        [desc("issued_at"), desc("correction_id")],
    )


def apply_corrections(sales: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Return the corrected sales, with ``correction_id`` set on rows that came from a correction."""
    if "correction_id" not in sales.columns:
        sales = sales.withColumn("correction_id", lit(None).cast(KEY))
    columns = [*STORE_SALES.names, "correction_id"]
    unchanged_sales = bloom_anti_join(sales, latest_corrections, MERGE_KEYS)
    return unchanged_sales.select(*columns).unionByName(
        latest_corrections.filter("NOT voided").select(*columns)
    )


class CorrectedSales:
    """A corrected copy of the sales under one folder. Readers see the previous version until a merge commits.

    The latest correction per key is stored with it, including voided ones as tombstones. Merges are
    therefore idempotent and independent of how corrections are ordered or batched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionStore(spark, root)

    def merge(self, sales: DataFrame, corrections: DataFrame) -> DataFrame:
        """Apply new and previously stored corrections to ``sales``, then commit and return the result.

        The write is skipped if nothing would change.
        """
        if self.versions.committed():
            corrections = corrections.unionByName(self._read("winners")).unionByName(
                self.quarantine()
            )
            if self._is_current(sales, corrections):
                return self.sales()
        with self.versions.commit(is_whole=True) as folder:
            _get_null_key_corrections(corrections).write.parquet(f"{folder}/quarantine")
            winning_corrections(corrections).write.parquet(f"{folder}/winners")
            latest_corrections = self.spark.read.schema(SALES_CORRECTIONS).parquet(
                f"{folder}/winners"
            )
            apply_corrections(sales, latest_corrections).write.parquet(
                f"{folder}/sales"
            )
        return self.sales()

    def sales(self) -> DataFrame:
        return self._read("sales")

    def quarantine(self) -> DataFrame:
        """Return the corrections that could not be applied because their ticket or item key is null."""
        return self._read("quarantine")

    def _is_current(self, sales: DataFrame, corrections: DataFrame) -> bool:
        """Check whether a merge would be a no-op. Sales are compared last so new corrections need no extra scan."""
        builders = {
            "winners": lambda: winning_corrections(corrections),
            "quarantine": lambda: _get_null_key_corrections(corrections),
            "sales": lambda: apply_corrections(sales, self._read("winners")),
        }
        return all(
            fingerprint(build()) == fingerprint(self._read(table))
            for table, build in builders.items()
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.versions.newest().folder}/{table}")


def _get_null_key_corrections(corrections: DataFrame) -> DataFrame:
    return corrections.filter(~has_merge_keys()).dropDuplicates(["correction_id"])


def restate_store_ranking(
    sales: DataFrame, corrections: DataFrame, days: DayRange
) -> DataFrame:
    """Return each store's revenue and rank (lowest revenue first), before and after the corrections.

    Sales are scanned once: all rows count in the "before" total, and uncorrected rows also in the "after" total.
    """
    latest_corrections = checkpoint(winning_corrections(corrections))
    join_keys = ["ticket_number", "item_sk"]
    removed_keys = select_sale_lines(latest_corrections, join_keys).withColumn(
        "is_removed", lit(True)
    )
    existing_rows = (
        select_sale_lines(sales, ["store_sk", "net_paid"], days, optional=join_keys)
        .join(removed_keys, join_keys, "left")
        .selectExpr(
            "store_sk",
            "net_paid AS net_paid_before",
            "IF(is_removed, NULL, net_paid) AS net_paid_after",
        )
    )
    inserted_rows = select_sale_lines(
        latest_corrections.filter("NOT voided"), ["store_sk", "net_paid"], days
    ).toDF("store_sk", "net_paid_after")
    revenue = sum_by_keys(
        existing_rows.unionByName(inserted_rows, allowMissingColumns=True),
        ["store_sk"],
        "net_paid_before",
        "net_paid_after",
    )
    for suffix in ("before", "after"):
        total_col = f"net_paid_{suffix}"
        rank_col = f"place_{suffix}"
        revenue = number_rows(
            revenue, [asc_nulls_last(total_col), "store_sk"], place=rank_col
        )
        revenue = revenue.withColumn(
            rank_col, when(col(total_col).isNotNull(), col(rank_col))
        )
    return revenue
