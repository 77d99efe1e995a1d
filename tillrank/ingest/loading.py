"""Validate delivered sales files, load valid lines into a typed table and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import DataType, StructType

from tillrank.functions.parsing import parse_sql, split_sql
from tillrank.operators.aggregates import roll_up_totals
from tillrank.schemas import INT, KEY, MONEY, MONEY_TOTAL, STORE_SALES
from tillrank.sources import files
from tillrank.sources.delimited import PIPE, validate_fields
from tillrank.sources.deliveries import list_landing_files, read_parts
from tillrank.sources.tables import VersionStore

LOADED = "loaded"
SKIPPED = "skipped"

_LEDGER_SCHEMA = "file_name string, part string, status string, line_count bigint, net_paid decimal(17,2)"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse raw sales lines and assign each the first matching ``status``.

    The statuses are ``blank``, ``field_count`` (not 23 fields, with or without a trailing pipe), ``bad_number``
    (a non-empty field cannot be parsed) and ``loaded``. ``line`` holds the raw text of rejected lines only.
    """
    line = "IF(fault IS NULL, NULL, value) AS line"
    status = f"coalesce(fault, '{LOADED}') AS status"
    return validate_fields(lines, STORE_SALES).selectExpr(
        "file_name", "part", line, *STORE_SALES.names, status
    )


class SalesLoader:
    """Manages a sales table, its quarantine table and a ledger of ingested files under one directory.

    Each load commits all three atomically. The ledger tracks every part file by path, so each is loaded
    exactly once, even when rerunning after a failure or after more files or parts have arrived.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionStore(spark, root)

    def load(self, landing_dir: str) -> DataFrame:
        """Load the new files in ``landing_dir`` in a single pass and return :meth:`ledger`.

        Spark cannot read files whose names start with ``_`` or ``.``. They are reported with the
        status ``skipped`` on every load until they are renamed.
        """
        version = self.versions.next_number()
        landing = list_landing_files(self.spark, landing_dir)
        if new_parts := self._not_yet_loaded(landing.parts):
            table = when(col("status") == LOADED, "sales").otherwise("quarantine")
            validated_df = validate_lines(
                read_parts(self.spark, landing.root, new_parts)
            ).withColumn("table", table)
            with self.versions.commit(is_whole=False, number=version) as version_dir:
                validated_df.write.partitionBy("table").parquet(f"{version_dir}/lines")
                written_df = self.spark.read.schema(validated_df.schema).parquet(
                    f"{version_dir}/lines"
                )
                self._count(written_df).write.parquet(f"{version_dir}/ledger")
        if not landing.hidden:
            return self.ledger()
        skipped_df = self.spark.createDataFrame(
            [(part, SKIPPED) for part in landing.hidden], ["file_name", "status"]
        )
        return self.ledger().unionByName(skipped_df, allowMissingColumns=True)

    def sales(self) -> DataFrame:
        """Return the loaded rows with the sales schema."""
        return self._read("lines/table=sales", STORE_SALES)

    def quarantine(self) -> DataFrame:
        """Return each rejected raw ``line`` with its ``file_name`` and ``status``."""
        return self._read(
            "lines/table=quarantine", "file_name string, status string, line string"
        )

    def ledger(self) -> DataFrame:
        """Return the written line counts per file and status, with the revenue of the loaded lines."""
        return roll_up_totals(
            self._read("ledger", _LEDGER_SCHEMA),
            ["file_name", "status"],
            "line_count",
            "net_paid",
        )

    def _not_yet_loaded(self, parts: list[str]) -> list[str]:
        """Return the parts missing from the ledger. Filtering by path avoids opening previously loaded files."""
        if not self.versions.committed():
            return parts
        parts_df = self.spark.createDataFrame(
            [(part,) for part in parts], "part string"
        )
        return [
            part
            for (part,) in parts_df.join(
                self._read("ledger", _LEDGER_SCHEMA), "part", "left_anti"
            ).collect()
        ]

    def _read(self, subdir: str, schema: StructType | str) -> DataFrame:
        paths = (f"{version.folder}/{subdir}" for version in self.versions.committed())
        return self.spark.read.schema(schema).parquet(
            *(path for path in paths if files.exists(self.spark, path))
        )

    @staticmethod
    def _count(written_df: DataFrame) -> DataFrame:
        revenue = coalesce(F.sum("ss_net_paid"), lit(0)).cast(MONEY_TOTAL)
        return written_df.groupBy("file_name", "part", "status").agg(
            count("*").alias("line_count"),
            when(col("status") == LOADED, revenue).alias("net_paid"),
        )


def parse_number_audit(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Count missing, empty, unparseable and parseable values per field of the sales lines in ``value``.

    Also reports the minimum and maximum parsed value. With ``strict``, an unparseable field fails the job.
    """
    n_fields = len(STORE_SALES)

    def parse_as(data_type: DataType) -> str:
        positions = [
            str(i)
            for i, field in enumerate(STORE_SALES, 1)
            if field.dataType == data_type
        ]
        return f"IF(field_no IN ({', '.join(positions)}), {parse_sql('piece', data_type, strict)}, NULL)"

    # Aggregate integers and decimals separately, because a type wide enough for both is slow to compare.
    stats_df = (
        lines.selectExpr(f"{split_sql('value', PIPE, n_fields + 1)} AS pieces")
        .selectExpr("pieces", f"explode(sequence(1, {n_fields})) AS field_no")
        .selectExpr("field_no", "get(pieces, field_no - 1) AS piece")
        .selectExpr(
            "*",
            f"coalesce({parse_as(KEY)}, {parse_as(INT)}) AS whole",
            f"{parse_as(MONEY)} AS money",
        )
        .groupBy("field_no")
        .agg(
            expr("count_if(piece IS NULL) AS missing"),
            expr("count_if(piece = '') AS empty"),
            expr("count_if(piece <> '') AS filled"),
            expr("count(whole) + count(money) AS readable"),
            expr("coalesce(min(whole), min(money)) AS smallest"),
            expr("coalesce(max(whole), max(money)) AS largest"),
        )
    )
    all_fields_df = lines.sparkSession.range(
        1, n_fields + 1, numPartitions=1
    ).selectExpr("int(id) AS field_no")
    return all_fields_df.join(stats_df, "field_no", "left").selectExpr(
        "field_no",
        "coalesce(missing, 0) AS missing_count",
        "coalesce(empty, 0) AS empty_count",
        "coalesce(filled - readable, 0) AS unreadable_count",
        "coalesce(readable, 0) AS readable_count",
        "CAST(smallest AS decimal(21,2)) AS min_value",
        "CAST(largest AS decimal(21,2)) AS max_value",
    )
