"""Replay the warehouse's archived raw data, unchanged, in its original input format.

The warehouse archives raw text lines, till messages and corrections as tables. Restoring them as files
and streams lets the file-based and streaming jobs run on historical data, for example in a backfill.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from tillrank.sources import files
from tillrank.sources.warehouse import read_table
from tillrank.workspace import make_unique_path, get_shuffle_partitions

# A replay uses this many micro-batches, or more if needed to stay within the size limits below.
DEFAULT_MIN_BATCHES = 3
MAX_BATCH_BYTES_PER_PARTITION = 64 * 2**20
MAX_FILE_ROWS = 500_000


def restore_sales_files(spark: SparkSession, warehouse: str) -> str:
    """Write all archived sales lines to a new folder of text files and return its path."""
    folder = make_unique_path(spark, "sales-files")
    read_table(spark, warehouse, "store_sales_text").select("line").write.text(folder)
    return folder


def restore_partitioned_sales_files(spark: SparkSession, warehouse: str) -> str:
    """Like :func:`restore_sales_files`, but partitioned by source file into ``file_name=<name>`` folders."""
    folder = make_unique_path(spark, "named-sales-files")
    lines = read_table(spark, warehouse, "store_sales_text").select("file_name", "line")
    lines.write.partitionBy("file_name").text(folder)
    return folder


def restore_store_files(spark: SparkSession, warehouse: str) -> str:
    """Write all archived store lines to a new folder of text files and return its path."""
    folder = make_unique_path(spark, "store-files")
    read_table(spark, warehouse, "store_text").select("line").write.text(folder)
    return folder


def restore_store_file(spark: SparkSession, warehouse: str) -> str:
    """Restore the archived store file in its original line order and return its path.

    A very large file is restored as a folder of part files, ordered by name.
    """
    folder = make_unique_path(spark, "store-file")
    read_table(spark, warehouse, "store_text").orderBy("line_no").select(
        "line"
    ).write.text(folder)
    part_files = files.glob_paths(spark, folder, "part-*")
    return part_files[0] if len(part_files) == 1 else folder


def replay_table(
    spark: SparkSession,
    warehouse: str,
    table_name: str,
    min_batches: int = DEFAULT_MIN_BATCHES,
) -> DataFrame:
    """Stream all rows of an archived table in at least ``min_batches`` micro-batches, in no particular order."""
    return _replay_as_stream(
        read_table(spark, warehouse, table_name), "parquet", min_batches
    )


def replay_sales_files(
    spark: SparkSession, warehouse: str, min_batches: int = DEFAULT_MIN_BATCHES
) -> DataFrame:
    """Stream all archived sales lines from text files in at least ``min_batches`` micro-batches."""
    return _replay_as_stream(
        read_table(spark, warehouse, "store_sales_text").selectExpr("line AS value"),
        "text",
        min_batches,
    )


def _replay_as_stream(df: DataFrame, file_format: str, min_batches: int) -> DataFrame:
    spark = df.sparkSession
    folder = make_unique_path(spark, "landing")
    df.write.save(
        folder,
        file_format,
        maxRecordsPerFile=min(math.ceil(df.count() / min_batches), MAX_FILE_ROWS),
    )
    max_batch_bytes = MAX_BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    batch_bytes = min(
        files.get_size_bytes(spark, folder) // min_batches + 1, max_batch_bytes
    )
    return spark.readStream.load(
        folder, file_format, df.schema, maxBytesPerTrigger=batch_bytes
    )
