"""Write text output atomically, without overwriting existing paths."""

import uuid

from pyspark.sql import DataFrame

from tillrank.functions.formats import delimited_line
from tillrank.sources import files

TAB = "\t"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single text column to the folder ``path``, one file per partition.

    The files are written to a hidden staging folder next to ``path``, which is then renamed. An interrupted
    run therefore neither exposes partial output to readers nor blocks the next run.
    """
    spark = lines.sparkSession
    files.require_path_absent(spark, path)
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    staging_path = f"{parent}/.{name}-{uuid.uuid4().hex}"
    lines.write.text(staging_path)
    files.publish(spark, staging_path, path)


def write_ranking(sorted_df: DataFrame, path: str) -> None:
    """Write a sorted DataFrame of any size as tab-separated files whose name order preserves the row order."""
    write_lines(sorted_df.select(delimited_line(sorted_df.schema, TAB)), path)


def write_report(report_df: DataFrame, path: str, with_place: bool = False) -> None:
    """Write a top-k report, sorted by its ``place`` column, as a single tab-separated file in ``path``."""
    sorted_df = report_df.coalesce(1).sortWithinPartitions("place")
    write_ranking(sorted_df if with_place else sorted_df.drop("place"), path)
