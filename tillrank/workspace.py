"""Utilities for persisting intermediate results to shared storage so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillrank.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage so Spark plans with its actual size, not an estimate."""
    return _materialize_to_parquet(df, make_unique_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`written` that materializes DataFrames as temporary Parquet tables.

    The tables are stored in a directory created on entry and deleted on exit. Within the block, Spark also cleans
    up shuffle files after each query, so shuffle disk usage does not accumulate across iterations.
    """
    with files.own_folder(spark, make_unique_path(spark, purpose)) as scratch_dir:
        with session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            yield lambda df: _materialize_to_parquet(
                df, f"{scratch_dir}/{uuid.uuid4().hex}"
            )


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot adaptively coalesce, as in stateful streaming.

    Uses the session setting. If it is unset in local mode, defaults to one partition per core instead of 200.
    """
    if _is_local_mode(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def _get_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillrank-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
