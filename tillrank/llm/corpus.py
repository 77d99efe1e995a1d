"""Helpers for reading corpus tables and joining per-document results back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillrank.operators.broadcasting import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMN = "key struct<doc_id: bigint, text_hash: bigint>"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a document join key that handles null or duplicate ids. Rows with the same id and text share a key.

    Wrapping the id in a struct makes the join null-safe.
    """
    return expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)").alias(
        "key"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose :func:`row_key` is in ``keys.key``. Texts are shuffled only if the key set is large."""
    return (
        to_keyed_rows(docs)
        .join(broadcast_if_small(keys.select("key").distinct()), "key", "left_anti")
        .select("row.*")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, ignoring nulls and resolving conflicts to the lower label."""
    valid_df = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))


def hash_sample(df: DataFrame, max_rows: int, seed: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes: a uniform sample independent of partitioning.

    Rows are deduplicated, as copies of one row could otherwise fill the sample.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 1)
    # Without this pre-filter, every task would send its lowest ``max_rows`` rows to the single merge task.
    oversample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash <= oversample_fraction * 2.0**63)
        .distinct()
        .orderBy(key_hash)
        .limit(max_rows)
    )
