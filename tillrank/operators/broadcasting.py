"""Broadcast a DataFrame only after verifying that it is small enough."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillrank.workspace import checkpoint

# Broadcast limits: row count and total bytes in variable-width columns.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Eagerly materialise and measure ``df``; hint a broadcast join if within both limits, else a sort-merge join.

    Spark only discovers that an aggregate is small after it has started shuffling the other side of the
    join. Measuring up front avoids that shuffle.
    """
    df = checkpoint(df)
    row_count, size_bytes = df.agg(
        count("*"), F.sum(_estimate_variable_bytes(df))
    ).first()
    return (
        broadcast(df)
        if row_count <= max_rows and (size_bytes or 0) <= max_bytes
        else df.hint("merge")
    )


def _estimate_variable_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row's variable-width columns."""
    variable_cols = [
        df[index]
        for index, field in enumerate(df.schema)
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return sum(
        (zeroifnull(octet_length(column.cast("string"))) for column in variable_cols),
        lit(0).cast("bigint"),
    )
