"""Table change detection in a single pass, without shuffling rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64


def fingerprint(df: DataFrame) -> int:
    """Return a 64-bit checksum of all rows, including duplicates, independent of row order and partitioning."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return int(df.agg(F.sum(row_hash.cast("decimal(28,0)"))).first()[0] or 0) % 2**64
