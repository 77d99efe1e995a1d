"""Serialize and parse packed lists of pipe-terminated (item key, quantity) pairs, such as ``300,17|1214,12|``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from tillrank.functions.parsing import parse_field
from tillrank.schemas import INT, KEY


def pack_pairs(entries: Column) -> Column:
    """Serialize an array of structs with the fields ``item_sk`` and ``quantity``, preserving order."""
    return array_join(transform(entries, _pack_entry), "")


def _pack_entry(entry: Column) -> Column:
    return concat(
        entry["item_sk"].cast("string"),
        lit(","),
        entry["quantity"].cast("string"),
        lit("|"),
    )


def explode_pairs(df: DataFrame, packed_col: str = "pairs") -> DataFrame:
    """Explode ``packed_col`` into one row per entry, replacing it with ``entry_no``, ``item_sk`` and ``quantity``.

    Empty entries are skipped and not numbered. Malformed entries are kept: an unparseable number becomes
    null, and both values are null unless the entry has exactly one comma.
    """
    other_cols = [name for name in df.columns if name != packed_col]
    entries = posexplode(array_remove(split(packed_col, r"\|"), ""))
    is_pair = size("_halves") == 2
    return (
        df.select(*other_cols, entries.alias("_index", "_entry"))
        .withColumn("_halves", split("_entry", ",", 3))
        .select(
            *other_cols,
            (col("_index") + 1).alias("entry_no"),
            when(is_pair, parse_field("get(_halves, 0)", KEY)).alias("item_sk"),
            when(is_pair, parse_field("get(_halves, 1)", INT)).alias("quantity"),
        )
    )
