"""Text formatting for keys, monetary amounts and delimited rows."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import DecimalType, StructField, StructType


def label_key(prefix: str, key_col: str) -> Column:
    """Format a key with a prefix, such as ``ss_store_sk_92``. Return null for a null key."""
    return concat(lit(prefix), col(key_col).cast("string"))


def format_money(amount_col: str) -> Column:
    """Format an amount with two decimal places and no grouping or exponent, such as ``0.50`` or ``-12.00``."""
    return col(amount_col).cast("decimal(38,2)").cast("string")


def delimited_line(schema: StructType, sep: str, closed: bool = False) -> Column:
    """Serialize the columns of ``schema`` as one line. Nulls become empty; ``closed`` adds a trailing ``sep``."""
    fields = [coalesce(_format_field(field), lit("")) for field in schema]
    return concat_ws(sep, *fields, *([lit("")] if closed else []))


def _format_field(field: StructField) -> Column:
    # A decimal with scale 2 already has the money format, and skipping the widening cast is faster.
    if isinstance(field.dataType, DecimalType) and field.dataType.scale < 2:
        return format_money(field.name)
    return col(field.name).cast("string")
