"""Strict parsing of text fields into typed values.

Spark's built-in casts and CSV reader are lenient: they trim, accept exponents, and read ``12,50`` as 1250.
Here a field must match its type's pattern exactly and fit the type; anything else is null. The logic
is generated as SQL text so that DataFrame readers and declared SQL tables can share it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

_INTEGER = r"[+-]?[0-9]+"
_PATTERNS = {
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    DecimalType: _INTEGER + r"(?:[.][0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def split_sql(line_expr: str, sep: str, limit: int = -1) -> str:
    """Build SQL to split ``line_expr`` on ``sep``. With a positive ``limit``, the last element holds the remainder."""
    _require_one_character(sep)
    pattern = sep if sep.isalnum() else "\\" + sep
    return f"split({line_expr}, {quote_literal(pattern)}, {limit})"


def field_sql(line_expr: str, position: int, sep: str) -> str:
    """Build SQL for the field at 1-based ``position``, empty if missing. Cheaper than a split for a few fields."""
    _require_one_character(sep)
    padded = f"concat({line_expr}, {quote_literal(sep * (position - 1))})"
    sep_literal = quote_literal(sep)
    return f"substring_index(substring_index({padded}, {sep_literal}, {position}), {sep_literal}, -1)"


def _require_one_character(sep: str) -> None:
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")


def parse_sql(text_expr: str, data_type: DataType, strict: bool = False) -> str:
    """Build SQL to parse the SQL expression ``text_expr`` as ``data_type``; see :func:`parse_field`."""
    if isinstance(data_type, StringType):
        return f"nullif({text_expr}, '')"
    type_name = data_type.simpleString()
    if type(data_type) not in _PATTERNS:
        raise ValueError(f"no text format is defined for {type_name}")
    pattern = _PATTERNS[type(data_type)]
    cast_sql = rf"CASE WHEN {text_expr} RLIKE r'^{pattern}\z' THEN try_cast({text_expr} AS {type_name}) END"
    if not strict:
        return cast_sql
    error_sql = f"raise_error(concat('unreadable {type_name} field: ', {text_expr}))"
    return f"CASE WHEN {text_expr} <> '' THEN coalesce({cast_sql}, {error_sql}) END"


def parse_field(text_expr: str, data_type: DataType, strict: bool = False) -> Column:
    """Parse a string column or string-valued SQL expression as ``data_type``.

    Decimals are rounded to the type's scale, half away from zero. Empty or missing fields become null.
    Malformed fields also become null, unless ``strict`` is set, in which case they fail the job.
    """
    return expr(parse_sql(text_expr, data_type, strict))
