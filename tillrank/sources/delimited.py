"""Read and write headerless, unquoted, delimited text files. A path may be a file or a directory.

An empty, missing or malformed field becomes null without affecting other columns. Extra fields are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import DataType, StructType

from tillrank.functions.formats import delimited_line
from tillrank.functions.parsing import field_sql, parse_sql, split_sql
from tillrank.operators.ranking import number_rows
from tillrank.sources.text_output import write_lines

PIPE = "|"

# Column name -> (1-based field position, data type).
Fields = Mapping[str, tuple[int, DataType]]


def get_field_specs(schema: StructType, columns: Sequence[str] | None = None) -> Fields:
    """Return the position and type in ``schema`` of each given column, defaulting to all columns."""
    return {
        name: (schema.names.index(name) + 1, schema[name].dataType)
        for name in columns or schema.names
    }


def build_split_sql(fields: Fields, sep: str) -> str:
    """Build a SQL expression that splits the ``value`` column up to the last required field."""
    return split_sql("value", sep, max(position for position, _ in fields.values()) + 1)


def build_columns_sql(fields: Fields, strict: bool = False) -> list[str]:
    """Build SQL expressions that parse typed columns from the ``_pieces`` array column."""
    return [
        f"{parse_sql(f'get(_pieces, {position - 1})', data_type, strict)} AS `{name}`"
        for name, (position, data_type) in fields.items()
    ]


def parse_fields(
    lines: DataFrame, fields: Fields, sep: str = PIPE, strict: bool = False
) -> DataFrame:
    """Parse ``fields`` from the ``value`` column and add them to a batch or streaming DataFrame."""
    extract_exprs = [
        f"{field_sql('value', position, sep)} AS `_text_{name}`"
        for name, (position, _) in fields.items()
    ]
    parse_exprs = [
        f"{parse_sql(f'`_text_{name}`', data_type, strict)} AS `{name}`"
        for name, (_, data_type) in fields.items()
    ]
    # Predicate pushdown copies an expression into every pushed filter, which would parse each
    # field once per condition. Emitting the columns from a generator blocks that pushdown.
    return lines.selectExpr("*", *extract_exprs).selectExpr(
        *lines.columns, f"inline(array(struct({', '.join(parse_exprs)})))"
    )


def scan_positional(
    spark: SparkSession,
    path: str,
    fields: Fields,
    sep: str = PIPE,
    strict: bool = False,
) -> DataFrame:
    """Read only the given fields, parsing each exactly once. No full schema is needed."""
    return parse_fields(
        spark.read.text(path).select("value"), fields, sep, strict
    ).drop("value")


def scan_with_line_order(
    spark: SparkSession, path: str, fields: Fields, sep: str = PIPE
) -> DataFrame:
    """Like :func:`scan_positional`, but add a ``line_order`` column that sorts by file name, then line."""
    return parse_fields(_read_lines_with_order(spark, path), fields, sep).drop("value")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with a 1-based ``line_no``, numbered across all files in file name order."""
    return number_rows(_read_lines_with_order(spark, path), ["line_order"]).selectExpr(
        "place AS line_no", "value AS line"
    )


def _read_lines_with_order(spark: SparkSession, path: str) -> DataFrame:
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return spark.read.text(path).select(sort_key.alias("line_order"), "value")


def validate_fields(lines: DataFrame, schema: StructType, sep: str = PIPE) -> DataFrame:
    """Parse ``value`` into the columns of ``schema`` and record the first validation error, if any, in ``fault``.

    The errors are ``blank``, ``field_count`` (too few or too many fields, allowing a trailing delimiter) and
    ``bad_number`` (a non-empty field cannot be parsed as its type).
    """
    fields = get_field_specs(schema)
    has_parse_error = " OR ".join(
        f"({name} IS NULL AND get(_pieces, {index}) <> '')"
        for index, name in enumerate(fields)
    )
    error_expr = f"""
        CASE WHEN value = '' THEN 'blank'
             WHEN size(_pieces) < {len(fields)} OR get(_pieces, {len(fields)}) <> '' THEN 'field_count'
             WHEN {has_parse_error} THEN 'bad_number' END"""
    return (
        lines.selectExpr("*", f"{build_split_sql(fields, sep)} AS _pieces")
        .selectExpr("*", *build_columns_sql(fields))
        .selectExpr(*lines.columns, *fields, f"{error_expr} AS fault")
    )


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = PIPE,
    strict: bool = False,
) -> DataFrame:
    """Read delimited files using ``schema``. Each line is split once, and only referenced columns are parsed."""
    fields = get_field_specs(schema)
    split_lines = spark.read.text(path).selectExpr(
        f"explode(array({build_split_sql(fields, sep)})) AS _pieces"
    )
    return split_lines.selectExpr(*build_columns_sql(fields, strict))


def write_delimited(df: DataFrame, path: str, sep: str = PIPE) -> None:
    """Write ``df`` as delimited files readable by :func:`scan_delimited`. Fails if ``path`` exists.

    Every field is followed by ``sep``. The format has no quoting, so values must not contain ``sep``.
    """
    write_lines(df.select(delimited_line(df.schema, sep, closed=True)), path)
