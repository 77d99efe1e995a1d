"""Register delimited files as typed SQL tables that are queried in place.

Each definition has two catalog objects: an external text table ``<name>__lines`` over the files, and a view
``<name>`` that parses them into typed columns. A CSV table would need only one, but it reads ``12,50`` as 1250.
As with any Spark table, run ``REFRESH TABLE <name>`` to see files added during a session.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillrank.functions.parsing import quote_literal
from tillrank.sources import files
from tillrank.sources.delimited import (
    PIPE,
    build_columns_sql,
    get_field_specs,
    build_split_sql,
)

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


def create_external_table(
    spark: SparkSession, name: str, schema: StructType, location: str, sep: str = PIPE
) -> DataFrame:
    """Register the files at ``location`` as the table ``name``, replacing any existing definition."""
    if not files.exists(spark, location):
        raise FileNotFoundError(f"there is nothing to declare at {location}")
    drop_external_table(spark, name)
    fields = get_field_specs(schema)
    lines_table = _lines_table_name(name)
    quoted_location = quote_literal(files.qualify_path(spark, location))
    spark.sql(
        f"CREATE TABLE {lines_table} (value STRING) USING text LOCATION {quoted_location}"
    )
    spark.sql(
        f"CREATE VIEW {name} AS SELECT {', '.join(build_columns_sql(fields))} "
        f"FROM (SELECT explode(array({build_split_sql(fields, sep)})) AS _pieces FROM {lines_table})"
    )
    return spark.table(name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop ``name`` from the catalog if it exists. The underlying files are never deleted.

    Managed tables are rejected because dropping one would also delete its data.
    """
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a plain table name: {name!r}")
    spark.catalog.dropTempView(name)
    for object_name in (name, _lines_table_name(name)):
        if not spark.catalog.tableExists(object_name):
            continue
        table_type = spark.catalog.getTable(object_name).tableType
        if table_type not in ("VIEW", "EXTERNAL"):
            raise ValueError(
                f"{object_name} is a {table_type.lower()} table, not a declaration over files"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {object_name}")


def _lines_table_name(name: str) -> str:
    return f"{name}__lines"
