"""Helpers for building test tables, comparing results with DuckDB and inspecting executed plans."""

import itertools
import math
from contextlib import contextmanager
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillrank.schemas import STORE, STORE_SALES, TABLES
from tillrank.sources import files
from tillrank.workspace import session_settings


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows with unprefixed keys (``store_sk`` for ``ss_store_sk``); omitted columns are null."""
    fields = {
        field.name.removeprefix("ss_").removeprefix("s_"): field for field in schema
    }

    def normalize_field(name, value):
        is_decimal = (
            isinstance(fields[name].dataType, DecimalType) and value is not None
        )
        return fields[name].name, Decimal(str(value)) if is_decimal else value

    records = [
        dict(normalize_field(name, value) for name, value in row.items())
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_records(columns: str, rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_sales_df(spark: SparkSession, columns: str, rows) -> DataFrame:
    return table(spark, STORE_SALES, make_records(columns, rows))


def make_stores_df(spark: SparkSession, columns: str, rows) -> DataFrame:
    return table(spark, STORE, make_records(columns, rows))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in result order, converting decimals to strings to keep expected values readable."""
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.collect()
    ]


def sorted_rows(rows) -> list[tuple]:
    return sorted(collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=repr)


@cache
def duck(warehouse: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each warehouse table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{warehouse}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, warehouse: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query result.

    Row order is ignored. Doubles are compared with a tolerance; all other values must match exactly.
    """
    expected = pa.table(duck(warehouse).sql(sql))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _sort_by_exact_columns(df.toArrow())
    expected_rows = _sort_by_exact_columns(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_by_exact_columns(result: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written during the last execution of ``df``."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffle_metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = (
            shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
        )
        return records_written + sum(
            count_in_subtree(children.apply(index)) for index in range(children.size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


settings = session_settings

# Disable partition coalescing and automatic broadcast joins so that small tables behave like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_sale_line(**values) -> str:
    """Build a synthetic pipe-delimited sales line from the given fields, leaving the others empty."""
    return "".join(
        f"{values.get(name.removeprefix('ss_'), '')}|" for name in STORE_SALES.names
    )


def read_data_files(directory: Path) -> list[str]:
    """Return the contents of each part file in a directory, sorted by file name."""
    return [path.read_text() for path in sorted(directory.glob("part-*"))]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(function: str, call: int = 1, after: bool = False):
    """Simulate a crash just before or after the given call (1-based) to a function in ``sources.files``."""
    original = getattr(files, function)
    call_counter = itertools.count(1)

    def inject_crash(*args):
        should_crash = next(call_counter) == call
        if after or not should_crash:
            original(*args)
        if should_crash:
            raise SimulatedCrash("stopped for the test")

    with mock.patch.object(files, function, inject_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield
