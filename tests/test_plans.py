"""Validate each plan against its reference SQL on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_matches_sql
from tillrank.plans import discover_plans, get_plan_sql

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_plan_sql(plan)]


@pytest.fixture(scope="module")
def sessions(
    spark, warehouse, awkward_warehouse, empty_warehouse, tmp_path_factory
) -> dict[str, SparkSession]:
    """Create a session and database per warehouse so all three can run concurrently without table name clashes."""
    sessions_by_path = {}
    for name, path in {
        "ordinary": warehouse,
        "awkward": awkward_warehouse,
        "empty": empty_warehouse,
    }.items():
        sessions_by_path[path] = spark.newSession()
        sessions_by_path[path].sql(
            f"CREATE DATABASE {name} LOCATION '{tmp_path_factory.mktemp('catalog')}'"
        )
        sessions_by_path[path].catalog.setCurrentDatabase(name)
    return sessions_by_path


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(sessions, name):
    plan = PLANS[name]

    def check_warehouse(path: str) -> None:
        assert_matches_sql(plan(sessions[path], path), get_plan_sql(plan), path)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_warehouse, sessions))


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_sql_returns_no_rows_for_empty_tables(
    spark, empty_warehouse, name
):
    assert PLANS[name](spark, empty_warehouse).collect() == []
