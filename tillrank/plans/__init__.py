"""Preconfigured plans that run each job on the warehouse tables with the retail chain's standard arguments.

A plan is a function of ``(spark, warehouse)`` that returns a DataFrame. Any output its job writes goes to a
new directory under ``spark.checkpoint.dir``. To use other arguments or output paths, call the job directly.

If a plan can be expressed in SQL, the ``<PLAN>_SQL`` constant next to it holds a simple reference query
in the DuckDB dialect. The tests check each plan's result against its reference query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "warehouse"]
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the plan's reference query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
