"""Command-line interface: ``python -m tillrank <command> ...``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillrank.functions.days import EPOCH_DAY_KEY, DayRange
from tillrank.ingest.corrections import CorrectedSales
from tillrank.ingest.loading import SalesLoader
from tillrank.ingest.stores import RefreshedStores
from tillrank.plans import discover_plans
from tillrank.reports import bundle, file_jobs, sql_jobs
from tillrank.schemas import SALES_CORRECTIONS, SALES_FEED, STORE, STORE_SALES
from tillrank.session import get_session
from tillrank.sources import files
from tillrank.sources.delimited import read_numbered_lines, scan_delimited
from tillrank.sources.sales_files import ALL_REPORT_COLUMNS, parse_sales_in_range
from tillrank.sources.text_output import write_ranking
from tillrank.streaming import rankings as live_rankings
from tillrank.streaming import tables as live_tables
from tillrank.streaming.runner import StreamingTable
from tillrank.workspace import checkpoint

MAX_DISPLAY_ROWS = 40


def day(text: str) -> int:
    """Parse a day key from an integer string or a yyyy-mm-dd date."""
    if text.count("-") == 2:
        return (date.fromisoformat(text) - date(1970, 1, 1)).days + EPOCH_DAY_KEY
    return int(text)


def all_reports(
    spark: SparkSession,
    k: int,
    m: int,
    n: int,
    days: DayRange,
    sales_path: str,
    store_path: str,
    folder: str,
    best_days: DayRange | None = None,
) -> DataFrame:
    """Write all four reports; rerunning after an interruption writes only the missing ones."""
    best_days = best_days or days
    settings = bundle.BundleSettings(k, m, n, days, best_days)
    combined_range = DayRange(
        min(days.start, best_days.start), max(days.end, best_days.end)
    )
    # Parse the text once and cache only the columns that the reports need.
    sales = parse_sales_in_range(
        spark.read.text(sales_path), combined_range, ALL_REPORT_COLUMNS
    ).persist()
    try:
        return bundle.run_all_reports(
            sales, scan_delimited(spark, store_path, STORE), settings, folder
        )
    finally:
        sales.unpersist()


def sql(
    spark: SparkSession,
    statement_file: str,
    sales_path: str,
    store_path: str,
    output_path: str,
) -> DataFrame:
    """Register the files as the tables store_sales and store, run a custom query and write the result."""
    files.require_path_absent(spark, output_path)
    statement = Path(statement_file).read_text(encoding="utf-8")
    sql_jobs.register_files(spark, sales_path, store_path)
    result = checkpoint(spark.sql(statement))
    write_ranking(
        result.toDF(*(f"field_{index}" for index, _ in enumerate(result.columns))),
        output_path,
    )
    return result


def load(spark: SparkSession, sales_path: str, folder: str) -> DataFrame:
    """Incrementally load new sales files into a typed table and quarantine invalid lines."""
    return SalesLoader(spark, folder).load(sales_path).orderBy("file_name", "status")


def merge_corrections(
    sales: DataFrame, corrections: DataFrame, folder: str
) -> DataFrame:
    """Merge new and previously received corrections into a copy of the sales table."""
    return CorrectedSales(sales.sparkSession, folder).merge(sales, corrections)


def refresh_stores(stores: DataFrame, store_path: str, folder: str) -> DataFrame:
    """Upsert the valid lines of a new store file into a copy of the store table."""
    store_lines = read_numbered_lines(stores.sparkSession, store_path)
    return (
        RefreshedStores(stores.sparkSession, folder)
        .refresh(stores, store_lines)
        .groupBy("outcome")
        .count()
    )


def run(spark: SparkSession, plan: str, warehouse: str, output_path: str) -> DataFrame:
    """Run a predefined plan on a warehouse and write the result as Parquet."""
    plans = discover_plans()
    if plan not in plans:
        raise ValueError(
            f"there is no plan named {plan}; the command 'plans' lists them"
        )
    files.require_path_absent(spark, output_path)
    plans[plan](spark, warehouse).write.parquet(output_path)
    return spark.read.parquet(output_path)


COMMANDS: dict[str, Callable[..., DataFrame | StreamingTable]] = {
    "lowest-stores": file_jobs.lowest_revenue_stores,
    "slowest-items": file_jobs.slowest_items_in_top_stores,
    "top-days": file_jobs.top_revenue_days,
    "top-stores-lookup": file_jobs.top_stores_lookup,
    "top-stores-all-listed": file_jobs.top_stores_all_listed,
    "all-reports": all_reports,
    "sql-lowest-stores": sql_jobs.lowest_revenue_stores,
    "sql-slowest-items": sql_jobs.slowest_items_in_top_stores,
    "sql-top-days": sql_jobs.top_revenue_days,
    "sql-top-stores": sql_jobs.top_stores,
    "sql": sql,
    "load": load,
    "merge-corrections": merge_corrections,
    "refresh-stores": refresh_stores,
    # These streaming jobs process new data since their last run and then stop, so they can be scheduled.
    "follow-lowest-stores": live_rankings.lowest_revenue_stores,
    "follow-slowest-items": live_rankings.slowest_items_in_top_stores,
    "follow-top-days": live_rankings.top_revenue_days,
    "follow-top-stores": live_rankings.top_stores,
    "follow-leaderboard": live_rankings.leaderboard_alerts,
    "follow-sales": live_tables.append_sales_once,
    "follow-summary": live_tables.refresh_summary,
    "follow-corrections": live_tables.upsert_corrections,
    "follow-hours": live_tables.hourly_store_revenue,
    "follow-tickets": live_tables.ticket_sessions,
    "run": run,
}


@dataclass(frozen=True)
class Argument:
    """CLI spec for a job parameter. ``parse`` converts the text; ``open`` resolves the result in a Spark session."""

    meaning: str
    parse: Callable[[str], Any] = str
    open: Callable[[SparkSession, Any], Any] = lambda spark, value: value
    words: int | None = None


def _day_range_argument(help_text: str) -> Argument:
    return Argument(help_text, day, lambda _, bounds: DayRange(*bounds), words=2)


def _table_argument(help_text: str, schema: StructType) -> Argument:
    return Argument(
        help_text, open=lambda spark, path: spark.read.schema(schema).parquet(path)
    )


def _stream_argument(help_text: str, schema: StructType) -> Argument:
    return Argument(
        help_text,
        open=lambda spark, path: spark.readStream.schema(schema).parquet(path),
    )


ARGUMENTS = {
    "k": Argument("how many stores or days", int),
    "m": Argument("how many items per store", int),
    "n": Argument("how many of the busiest stores", int),
    "start": Argument("first day, as a day key or yyyy-mm-dd", day),
    "end": Argument("last day, as a day key or yyyy-mm-dd", day),
    "days": _day_range_argument("first and last day, as day keys or yyyy-mm-dd"),
    "best_days": _day_range_argument(
        "first and last day of the best-days report, if they differ from the others'"
    ),
    "sales_path": Argument("a pipe-delimited sales file, or a folder of them"),
    "store_path": Argument("a pipe-delimited store file, or a folder of them"),
    "sales": _table_argument("the Parquet table of sales", STORE_SALES),
    "stores": _table_argument("the Parquet table of stores", STORE),
    "corrections": _table_argument("a Parquet table of corrections", SALES_CORRECTIONS),
    "lines": Argument(
        "the folder where sales files land",
        open=lambda spark, path: spark.readStream.text(path),
    ),
    "feed": _stream_argument(
        "the folder where Parquet files of till messages land", SALES_FEED
    ),
    "correction_feed": _stream_argument(
        "the folder where Parquet files of corrections land", SALES_CORRECTIONS
    ),
    "output_path": Argument("the folder to create for the result"),
    "folder": Argument("the job's own folder, which is kept from run to run"),
    "statement_file": Argument("a local file with one SQL query"),
    "plan": Argument("a name that the command 'plans' lists"),
    "warehouse": Argument("the folder with the Parquet tables"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, with arguments in signature order. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="tillrank", description="Rank retail sales with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=_description(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            if argument := ARGUMENTS.get(parameter.name):
                is_option = parameter.default is not parameter.empty
                flag = (
                    f"--{parameter.name.replace('_', '-')}"
                    if is_option
                    else parameter.name
                )
                subparser.add_argument(
                    flag,
                    type=argument.parse,
                    nargs=argument.words,
                    help=argument.meaning,
                )
    subparsers.add_parser("plans", help="List the ready-made plans.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    cli_args = {
        name: value
        for name, value in vars(build_parser().parse_args(argv)).items()
        if value is not None
    }
    command = cli_args.pop("command")
    if command == "plans":
        for name, plan in sorted(discover_plans().items()):
            print(f"{name}: {_summary(plan)}")
        return 0
    try:
        _run_job(COMMANDS[command], cli_args).show(MAX_DISPLAY_ROWS, truncate=False)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"tillrank: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(
    job: Callable[..., DataFrame | StreamingTable], cli_args: dict[str, Any]
) -> DataFrame:
    spark = get_session()
    job_kwargs = {
        name: ARGUMENTS[name].open(spark, value) for name, value in cli_args.items()
    }
    if "spark" in inspect.signature(job).parameters:
        job_kwargs["spark"] = spark
    result = job(**job_kwargs)
    return result.finish() if isinstance(result, StreamingTable) else result


def _description(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _summary(function: Callable) -> str:
    return _description(function).partition("\n")[0]
