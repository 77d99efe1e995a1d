"""Process a table of report requests, each with its own limits and date range, in a single batch.

A request has a ``request_id``, the limits ``k`` (stores) and ``m`` (items per store), and the date range
``start_date_sk`` to ``end_date_sk``. Requests with a null argument, a limit below 1 or a reversed range return
no rows. The number of sales scans is independent of the number of requests, and requests
for the same date range share their aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, when, xxhash64

from tillrank.functions.days import DayRange
from tillrank.measures import select_sale_lines, sum_sales_by_keys
from tillrank.operators.aggregates import sum_by_keys, roll_up_totals
from tillrank.operators.joins import join_broadcast, join_lookup, join_ranges
from tillrank.operators.ranking import (
    get_window_group_limit_threshold,
    number_rows,
    top_per_group,
)
from tillrank.reports.rankings import busiest_store_ordering
from tillrank.workspace import checkpoint, written

DATE_RANGE_KEYS = ["start_date_sk", "end_date_sk"]
_RANGE_STORE_KEYS = [*DATE_RANGE_KEYS, "store_place", "store_sk"]
_STORE_DAY_KEYS = ["store_sk", "sold_date_sk"]


def get_rejected_requests(
    requests: DataFrame, limit_columns: Sequence[str]
) -> DataFrame:
    """Return requests with a negative value in any of ``limit_columns``, adding a ``reason`` column."""
    errors = [
        when(col(column) < 0, f"{column} is negative") for column in limit_columns
    ]
    return requests.withColumn("reason", concat_ws("; ", *errors)).filter(
        "reason <> ''"
    )


def write_request_results(
    results: DataFrame, rejected: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``output_dir/answers`` and ``output_dir/rejected`` as Parquet, then read back the results."""
    rejected.write.parquet(f"{output_dir}/rejected")
    results.write.parquet(f"{output_dir}/answers")
    return results.sparkSession.read.schema(results.schema).parquet(
        f"{output_dir}/answers"
    )


def expand_date_ranges(daily_totals: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each distinct requested range to the ``sold_date_sk`` values it covers in ``daily_totals``."""
    days = daily_totals.select("sold_date_sk").distinct()
    return checkpoint(
        join_ranges(
            days,
            "sold_date_sk",
            requests.select(*DATE_RANGE_KEYS).distinct(),
            *DATE_RANGE_KEYS,
        )
    )


def rank_lowest_stores_per_request(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``k`` stores with the lowest ``net_paid`` for each request."""
    requests = requests.filter("k > 0")
    daily_totals = checkpoint(
        sum_sales_by_keys(
            sales,
            ["sold_date_sk", "store_sk"],
            "net_paid",
            _get_overall_date_range(requests),
        )
    )
    totals_with_ranges = daily_totals.join(
        expand_date_ranges(daily_totals, requests), "sold_date_sk"
    )
    revenue = roll_up_totals(
        totals_with_ranges, [*DATE_RANGE_KEYS, "store_sk"], "net_paid"
    )
    return (
        number_rows(revenue, ["net_paid", "store_sk"], DATE_RANGE_KEYS)
        .join(requests, DATE_RANGE_KEYS)
        .filter("place <= k")
        .select("request_id", "place", "store_sk", "net_paid")
    )


def rank_slowest_items_per_request(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, return the ``m`` least-sold items in each of its ``k`` busiest stores.

    The first sales scan selects the stores. The second aggregates items for those stores only, once per date
    segment (days covered by the same ranges). Only these aggregates are replicated across overlapping ranges.
    """
    requests = requests.filter("k > 0 AND m > 0")
    sale_lines = select_sale_lines(
        sales,
        ["sold_date_sk", "store_sk", "item_sk", "quantity"],
        _get_overall_date_range(requests),
    )
    store_days = checkpoint(_get_busiest_store_days(sale_lines, requests))
    # Very large limits need a full sort. Rank them separately so that one such request does not slow down the rest.
    is_small_limit = col("m") <= get_window_group_limit_threshold(sales.sparkSession)
    max_small_m, max_m = store_days.agg(
        F.max(when(is_small_limit, col("m"))), F.max("m")
    ).first()
    requested_sales = join_broadcast(
        sale_lines,
        store_days.select(*_STORE_DAY_KEYS, "stretch").distinct(),
        _STORE_DAY_KEYS,
    )
    segment_totals = sum_by_keys(
        requested_sales, ["store_sk", "stretch", "item_sk"], "quantity"
    )
    if max_m == max_small_m:
        slowest_items = _rank_slowest_items_per_range(
            segment_totals, store_days, max_small_m or 0
        )
    else:
        segment_totals = written(segment_totals, "stretch-units")
        slowest_items = _rank_slowest_items_per_range(
            segment_totals, store_days.filter(is_small_limit), max_small_m or 0
        )
        slowest_items = slowest_items.unionByName(
            _rank_slowest_items_per_range(
                segment_totals, store_days.filter(~is_small_limit), max_m
            )
        )
    return (
        slowest_items.join(requests, DATE_RANGE_KEYS)
        .filter("store_place <= k AND item_place <= m")
        .select(
            "request_id", "store_place", "item_place", "store_sk", "item_sk", "quantity"
        )
    )


def _get_overall_date_range(requests: DataFrame) -> DayRange:
    """Return the date range spanning all requests, so that the scan can skip sales outside it."""
    start, end = requests.agg(F.min("start_date_sk"), F.max("end_date_sk")).first()
    return DayRange(1, 0) if start is None or end is None else DayRange(start, end)


def _get_busiest_store_days(sale_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the sale dates of the requested top stores in each range, with the range's maximum ``m``.

    A store's dates share a segment ID (``stretch``) if the same set of ranges requests them.
    """
    daily_totals = checkpoint(
        sum_by_keys(sale_lines, ["sold_date_sk", "store_sk"], "quantity")
    )
    totals_with_ranges = daily_totals.join(
        expand_date_ranges(daily_totals, requests), "sold_date_sk"
    )
    store_totals = totals_with_ranges.groupBy(*DATE_RANGE_KEYS, "store_sk").agg(
        F.sum("quantity").alias("store_quantity")
    )
    limits = requests.groupBy(*DATE_RANGE_KEYS).agg(
        F.max("k").alias("k"), F.max("m").alias("m")
    )
    ranked = number_rows(
        store_totals, busiest_store_ordering(), DATE_RANGE_KEYS, "store_place"
    )
    busiest_stores = join_lookup(ranked, limits, DATE_RANGE_KEYS).filter(
        "store_place <= k"
    )
    segment_id = (
        bit_xor(xxhash64(*DATE_RANGE_KEYS))
        .over(Window.partitionBy(*_STORE_DAY_KEYS))
        .alias("stretch")
    )
    return totals_with_ranges.join(
        busiest_stores, [*DATE_RANGE_KEYS, "store_sk"]
    ).select(*_RANGE_STORE_KEYS, "sold_date_sk", "m", segment_id)


def _rank_slowest_items_per_range(
    segment_totals: DataFrame, store_days: DataFrame, m: int
) -> DataFrame:
    segments = store_days.select(*_RANGE_STORE_KEYS, "stretch").distinct()
    totals_with_ranges = join_broadcast(
        segment_totals, segments, ["store_sk", "stretch"]
    )
    item_totals = sum_by_keys(
        totals_with_ranges, [*_RANGE_STORE_KEYS, "item_sk"], "quantity"
    )
    return top_per_group(
        item_totals, _RANGE_STORE_KEYS, m, ["quantity", "item_sk"], "item_place"
    )
