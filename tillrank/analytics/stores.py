"""Sales analysis by store dimension attributes: floor space, state, company and version.

The store table has no enforced primary key. Each function documents how it handles duplicate keys.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping,
    lit,
    nullif,
    translate,
    trim,
    when,
)

from tillrank.functions.days import DayRange, to_day_key
from tillrank.measures import (
    get_min_floor_spaces,
    select_sale_lines,
    sum_revenue_by_store,
    select_store_rows,
)
from tillrank.operators.aggregates import sum_after_join, roll_up_totals
from tillrank.operators.joins import join_first_match, join_lookup
from tillrank.operators.ranking import first_per_key, number_rows
from tillrank.reports.rankings import get_revenue_with_floor_space, top_store_ordering
from tillrank.schemas import MONEY_TOTAL
from tillrank.workspace import checkpoint


def sales_with_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner join sales to store name and floor space, deduplicating stores by smallest floor space."""
    columns = ["ticket_number", "item_sk", "sold_date_sk", "store_sk", "net_paid"]
    store_dim = select_store_rows(
        stores, ["store_sk"], optional=["store_name", "floor_space"]
    )
    dedup_order = [asc_nulls_last("floor_space"), asc_nulls_last("store_name")]
    joined = join_first_match(
        select_sale_lines(sales, [], optional=columns),
        store_dim,
        ["store_sk"],
        dedup_order,
    )
    return joined.select(*columns, "store_name", "floor_space")


def listed_store_ranking(
    sales: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Rank all stores with a non-null floor space by revenue, using 0.00 for stores without sales."""
    return number_rows(
        get_revenue_with_floor_space(sales, stores, days), top_store_ordering()
    )


def revenue_per_floor_space(
    sales: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Rank stores by revenue per unit of their smallest positive floor space."""
    store_revenue = sum_revenue_by_store(sales, days).join(
        get_min_floor_spaces(stores.filter("s_floor_space > 0")), "store_sk"
    )
    # Whole cents are exact as doubles, so rounding error cannot break ties between equal ratios.
    revenue_per_unit = expr("double(net_paid * 100) / (floor_space * 100D)").alias(
        "revenue_per_unit"
    )
    store_metrics = store_revenue.select(
        "store_sk", "floor_space", "net_paid", revenue_per_unit
    )
    return number_rows(store_metrics, [desc("revenue_per_unit"), "store_sk"])


def daily_state_revenue(
    sales: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Aggregate line count and revenue by state and day. As in a SQL join, a sale counts once per matching store row.

    States are normalized by trimming spaces and uppercasing ASCII letters. Unknown states are null.
    """
    state_code = translate(
        trim("s_state"), string.ascii_lowercase, string.ascii_uppercase
    )
    states = stores.select(
        col("s_store_sk").alias("store_sk"), nullif(state_code, lit("")).alias("state")
    )
    lines = select_sale_lines(
        sales, ["store_sk", "sold_date_sk"], days, optional=["net_paid"]
    )
    return sum_after_join(
        lines, states, ["store_sk"], ["state", "sold_date_sk"], "net_paid"
    )


def company_revenue_rollup(
    sales: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Roll up line count and revenue by store, division, company and chain. Each level includes all sales.

    Duplicate stores resolve to the lowest company and division IDs. Null and unmatched stores get null IDs.
    """
    revenue = _aggregate_count_and_revenue(
        select_sale_lines(sales, ["net_paid"], days, optional=["store_sk"]), "store_sk"
    )
    store_hierarchy = select_store_rows(
        stores, ["store_sk"], optional=["company_id", "division_id"]
    )
    dedup_order = [asc_nulls_last("company_id"), asc_nulls_last("division_id")]
    level = (
        when(grouping("company_id") == 1, "chain")
        .when(grouping("division_id") == 1, "company")
        .when(grouping("store_sk") == 1, "division")
        .otherwise("store")
    )
    return (
        join_first_match(revenue, store_hierarchy, ["store_sk"], dedup_order, "left")
        .rollup("company_id", "division_id", "store_sk")
        .agg(
            level.alias("rollup_level"),
            F.sum("line_count").alias("line_count"),
            F.sum("net_paid").cast(MONEY_TOTAL).alias("net_paid"),
        )
        .select(
            "rollup_level",
            "company_id",
            "division_id",
            "store_sk",
            "line_count",
            "net_paid",
        )
    )


def revenue_by_store_version(
    sales: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Attribute each sale to the store version (SCD Type 2) valid on its date, even if its surrogate key is stale.

    Overlapping versions resolve to the latest start date, then the lowest key. ``version_sk`` is null
    for days that no version covers, and ``moved_count`` counts the sales reassigned to a different key.
    """
    lines = select_sale_lines(sales, ["store_sk", "sold_date_sk", "net_paid"], days)
    store_dim = select_store_rows(
        stores, ["store_sk", "store_id"], optional=["rec_start_date", "rec_end_date"]
    )
    store_ids = store_dim.groupBy("store_sk").agg(F.min("store_id").alias("store_id"))
    versions = store_dim.select(
        col("store_id").alias("shop"),
        col("store_sk").alias("version_sk"),
        to_day_key("rec_start_date").alias("first_day"),
        coalesce(to_day_key("rec_end_date"), lit(days.end)).alias("last_day"),
    ).distinct()
    daily_totals = checkpoint(
        join_lookup(
            _aggregate_count_and_revenue(lines, "store_sk", "sold_date_sk"),
            store_ids,
            ["store_sk"],
        )
    )
    # Look up versions once per store ID and day to avoid a many-to-many join of surrogate keys and versions.
    store_day_keys = ["store_id", "sold_date_sk"]
    join_condition = expr(
        "store_id = shop AND sold_date_sk BETWEEN first_day AND last_day"
    )
    candidates = versions.join(
        daily_totals.select(store_day_keys).distinct(), join_condition
    )
    valid_versions = first_per_key(
        candidates, store_day_keys, [desc("first_day"), "version_sk"]
    )
    moved_count = expr("IF(version_sk <> store_sk, line_count, 0)")
    attributed = join_lookup(
        daily_totals, valid_versions, store_day_keys, "left"
    ).withColumn("moved_count", moved_count)
    return roll_up_totals(
        attributed, ["store_id", "version_sk"], "line_count", "moved_count", "net_paid"
    )


def _aggregate_count_and_revenue(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"), F.sum("net_paid").alias("net_paid")
    )
