"""DataFrame implementations of the four ranking reports.

Every report is sorted, starts with the rank column ``place``, and is truncated exactly at its limit. Ties are
broken by ascending key. A zero limit returns no rows and a negative one raises ``ValueError``.

``nulls`` sets the null-handling policy. ``"drop"`` filters out sales with a null in any column
the report uses. ``"sql"`` follows SQL semantics: a group with only null amounts is kept, with a null total
that ranks below all non-null values.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillrank.functions.days import DayRange
from tillrank.functions.formats import label_key
from tillrank.measures import (
    get_min_floor_spaces,
    select_sale_lines,
    sum_revenue_by_store,
    select_store_rows,
    sum_units_by_store,
)
from tillrank.operators.aggregates import sum_after_join, sum_by_keys
from tillrank.operators.joins import join_broadcast, join_top_groups, join_zero_fill
from tillrank.operators.ranking import Ordering, validate_limits, top_k, top_per_group
from tillrank.workspace import checkpoint

NullPolicy = Literal["drop", "sql"]

# Key column -> (output column name, label prefix) used in formatted reports.
LABELS = {
    "store_sk": ("store", "ss_store_sk_"),
    "item_sk": ("item", "ss_item_sk_"),
    "sold_date_sk": ("sold_date", "ss_sold_date_sk_"),
}


def lowest_revenue_stores(
    sales: DataFrame, k: int, days: DayRange, nulls: NullPolicy = "drop"
) -> DataFrame:
    """Return the ``k`` stores with the lowest ``net_paid``, excluding stores with no sales in ``days``."""
    sale_lines = _lines(sales, ["store_sk", "net_paid"], days, nulls).filter(
        "store_sk IS NOT NULL"
    )
    return rank_lowest_stores(sum_by_keys(sale_lines, ["store_sk"], "net_paid"), k)


def slowest_items_in_top_stores(
    sales: DataFrame,
    m: int,
    n: int,
    days: DayRange,
    nulls: NullPolicy = "drop",
    one_pass: bool = False,
) -> DataFrame:
    """Return the ``m`` least-sold items in each of the top ``n`` stores by units sold, ordered by store rank.

    Only items sold in a store are ranked for it. Under SQL semantics, null item keys form one group, and
    a null store key can occupy one of the ``n`` ranks even though it produces no rows.
    """
    validate_limits(m=m, n=n)
    return rank_slowest_items(
        get_item_totals_for_busiest_stores(sales, n, days, nulls, one_pass), m, n
    )


def get_item_totals_for_busiest_stores(
    sales: DataFrame,
    n: int,
    days: DayRange,
    nulls: NullPolicy = "drop",
    one_pass: bool = False,
) -> DataFrame:
    """Return item totals for the ``n`` busiest stores, with ``store_place`` and ``store_quantity``.

    The first pass selects the stores so that the second shuffles only their items. ``one_pass`` shuffles the
    items of all stores instead, which is cheaper if the sales have to be parsed from text.
    """
    sale_lines = _lines(sales, ["store_sk", "item_sk", "quantity"], days, nulls)
    if not one_pass:
        top_store_sales = _filter_to_busiest_stores(
            sale_lines, sum_units_by_store(sale_lines), n
        )
        return sum_by_keys(
            top_store_sales,
            ["store_sk", "item_sk", "store_place", "store_quantity"],
            "quantity",
        )
    item_totals = sum_by_keys(sale_lines, ["store_sk", "item_sk"], "quantity")
    if nulls == "sql":
        # Only the join filters out null store keys, so Spark would otherwise plan two aggregates and scan sales twice.
        item_totals = checkpoint(item_totals)
    return _filter_to_busiest_stores(item_totals, sum_units_by_store(item_totals), n)


def top_revenue_days(
    sales: DataFrame, k: int, days: DayRange, nulls: NullPolicy = "drop"
) -> DataFrame:
    """Return the ``k`` days with the highest ``net_paid_inc_tax``, including sales with a null store key."""
    sale_lines = _lines(sales, ["sold_date_sk", "net_paid_inc_tax"], days, nulls)
    return rank_top_days(
        sum_by_keys(sale_lines, ["sold_date_sk"], "net_paid_inc_tax"), k
    )


def top_stores(
    sales: DataFrame, stores: DataFrame, k: int, days: DayRange
) -> DataFrame:
    """Return the top ``k`` stores by ``net_paid`` with their floor space, using SQL join semantics.

    Null floor spaces and totals are kept. Duplicate store rows fan out the join and double-count sales.
    """
    sale_lines = select_sale_lines(sales, ["store_sk"], days, optional=["net_paid"])
    store_rows = select_store_rows(stores, ["store_sk"], optional=["floor_space"])
    revenue = sum_after_join(
        sale_lines, store_rows, ["store_sk"], ["store_sk", "floor_space"], "net_paid"
    )
    return rank_top_stores(revenue.drop("line_count"), k)


def top_stores_lookup(
    sales: DataFrame, stores: DataFrame, k: int, days: DayRange
) -> DataFrame:
    """Like :func:`top_stores`, but deduplicate stores and require a floor space and a complete sales record.

    Intended for a small store table, which is broadcast if a row count confirms it is small enough.
    """
    return rank_top_stores(
        join_broadcast(
            sum_revenue_by_store(sales, days),
            get_min_floor_spaces(stores),
            ["store_sk"],
        ),
        k,
    )


def top_stores_all_listed(
    sales: DataFrame, stores: DataFrame, k: int, days: DayRange
) -> DataFrame:
    """Like :func:`top_stores_lookup`, but for a store table of any size. Stores without sales get 0.00."""
    ranked = rank_top_stores(get_revenue_with_floor_space(sales, stores, days), k)
    return ranked.select("place", "store_sk", "net_paid", "floor_space")


def get_revenue_with_floor_space(
    sales: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Return ``net_paid`` for every store with a non-null ``floor_space``, defaulting to 0.00."""
    return join_zero_fill(
        get_min_floor_spaces(stores),
        sum_revenue_by_store(sales, days),
        ["store_sk"],
        "net_paid",
    )


def rank_lowest_stores(revenue: DataFrame, k: int) -> DataFrame:
    """Build the lowest-revenue report from per-store totals."""
    return top_k(revenue, k, ["net_paid", "store_sk"])


def rank_top_days(revenue: DataFrame, k: int) -> DataFrame:
    """Build the top-days report from daily totals."""
    return top_k(revenue, k, top_day_ordering())


def rank_top_stores(revenue: DataFrame, k: int) -> DataFrame:
    """Build the top-stores report from per-store totals that include ``floor_space``."""
    return top_k(
        revenue.select("store_sk", "floor_space", "net_paid"), k, top_store_ordering()
    )


def rank_slowest_items(item_totals: DataFrame, m: int, n: int) -> DataFrame:
    """The slowest-items report, from the item totals of ``n`` stores that carry a ``store_place``."""
    slowest_items = top_per_group(
        item_totals, ["store_sk"], m, ["quantity", "item_sk"], "item_place"
    )
    report = top_k(slowest_items, m * n, ["store_place", "item_place"])
    return report.select("place", "store_sk", "item_sk", "quantity")


def busiest_stores(stores: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` stores by ``store_quantity``."""
    return top_k(stores, n, busiest_store_ordering())


def busiest_store_ordering() -> Ordering:
    return [desc("store_quantity"), "store_sk"]


def top_day_ordering() -> Ordering:
    return [desc("net_paid_inc_tax"), "sold_date_sk"]


def top_store_ordering() -> Ordering:
    return [desc("net_paid"), desc("floor_space"), "store_sk"]


def format_key_labels(report: DataFrame) -> DataFrame:
    """Format store, item and date keys as labels. Apply after ranking: as strings, 10 sorts before 9."""

    def format_column(column: str):
        if column not in LABELS:
            return col(column)
        name, prefix = LABELS[column]
        return label_key(prefix, column).alias(name)

    return report.select(*map(format_column, report.columns))


def _filter_to_busiest_stores(df: DataFrame, stores: DataFrame, n: int) -> DataFrame:
    """Filter to the top ``n`` stores by ``store_quantity``, adding that column and ``store_place``."""
    return join_top_groups(
        df, stores, ["store_sk"], n, busiest_store_ordering(), "store_place"
    )


def _lines(
    sales: DataFrame, columns: Sequence[str], days: DayRange, nulls: NullPolicy
) -> DataFrame:
    if nulls == "drop":
        return select_sale_lines(sales, columns, days)
    if nulls == "sql":
        return select_sale_lines(sales, [], days, optional=columns)
    raise ValueError(f"nulls must be 'drop' or 'sql', not {nulls!r}")
