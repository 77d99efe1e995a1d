"""DuckDB SQL fragments shared by the plans' reference queries."""

from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructType

from tillrank.functions.days import EPOCH_DAY_KEY, DayRange
from tillrank.plans.standard import REPORT_DAYS
from tillrank.schemas import STORE, STORE_SALES


def sold_in(days: DayRange) -> str:
    return f"ss_sold_date_sk BETWEEN {days.start} AND {days.end}"


def totals_sql(
    measure: str, keys: str, days: DayRange | None = None, source: str = "store_sales"
) -> str:
    """Build a subquery that sums ``measure`` by the space-separated ``keys``, skipping null keys and measures."""
    conditions = [f"ss_{name} IS NOT NULL" for name in (*keys.split(), measure)] + (
        [sold_in(days)] if days else []
    )
    columns = ", ".join(f"ss_{key} AS {key}" for key in keys.split())
    sum_expr = f"sum(ss_{measure})::{'BIGINT' if measure == 'quantity' else 'DECIMAL(17,2)'} AS {measure}"
    return f"(SELECT {columns}, {sum_expr} FROM {source} WHERE {' AND '.join(conditions)} GROUP BY ALL)"


def parse_field_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that parses the string expression ``expr`` as ``data_type``."""
    if isinstance(data_type, StringType):
        return f"nullif({expr}, '')"
    if isinstance(data_type, DateType):
        is_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
        return f"CASE WHEN {is_date} THEN try_cast({expr} AS DATE) END"
    if isinstance(data_type, DecimalType):
        cast_expr = (
            f"try_cast(try_cast({expr} AS DECIMAL(38,2)) AS {data_type.simpleString()})"
        )
        return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?') THEN {cast_expr} END"
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type.simpleString()}) END"


def _parse_lines_sql(table: str, schema: StructType) -> str:
    columns = (
        f"{parse_field_sql(f'pieces[{pos}]', field.dataType)} AS {field.name}"
        for pos, field in enumerate(schema, 1)
    )
    return f"(SELECT *, {', '.join(columns)} FROM (SELECT *, string_split(line, '|') AS pieces FROM {table}))"


SALES_COLUMNS = ", ".join(STORE_SALES.names)
STORE_COLUMNS = ", ".join(STORE.names)
SALE_DATE = f"(DATE '1970-01-01' + (ss_sold_date_sk - {EPOCH_DAY_KEY}))"

DELIVERED_SALES = _parse_lines_sql("store_sales_text", STORE_SALES)
DELIVERED_STORES = _parse_lines_sql("store_text", STORE)
DEDUPLICATED_MESSAGES = "(SELECT DISTINCT * FROM store_sales_feed)"

STORE_REVENUE = totals_sql("net_paid", "store_sk", REPORT_DAYS)
ITEM_UNITS = totals_sql("quantity", "store_sk item_sk", REPORT_DAYS)

FLOOR_SPACES = """(
    SELECT s_store_sk AS store_sk, min(s_floor_space) AS floor_space
    FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY ALL)"""

TOP_STORE_PLACE = "row_number() OVER (ORDER BY net_paid DESC NULLS LAST, floor_space DESC NULLS LAST, store_sk)"

LATEST_CORRECTIONS = """(
    SELECT * FROM store_sales_corrections WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ss_ticket_number, ss_item_sk ORDER BY issued_at DESC, correction_id DESC) = 1)"""


def lowest_stores_report_sql(revenue_sql: str, k: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY net_paid NULLS FIRST, store_sk) AS place,
           'ss_store_sk_' || store_sk AS store, net_paid
    FROM {revenue_sql} QUALIFY place <= {k}"""


def top_days_report_sql(revenue_sql: str, k: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY net_paid_inc_tax DESC NULLS LAST, sold_date_sk) AS place,
           'ss_sold_date_sk_' || sold_date_sk AS sold_date, net_paid_inc_tax
    FROM {revenue_sql} QUALIFY place <= {k}"""


def top_stores_report_sql(
    revenue_sql: str, k: int, columns: str = "floor_space, net_paid"
) -> str:
    return f"SELECT {TOP_STORE_PLACE} AS place, store_sk, {columns} FROM {revenue_sql} QUALIFY place <= {k}"


def slowest_items_report_sql(units_sql: str, m: int, n: int) -> str:
    return f"""
    WITH units AS {units_sql},
    stores AS (
        SELECT store_sk, row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, store_sk NULLS FIRST) AS store_place
        FROM units GROUP BY store_sk),
    items AS (
        SELECT *, row_number() OVER (
            PARTITION BY store_sk ORDER BY quantity NULLS FIRST, item_sk NULLS FIRST) AS item_place
        FROM units)
    SELECT row_number() OVER (ORDER BY store_place, item_place) AS place,
           'ss_store_sk_' || store_sk AS store, 'ss_item_sk_' || item_sk AS item, quantity
    FROM stores JOIN items USING (store_sk) WHERE store_place <= {n} AND item_place <= {m}"""
