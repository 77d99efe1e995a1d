"""Sales extracts for downstream systems: filtered, renamed, labelled or joined to the store dimension."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.analytics.stores import sales_with_store
from tillrank.measures import (
    filter_complete_sales,
    select_sale_lines,
    select_store_rows,
)
from tillrank.operators import unions
from tillrank.operators.joins import join_shuffle
from tillrank.plans.fragments import sold_in
from tillrank.plans.standard import REPORT_DAYS
from tillrank.reports.rankings import format_key_labels
from tillrank.sources.warehouse import read_sales, read_stores


def sales_of_period(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all sales in the reporting period, including the start and end dates."""
    return read_sales(spark, warehouse).filter(REPORT_DAYS.holds("ss_sold_date_sk"))


SALES_OF_PERIOD_SQL = f"SELECT * FROM store_sales WHERE {sold_in(REPORT_DAYS)}"


def sales_with_store_key(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the store, date and amount of each sale with a non-null store key."""
    return select_sale_lines(
        read_sales(spark, warehouse),
        ["store_sk"],
        optional=["sold_date_sk", "net_paid"],
    )


SALES_WITH_STORE_KEY_SQL = """
SELECT ss_store_sk AS store_sk, ss_sold_date_sk AS sold_date_sk, ss_net_paid AS net_paid
FROM store_sales WHERE ss_store_sk IS NOT NULL
"""


def rankable_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the sales eligible for store rankings: those with a non-null date, store and amount."""
    return filter_complete_sales(
        read_sales(spark, warehouse), ["sold_date_sk", "store_sk", "net_paid"]
    )


RANKABLE_SALES_SQL = """
SELECT * FROM store_sales WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
"""


def tax_per_sale(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the amount paid and the tax charged for each line item."""
    return read_sales(spark, warehouse).selectExpr(
        "ss_ticket_number AS ticket_number",
        "ss_item_sk AS item_sk",
        "ss_net_paid AS net_paid",
        "ss_net_paid_inc_tax - ss_net_paid AS tax",
    )


TAX_PER_SALE_SQL = """
SELECT ss_ticket_number AS ticket_number, ss_item_sk AS item_sk, ss_net_paid AS net_paid,
       ss_net_paid_inc_tax - ss_net_paid AS tax
FROM store_sales
"""


def labelled_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Format each sale's date, store and item keys as report labels. Null keys yield null labels."""
    columns = ["sold_date_sk", "store_sk", "item_sk", "quantity"]
    return format_key_labels(
        select_sale_lines(read_sales(spark, warehouse), [], optional=columns)
    )


_LABELS = """
'ss_sold_date_sk_' || ss_sold_date_sk AS sold_date, 'ss_store_sk_' || ss_store_sk AS store,
'ss_item_sk_' || ss_item_sk AS item"""

LABELLED_SALES_SQL = f"SELECT {_LABELS}, ss_quantity AS quantity FROM store_sales"


def extract_complete_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Select, rename and label the report columns for the reporting period, dropping rows where any is null."""
    columns = [
        "sold_date_sk",
        "store_sk",
        "item_sk",
        "quantity",
        "net_paid",
        "net_paid_inc_tax",
    ]
    return format_key_labels(
        select_sale_lines(read_sales(spark, warehouse), columns, REPORT_DAYS)
    )


EXTRACT_COMPLETE_SALES_SQL = f"""
SELECT {_LABELS}, ss_quantity AS quantity, ss_net_paid AS net_paid, ss_net_paid_inc_tax AS net_paid_inc_tax
FROM store_sales
WHERE {sold_in(REPORT_DAYS)} AND ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
  AND ss_net_paid IS NOT NULL AND ss_net_paid_inc_tax IS NOT NULL
"""


def sales_with_floor_space(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join sales in the reporting period to all matching store rows, letting Spark choose the join strategy."""
    sales = select_sale_lines(
        read_sales(spark, warehouse),
        ["store_sk"],
        REPORT_DAYS,
        ["ticket_number", "net_paid"],
    )
    return sales.join(
        select_store_rows(read_stores(spark, warehouse), ["store_sk"], ["floor_space"]),
        "store_sk",
    )


SALES_WITH_FLOOR_SPACE_SQL = f"""
SELECT ss_store_sk AS store_sk, ss_ticket_number AS ticket_number, ss_net_paid AS net_paid,
       s_floor_space AS floor_space
FROM store_sales JOIN store ON ss_store_sk = s_store_sk WHERE {sold_in(REPORT_DAYS)}
"""


def sales_with_tax_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join each sale's tax to all tax rates for its store, using a shuffle join so both tables can be large."""
    sales = select_sale_lines(
        read_sales(spark, warehouse), ["store_sk"], REPORT_DAYS, ["net_paid", "ext_tax"]
    )
    tax_rates = select_store_rows(
        read_stores(spark, warehouse), ["store_sk"], ["tax_percentage"]
    )
    return join_shuffle(sales, tax_rates, ["store_sk"])


SALES_WITH_TAX_RATE_SQL = f"""
SELECT ss_store_sk AS store_sk, ss_net_paid AS net_paid, ss_ext_tax AS ext_tax, s_tax_percentage AS tax_percentage
FROM store_sales JOIN store ON ss_store_sk = s_store_sk WHERE {sold_in(REPORT_DAYS)}
"""


def sales_with_store_name(spark: SparkSession, warehouse: str) -> DataFrame:
    """Inner join sales to the deduplicated store dimension to add the store name and floor space."""
    return sales_with_store(read_sales(spark, warehouse), read_stores(spark, warehouse))


SALES_WITH_STORE_NAME_SQL = """
WITH chosen AS (
    SELECT * FROM store
    QUALIFY row_number() OVER (PARTITION BY s_store_sk ORDER BY s_floor_space NULLS LAST, s_store_name NULLS LAST) = 1)
SELECT ss_ticket_number AS ticket_number, ss_item_sk AS item_sk, ss_sold_date_sk AS sold_date_sk,
       ss_store_sk AS store_sk, ss_net_paid AS net_paid, s_store_name AS store_name, s_floor_space AS floor_space
FROM store_sales JOIN chosen ON ss_store_sk = s_store_sk
"""


def sales_and_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Union sales amounts and floor space into one table keyed by store, tagging each row with its source."""
    sales = select_sale_lines(
        read_sales(spark, warehouse), ["store_sk", "net_paid"], REPORT_DAYS
    )
    stores = select_store_rows(
        read_stores(spark, warehouse), ["store_sk", "floor_space"]
    )
    return unions.union_tagged({"ss": sales, "s": stores})


SALES_AND_STORES_SQL = f"""
SELECT 'ss' AS tag, ss_store_sk AS store_sk, ss_net_paid AS net_paid, NULL::INTEGER AS floor_space
FROM store_sales WHERE {sold_in(REPORT_DAYS)} AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
UNION ALL
SELECT 's', s_store_sk, NULL, s_floor_space FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
"""
