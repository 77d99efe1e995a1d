"""Plans that read, validate and write delimited files, and register them as external tables."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.functions import pairs
from tillrank.functions.parsing import field_sql, parse_field
from tillrank.ingest import loading
from tillrank.operators.aggregates import sum_after_join
from tillrank.operators.ranking import number_rows
from tillrank.plans.fragments import (
    DELIVERED_SALES,
    DELIVERED_STORES,
    SALES_COLUMNS,
    STORE_COLUMNS,
    parse_field_sql,
    top_days_report_sql,
    totals_sql,
)
from tillrank.plans.standard import BEST_DAYS, K
from tillrank.reports import rankings
from tillrank.schemas import INT, KEY, MONEY, STORE, STORE_SALES, TEXT
from tillrank.sources.catalog import create_external_table, drop_external_table
from tillrank.sources.delimited import (
    PIPE,
    get_field_specs,
    scan_delimited,
    scan_with_line_order,
    scan_positional,
    write_delimited,
)
from tillrank.sources.replay import (
    restore_sales_files,
    restore_store_file,
    restore_store_files,
)
from tillrank.sources.text_output import TAB, write_report
from tillrank.sources.warehouse import read_sales, read_table
from tillrank.workspace import make_unique_path


def delivered_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse each line of the sales files into a typed row."""
    return scan_delimited(spark, restore_sales_files(spark, warehouse), STORE_SALES)


DELIVERED_SALES_SQL = f"SELECT {SALES_COLUMNS} FROM {DELIVERED_SALES}"


def delivered_item_units(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the date, item, store and quantity fields by position from each line of the sales files."""
    fields = get_field_specs(
        STORE_SALES, ["ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_quantity"]
    )
    return scan_positional(spark, restore_sales_files(spark, warehouse), fields)


DELIVERED_ITEM_UNITS_SQL = f"SELECT ss_sold_date_sk, ss_item_sk, ss_store_sk, ss_quantity FROM {DELIVERED_SALES}"


def delivered_revenue_per_city(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute line count and revenue per city from a directory of sales files and a single store file."""
    sales_fields = {"store_sk": (8, KEY), "net_paid": (21, MONEY)}
    sales = scan_positional(spark, restore_sales_files(spark, warehouse), sales_fields)
    stores = scan_positional(
        spark,
        restore_store_file(spark, warehouse),
        {"store_sk": (1, KEY), "city": (23, TEXT)},
    )
    return sum_after_join(sales, stores, ["store_sk"], ["city"], "net_paid")


DELIVERED_REVENUE_PER_CITY_SQL = f"""
SELECT s_city AS city, count(*) AS line_count, sum(ss_net_paid)::DECIMAL(17,2) AS net_paid
FROM {DELIVERED_SALES} JOIN {DELIVERED_STORES} ON ss_store_sk = s_store_sk GROUP BY ALL
"""


def declare_sales_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register the sales files as the external table ``delivered_sales`` and read it, dropping all-null rows."""
    table = create_external_table(
        spark, "delivered_sales", STORE_SALES, restore_sales_files(spark, warehouse)
    )
    return table.dropna(how="all")


DECLARE_SALES_TABLE_SQL = f"{DELIVERED_SALES_SQL} WHERE concat({SALES_COLUMNS}) <> ''"


def declare_store_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Register the store file as the external table ``delivered_stores`` and read it, dropping all-null rows."""
    table = create_external_table(
        spark, "delivered_stores", STORE, restore_store_files(spark, warehouse)
    )
    return table.dropna(how="all")


DECLARE_STORE_TABLE_SQL = f"SELECT {STORE_COLUMNS} FROM {DELIVERED_STORES} WHERE concat({STORE_COLUMNS}) <> ''"


def retire_sales_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Create and drop an external sales table, then count the lines per store that remain in its files."""
    sales_dir = restore_sales_files(spark, warehouse)
    create_external_table(spark, "retired_sales", STORE_SALES, sales_dir)
    drop_external_table(spark, "retired_sales")
    sales = scan_delimited(spark, sales_dir, STORE_SALES)
    return sales.groupBy("ss_store_sk").count().toDF("store_sk", "line_count")


RETIRE_SALES_TABLE_SQL = f"SELECT ss_store_sk AS store_sk, count(*) AS line_count FROM {DELIVERED_SALES} GROUP BY ALL"


def export_sales_text(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the sales table as pipe-delimited input files for the report jobs, and read the lines back."""
    export_dir = make_unique_path(spark, "export")
    write_delimited(read_sales(spark, warehouse), export_dir)
    return spark.read.text(export_dir).toDF("line")


EXPORT_SALES_TEXT_SQL = f"""SELECT concat({", '|', ".join(STORE_SALES.names)}, '|') AS line FROM store_sales"""


def printed_top_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the top revenue days in the sales table to a report file, and read it back in line order."""
    path = make_unique_path(spark, "report")
    write_report(
        rankings.format_key_labels(
            rankings.top_revenue_days(read_sales(spark, warehouse), K, BEST_DAYS)
        ),
        path,
    )
    lines = scan_with_line_order(
        spark, path, {"sold_date": (1, TEXT), "amount": (2, TEXT)}, TAB
    )
    return number_rows(lines, ["line_order"], place="line_no").select(
        "line_no", "sold_date", "amount"
    )


PRINTED_TOP_DAYS_SQL = f"""
SELECT place AS line_no, sold_date, net_paid_inc_tax::VARCHAR AS amount
FROM ({top_days_report_sql(totals_sql("net_paid_inc_tax", "sold_date_sk", BEST_DAYS), K)})
"""


def parsed_amounts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the raw and parsed amount paid for each archived line."""
    lines = read_table(spark, warehouse, "store_sales_text")
    raw_amounts = lines.selectExpr(
        "line_id", f"{field_sql('line', 21, PIPE)} AS delivered"
    )
    return raw_amounts.withColumn("net_paid", parse_field("delivered", MONEY))


PARSED_AMOUNTS_SQL = f"""
SELECT line_id, coalesce(pieces[21], '') AS delivered, ss_net_paid AS net_paid FROM {DELIVERED_SALES}
"""


def parse_number_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the missing, empty, unparseable and valid values in each field of the raw sales lines."""
    return loading.parse_number_audit(
        read_table(spark, warehouse, "store_sales_text").selectExpr("line AS value")
    )


PARSE_NUMBER_AUDIT_SQL = f"""
WITH fields AS (
    SELECT unnest(range(1, 24)) AS field_no, unnest(list_resize(string_split(line, '|'), 23)) AS piece, line_id
    FROM store_sales_text),
numbers AS (
    SELECT *, CASE WHEN field_no IN (1, 2, 11) THEN ({parse_field_sql("piece", INT)})::DECIMAL(21,2)
                   WHEN field_no <= 10 THEN ({parse_field_sql("piece", KEY)})::DECIMAL(21,2)
                   ELSE {parse_field_sql("piece", MONEY)} END AS number
    FROM fields)
SELECT field_no::INTEGER AS field_no,
       count(line_id) FILTER (piece IS NULL) AS missing_count,
       count(*) FILTER (piece = '') AS empty_count,
       count(*) FILTER (piece <> '' AND number IS NULL) AS unreadable_count,
       count(number) AS readable_count, min(number) AS min_value, max(number) AS max_value
FROM range(1, 24) AS every(field_no) LEFT JOIN numbers USING (field_no) GROUP BY ALL
"""


def explode_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Explode the tally channel's delimited item lists into one typed row per entry, with its list position."""
    entries = pairs.explode_pairs(read_table(spark, warehouse, "store_item_lists"))
    return entries.select(
        "list_id", "entry_no", "store_sk", "sold_date_sk", "item_sk", "quantity"
    )


EXPLODE_PAIRS_SQL = f"""
WITH lists AS (SELECT *, list_filter(string_split(pairs, '|'), lambda e: e <> '') AS entries FROM store_item_lists),
entries AS (
    SELECT *, generate_subscripts(entries, 1) AS entry_no, string_split(unnest(entries), ',') AS halves FROM lists)
SELECT list_id, entry_no::INTEGER AS entry_no, store_sk, sold_date_sk,
       CASE WHEN len(halves) = 2 THEN {parse_field_sql("halves[1]", KEY)} END AS item_sk,
       CASE WHEN len(halves) = 2 THEN {parse_field_sql("halves[2]", INT)} END AS quantity
FROM entries
"""
