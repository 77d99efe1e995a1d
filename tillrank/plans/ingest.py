"""Plans that load, correct and summarise sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillrank.ingest import corrections, summaries
from tillrank.ingest.channels import CHANNELS, ChannelLedger, channel_entries
from tillrank.ingest.layout import cluster_by_day
from tillrank.ingest.loading import SalesLoader
from tillrank.ingest.stores import RefreshedStores
from tillrank.measures import item_units
from tillrank.plans.files import EXPLODE_PAIRS_SQL
from tillrank.plans.fragments import (
    DELIVERED_SALES,
    DELIVERED_STORES,
    ITEM_UNITS,
    DEDUPLICATED_MESSAGES,
    SALES_COLUMNS,
    STORE_COLUMNS,
    STORE_REVENUE,
    LATEST_CORRECTIONS,
    lowest_stores_report_sql,
    totals_sql,
)
from tillrank.plans.standard import REPORT_DAYS, K
from tillrank.reports.rankings import format_key_labels, rank_lowest_stores
from tillrank.schemas import STORE, STORE_SALES
from tillrank.sources.replay import restore_partitioned_sales_files
from tillrank.sources.warehouse import read_sales, read_table
from tillrank.workspace import make_unique_path


def load_sales_with_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load valid lines from the sales files, quarantine invalid ones, and count both per file."""
    return SalesLoader(spark, make_unique_path(spark, "loaded")).load(
        restore_partitioned_sales_files(spark, warehouse)
    )


def _has_unparseable_field(schema: StructType) -> str:
    return " OR ".join(
        f"(pieces[{pos}] <> '' AND {name} IS NULL)"
        for pos, name in enumerate(schema.names, 1)
    )


LOAD_SALES_WITH_QUARANTINE_SQL = f"""
WITH checked AS (
    SELECT file_name, ss_net_paid,
           CASE WHEN line = '' THEN 'blank'
                WHEN NOT (len(pieces) = 23 OR (len(pieces) = 24 AND pieces[24] = '')) THEN 'field_count'
                WHEN {_has_unparseable_field(STORE_SALES)} THEN 'bad_number'
                ELSE 'loaded' END AS status
    FROM {DELIVERED_SALES})
SELECT file_name, status, count(*) AS line_count,
       CASE WHEN status = 'loaded' THEN coalesce(sum(ss_net_paid), 0)::DECIMAL(17,2) END AS net_paid
FROM checked GROUP BY file_name, status
"""


def save_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save units sold per store and item for downstream reports, and read them back."""
    return summaries.save_summary(
        item_units(read_sales(spark, warehouse), REPORT_DAYS),
        make_unique_path(spark, "summary"),
    )


SAVE_SUMMARY_SQL = f"SELECT * FROM {ITEM_UNITS}"


def lowest_stores_from_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save the daily store summary, and build the lowest-revenue report from the summary alone."""
    daily_summary = summaries.daily_store_summary(read_sales(spark, warehouse))
    saved_summary = summaries.save_summary(
        daily_summary, make_unique_path(spark, "summary")
    )
    return format_key_labels(
        rank_lowest_stores(
            summaries.totals_from_summary(
                saved_summary, "store_sk", "net_paid", REPORT_DAYS
            ),
            K,
        )
    )


LOWEST_STORES_FROM_SUMMARY_SQL = lowest_stores_report_sql(STORE_REVENUE, K)


def cluster_sales_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write a copy of the sales clustered by date so range filters can skip row groups, and read it back."""
    return cluster_by_day(
        read_sales(spark, warehouse), make_unique_path(spark, "clustered")
    )


CLUSTER_SALES_BY_DAY_SQL = "SELECT * FROM store_sales"


def merge_sales_corrections(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge all corrections into a copy of the sales table, and read it back."""
    target_table = corrections.CorrectedSales(
        spark, make_unique_path(spark, "corrected")
    )
    return target_table.merge(
        read_sales(spark, warehouse),
        read_table(spark, warehouse, "store_sales_corrections"),
    )


MERGE_SALES_CORRECTIONS_SQL = f"""
SELECT {SALES_COLUMNS}, NULL::BIGINT AS correction_id
FROM store_sales ANTI JOIN {LATEST_CORRECTIONS} USING (ss_ticket_number, ss_item_sk)
UNION ALL
SELECT {SALES_COLUMNS}, correction_id FROM {LATEST_CORRECTIONS} WHERE NOT voided
"""


def restate_store_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each store's revenue and rank (lowest revenue first) before and after corrections."""
    sales_corrections = read_table(spark, warehouse, "store_sales_corrections")
    return corrections.restate_store_ranking(
        read_sales(spark, warehouse), sales_corrections, REPORT_DAYS
    )


RESTATE_STORE_RANKING_SQL = f"""
WITH corrected AS ({MERGE_SALES_CORRECTIONS_SQL}),
earlier AS (SELECT *, row_number() OVER (ORDER BY net_paid, store_sk) AS place FROM {STORE_REVENUE}),
later AS (
    SELECT *, row_number() OVER (ORDER BY net_paid, store_sk) AS place
    FROM {totals_sql("net_paid", "store_sk", REPORT_DAYS, "corrected")})
SELECT store_sk, earlier.net_paid AS net_paid_before, later.net_paid AS net_paid_after,
       earlier.place AS place_before, later.place AS place_after
FROM earlier FULL JOIN later USING (store_sk)
"""


def refresh_store_from_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert the store export into a copy of the store table, and return each row with its outcome."""
    target_table = RefreshedStores(spark, make_unique_path(spark, "stores"))
    return target_table.refresh(
        read_table(spark, warehouse, "store"),
        read_table(spark, warehouse, "store_text"),
    )


_EQUALS_STORED = " AND ".join(
    f"store.{name} IS NOT DISTINCT FROM delivered.{name}" for name in STORE.names
)

REFRESH_STORE_FROM_EXPORT_SQL = f"""
WITH delivered AS (
    SELECT {STORE_COLUMNS} FROM {DELIVERED_STORES}
    WHERE (len(pieces) = 29 OR (len(pieces) = 30 AND pieces[30] = ''))
      AND s_store_sk IS NOT NULL AND NOT ({_has_unparseable_field(STORE)})
    QUALIFY row_number() OVER (PARTITION BY s_store_sk ORDER BY line_no) = 1)
SELECT delivered.*,
       CASE WHEN count(store.s_store_sk) = 0 THEN 'added'
            WHEN bool_and({_EQUALS_STORED}) THEN 'unchanged' ELSE 'updated' END AS outcome
FROM delivered LEFT JOIN store ON store.s_store_sk = delivered.s_store_sk GROUP BY ALL
UNION ALL
SELECT {STORE_COLUMNS}, 'kept' FROM store ANTI JOIN delivered USING (s_store_sk)
"""


def consolidate_sales_channels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the sales table, POS feed, raw files and tallies to one ledger, and sum quantity per store and item."""
    lines = read_table(spark, warehouse, "store_sales_text").selectExpr("line AS value")
    feed, tallies = (
        read_table(spark, warehouse, name)
        for name in ("store_sales_feed", "store_item_lists")
    )
    ledger = ChannelLedger(spark, make_unique_path(spark, "channels"))
    ledger.replace(channel_entries(read_sales(spark, warehouse), feed, lines, tallies))
    return ledger.item_totals()


_LEDGER_COLUMNS = "ss_sold_date_sk, ss_store_sk, ss_item_sk, ss_quantity"
_CHANNEL_QUANTITY_COLUMNS = ", ".join(
    f"sum(if(channel = '{name}', units, 0))::BIGINT AS {name}_quantity"
    for name in CHANNELS
)

CONSOLIDATE_SALES_CHANNELS_SQL = f"""
WITH entries(channel, sold_date_sk, store_sk, item_sk, units) AS (
    SELECT 'stored', {_LEDGER_COLUMNS} FROM store_sales
    UNION ALL SELECT 'feed', {_LEDGER_COLUMNS} FROM {DEDUPLICATED_MESSAGES}
    UNION ALL SELECT 'file', {_LEDGER_COLUMNS} FROM {DELIVERED_SALES}
    UNION ALL SELECT 'tally', sold_date_sk, store_sk, item_sk, quantity FROM ({EXPLODE_PAIRS_SQL}))
SELECT store_sk, item_sk, {_CHANNEL_QUANTITY_COLUMNS}, sum(units)::BIGINT AS quantity
FROM entries WHERE sold_date_sk IS NOT NULL AND store_sk IS NOT NULL AND item_sk IS NOT NULL AND units IS NOT NULL
GROUP BY ALL
"""
