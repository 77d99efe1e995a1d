import gzip
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    sorted_rows,
    make_records,
    collect_rows,
    make_sale_line,
    make_sales_df,
    stopped_at,
    make_stores_df,
    table,
)
from tillrank.analytics.audits import sales_amount_audit
from tillrank.ingest.channels import ChannelLedger, channel_entries
from tillrank.ingest.corrections import CorrectedSales
from tillrank.ingest.loading import SalesLoader, parse_number_audit
from tillrank.ingest.stores import RefreshedStores
from tillrank.ingest.summaries import read_summary, save_summary
from tillrank.schemas import SALES_CORRECTIONS, SALES_FEED, STORE_SALES, TABLES

VALID_LINE = make_sale_line(store_sk="007", net_paid="1.005")

# Synthetic, intentionally malformed lines mapped to their rejection reasons.
INVALID_LINES = {
    "": "blank",
    " ": "field_count",
    VALID_LINE[:-2]: "field_count",
    VALID_LINE + "|": "field_count",
    VALID_LINE + "x": "field_count",
    make_sale_line(net_paid="12,50"): "bad_number",
    make_sale_line(quantity=2**31): "bad_number",
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "day [1+2]%.dat").write_text(
        "\n".join([VALID_LINE, VALID_LINE, VALID_LINE[:-1], *INVALID_LINES]) + "\n"
    )
    return landing_dir


def test_load_parses_valid_lines_and_quarantines_invalid_lines_unchanged(
    spark, landing, tmp_path
):
    loader = SalesLoader(spark, str(tmp_path / "table"))
    assert sorted_rows(loader.load(str(landing))) == [
        ("day [1+2]%.dat", "bad_number", 2, None),
        ("day [1+2]%.dat", "blank", 1, None),
        ("day [1+2]%.dat", "field_count", 4, None),
        ("day [1+2]%.dat", "loaded", 3, "3.03"),
    ]
    assert loader.sales().schema == STORE_SALES
    assert (
        collect_rows(loader.sales().select("ss_store_sk", "ss_net_paid", "ss_item_sk"))
        == [(7, "1.01", None)] * 3
    )
    assert sorted_rows(loader.quarantine().select("line", "status")) == sorted_rows(
        list(INVALID_LINES.items())
    )


def test_load_ingests_each_file_exactly_once(spark, landing, tmp_path):
    loader = SalesLoader(spark, str(tmp_path / "table"))
    with stopped_at("create_marker"):
        loader.load(str(landing))
    assert loader.sales().count() == 0
    first_load = sorted_rows(loader.load(str(landing)))
    assert sorted_rows(loader.load(str(landing))) == first_load
    (landing / "later.dat").write_text(VALID_LINE)
    assert sorted_rows(loader.load(str(landing))) == [
        *first_load,
        ("later.dat", "loaded", 1, "1.01"),
    ]
    assert (loader.sales().count(), loader.quarantine().count()) == (
        4,
        len(INVALID_LINES),
    )


def test_load_accepts_single_file_or_directory_of_part_files(spark, landing, tmp_path):
    loader = SalesLoader(spark, str(tmp_path / "table"))
    loader.load(str(next(landing.iterdir())))
    (landing / "in parts" / "deeper").mkdir(parents=True)
    for part_file in ("1.txt", "deeper/2.txt"):
        (landing / "in parts" / part_file).write_text(VALID_LINE)
    for _ in range(2):
        assert sorted_rows(
            loader.load(str(landing))
            .filter("status = 'loaded'")
            .select("file_name", "line_count")
        ) == [
            ("day [1+2]%.dat", 3),
            ("in parts", 2),
        ]


def test_load_ingests_late_arriving_part_file_exactly_once(spark, tmp_path):
    delivery_dir = tmp_path / "landing" / "day 1"
    loader = SalesLoader(spark, str(tmp_path / "table"))
    delivery_dir.mkdir(parents=True)
    for part_file, expected_count in [("p%0", 1), ("p+1", 2), ("p+1", 2)]:
        (delivery_dir / part_file).write_text(VALID_LINE)
        assert collect_rows(loader.load(str(delivery_dir.parent)).drop("net_paid")) == [
            ("day 1", "loaded", expected_count)
        ]
        assert loader.sales().count() == expected_count


def test_load_reports_hidden_files_as_skipped_and_ignores_marker_files(
    spark, landing, tmp_path
):
    (landing / "day2").mkdir()
    for name in (
        "_late.dat",
        "day2/.part",
        "_SUCCESS",
        "day2/_SUCCESS",
        ".gone.dat.crc",
    ):
        (landing / name).write_text(VALID_LINE)
    load_report = SalesLoader(spark, str(tmp_path / "table")).load(str(landing))
    assert sorted_rows(
        load_report.filter("status = 'skipped'").select("file_name")
    ) == [("_late.dat",), ("day2/.part",)]


def test_load_does_not_reread_ingested_files(spark, tmp_path):
    landing_dir = tmp_path / "packed"
    loader = SalesLoader(spark, str(tmp_path / "table"))
    landing_dir.mkdir()
    (landing_dir / "first.dat.gz").write_bytes(gzip.compress(VALID_LINE.encode()))
    loader.load(str(landing_dir))
    # Intentionally corrupt the file so that reading it again would fail.
    (landing_dir / "first.dat.gz").write_text("not gzip")
    (landing_dir / "second.dat").write_text(VALID_LINE)
    assert sorted_rows(loader.load(str(landing_dir)).select("file_name")) == [
        ("first.dat.gz",),
        ("second.dat",),
    ]


def test_parse_number_audit_raises_only_in_strict_mode(spark, landing):
    lines = spark.read.text(str(landing))
    assert collect_rows(parse_number_audit(lines).filter("field_no = 21")) == [
        (21, 2, 1, 1, 6, "1.01", "1.01")
    ]
    assert parse_number_audit(lines.limit(3), strict=True).count() == 23
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        parse_number_audit(lines, strict=True).collect()


@pytest.fixture
def stored(spark):
    rows = [
        (1, 1, 10),
        (1, 1, 10),
        (1, 2, 20),
        (2, 1, 30),
        (3, 1, 40),
        (3, 1, 40),
        (None, 1, 50),
    ]
    return make_sales_df(spark, "ticket_number item_sk quantity", rows)


@pytest.fixture
def corrections(spark):
    earlier = datetime(2003, 1, 1)
    later = datetime(2003, 1, 2)
    rows = [
        (
            9,
            earlier,
            False,
            1,
            1,
            11,
        ),  # A later timestamp takes precedence over a higher ID
        (1, later, False, 1, 1, 12),
        (1, later, False, 1, 1, 12),
        (2, later, False, 1, 2, 21),  # The higher ID breaks a timestamp tie
        (3, later, True, 1, 2, None),
        (4, earlier, False, 7, 7, 77),  # New key, absent from the stored sales
        (5, earlier, False, None, 1, 55),
        (5, earlier, False, None, 1, 55),
    ]
    columns = "correction_id issued_at voided ticket_number item_sk quantity"
    return table(spark, SALES_CORRECTIONS, make_records(columns, rows))


EXPECTED_CORRECTED_ROWS = [
    (1, 1, 12, 1),
    (2, 1, 30, None),
    (3, 1, 40, None),
    (3, 1, 40, None),
    (7, 7, 77, 4),
    (None, 1, 50, None),
]


def collect_merged_rows(merged_df):
    return sorted_rows(
        merged_df.select(
            "ss_ticket_number", "ss_item_sk", "ss_quantity", "correction_id"
        )
    )


def test_merge_applies_updates_inserts_and_deletes_idempotently(
    spark, stored, corrections, tmp_path
):
    target = CorrectedSales(spark, str(tmp_path))
    assert (
        collect_merged_rows(target.merge(stored, corrections))
        == EXPECTED_CORRECTED_ROWS
    )
    assert (
        collect_merged_rows(target.merge(stored, corrections))
        == EXPECTED_CORRECTED_ROWS
    )
    assert (
        collect_merged_rows(target.merge(target.sales(), corrections))
        == EXPECTED_CORRECTED_ROWS
    )
    assert collect_rows(target.quarantine().select("correction_id")) == [(5,)]
    assert len(target.versions.committed()) == 1
    assert (
        collect_merged_rows(
            target.merge(stored.filter("ss_quantity <> 50"), corrections)
        )
        == EXPECTED_CORRECTED_ROWS[:-1]
    )


def test_late_arriving_corrections_do_not_overwrite_newer_ones(
    spark, stored, corrections, tmp_path
):
    target = CorrectedSales(spark, str(tmp_path))
    rows_before_failure = collect_merged_rows(
        target.merge(stored, corrections.filter("correction_id IN (1, 3)"))
    )
    late_corrections = corrections.filter("correction_id NOT IN (1, 3)")
    with stopped_at("create_marker"):
        target.merge(stored, late_corrections)
    assert (
        collect_merged_rows(target.sales())
        == rows_before_failure
        != EXPECTED_CORRECTED_ROWS
    )
    assert (
        collect_merged_rows(target.merge(stored, late_corrections))
        == EXPECTED_CORRECTED_ROWS
    )


def test_save_summary_can_overwrite_its_own_input(spark, tmp_path):
    initial_df = save_summary(spark.range(5), str(tmp_path))
    save_summary(
        initial_df.filter("id < 2").selectExpr("id + 10 AS other"), str(tmp_path)
    )
    assert sorted_rows(read_summary(spark, str(tmp_path))) == [(10,), (11,)]


@pytest.mark.parametrize("in_one_run", [True, False])
def test_save_summary_hides_old_versions_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch, in_one_run
):
    save_summary(spark.range(100), str(tmp_path))
    if not in_one_run:
        monkeypatch.setattr("tillrank.sources.files._published", set())
    save_summary(spark.range(3), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 3
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == (1 if in_one_run else 2)
    (tmp_path / "notes.txt").write_text("not ours")
    save_summary(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_save_summary_is_atomic_when_interrupted(spark, tmp_path):
    save_summary(spark.range(5), str(tmp_path))
    for after_publish, expected_count in [(False, 5), (True, 7)]:
        with stopped_at("publish", after=after_publish):
            save_summary(spark.range(7), str(tmp_path))
        assert read_summary(spark, str(tmp_path)).count() == expected_count
    save_summary(spark.range(2), str(tmp_path))
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2


def test_store_refresh_upserts_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path
):
    def make_line(store_sk, floor_space, start_date=""):
        return f"{store_sk}||{start_date}|||||{floor_space}" + "|" * 21

    existing_df = make_stores_df(
        spark,
        "store_sk floor_space",
        [(1, 10), (1, 10), (2, 20), (2, None), (3, 30), (None, 40)],
    )
    # Synthetic, intentionally malformed lines.
    invalid_lines = [
        make_line(3, "x"),
        make_line(3, 31, "2001-02-29"),
        make_line("", 5),
        make_line(3, 32)[:-1],
        "",
    ]
    lines = [
        *invalid_lines,
        make_line("01", 10) + "|",
        make_line(1, 11),
        make_line(2, 20),
        make_line(4, ""),
    ]
    export_df = spark.createDataFrame(enumerate(lines), "line_no bigint, line string")
    target = RefreshedStores(spark, str(tmp_path))
    refreshed_df = target.refresh(existing_df, export_df)
    assert sorted_rows(
        refreshed_df.select("s_store_sk", "s_floor_space", "outcome")
    ) == [
        (1, 10, "unchanged"),
        (2, 20, "updated"),
        (3, 30, "kept"),
        (4, None, "added"),
        (None, 40, "kept"),
    ]
    assert sorted_rows(target.quarantine().drop("fault")) == list(
        enumerate(invalid_lines)
    )
    assert sorted_rows(
        target.refresh(refreshed_df, export_df).drop("outcome")
    ) == sorted_rows(refreshed_df.drop("outcome"))


def test_channel_entries_are_written_to_ledger_or_quarantine_exactly_once(
    spark, tmp_path
):
    columns = "sold_date_sk store_sk item_sk quantity"
    sales = make_sales_df(spark, columns, [(1, 1, 7, 1), (1, 1, 7, 1), (None, 1, 7, 9)])
    feed = table(
        spark,
        SALES_FEED,
        make_records(
            f"message_id {columns}", [(1, 1, 1, 7, 10), (2, 1, 1, None, 9)] * 2
        ),
    )
    raw_lines = [
        (make_sale_line(sold_date_sk=1, store_sk="01", item_sk=7, quantity=-100),),
        ("",),
    ]
    item_lists = table(
        spark,
        TABLES["store_item_lists"],
        [{"store_sk": 1, "sold_date_sk": 1, "pairs": "7,1000||8,1|7"}],
    )
    ledger = ChannelLedger(spark, str(tmp_path))
    ledger.replace(
        channel_entries(
            sales, feed, spark.createDataFrame(raw_lines, "value string"), item_lists
        )
    )
    assert sorted_rows(ledger.item_totals()) == [
        (1, 7, 2, 10, -100, 1000, 912),
        (1, 8, 0, 0, 0, 1, 1),
    ]
    assert ledger.ledger().count() == 6
    assert sorted_rows(ledger.quarantine().select("channel")) == [
        ("feed",),
        ("file",),
        ("stored",),
        ("tally",),
    ]


def test_sales_amount_audit_writes_invalid_rows_with_failed_rules(spark, tmp_path):
    columns = "item_sk quantity sales_price ext_sales_price coupon_amt net_paid"
    rows = [
        (1, 2, 5, 10, 1, 9),
        (2, 2, 5, 11, 1, 9),
        (3, None, 5, 10, 1, 8),
        (4, None, 5, 10, None, 8),
    ]
    sales = make_sales_df(spark, columns, rows)
    counts = sales_amount_audit(sales, str(tmp_path / "failing"))
    assert sorted_rows(counts.drop("store_sk"))[:2] == [
        ("ext_sales_price", 1, 1, 2),
        ("net_paid", 1, 2, 1),
    ]
    invalid_df = spark.read.parquet(str(tmp_path / "failing")).select(
        "ss_item_sk", "failed_rules"
    )
    assert sorted_rows(invalid_df) == [
        (2, ["ext_sales_price", "net_paid"]),
        (3, ["net_paid"]),
    ]
