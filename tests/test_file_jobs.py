"""End-to-end tests for the file-based report jobs, the resumable bundle, the full ranking and the CLI."""

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    sorted_rows,
    collect_rows,
    make_sale_line,
    settings,
    stopped_at,
    read_data_files,
)
from tillrank import cli
from tillrank.analytics.items import write_full_ranking
from tillrank.functions.days import DayRange
from tillrank.plans.standard import BEST_DAYS, REPORT_DAYS
from tillrank.reports import bundle, file_jobs, rankings
from tillrank.sources.delimited import write_delimited
from tillrank.sources.warehouse import read_sales, read_stores

DAYS = DayRange(2451545, 2451546)


@pytest.fixture
def sales_folder(tmp_path):
    """Create a directory with two synthetic sales files, the second with deliberately malformed lines."""
    sales_dir = tmp_path / "sales"
    sales_dir.mkdir()
    valid_lines = [
        make_sale_line(
            sold_date_sk=2451545,
            item_sk=10,
            store_sk=7,
            quantity=4,
            net_paid="0.5",
            net_paid_inc_tax="0.55",
        ),
        make_sale_line(
            sold_date_sk=2451546,
            item_sk=9,
            store_sk="007",
            quantity=4,
            net_paid="12",
            net_paid_inc_tax="13",
        ),
        make_sale_line(
            sold_date_sk=2451546,
            item_sk=9,
            store_sk=10,
            quantity=-1,
            net_paid="-3",
            net_paid_inc_tax="-3.30",
        ),
    ]
    malformed_lines = [
        "",
        "2451545|",
        make_sale_line(
            sold_date_sk=2451545, store_sk=3, net_paid="12,50", net_paid_inc_tax="1.005"
        ),
    ]
    (sales_dir / "a.dat").write_text("\n".join(valid_lines) + "\n")
    (sales_dir / "b.dat").write_text("\n".join(malformed_lines))
    return sales_dir


@pytest.fixture
def store_file(tmp_path):
    path = tmp_path / "store.dat"
    path.write_text(
        "7|||||||900|\n10||||||||\n7|||||||800|\n10|||||||700|\n3|||||||50|\n"
    )
    return path


@pytest.mark.parametrize(
    "command, limits, expected",
    [
        ("lowest-stores", ["5"], "ss_store_sk_10\t-3.00\nss_store_sk_7\t12.50\n"),
        ("lowest-stores", ["0"], ""),
        (
            "slowest-items",
            ["2", "1"],
            "ss_store_sk_7\tss_item_sk_9\t4\nss_store_sk_7\tss_item_sk_10\t4\n",
        ),
        ("slowest-items", ["0", "1"], ""),
        (
            "top-days",
            ["5"],
            "ss_sold_date_sk_2451546\t9.70\nss_sold_date_sk_2451545\t1.56\n",
        ),
        ("top-stores-lookup", ["5"], "7\t900\t12.50\n"),
        (
            "top-stores-all-listed",
            ["5"],
            "7\t12.50\t800\n3\t0.00\t50\n10\t-3.00\t700\n",
        ),
        ("sql-lowest-stores", ["2"], "ss_store_sk_3\t\nss_store_sk_10\t-3.00\n"),
        (
            "sql-slowest-items",
            ["1", "2"],
            "ss_store_sk_7\tss_item_sk_9\t4\nss_store_sk_10\tss_item_sk_9\t-1\n",
        ),
        ("sql-top-days", ["1"], "ss_sold_date_sk_2451546\t9.70\n"),
        ("sql-top-stores", ["3"], "7\t900\t12.50\n7\t800\t12.50\n10\t700\t-3.00\n"),
    ],
)
def test_command_writes_single_tsv_file(
    spark, sales_folder, store_file, tmp_path, command, limits, expected
):
    inputs = [sales_folder, store_file] if "top-stores" in command else [sales_folder]
    assert (
        cli.main(
            [
                command,
                *limits,
                "2000-01-01",
                "2451546",
                *map(str, inputs),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert read_data_files(tmp_path / "out") == [expected]


def test_accepts_single_file_as_sales_input(spark, sales_folder, tmp_path):
    report = file_jobs.top_revenue_days(
        spark, 5, *DAYS, str(sales_folder / "b.dat"), str(tmp_path / "out")
    )
    assert collect_rows(report) == [(1, "ss_sold_date_sk_2451545", "1.01")]


def test_lookup_keeps_first_store_record_when_file_spans_partitions(
    spark, sales_folder, tmp_path
):
    (tmp_path / "long.dat").write_text(
        "".join(f"7|||||||{5000 + (-1) ** n * n}|\n" for n in range(2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        paths = map(str, (sales_folder, tmp_path / "long.dat", tmp_path / "out"))
        report = file_jobs.top_stores_lookup(spark, 5, *DAYS, *paths)
    assert collect_rows(report) == [(1, 7, 5000, "12.50")]


@pytest.mark.parametrize(
    "k, source, output, message",
    [
        ("-1", "sales", "out", "must not be negative"),
        ("1", "sales", "sales", "already exists"),
        ("1", "gone", "out", "not exist"),
    ],
)
def test_invalid_arguments_fail_without_writing_output(
    spark, sales_folder, tmp_path, capsys, k, source, output, message
):
    paths_before = sorted(tmp_path.rglob("*"))
    assert (
        cli.main(
            [
                "lowest-stores",
                k,
                *map(str, DAYS),
                str(tmp_path / source),
                str(tmp_path / output),
            ]
        )
        == 1
    )
    assert message in capsys.readouterr().err
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_rerun_ignores_uncommitted_output_from_crashed_run(
    spark, sales_folder, tmp_path
):
    with stopped_at("publish"):
        file_jobs.lowest_revenue_stores(
            spark, 5, *DAYS, str(sales_folder), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
    file_jobs.lowest_revenue_stores(
        spark, 1, *DAYS, str(sales_folder), str(tmp_path / "out")
    )
    assert read_data_files(tmp_path / "out") == ["ss_store_sk_10\t-3.00\n"]


def test_report_from_exported_files_matches_report_from_table(
    spark, warehouse, tmp_path
):
    sales = read_sales(spark, warehouse)
    write_delimited(sales, str(tmp_path / "text"))
    paths = str(tmp_path / "text"), str(tmp_path / "out")
    from_files = file_jobs.slowest_items_in_top_stores(
        spark, 3, 2, *REPORT_DAYS, *paths
    )
    from_table = rankings.slowest_items_in_top_stores(sales, 3, 2, REPORT_DAYS)
    assert collect_rows(from_files) == collect_rows(
        rankings.format_key_labels(from_table)
    )


def test_resumed_bundle_runs_only_missing_reports(spark, warehouse, tmp_path):
    sales = read_sales(spark, warehouse)
    stores = read_stores(spark, warehouse)
    bundle_settings = bundle.BundleSettings(4, 2, 2, REPORT_DAYS, BEST_DAYS)
    output_dir = tmp_path / "reports"
    with stopped_at("publish", call=3):
        bundle.run_all_reports(sales, stores, bundle_settings, str(output_dir))
    committed_files = sorted(output_dir.glob("[a-z]*/part-*"))
    assert [path.parent.name for path in committed_files] == [
        "lowest_stores",
        "slowest_items",
    ]

    resumed = bundle.run_all_reports(sales, stores, bundle_settings, str(output_dir))
    assert sorted(output_dir.glob("[a-z]*/part-*"))[:2] == committed_files
    baseline = bundle.run_all_reports(
        sales, stores, bundle_settings, str(tmp_path / "fresh")
    )
    assert sorted_rows(resumed) == sorted_rows(baseline)
    with pytest.raises(FileExistsError, match="other arguments"):
        bundle.run_all_reports(
            sales,
            stores,
            bundle.BundleSettings(5, 2, 2, REPORT_DAYS, BEST_DAYS),
            str(output_dir),
        )
    for changed_inputs in [
        (sales.filter("ss_quantity <> 7"), stores),
        (sales, stores.limit(100)),
    ]:
        with pytest.raises(FileExistsError, match="other inputs"):
            bundle.run_all_reports(*changed_inputs, bundle_settings, str(output_dir))
    bundle.run_all_reports(
        sales.repartition(3), stores, bundle_settings, str(output_dir)
    )


def test_full_ranking_is_globally_sorted_across_part_files(spark, warehouse, tmp_path):
    with settings(spark, LARGE_DATA_CONF):
        ranking = write_full_ranking(
            read_sales(spark, warehouse), REPORT_DAYS, str(tmp_path / "out")
        )
    parts = read_data_files(tmp_path / "out")
    assert len(parts) == 8
    assert "".join(parts).splitlines() == [
        "\t".join(map(str, row)) for row in sorted(collect_rows(ranking))
    ]
    with pytest.raises(FileExistsError):
        write_full_ranking(
            read_sales(spark, warehouse), REPORT_DAYS, str(tmp_path / "out")
        )


def test_sql_command_runs_custom_query_on_input_files(
    spark, sales_folder, store_file, tmp_path
):
    (tmp_path / "query.sql").write_text(
        """SELECT concat('size_', s_floor_space), SUM(ss_net_paid * 1.0) IS NULL, max(ss_net_paid)
           FROM store JOIN store_sales ON (s_store_sk == ss_store_sk)
           GROUP BY (s_floor_space) ORDER BY s_floor_space LIMIT 2;
           -- A closing remark."""
    )
    assert (
        cli.main(
            [
                "sql",
                *map(
                    str,
                    (
                        tmp_path / "query.sql",
                        sales_folder,
                        store_file,
                        tmp_path / "out",
                    ),
                ),
            ]
        )
        == 0
    )
    assert read_data_files(tmp_path / "out") == ["\tfalse\t-3.00\nsize_50\ttrue\t\n"]


def test_remaining_cli_commands(
    spark, warehouse, sales_folder, store_file, tmp_path, capsys
):
    assert (
        cli.main(
            [
                "all-reports",
                "1",
                "1",
                "1",
                *map(str, (*DAYS, sales_folder, store_file, tmp_path / "all")),
            ]
        )
        == 0
    )
    assert read_data_files(tmp_path / "all" / "top_stores") == ["1\t7\t800\t12.50\n"]
    two_range_args = [
        *map(str, (0, 0, sales_folder, store_file, tmp_path / "two")),
        "--best-days",
        "2451545",
        "2451545",
    ]
    assert cli.main(["all-reports", "1", "1", "1", *two_range_args]) == 0
    assert [
        read_data_files(tmp_path / "two" / name) for name in ("top_days", "top_stores")
    ] == [["1\t2451545\t1.56\n"], [""]]
    assert (
        cli.main(
            [
                "refresh-stores",
                f"{warehouse}/store.parquet",
                str(store_file),
                str(tmp_path / "stores"),
            ]
        )
        == 0
    )
    assert cli.main(["load", str(sales_folder), str(tmp_path / "loaded")]) == 0
    table_paths = [
        f"{warehouse}/store_sales.parquet",
        f"{warehouse}/store_sales_corrections.parquet",
    ]
    assert (
        cli.main(["merge-corrections", *table_paths, str(tmp_path / "corrected")]) == 0
    )
    assert (
        cli.main(["run", "busiest_stores", warehouse, str(tmp_path / "busiest")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "busiest")).count() == 2
    assert cli.main(["run", "no_such_plan", warehouse, str(tmp_path / "none")]) == 1
    assert cli.main(["plans"]) == 0
    stdout = capsys.readouterr().out
    assert "bad_number" in stdout and "store_sales_gaps: Stretches" in stdout
