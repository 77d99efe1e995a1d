from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from tests.support import sorted_rows, collect_rows, settings, stopped_at
from tillrank.schemas import INT, MONEY, STORE_SALES, TEXT
from tillrank.sources import files
from tillrank.sources.catalog import create_external_table, drop_external_table
from tillrank.sources.delimited import scan_delimited, scan_positional, write_delimited
from tillrank.sources.tables import SnapshotTable
from tillrank.sources.warehouse import read_sales
from tillrank.workspace import (
    CHECKPOINT_SETTING,
    PARTITIONS_SETTING,
    scratch_tables,
    get_shared_folder,
    get_shuffle_partitions,
)

SCHEMA = StructType().add("k", INT).add("s", TEXT).add("m", MONEY)

# Synthetic input lines, most deliberately malformed, mapped to their expected parsed rows.
LINES = {
    "1|a|1.50|": (1, "a", "1.50"),
    "2||2.50|": (2, None, "2.50"),
    '3|"q|3.50|': (3, '"q', "3.50"),
    "x|é |4.50|extra|fields": (None, "é ", "4.50"),
    "5|c": (5, "c", None),
    "6|\\N|\\N|": (6, "\\N", None),
    "7|d|123456.78|": (7, "d", None),
    "8|e|1.005": (8, "e", "1.01"),
    "9|f|12,50" + "|" * 50_000: (9, "f", None),
    "": (None, None, None),
}


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "it's here"
    folder.mkdir()
    (folder / "rows.dat").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    return folder


def test_malformed_field_nulls_only_its_own_column(spark, folder):
    assert collect_rows(scan_delimited(spark, str(folder), SCHEMA)) == list(
        LINES.values()
    )
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        scan_delimited(spark, str(folder), SCHEMA, strict=True).collect()


@pytest.mark.parametrize("sep", ["|", ",", "\t", ".", "\\", "'", "x"])
def test_scan_positional_selects_fields_with_any_delimiter(spark, tmp_path, sep):
    (tmp_path / "row.dat").write_text(sep.join(["1", "skipped", "3"]))
    fields = {"third": (3, INT), "first": (1, INT), "absent": (9, INT)}
    assert collect_rows(
        scan_positional(spark, str(tmp_path / "row.dat"), fields, sep)
    ) == [(3, 1, None)]


def test_delimited_sales_export_round_trips(spark, any_warehouse, tmp_path):
    sales = read_sales(spark, any_warehouse)
    path = str(tmp_path / "export")
    write_delimited(sales, path)
    assert sorted_rows(
        scan_delimited(spark, path, STORE_SALES, strict=True)
    ) == sorted_rows(sales)
    with pytest.raises(FileExistsError):
        write_delimited(sales, path)


def test_external_table_replaces_existing_definition_and_preserves_files(spark, folder):
    location = str(folder).replace("'", "\\'")
    spark.sql(f"CREATE TABLE declared (old STRING) USING csv LOCATION '{location}'")
    spark.range(1).createTempView("declared")
    for path in (folder, folder, folder / "rows.dat"):
        create_external_table(spark, "declared", SCHEMA, str(path))
        assert spark.table("declared").schema == SCHEMA
        assert collect_rows(spark.sql("SELECT * FROM declared")) == list(LINES.values())
    for _ in range(2):
        drop_external_table(spark, "declared")
        assert spark.catalog.listTables(pattern="declared*") == []
    assert [path.name for path in folder.iterdir()] == ["rows.dat"]


def test_external_table_ddl_rejects_managed_tables_sql_injection_and_missing_paths(
    spark, folder, tmp_path
):
    spark.sql(f"CREATE DATABASE kept LOCATION '{tmp_path / 'kept'}'")
    spark.range(3).write.saveAsTable("kept.managed")
    with pytest.raises(ValueError, match="managed table"):
        create_external_table(spark, "kept.managed", SCHEMA, str(folder))
    assert spark.table("kept.managed").count() == 3
    with pytest.raises(ValueError, match="plain table name"):
        drop_external_table(spark, "a PURGE")
    with pytest.raises(FileNotFoundError):
        create_external_table(spark, "declared", SCHEMA, str(tmp_path / "gone"))


def pairs(spark, values_sql: str):
    return spark.sql(f"SELECT int(col1) AS key, col2 AS value FROM VALUES {values_sql}")


def test_snapshot_replace_is_atomic_and_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, "(1, 'old')"), version=1)
    with stopped_at("create_marker"):
        table.replace(pairs(spark, "(2, 'lost')"), version=2)
    assert collect_rows(table.read()) == [(1, "old")]
    table.replace(pairs(spark, "(2, 'new')"), version=2)
    table.replace(pairs(spark, "(2, 'repeated')"), version=2)
    assert collect_rows(table.read()) == [(2, "new")]


def test_write_fails_on_concurrent_commit_or_stale_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another writer"), table.versions.commit(
        is_whole=True
    ):
        SnapshotTable(spark, str(tmp_path)).replace(
            pairs(spark, "(1, 'faster')"), version=5
        )
    with pytest.raises(RuntimeError, match="back at 1"):
        table.replace(pairs(spark, "(1, 'restarted')"), version=1)
    assert collect_rows(table.read()) == [(1, "faster")]


def session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_folder(session_stub("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    assert "tillrank-" in get_shared_folder(session_stub("local[2]", {}))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session_stub("yarn", {}))


def test_local_mode_defaults_to_one_shuffle_partition_per_core(spark):
    with settings(spark, {PARTITIONS_SETTING: "77"}):
        assert get_shuffle_partitions(spark) == 77
        spark.conf.unset(PARTITIONS_SETTING)
        assert get_shuffle_partitions(spark) == spark.sparkContext.defaultParallelism


def test_scratch_tables_are_deleted_on_exit_and_existing_folders_are_rejected(
    spark, tmp_path
):
    with scratch_tables(spark, "test") as materialize:
        materialized_df = materialize(spark.range(5))
        assert materialized_df.count() == 5
    assert not any(files.exists(spark, path) for path in materialized_df.inputFiles())
    with pytest.raises(FileExistsError), files.own_folder(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()
