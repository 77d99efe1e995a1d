"""Test upserts, whose cost should scale with the affected partitions rather than the table's history."""

import re

import pytest

from tests.support import LARGE_DATA_CONF, sorted_rows, settings, stopped_at
from tillrank.sources import upserts
from tillrank.sources.upserts import UpsertTable


def pairs(spark, values_sql: str):
    return spark.sql(f"SELECT int(col1) AS key, col2 AS value FROM VALUES {values_sql}")


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path), ["key"], "key DIV 10")


def layer_counts(table):
    return {
        partition: len(layers) for partition, layers in table.layout().layers.items()
    }


def test_upsert_replaces_all_rows_for_matching_keys_and_compacts_at_layer_limit(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 3)
    table.upsert(pairs(spark, "(1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd')"))
    table.upsert(pairs(spark, "(1, 'e'), (NULL, 'f')"))
    table.upsert(pairs(spark, "(3, 'g'), (3, 'h')"))
    assert layer_counts(table) == {"0": 3, "4095": 2}
    assert sorted_rows(table.read()) == [
        (1, "e"),
        (2, "c"),
        (3, "g"),
        (3, "h"),
        (None, "f"),
    ]
    table.upsert(pairs(spark, "(3, 'i')"))
    assert (layer_counts(table), len(table.superseded())) == ({"0": 1, "4095": 2}, 1)
    assert sorted_rows(UpsertTable(spark, str(tmp_path)).read()) == [
        (1, "e"),
        (2, "c"),
        (3, "i"),
        (None, "f"),
    ]


def test_summed_columns_stay_correct_across_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 2)
    table = UpsertTable(spark, str(tmp_path), ["key"], "key DIV 10", summed=["value"])
    table.upsert(
        pairs(spark, "(1, 5L), (1, 1L), (2, NULL), (3, 4L), (NULL, 7L)"), version=1
    )
    for _ in range(2):
        table.upsert(pairs(spark, "(1, -6L), (NULL, 1L)"), version=2)
    assert sorted_rows(
        table.rows_for(pairs(spark, "(1, 0L), (1, 0L), (NULL, 0L)"))
    ) == [(1, 0), (None, 8)]
    table.upsert(pairs(spark, "(1, 2L), (3, NULL)"), version=3)
    assert layer_counts(table) == {"0": 1, "4095": 2}
    table.upsert(pairs(spark, "(3, 1L)"), version=4)
    assert sorted_rows(UpsertTable(spark, str(tmp_path)).read()) == [
        (1, 2),
        (2, None),
        (3, 5),
        (None, 8),
    ]


def test_lookup_and_compaction_prune_unaffected_partitions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_LAYERS", 1)
    with settings(spark, LARGE_DATA_CONF):
        table.upsert(spark.range(50).selectExpr("int(id) AS key", "'old' AS value"))
        # Corrupt the unaffected partitions so that any attempt to read them fails.
        for part_file in tmp_path.glob("*/_partition=[0134]/part-*"):
            part_file.write_text("not Parquet")
        table.upsert(pairs(spark, "(21, 'new'), (77, 'new')"))
        matched_df = table.rows_for(pairs(spark, "(21, ''), (22, ''), (99, '')"))
        assert sorted_rows(matched_df) == [(21, "new"), (22, "old")]
    assert {
        re.search(r"_partition=(\d+)", path)[1] for path in matched_df.inputFiles()
    } == {"2"}


def test_upsert_is_atomic_and_idempotent(spark, table):
    table.upsert(pairs(spark, "(1, 'a')").limit(0), version=1)
    with stopped_at("create_marker"):
        table.upsert(pairs(spark, "(2, 'lost')"), version=2)
    assert table.read().collect() == []
    table.upsert(pairs(spark, "(2, 'new')"), version=2)
    table.upsert(pairs(spark, "(2, 'repeated')"), version=2)
    assert table.read().collect() == [(2, "new")]
