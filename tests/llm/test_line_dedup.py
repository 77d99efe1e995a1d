"""Test line deduplication against brute-force and SQL reference implementations."""

import hashlib

import duckdb

from tests.llm.brute_force import reference_line_dedup
from tests.llm.support import CONFLICTING_COLUMNS, documents, read_rows
from tests.support import LARGE_DATA_CONF, executed_plan, sorted_rows, settings
from tillrank.llm import plans
from tillrank.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps


def test_plan_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            len(lines),
            len(lines) - len(kept_lines),
            hashlib.sha256("\n".join(kept_lines).encode()).hexdigest(),
        )
        for doc_id, lines, kept_lines in reference_line_dedup(read_rows(corpus))
    ]
    assert sorted_rows(plans.shared_line_removal(spark, corpus)) == sorted_rows(
        expected
    )


def test_plan_matches_reference_sql(spark, warehouse):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{warehouse}/documents.parquet'")
    expected = connection.sql(plans.SHARED_LINE_REMOVAL_SQL).fetchall()
    assert sorted_rows(plans.shared_line_removal(spark, warehouse)) == sorted_rows(
        expected
    )


def test_applies_min_chars_min_documents_and_ascii_case_folding(spark):
    rows = [
        (
            doc_id,
            "\n".join(["é" * 39, "é" * 39 + "xX"[doc_id % 2], "éÉ"[doc_id % 2] * 40]),
        )
        for doc_id in range(5)
    ]
    rows += [
        (doc_id, "\n".join(["four documents, however often they repeat it"] * 3))
        for doc_id in (5, 6, 7, 8, 8)
    ]
    expected = [
        (doc_id, text if doc_id > 3 else "\n".join(text.split("\n")[::2]))
        for doc_id, text in rows
    ]
    actual = drop_duplicate_lines(documents(spark, [*rows, (9, None)]))
    assert sorted_rows(actual) == sorted_rows(
        [(*row, "web", *CONFLICTING_COLUMNS) for row in [*expected, (9, None)]]
    )


def test_matches_brute_force_with_skewed_lines_and_long_documents(spark):
    def make_line(doc_id, position):
        return ["hot", f"own {doc_id} {position}", f"warm {position + doc_id // 4}"][
            (doc_id + position) % 3
        ]

    rows = [
        (
            doc_id or None,
            "\n".join(make_line(doc_id, i) for i in range(60 + 4 * doc_id)),
        )
        for doc_id in range(40)
    ]
    with settings(spark, LARGE_DATA_CONF):
        actual = drop_duplicate_lines(
            documents(spark, rows), min_chars=3, min_documents=9
        ).select("doc_id", "text")
        expected = [
            (doc_id, "\n".join(kept_lines))
            for doc_id, _, kept_lines in reference_line_dedup(rows, 3, 9)
        ]
        assert sorted_rows(actual) == sorted_rows(expected)


def test_bitmaps_store_only_blocks_with_dropped_lines(spark):
    long_text = "\n".join(
        "shared" if position == 130 else str(position) for position in range(1000)
    )
    bitmaps = build_keep_bitmaps(
        documents(spark, [(1, long_text), (2, "shared")]), min_chars=6, min_documents=2
    )
    assert [(row.key.doc_id, row.keep) for row in bitmaps.collect()] == [
        (1, {2: ~0b100})
    ]
    plan = executed_plan(bitmaps)
    assert "rangepartitioning(high" in plan and "hashpartitioning(high" not in plan
    assert "Python" not in plan and "Arrow" not in plan
