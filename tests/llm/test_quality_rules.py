"""Validate rule statistics against a brute-force reference and the isolation forest against held-out labels."""

import numpy as np
import pytest

from tests.llm.brute_force import reference_text_statistics
from tests.llm.support import CONFLICTING_COLUMNS, documents, random_text, read_rows
from tests.support import sorted_rows
from tillrank.llm import plans
from tillrank.llm.calibration import find_min_cost_thresholds
from tillrank.llm.corpus import read_corpus_table
from tillrank.llm.isolation_forest import IsolationForest
from tillrank.llm.quality_rules import drop_rejected, evaluate_quality

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_plan_statistics_match_reference(spark, corpus):
    rows = plans.quality_verdicts(spark, corpus).collect()
    expected = [
        (doc_id, *reference_text_statistics(text)) for doc_id, text in read_rows(corpus)
    ]
    assert sorted_rows([row[:7] for row in rows]) == sorted_rows(expected)
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in rows
    )


def test_fixed_rules_at_boundary_values(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(
            [*map(str, range(num_repeated))] * 2
            + [f"u{index}" for index in range(num_unique)]
        )

    docs = documents(
        spark,
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(15, 30), make_text(15, 29)]
        ),
    )
    results = evaluate_quality(docs, spark.createDataFrame([], LABEL_SCHEMA)).select(
        "doc_id", "base_failed"
    )
    assert sorted_rows(results) == [(0, True), (1, False), (2, False), (3, True)]


def test_isolation_forest_predicts_held_out_labels(spark, large_warehouse):
    docs, labels = (
        read_corpus_table(spark, large_warehouse, name)
        for name in ("documents", "labels")
    )
    results = evaluate_quality(docs, labels.filter("doc_id % 2 = 0")).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    labeled_results = results.join(labels, "doc_id").selectExpr("quality", "int(kept)")
    pass_rate_by_label = dict(labeled_results.groupBy("quality").avg("kept").collect())
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


def test_drops_rejected_rows_and_preserves_all_columns(spark):
    valid_rows = [(doc_id, random_text(doc_id, 200)) for doc_id in range(100)] + [
        (None, random_text(0, 200))
    ] * 2
    # Deliberately corrupted for this test.
    corrupted_rows = [
        (100 + seed, random_text(seed, 200).upper().replace(" ", "### "))
        for seed in range(10)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 100)) for doc_id in range(0, 110, 2)], LABEL_SCHEMA
    )
    filtered = drop_rejected(
        documents(
            spark,
            [*valid_rows, *corrupted_rows, (None, corrupted_rows[0][1]), (200, None)],
        ),
        labels,
    )
    assert sorted_rows(filtered) == sorted_rows(
        [(*row, "web", *CONFLICTING_COLUMNS) for row in valid_rows]
    )


def test_farther_outliers_score_higher():
    forest = IsolationForest.grow(
        np.random.default_rng(0).normal(size=(1000, 2)), trees=50, tree_rows=128, seed=0
    )
    scores = forest.anomaly(np.array([[0, 0], [2, 0], [5, 0], [50, 0]], float)).tolist()
    assert scores == sorted(scores) and scores[0] < 0.45 and scores[-1] > 0.8
    assert IsolationForest.grow(np.ones((9, 2)), 5, 8, 0).anomaly(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_threshold_is_midpoint_of_min_cost_range(spark):
    rows = [
        ("a", 0.2, False),
        ("a", 0.4, True),
        ("a", 0.6, False),
        ("a", 1.0, True),
        ("one class", 0.5, True),
    ]
    scored = spark.createDataFrame(rows, "kind string, score double, positive boolean")
    assert find_min_cost_thresholds(scored, 2, "kind") == {
        ("a",): pytest.approx(0.8, abs=0.002)
    }
    assert find_min_cost_thresholds(scored, 0.5, "kind") == {
        ("a",): pytest.approx(0.3, abs=0.002)
    }
