"""Check that bounded samples stay diverse when duplicate rows dominate a table."""

import numpy as np

from tests.llm.support import documents, random_text
from tests.support import sorted_rows
from tillrank.llm.corpus import hash_sample
from tillrank.llm.quality_classifier import fit_classifier


def test_hash_sample_deduplicates_rows(spark):
    def draw_sample(rows):
        return sorted_rows(
            hash_sample(
                documents(spark, rows).select("doc_id", "text"), 10, 0, "doc_id"
            )
        )

    rows = [(doc_id, random_text(doc_id, 3)) for doc_id in range(40)]
    baseline = draw_sample(rows)
    assert len(baseline) == 10
    assert draw_sample(rows + baseline * 9) == baseline


def test_duplicate_rows_do_not_skew_classifier_training_sample(spark):
    def train_filters(rows):
        return fit_classifier(
            documents(spark, rows), labels, max_documents=12, steps=5
        ).filters

    rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(12)]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(12)], "doc_id bigint, quality int"
    )
    assert np.array_equal(train_filters(rows + rows[:3] * 20), train_filters(rows))
