"""Validate the output of each corpus pipeline stage against its input."""

from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import (
    reference_duplicate_groups,
    reference_line_dedup,
    reference_text_statistics,
)
from tests.llm.support import token_ids
from tests.support import sorted_rows
from tillrank.llm.corpus import read_corpus_table
from tillrank.workspace import written


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus, monkeypatch):
    tables = [read_corpus_table(spark, corpus, "documents")]

    def write_and_capture(df, name):
        tables.append(written(df, name))
        return tables[-1]

    monkeypatch.setattr(corpus_pipeline, "written", write_and_capture)
    segments = corpus_pipeline.run(spark, corpus).collect()
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, cleaned, deduplicated, mixed = (
        sorted_rows(table.select("doc_id", "text")) for table in tables[:-1]
    )

    passing_counts = Counter(
        row for row in raw if not reference_text_statistics(row[1])[-1]
    )
    assert (
        Counter(filtered) <= passing_counts
        and len(filtered) >= 0.85 * passing_counts.total()
    )
    assert cleaned == sorted_rows(
        [
            (doc_id, "\n".join(lines))
            for doc_id, _, lines in reference_line_dedup(filtered)
        ]
    )
    assert set(deduplicated) <= set(cleaned) and len(set(deduplicated)) == len(
        deduplicated
    )
    assert {doc_id for doc_id, _ in deduplicated} == {
        group_id for _, _, group_id in reference_duplicate_groups(cleaned)
    }
    assert Counter(mixed) <= Counter(deduplicated * 2)
    input_word_counts, mixed_word_counts = (
        [len(text.split()) for _, text in rows] for rows in (deduplicated, mixed)
    )
    assert abs(sum(mixed_word_counts) - 1.5 * sum(input_word_counts)) <= max(
        input_word_counts, default=0
    )
    assert sum(segment.length for segment in segments) == sum(
        len(token_ids(text, 0)) for _, text in mixed
    )
    if "n_chars" in tables[0].columns:
        assert tables[-2].filter("n_chars <> length(text)").isEmpty()
