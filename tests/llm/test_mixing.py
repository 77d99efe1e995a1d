"""Test source mixing (capped water-filling) against a reference that uses exact rational arithmetic."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.support import documents, read_rows, split_words
from tests.support import LARGE_DATA_CONF, executed_plan, sorted_rows, settings
from tillrank.llm import plans
from tillrank.llm.mixing import plan_mix


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([3, 1, 2]),
        )
    )
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_plan_meets_each_target_within_half_a_document(spark, corpus):
    rows = read_rows(corpus, "doc_id", "text", "source")
    sizes, max_doc_sizes = Counter(), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_targets(sizes)
    mix = plans.source_mix(spark, corpus)
    actual = mix.collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    assert sorted_rows([row[:3] for row in actual]) == sorted_rows(expected)
    assert all(
        row.target == pytest.approx(float(targets[row.source])) for row in actual
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in actual if row.source == source) - target)
            <= max_doc_sizes[source] / 2
        )
    assert "Python" not in executed_plan(mix) and "Arrow" not in executed_plan(mix)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        (doc_id, "w " * 10, source)
        for doc_id, source in enumerate("a" * 10 + "b" * 50 + "c" * 300 + "d" * 40)
    ]
    weights = spark.createDataFrame(
        [("a", 5), ("b", 2), ("c", 3), ("absent", 9)], "source string, weight int"
    )

    def run_mix(partitions, share=1.0, seed=0):
        docs = documents(spark, rows, partitions)
        resampled_df = plan_mix(docs, weights, share, max_epochs=2, seed=seed).repeat(
            docs
        )
        assert resampled_df.columns == docs.columns
        return sorted_rows(resampled_df.select("doc_id", "source"))

    # Of 4000 words, source a would get 2000 but is capped at 200. Source b would then get 1520 but is capped at 1000.
    with settings(spark, LARGE_DATA_CONF):
        sampled_rows = run_mix(partitions=5)
    assert Counter(source for _, source in sampled_rows) == {
        "a": 20,
        "b": 100,
        "c": 280,
    }
    assert sampled_rows == run_mix(partitions=1) != run_mix(partitions=1, seed=1)
    assert Counter(source for _, source in run_mix(1, share=9.0)) == {
        "a": 20,
        "b": 100,
        "c": 600,
    }


def test_splits_large_groups_of_duplicate_rows_to_meet_target(spark):
    rows = [(1, "w " * 10, "a")] * 100 + [(None, "w " * 5, None)] * 200
    rows += [(doc_id, "w " * 10, "b") for doc_id in range(100)]
    docs = documents(spark, rows, 5)
    weights = spark.createDataFrame(
        [("a", 137), (None, 43), ("b", 120)], "source string, weight int"
    )
    with settings(spark, LARGE_DATA_CONF):
        mix = plan_mix(docs, weights, share=1.0, max_epochs=2)
        allocations = mix.allotments().collect()
        resampled_df = mix.repeat(docs)
        assert resampled_df.columns == docs.columns
        assert Counter(row.source for row in resampled_df.collect()) == {
            "a": 137,
            None: 86,
            "b": 120,
        }
    expected = {
        ("a", 1): 63,
        ("a", 2): 37,
        (None, 0): 114,
        (None, 1): 86,
        ("b", 1): 80,
        ("b", 2): 20,
    }
    assert Counter((row.source, row.copies) for row in allocations) == expected
