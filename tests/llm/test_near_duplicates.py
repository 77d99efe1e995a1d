"""Test near-duplicate grouping against an all-pairs reference, and SuperMinHash against its theoretical properties."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.brute_force import reference_duplicate_groups
from tests.llm.support import CONFLICTING_COLUMNS, documents, random_text, read_rows
from tests.support import LARGE_DATA_CONF, sorted_rows, settings
from tillrank.llm import plans, set_links, union_find
from tillrank.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tillrank.llm.superminhash import compute_signatures


def collect_duplicate_groups(spark, rows):
    return sorted_rows(
        group_near_duplicates(documents(spark, rows)).select(
            "doc_id", "n_shingles", "keeper.doc_id"
        )
    )


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_plan_matches_brute_force(spark, corpus):
    rows = plans.near_duplicate_groups(spark, corpus).collect()
    assert sorted_rows([row[:3] for row in rows]) == reference_duplicate_groups(
        read_rows(corpus)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


@pytest.mark.parametrize("max_paired", [1, 10**6])
def test_finds_all_matches_at_threshold_in_chains_and_in_large_buckets(
    spark, monkeypatch, max_paired
):
    monkeypatch.setattr(set_links, "MAX_PAIRED", max_paired)
    monkeypatch.setattr(set_links, "BLOCK_WEIGHT", 20_000)
    rng = random.Random(0)
    base_words = random_text(1, 150).split()
    texts = [
        numbered_words(0, 79),
        numbered_words(0, 104),
        numbered_words(1000, 1078),
        numbered_words(1000, 1104),
    ]
    texts += [numbered_words(2000 + 12 * step, 2104 + 12 * step) for step in range(30)]
    # Similarities in this cluster straddle the threshold, so no single representative can resolve its buckets.
    for _ in range(250):
        changed = rng.sample(range(0, 150, 5), rng.randint(4, 9))
        texts.append(
            " ".join(word + "x" * (i in changed) for i, word in enumerate(base_words))
        )
    rows = list(enumerate(texts))
    with settings(spark, LARGE_DATA_CONF):
        actual = collect_duplicate_groups(spark, rows)
    assert actual == reference_duplicate_groups(rows)
    assert {(0, 75, 0), (1, 100, 0), (2, 74, 2), (3, 100, 3), (33, 100, 4)} <= set(
        actual
    )


@pytest.fixture
def pair_counts(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs passed to each verification call."""
    counts, original_verified = [], set_links.verified

    def spy_verified(pairs, *args):
        counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(set_links, "verified", spy_verified)
    return counts


def test_candidate_pairs_scale_linearly_with_large_groups_and_shared_passage(
    spark, pair_counts
):
    duplicate = random_text(1, 100)
    near_duplicate = random_text(2, 200)
    passage = random_text(3, 100)
    texts = [duplicate] * 1000 + [f"{near_duplicate} {i}" for i in range(1000)]
    texts += [f"{passage} {random_text(100 + i, 20 + i % 40)}" for i in range(1000)]
    group_sizes = Counter(
        group_id
        for _, _, group_id in collect_duplicate_groups(spark, list(enumerate(texts)))
    )
    assert group_sizes == {0: 1000, 1000: 1000} | dict.fromkeys(range(2000, 3000), 1)
    assert sum(pair_counts) < 2 * len(texts)


def test_unprunable_cluster_below_threshold_avoids_pair_explosion(spark, pair_counts):
    # Each text changes a different eighth of the base shingles, so pairwise Jaccard similarity is only about 62%.
    rng = random.Random(0)
    base_words = random_text(4, 1000).split()
    rows = []
    for doc_id in range(2000):
        changed = set(rng.sample(range(0, 1000, 5), 26))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{word}{doc_id}" if i in changed else word
                    for i, word in enumerate(base_words)
                ),
            )
        )
    assert all(
        doc_id == group_id
        for doc_id, _, group_id in collect_duplicate_groups(spark, rows)
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [
        (5, text),
        (3, text.upper().replace("É", "é")),
        (3, text + " more"),
        (None, text),
    ]
    rows += [(7, other_text), (7, other_text), (8, None), (9, "")]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [3, 7, 8, 9]
    assert all(
        row[:2] in rows and row[2:] == ("web", *CONFLICTING_COLUMNS)
        for row in deduplicated
    )


@pytest.mark.parametrize("max_forest_nodes", [1, 10**6])
def test_single_union_find_and_graph_contraction_give_same_components(
    spark, monkeypatch, max_forest_nodes
):
    monkeypatch.setattr(union_find, "MAX_FOREST_NODES", max_forest_nodes)
    edges = spark.range(3000).selectExpr("id AS a", "id + 3 AS b").repartition(4)
    groups = defaultdict(list)
    for node, component in sorted(union_find.find_components(edges).collect()):
        groups[component].append(node)
    assert list(groups.values()) == [list(range(first, 3003, 3)) for first in range(3)]


def test_union_find_does_not_gather_all_edges_in_one_partition(spark, monkeypatch):
    partition_sizes = []
    original_map_partitions = union_find.map_partitions

    def spy_map_partitions(edges, *args):
        partition_sizes.extend(
            row["count"]
            for row in edges.groupBy(spark_partition_id()).count().collect()
        )
        return original_map_partitions(edges, *args)

    monkeypatch.setattr(union_find, "map_partitions", spy_map_partitions)
    pairs = spark.range(0, 800, 2, 4).selectExpr("id AS a", "id + 1 AS b")
    components = [
        component
        for _, component in sorted(union_find.find_components(pairs).collect())
    ]
    assert components[::2] == components[1::2] and len(set(components)) == 400
    assert max(partition_sizes) == 100


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(2**64, size=400, dtype=np.uint64)
    singleton_signatures = compute_signatures(elements, np.arange(401), 32)
    assert all(
        sorted(ranks) == list(range(32))
        for ranks in (singleton_signatures >> 56).tolist()
    )
    set_signatures = compute_signatures(elements, np.array([0, 3, 40, 400]), 32)
    assert (
        set_signatures == np.minimum.reduceat(singleton_signatures, [0, 3, 40])
    ).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(3000, 40), dtype=np.uint64)
    first, second = (
        compute_signatures(sets.ravel(), 30 * np.arange(3001), 128)
        for sets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 128)
