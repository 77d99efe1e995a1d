"""Test the Pitman-Yor sampler against exact enumeration and the model's scores against a unigram baseline."""

import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    ascii_lower,
    documents,
    assign_fold,
    random_text,
    read_rows,
    split_words,
)
from tests.support import LARGE_DATA_CONF, settings
from tillrank.llm import plans
from tillrank.llm.bigram_grid import Grid, Parcel, compress_arrays, thaw
from tillrank.llm.perplexity import score_documents
from tillrank.llm.pitman_yor import fit_language_model
from tillrank.llm.seating import MAX_EXACT_CUSTOMERS, Level, sample_table_counts


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def enumerate_seatings(n_customers, level):
    """Yield the table sizes and probability of every seating arrangement in the Chinese restaurant process."""
    if n_customers == 0:
        yield [], 1.0
        return
    for sizes, prob in enumerate_seatings(n_customers - 1, level):
        prob /= level.concentration + n_customers - 1
        yield [*sizes, 1], prob * (level.concentration + level.discount * len(sizes))
        for table, size in enumerate(sizes):
            yield [*sizes[:table], size + 1, *sizes[table + 1 :]], prob * (
                size - level.discount
            )


def test_gibbs_sampler_converges_to_exact_posterior():
    level = Level(0.6, 1.5)
    parent_prob = 0.3
    n_chains = 100_000
    rng = np.random.default_rng(0)
    exact = np.zeros(7)
    for sizes, prob in enumerate_seatings(6, level):
        exact[len(sizes)] += prob * parent_prob ** len(sizes)
    customers = tables = np.full(n_chains, 6)
    for _ in range(10):
        tables = sample_table_counts(
            customers,
            level.opening_rates(tables, rng) * parent_prob,
            level.discount,
            rng,
        )
    assert np.bincount(tables) / n_chains == pytest.approx(
        exact / exact.sum(), abs=0.005
    )


@pytest.mark.parametrize(
    "discount, rate", [(0.8, 0.01), (0.8, 3), (0.5, 40), (0.8, 300), (0.3, 5000)]
)
def test_approximate_table_counts_match_exact_sampler_at_threshold(discount, rate):
    customers = np.full(5000, MAX_EXACT_CUSTOMERS)
    rates = np.full(5000, rate)
    rng = np.random.default_rng(0)
    exact, approximate = (
        sample_table_counts(customers + extra, rates, discount, rng) for extra in (0, 1)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.03)


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), max_size=4))
def test_array_compression_round_trips(arrays):
    arrays += [sorted(values) for values in arrays]
    assert [values.tolist() for values in thaw(compress_arrays(*arrays))] == arrays


def test_single_and_multi_stage_shuffles_partition_bigrams_correctly(spark):
    rows = [(doc_id, random_text(doc_id % 9, 50)) for doc_id in range(30)]
    texts_df = documents(spark, rows).selectExpr("text", "1L AS value")
    expected = Counter(
        bigram for _, text in rows for bigram in pairwise([None, *tokenize(text)])
    )
    for grid in (Grid(5), Grid(5, fan_out=3)):
        counts = Counter()
        for cell, payload in grid.deal(texts_df, add_up=True).collect():
            for context, word, count in Parcel.from_bytes(payload).bigrams().T.tolist():
                assert cell == context % 5 * 5 + word % 5
                counts[context, word] += count
        assert sorted(counts.values()) == sorted(expected.values())


def test_plan_counts_are_exact_and_model_beats_unigram_baseline(
    spark, corpus, warehouse
):
    rows = [
        (doc_id, assign_fold(doc_id, 7) == 2, tokenize(text))
        for doc_id, text in read_rows(corpus)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in rows
    ]
    actual = sorted(
        plans.pitman_yor_scores(spark, corpus).collect(), key=lambda row: repr(row[:5])
    )
    for row, (exact_fields, base_score) in zip(
        actual, sorted(expected, key=repr), strict=True
    ):
        assert row[:5] == exact_fields and row.base_score == pytest.approx(
            base_score, rel=1e-9
        )
        assert -math.inf < row.score < 0
    if corpus == warehouse:
        held_out = [row for row in actual if row.held_out]
        assert sum(row.score for row in held_out) > 0.9 * sum(
            row.base_score for row in held_out
        )


def test_partitioned_model_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(0)
    vocab = list("abcdef")
    texts = [
        " ".join(rng.choice(vocab, 30, p=[0.7, 0.2, 0.05, 0.03, 0.01, 0.01]))
        for _ in range(60)
    ]
    words = [*vocab, "unknown"]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    with settings(spark, LARGE_DATA_CONF):
        model = fit_language_model(
            documents(spark, enumerate(texts)), burn_in=1, samples=2, cell_bytes=500
        )
        # A tiny cell_bytes splits the scoring of every grid cell across multiple shards.
        scores = score_documents(
            documents(spark, enumerate(eval_texts)), replace(model, cell_bytes=5)
        ).collect()
    probs = {eval_texts[row.doc_id]: 10**row.score for row in scores}
    assert model.grid.side == 3
    # P(u w) / P(u) = P(w | u) P(end | w) / P(end | u), and P(. | u) sums to 1. Together these determine P(end | u).
    ratios = np.array(
        [
            [probs[f"{first} {second}"] / probs[first] for second in words]
            for first in words
        ]
    )
    end_probs = np.ones(len(words))
    for _ in range(5000):
        end_probs = 1 / (1 + ratios @ (1 / end_probs))
    assert probs[""] + sum(
        probs[word] / end_prob for word, end_prob in zip(words, end_probs)
    ) == pytest.approx(1)
    assert probs["a a"] > probs["a b"] > probs["a unknown"]


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(documents(spark, []), burn_in=0, samples=1)
    assert score_documents(documents(spark, [(1, "two words")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
