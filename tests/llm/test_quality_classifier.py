"""Tests for the byte-level classifier: gradients, full-text coverage and accuracy on held-out labels."""

from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import documents, assign_fold, random_text, read_rows
from tests.support import sorted_rows
from tillrank.llm import plans
from tillrank.llm.byte_network import STRIDE, ByteNetwork, split_into_chunks
from tillrank.llm.quality_classifier import fit_classifier, score_quality

TEXTS = [
    b"",
    b"a",
    random_text(1, 40).encode()[: 2 * STRIDE],
    random_text(2, 60).encode()[: 2 * STRIDE + 1],
    random_text(3, 1500).encode(),
]


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    untrained = ByteNetwork(
        *(
            weights.astype(float)
            for weights in vars(ByteNetwork.untrained(rng)).values()
        )
    )
    return replace(untrained, output=rng.normal(size=len(untrained.output)))


def test_gradients_match_finite_differences(network):
    examples = [split_into_chunks(text) for text in TEXTS]
    labels = np.array([0, 1, 1, 0, 1])
    rng = np.random.default_rng(1)
    _, gradients = network.loss_and_gradients(examples, labels)
    for name, weights in vars(network).items():
        delta = 1e-7 * rng.normal(size=weights.shape)
        perturbed_models = (
            replace(network, **{name: weights + sign * delta}) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            model.loss_and_gradients(examples, labels)[0] for model in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-4
        ), name


def test_batch_inference_matches_per_text_training_forward_pass(network):
    losses = [
        network.loss_and_gradients([split_into_chunks(text)], np.ones(1))[0]
        for text in TEXTS
    ]
    assert network.probabilities(TEXTS) == pytest.approx(np.exp(-np.array(losses)))


def test_suffix_of_long_text_affects_score(network):
    text = random_text(5, 30_000).encode()
    assert (
        len(set(network.probabilities([text + b"plain words", text + b"#$%&*#$%&*#"])))
        == 2
    )


def test_classifier_learns_localized_corruption_in_long_text(spark):
    # The synthetic corruption is the only difference between each bad text and the clean text before it.
    clean_texts = [random_text(seed, 2000) for seed in range(6)]
    texts = [
        variant
        for text in clean_texts
        for variant in (text, text[:600] + "#$%&" * 75 + text[900:])
    ]
    docs = documents(spark, list(enumerate(texts)))
    labels = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(8)], "doc_id bigint, quality int"
    )
    scores = [
        score
        for _, score in sorted(
            score_quality(docs, fit_classifier(docs, labels, steps=100)).collect()
        )
    ]
    assert min(scores[::2]) > 0.8 and max(scores[1::2]) < 0.2


def test_classifier_predicts_held_out_labels(spark, large_warehouse):
    labels = dict(read_rows(large_warehouse, "doc_id", "quality", table="labels"))
    rows = [
        row
        for row in plans.quality_scores(spark, large_warehouse).collect()
        if row.held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )


def test_every_row_gets_a_probability(spark, corpus):
    rows = plans.quality_scores(spark, corpus).collect()
    expected = [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id, _ in read_rows(corpus)
    ]
    assert sorted_rows([row[:2] for row in rows]) == sorted_rows(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id bigint, quality int")
    assert sorted_rows(score_quality(docs, fit_classifier(docs, labels))) == [
        (1, 0.5),
        (2, 0.5),
    ]
