"""Tests for PII detection and redaction. All addresses, numbers and secrets in this file are synthetic."""

import base64
import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import CONFLICTING_COLUMNS, documents, random_text, read_rows
from tests.support import sorted_rows
from tillrank.llm import plans
from tillrank.llm.pii.boosting import BoostedTrees
from tillrank.llm.pii.candidates import generate_candidates
from tillrank.llm.pii.detection import fit_detector, redact
from tillrank.llm.pii.examples import synthetic_examples
from tillrank.llm.pii.rules import find_proven_spans


def parse_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(parse_digits(text)[::-1])
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(parse_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        synthetic_examples(
            documents(
                spark, [(doc_id, random_text(doc_id, 200)) for doc_id in range(20)]
            )
        )
    )


TEXT_FRAGMENTS = [
    *"a@. -+(_9é\U0001f600٧",
    "b@c.de",
    "@x.y",
    "1.2.3.4",
    "256",
    "0000",
    "4111111111111111",
    "+44 20 7946",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_proven_spans(text) == reference_spans(text)


def test_plan_reports_rule_based_spans_and_includes_them_in_final_spans(spark, corpus):
    expected, spans_by_digest = [], {}
    for doc_id, text in read_rows(corpus):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text or "")
        ]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span.startswith(kind) for span in spans)
                    for kind in REFERENCE_RULES
                ),
                digest,
            )
        )
        spans_by_digest[digest] = set(spans)
    rows = plans.personal_data(spark, corpus).collect()
    assert sorted_rows([row[:6] for row in rows]) == sorted_rows(expected)
    assert all(
        spans_by_digest[row.base_sha256] <= set(row.spans.split(",")) for row in rows
    )
    candidate_ids = {
        doc_id
        for doc_id, text in read_rows(corpus)
        if re.search(r"[@+]|[0-9.]{4}\d|token = ", text or "")
    }
    assert {row.doc_id for row in rows if row.spans} <= candidate_ids


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "write to jane [at] example [dot] org soon",
            [("email", "jane [at] example [dot] org")],
        ),
        ("you can phone 5550102345 today", [("phone", "5550102345")]),
        ("there were 5550102345 of them", []),
        ("paid with 4111111111111112 once", [("card", "4111111111111112")]),
        ("see order 4111111111111112 again", []),
        (
            'the token = "04dbebab91ab85687d33eeaaf9ac699e" leaked',
            [("secret", "04dbebab91ab85687d33eeaaf9ac699e")],
        ),
        ("in commit 04dbebab91ab85687d33eeaaf9ac699e we fixed it", []),
        (
            "send it to DE89 3704 0044 0532 0130 00 please",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "+1 (017) 555-7713 4111111111111111",
            [("phone", "+1 (017) 555-7713"), ("card", "4111111111111111")],
        ),
        (
            "from 2011-03-14 to 15.06.1999, Version 2.0, about 3.141592653 or 1 250 000",
            [],
        ),
    ],
)
def test_model_detects_additional_spans_by_format_and_context(detector, text, expected):
    (rule_spans,), (spans,) = detector.find([text])
    assert not rule_spans
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


@pytest.mark.parametrize(
    "kind, value",
    [
        ("secret", "aB3x" * 200 + "=="),
        ("secret", "aBcx" * 200 + "7"),
        ("phone", "00 33 1 23 45 67 89"),
        ("card", " ".join("4111111111111111112")),
    ],
    ids=["long secret", "secret with a late digit", "seven groups", "nineteen groups"],
)
def test_long_candidates_are_not_truncated(kind, value):
    assert (kind, 4, 4 + len(value)) in generate_candidates(f"see {value} here")


def test_long_values_are_fully_redacted(spark, detector):
    keys = [
        base64.b64encode(hashlib.shake_128(b"key").digest(size)).decode()
        for size in (200, 1000, 30_000)
    ]
    keys.append(hashlib.shake_128(b"key").hexdigest(300))
    expected_by_text = {
        f'the token = "{key}" leaked': 'the token = "[SECRET]" leaked' for key in keys
    }
    expected_by_text["you can phone 00 33 1 23 45 67 89 today"] = (
        "you can phone [PHONE] today"
    )
    redacted = redact(documents(spark, list(enumerate(expected_by_text))), detector)
    assert [row.text for row in sorted(redacted.collect())] == list(
        expected_by_text.values()
    )


def test_detection_runs_in_linear_time_on_long_repetitive_input(detector):
    prefixes = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "+1" + " " * 500_000,
        "a." * 250_000 + "@",
        "f:" * 50_000,
    ]
    _, spans_per_text = detector.find(
        [f"{prefix} and then bob@example.org" for prefix in prefixes]
    )
    assert all(spans[-1].kind == "email" for spans in spans_per_text)


def test_redaction_masks_overlapping_spans_once_and_keeps_all_columns(spark, detector):
    docs = documents(
        spark,
        [
            (1, "\U0001f600 müller.7@mail.example.com at 10.0.0.1!"),
            (2, None),
            (None, ""),
        ],
    )
    redacted = redact(docs, detector)
    assert sorted_rows(redacted) == [
        (doc_id, text, "web", *CONFLICTING_COLUMNS)
        for doc_id, text in [(1, "\U0001f600 [EMAIL] at [IP]!"), (2, None), (None, "")]
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(20, size=(3000, 4)).astype(float)
    labels = (features[:, 0] > 5) ^ (features[:, 2] > 12)
    model = BoostedTrees.fit(features[:2000], labels[:2000], trees=20, depth=3)
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).all()
