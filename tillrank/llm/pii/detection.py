"""Detect PII in full documents by combining rule-based ("proven") spans with candidates accepted by boosted trees.

Null text is treated as empty and has no spans. Every row is scanned, whether its ID is null, duplicated or
unique. A detector fitted without any training candidates returns only rule-based spans. Empty input produces an
empty result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from tillrank.llm.batches import (
    Batches,
    split_batches,
    map_partitions,
    map_texts,
    prepare_workers,
)
from tillrank.llm.calibration import find_min_cost_thresholds
from tillrank.llm.corpus import hash_sample, text_or_empty
from tillrank.llm.pii.boosting import BoostedTrees
from tillrank.llm.pii.candidates import KINDS, extract_features, generate_candidates
from tillrank.llm.pii.rules import Span, find_proven_spans
from tillrank.workspace import written

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
UNCALIBRATED_THRESHOLD = 0.5

_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Detector:
    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def find(self, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the rule-based spans and all detected spans for each text, both sorted by start and then kind."""
        accepted = [[] for _ in texts]
        for text_indices, spans, features in (
            _iter_candidate_batches(texts) if self.trees else ()
        ):
            for i, span, score in zip(
                text_indices, spans, self.trees.probabilities(features).tolist()
            ):
                if score >= self.thresholds.get(span.kind, UNCALIBRATED_THRESHOLD):
                    accepted[i].append((score, span))
        rule_spans = [find_proven_spans(text) for text in texts]
        return rule_spans, list(map(_resolve_overlaps, texts, rule_spans, accepted))


def fit_detector(
    annotated: DataFrame,
    max_candidates: int = 30_000,
    false_positive_cost: float = 0.5,
    seed: int = 0,
) -> Detector:
    """Train a detector on rows of ``text`` and annotated ``spans`` of type :data:`SPANS_TYPE`.

    The trees are fitted on at most ``max_candidates`` candidates from 75% of the texts. All candidates from the
    held-out 25% calibrate one threshold per kind. ``false_positive_cost`` is relative to a false negative's cost.
    """

    def label_candidates(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            true_spans = [
                {Span(**span) for span in spans or ()}
                for spans in batch["spans"].to_pylist()
            ]
            for text_indices, spans, features in _iter_candidate_batches(
                batch["text"].to_pylist()
            ):
                yield pa.record_batch(
                    {
                        "text_hash": batch["text_hash"].take(pa.array(text_indices)),
                        "kind": [span.kind for span in spans],
                        "positive": [
                            span in true_spans[i]
                            for i, span in zip(text_indices, spans)
                        ],
                        "features": list(features),
                    }
                )

    def score_candidates(batches: Batches) -> Batches:
        for batch in batches:
            scores = trees.probabilities(_to_feature_matrix(batch["features"]))
            yield pa.record_batch(
                {"kind": batch["kind"], "positive": batch["positive"], "score": scores}
            )

    texts = annotated.select(
        text_or_empty().alias("text"), "spans", xxhash64("text").alias("text_hash")
    )
    schema = "text_hash bigint, kind string, positive boolean, features array<float>"
    candidates = written(
        map_partitions(texts, label_candidates, schema), "pii-candidates"
    )
    is_holdout = pmod("text_hash", lit(4)) == 0
    sample = hash_sample(
        candidates.filter(~is_holdout), max_candidates, seed, "text_hash", "features"
    ).toArrow()
    if not len(sample):
        return Detector(None, {})
    trees = BoostedTrees.fit(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["positive"].to_numpy(),
    )
    scored = map_partitions(
        candidates.filter(is_holdout),
        score_candidates,
        "kind string, positive boolean, score double",
    )
    return Detector(
        trees,
        {
            kind: value
            for (kind,), value in find_min_cost_thresholds(
                scored, false_positive_cost, "kind"
            ).items()
        },
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id``, the rule-based spans (``proven``) and all detected ``spans`` for each row."""

    def detect_batch(batch: pa.RecordBatch) -> dict:
        rule_spans, spans = detector.find(batch["text"].to_pylist())
        return {
            "doc_id": batch["doc_id"],
            "proven": span_array(rule_spans),
            "spans": span_array(spans),
        }

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return map_texts(
        texts, detect_batch, f"doc_id bigint, proven {SPANS_TYPE}, spans {SPANS_TYPE}"
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each detected span with a placeholder for its kind, such as ``[EMAIL]``. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        filled_texts = texts.fill_null("").to_pylist()
        return pa.array(
            map(_mask_spans, filled_texts, detector.find(filled_texts)[1]), pa.string()
        )

    prepare_workers(docs.sparkSession)
    return docs.withColumn(
        "text", when(col("text").isNotNull(), arrow_udf(redact_batch, "string")("text"))
    )


def span_array(spans: Iterable[list[Span]]) -> pa.Array:
    return pa.array(
        spans,
        pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    )


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string, such as ``email:4:19,ip:30:38``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _iter_candidate_batches(
    texts: list[str],
) -> Iterator[tuple[tuple[int, ...], tuple[Span, ...], np.ndarray]]:
    """Yield all candidates in size-limited batches of (text indices, spans, feature matrix)."""
    candidates = (
        (i, span) for i, text in enumerate(texts) for span in generate_candidates(text)
    )
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        yield *zip(*batch), np.array(
            [extract_features(texts[i], span) for i, span in batch], np.float32
        )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _resolve_overlaps(
    text: str, proven: list[Span], accepted: list[tuple[float, Span]]
) -> list[Span]:
    """Select non-overlapping candidates by descending score and add those not fully covered by rule-based spans."""
    if not accepted:
        return proven
    spans, (rule_mask, selected_mask) = list(proven), np.zeros((2, len(text)), bool)
    for span in proven:
        rule_mask[span.start : span.end] = True
    for _, span in sorted(accepted, reverse=True):
        if not selected_mask[span.start : span.end].any():
            selected_mask[span.start : span.end] = True
            if not rule_mask[span.start : span.end].all():
                spans.append(span)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
