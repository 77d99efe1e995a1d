"""Quality filtering with two fixed rules, followed by an isolation forest on the text statistics.

Null or empty text has no words and fails the minimum word count. Each row is evaluated on its text alone, so
duplicate rows get the same result and null ids are allowed. The threshold is :data:`UNCALIBRATED_THRESHOLD` unless
the labels include both good and bad documents that pass the fixed rules. Empty input produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillrank.llm.batches import Batches, map_partitions
from tillrank.llm.calibration import find_min_cost_thresholds
from tillrank.llm.corpus import hash_sample, quality_labels, exclude_keys
from tillrank.llm.isolation_forest import IsolationForest
from tillrank.llm.text_statistics import STATISTICS, text_statistics
from tillrank.operators.joins import join_lookup
from tillrank.workspace import written

UNCALIBRATED_THRESHOLD = 0.7

# Isolation forest features, as (numerator, denominator) pairs. Length is excluded because a long document is not
# necessarily low quality, and duplicate lines are already captured by the repeated word count.
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_punctuation", "n_words"),
    ("n_punctuation", "word_chars"),
    ("n_capital_words", "n_words"),
    ("n_repeat_words", "n_words"),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the fixed rules and the isolation forest.

    The forest is trained on a sample of at most ``trees * tree_rows`` good documents, and its threshold is calibrated
    on both good and bad labels. If no document that passes the fixed rules is labelled good, the sample is drawn from
    all that pass. ``rejection_cost`` is the cost of rejecting a good document relative to accepting a bad one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    tree_rows: int = 256
    rejection_cost: float = 2.0
    seed: int = 0

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's row ``key``, ``doc_id`` and statistics, with ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` assigns a ``quality`` of 0 (bad) or 1 (good) to a subset of the documents.
    """
    stats = text_statistics(docs).withColumns(
        {"doc_id": col("key.doc_id"), "base_failed": rules.base_failed()}
    )
    stats = written(stats, "text-statistics")
    passing_stats = stats.filter(~col("base_failed"))
    labelled_stats = written(
        join_lookup(passing_stats, quality_labels(labels), ["doc_id"]),
        "labelled-statistics",
    )
    good_stats = labelled_stats.filter("label = 1")
    sample = hash_sample(
        passing_stats if good_stats.isEmpty() else good_stats,
        rules.trees * rules.tree_rows,
        rules.seed,
        "key",
    )
    forest = IsolationForest.grow(
        _compute_ratio_features(sample.toArrow()),
        rules.trees,
        rules.tree_rows,
        rules.seed,
    )

    scored = _with_anomaly_score(labelled_stats, forest).selectExpr(
        "anomaly AS score", "label = 0 AS positive"
    )
    threshold = find_min_cost_thresholds(scored, rules.rejection_cost).get(
        (), UNCALIBRATED_THRESHOLD
    )
    return _with_anomaly_score(stats, forest).withColumn(
        "kept", ~col("base_failed") & (col("anomaly") < threshold)
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter out the documents rejected by :func:`evaluate_quality`."""
    return exclude_keys(
        docs, evaluate_quality(docs, labels, rules).filter(~col("kept"))
    )


def _compute_ratio_features(stats: pa.Table | pa.RecordBatch) -> np.ndarray:
    counts = {name: stats[name].to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIO_FEATURES
        ]
    )


def _with_anomaly_score(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batches(batches: Batches) -> Batches:
        return (
            batch.append_column(
                "anomaly", pa.array(forest.anomaly(_compute_ratio_features(batch)))
            )
            for batch in batches
        )

    return map_partitions(
        stats, score_batches, f"{stats.schema.toDDL()}, anomaly double"
    )
