"""Tune decision thresholds on all labelled rows. Only a score histogram is collected to the driver."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, lit

_BINS = 1000


def find_min_cost_thresholds(
    scored_df: DataFrame, false_positive_cost: float, *group_cols: str
) -> dict[tuple, float]:
    """Find each group's lowest-cost threshold for classifying ``score >= threshold`` as positive.

    ``scored_df`` has a ``score`` from 0 to 1 and a boolean label ``positive``. A false negative costs 1 and a false
    positive costs ``false_positive_cost``. Ties resolve to the middle threshold, which gives the widest margin.
    Groups missing either class are omitted. The grouping columns must have low cardinality.
    """
    score_bin = least(floor(col("score") * _BINS), lit(_BINS - 1))
    histograms = defaultdict(lambda: np.zeros((2, _BINS + 1)))
    for *group, positive, bin_index, count in (
        scored_df.groupBy(*group_cols, "positive", score_bin).count().collect()
    ):
        histograms[tuple(group)][int(positive), bin_index + 1] = count
    return {
        group: _min_cost_threshold(*histogram.cumsum(axis=1), false_positive_cost)
        for group, histogram in histograms.items()
        if histogram.any(axis=1).all()
    }


def _min_cost_threshold(
    negatives_below: np.ndarray, positives_below: np.ndarray, false_positive_cost: float
) -> float:
    costs = positives_below + false_positive_cost * (
        negatives_below[-1] - negatives_below
    )
    best_bins = np.flatnonzero(costs == costs.min())
    return float(best_bins[len(best_bins) // 2] / _BINS)
