"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A document's size is its word count, so null and empty texts have size 0. A null source is treated like any other
source. Rows with the same id and text share a sampling hash (``draw``); if the cutoff falls on that hash, only as
many as the target needs are sampled. Sources with no positive weight or no words contribute nothing. Empty input
produces empty output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillrank.llm.corpus import WORD_PATTERN, text_or_empty
from tillrank.operators.broadcasting import broadcast_if_small
from tillrank.operators.ranking import number_rows
from tillrank.workspace import written

_DRAW_BITS = 62


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan: each document gets ``whole`` copies, plus one if its hash is below its source's cutoff.

    Among duplicate rows whose hash equals the cutoff, ``at_cutoff`` rows get the extra copy.
    """

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def allotments(self) -> DataFrame:
        """Return one allocation per input row.

        Columns are ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and ``copies``.
        """
        with_copies = self._with_copies(self.sizes)
        return with_copies.select(
            "doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus by replicating each row according to its planned copy count."""
        df = self._with_copies(
            docs.select(
                _source_key(), _sampling_hash(self.seed), struct("*").alias("row")
            )
        )
        return df.select(
            "row", explode(array_repeat(lit(True), col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        flagged = df.join(self.quotas, "origin").withColumn(
            "once_more", col("draw") < col("cutoff")
        )
        if not self.quotas.filter("at_cutoff > 0").isEmpty():
            is_tied = col("draw").eqNullSafe(col("cutoff"))
            # Duplicates can be numbered in any order. Sorting by partition id avoids skew when there are many.
            tied = number_rows(
                flagged.filter(is_tied).withColumn("lane", spark_partition_id()),
                ["lane"],
                ["origin"],
            )
            resolved = tied.withColumn(
                "once_more", col("place") <= col("at_cutoff")
            ).select(*flagged.columns)
            flagged = flagged.filter(~is_tied).union(resolved)
        return flagged.withColumn(
            "copies", col("whole") + when(col("once_more"), 1).otherwise(0)
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0
) -> MixPlan:
    """Allocate ``share`` times the corpus word count across sources, capping each at ``max_epochs`` times its size.

    ``weights`` has the columns ``source`` and ``weight``; weights for the same source are summed. If the budget
    exceeds the combined caps, every weighted source is allocated its cap. Each source's sampled word count is
    within half a document of its target.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    sizes = written(
        docs.select("doc_id", _source_key(), word_count, _sampling_hash(seed)), "sizes"
    )
    source_totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = source_totals.join(source_weights, "origin", "left").withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    return MixPlan(
        sizes,
        broadcast_if_small(
            _with_cutoffs(_allocate_targets(written(sources, "sources"), share), sizes)
        ),
        seed,
    )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and nulls last."""
    numbered = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source",
        lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def _allocate_targets(sources: DataFrame, share: float) -> DataFrame:
    """Add each source's ``target`` by clamping to the caps and redistributing the excess until convergence."""
    level = 0.0
    while True:
        is_capped = col("weight") * level > col("cap")
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, col("cap")).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if (
            next_level is None
            or next_level <= level
            or math.isclose(next_level, level, rel_tol=1e-14)
        ):
            return sources.withColumn("target", least("cap", col("weight") * level))
        level = next_level


def _with_cutoffs(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the number of full epochs (``whole``) and the hash ``cutoff`` for sampling the fractional epoch.

    The cutoff is a weighted quantile of a source's sampling hashes. The search first picks one of sqrt(n) equal-width
    buckets and then scans within it, so no task sees more than about sqrt(n) rows of a source with n documents.
    """
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    quotas = targets.withColumns(
        {
            "whole": full_epochs,
            "wanted": col("target") - full_epochs * col("source_size"),
        }
    )
    shift = (_DRAW_BITS - ceil(log2("documents") / 2)).cast("int").alias("shift")
    fractional_quotas = broadcast_if_small(
        quotas.filter("wanted > 0").select("origin", "wanted", shift)
    )
    hashes = sizes.join(fractional_quotas, "origin").withColumn(
        "range", expr("shiftright(draw, shift)")
    )
    candidates = hashes.drop("wanted").join(
        broadcast_if_small(_find_cutoff_step(hashes, "range")), ["origin", "range"]
    )
    rows_needed = F.round(col("wanted") * col("step_rows") / col("step_size")).cast(
        "bigint"
    )
    boundary = _find_cutoff_step(candidates, "draw").withColumn("needed", rows_needed)
    cutoffs = boundary.selectExpr(
        "origin",
        "draw + needed DIV step_rows AS cutoff",
        "needed % step_rows AS at_cutoff",
    )
    return quotas.select("origin", "source_size", "target", "whole").join(
        cutoffs, "origin", "left"
    )


def _find_cutoff_step(hashes: DataFrame, step_col: str) -> DataFrame:
    """Find the ``step_col`` value at which each source's cumulative size reaches ``wanted``.

    In the result, ``wanted`` is the remaining size to sample from that step.
    """
    aggregations = F.sum("size").alias("step_size"), count("*").alias("step_rows")
    steps = hashes.groupBy("origin", "wanted", step_col).agg(*aggregations)
    preceding_size = F.sum("step_size").over(
        Window.partitionBy("origin").orderBy(step_col)
    ) - col("step_size")
    return steps.withColumn("wanted", col("wanted") - preceding_size).filter(
        "wanted > 0 AND wanted <= step_size"
    )


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    ).alias("draw")
