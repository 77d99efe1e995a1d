"""Fact-to-dimension joins. ``on`` lists join keys present on both sides; null keys never match."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    sequence,
)

from tillrank.operators.broadcasting import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
)
from tillrank.operators.ranking import Ordering, first_per_key, top_k
from tillrank.workspace import checkpoint

_INT_BITS = 32
# Words per Bloom filter block; each block is broadcast as one row.
_BLOOM_BLOCK_WORDS = 16
_MAX_BLOOM_WORDS = MAX_BROADCAST_BYTES // 8


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of any size, tolerating key skew in ``facts``.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed keys across
    tasks. Skew handling requires both sides to come directly from a shuffle, which an aggregated
    lookup does not; the rebalance hint adds that shuffle.
    """
    return facts.join(lookup.hint("rebalance"), list(on), how)


def join_broadcast(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if ``dim`` is within ``max_rows`` and the byte limit, and a shuffle join otherwise."""
    return facts.join(broadcast_if_small(dim, max_rows), list(on), how)


def join_shuffle(
    facts: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a sort-merge join. Neither side has to fit in memory, and skew is handled as in :func:`join_lookup`."""
    return facts.join(dim.hint("rebalance").hint("merge"), list(on), how)


def join_zero_fill(
    dim: DataFrame, totals: DataFrame, on: Sequence[str], measure: str
) -> DataFrame:
    """Left join ``dim`` to ``totals``, filling missing totals with zero. Unmatched totals are dropped."""
    zero = lit(0).cast(totals.schema[measure].dataType)
    return dim.join(totals.hint("merge"), list(on), "left").withColumn(
        measure, coalesce(measure, zero)
    )


def join_first_match(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    order_by: Ordering,
    how: str = "inner",
) -> DataFrame:
    """Deduplicate ``dim`` to the first row per join key before joining, so duplicate keys cannot cause fan-out."""
    return join_lookup(facts, first_per_key(dim, on, order_by), on, how)


def join_top_groups(
    detail: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    n: int,
    order_by: Ordering,
    rank_col: str,
) -> DataFrame:
    """Return the detail rows of the top ``n`` groups, each with its group's columns and rank in ``rank_col``."""
    top_groups = top_k(groups, n, order_by, rank_col)
    if n > MAX_BROADCAST_ROWS:
        return join_lookup(detail, top_groups, on)
    return detail.join(broadcast(top_groups), list(on))


def bloom_anti_join(
    facts: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Anti-join with minimal shuffling of ``facts``, even if the materialised ``keys`` are too large to broadcast.

    Large key sets are summarised in a Bloom filter small enough to broadcast. Only possible matches go
    through the shuffle join; a second scan returns the other rows without a shuffle. About 90% of unmatched
    facts skip the shuffle for up to roughly 50 million keys, and fewer beyond that.
    """
    keys, key_count = keys.select(*on), keys.count()
    if key_count <= max_rows:
        return facts.join(broadcast(keys), list(on), "left_anti").select(*facts.columns)
    num_blocks = math.ceil(min(key_count / 4, _MAX_BLOOM_WORDS) / _BLOOM_BLOCK_WORDS)
    hash_sql = f"xxhash64({', '.join(on)})"
    bloom_cols = {
        "_block": expr(f"shiftrightunsigned({hash_sql}, 24) % {num_blocks}"),
        "_word": expr(
            f"int(shiftrightunsigned({hash_sql}, 18) % {_BLOOM_BLOCK_WORDS})"
        ),
        "_bits": expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        ),
    }
    word_exprs = [
        f"bit_or(IF(_word = {index}, _bits, 0))" for index in range(_BLOOM_BLOCK_WORDS)
    ]
    bloom_filter = (
        keys.withColumns(bloom_cols)
        .groupBy("_block")
        .agg(expr(f"array({', '.join(word_exprs)}) AS _words"))
    )
    probed_facts = facts.withColumns(bloom_cols).join(
        broadcast(checkpoint(bloom_filter)), "_block", "left"
    )
    may_match = expr(
        " AND ".join(
            [*(f"{key} IS NOT NULL" for key in on), "_words[_word] & _bits <=> _bits"]
        )
    )
    false_positives = (
        probed_facts.filter(may_match)
        .select(*facts.columns)
        .join(keys.hint("merge"), list(on), "left_anti")
    )
    return (
        probed_facts.filter(~may_match)
        .select(*facts.columns)
        .unionByName(false_positives)
    )


def join_ranges(
    points: DataFrame, point_col: str, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join 32-bit integers to the inclusive ranges that contain them, using a binned equi-join.

    Each range is assigned to the one or two aligned bins that cover it, sized at the smallest power of two
    above its span. Each point probes its bin at every size, so it is only compared with nearby ranges.
    This replicates every point 33 times, so pass distinct values rather than fact rows.
    """
    span = col(end_col).cast("bigint") - col(start_col)
    bins_sql = f"sequence(shiftright(bigint({start_col}), _level), shiftright(bigint({end_col}), _level))"
    binned_ranges = (
        ranges.filter(span >= 0)
        .withColumn("_level", length(F.bin(span)))
        .withColumn("_block", explode(expr(bins_sql)))
    )
    probes = points.withColumn(
        "_level", explode(sequence(lit(0), lit(_INT_BITS)))
    ).withColumn("_block", expr(f"shiftright(bigint({point_col}), _level)"))
    return (
        probes.join(binned_ranges, ["_level", "_block"])
        .filter(col(point_col).between(col(start_col), col(end_col)))
        .drop("_level", "_block")
    )
