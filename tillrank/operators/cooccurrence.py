"""Co-occurrence of members within groups, such as items on tickets, without enumerating all pairs.

The input is a membership table of distinct, non-null ``group`` and ``member`` keys of type bigint. It
is scanned several times, so write or checkpoint it first. All results are exact, regardless of group
size.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tillrank.operators.joins import join_lookup
from tillrank.operators.ranking import number_rows, top_per_group
from tillrank.workspace import checkpoint, get_shuffle_partitions, written

# Groups with more members than this are considered large and split into shards of about this size.
SHARD_SIZE = 64
# Target number of memberships per salt bucket for a single member or group in PageRank.
LANE_SIZE = 100_000


def compute_member_degrees(memberships: DataFrame) -> DataFrame:
    """Count the ``groups`` that each ``member`` belongs to."""
    return memberships.groupBy("member").agg(F.count("*").alias("groups"))


def drop_singleton_groups(memberships: DataFrame) -> DataFrame:
    """Drop single-member groups, add each group's ``size`` and materialise the result to storage."""
    group_sizes = (
        memberships.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return written(join_lookup(memberships, group_sizes, ["group"]), "memberships")


def find_frequent_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Find pairs ``a < b`` sharing at least ``min_shared`` groups, with ``shared``, ``groups_a`` and ``groups_b``.

    This is a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). Members with too few
    groups are dropped. Each remaining member skips up to ``min_shared - 1`` of its largest groups (``quiet``)
    and probes only the rest. A frequent pair cannot share only skipped groups, so it is still found.
    The largest groups are skipped by all their members and generate no candidates.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, but is {min_shared}")
    frequent_members = compute_member_degrees(memberships).filter(
        col("groups") >= min_shared
    )
    members = _with_quiet_groups(
        drop_singleton_groups(join_lookup(memberships, frequent_members, ["member"])),
        min_shared - 1,
    )
    is_skipped = array_contains("quiet", col("group"))
    probes = members.filter(~is_skipped)
    candidates = members.select(
        "group",
        _shard_id("member"),
        col("member").alias("partner"),
        col("groups").alias("partner_groups"),
        col("quiet").alias("partner_quiet"),
        is_skipped.alias("partner_is_quiet"),
    )
    is_ordered = col("member") < col("partner")
    skipped_overlap = size(array_intersect("quiet", "partner_quiet"))
    return (
        _join_sharded_groups(probes, candidates)
        .filter(is_ordered | col("partner_is_quiet"))
        .groupBy(
            least("member", "partner").alias("a"),
            greatest("member", "partner").alias("b"),
            when(is_ordered, col("groups"))
            .otherwise(col("partner_groups"))
            .alias("groups_a"),
            when(is_ordered, col("partner_groups"))
            .otherwise(col("groups"))
            .alias("groups_b"),
        )
        .agg((F.count("*") + F.max(skipped_overlap)).alias("shared"))
        .filter(col("shared") >= min_shared)
    )


def _with_quiet_groups(memberships: DataFrame, max_skipped: int) -> DataFrame:
    large_groups = memberships.filter(col("size") > SHARD_SIZE)
    largest_groups = top_per_group(
        large_groups, ["member"], max_skipped, [desc("size"), "group"]
    )
    skipped_groups = largest_groups.groupBy("member").agg(
        collect_list("group").alias("quiet")
    )
    empty_array = array().cast("array<bigint>")
    return join_lookup(memberships, skipped_groups, ["member"], "left").withColumn(
        "quiet", coalesce("quiet", empty_array)
    )


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Count the distinct members that co-occur with each ``member`` in the output of :func:`drop_singleton_groups`.

    Members with the same large groups share a signature (``circle``), and the union of those groups is computed
    once per signature: the largest contributes its size, and the rest are merged as bitmaps over dense member
    indices. Each member then adds the neighbours found only in its small groups. The cost of a large group is
    therefore its signature count times its size / 64, and zero where it is its members' largest group.
    """
    members = _compute_group_signatures(memberships)
    indexed_memberships = join_lookup(memberships, members, ["member"])
    bitmaps = indexed_memberships.groupBy(
        "group", "size", shiftright("place", 6).alias("word")
    ).agg(expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
    bitmaps = written(bitmaps, "bitmaps")

    def union_excluding_largest(probes: DataFrame, *keys: str) -> DataFrame:
        matched_bitmaps = _join_sharded_groups(
            probes, bitmaps.select("group", _shard_id("word"), "word", "bits")
        )
        merged_bitmaps = matched_bitmaps.groupBy(*keys, "largest", "word").agg(
            bit_or("bits").alias("bits")
        )
        return _subtract_bitmaps(
            merged_bitmaps, bitmaps.withColumnRenamed("group", "largest"), "largest"
        )

    other_groups = indexed_memberships.filter("group <> largest")
    is_large = col("size") > SHARD_SIZE
    signature_groups = (
        other_groups.filter(is_large)
        .select("circle", "largest", "group", "size")
        .distinct()
    )
    signature_bitmaps = written(
        union_excluding_largest(signature_groups, "circle"), "circle-bitmaps"
    )
    member_bitmaps = _subtract_bitmaps(
        union_excluding_largest(other_groups.filter(~is_large), "member", "circle"),
        signature_bitmaps,
        "circle",
    )
    with_signature_counts = join_lookup(
        members, _count_set_bits(signature_bitmaps, "circle"), ["circle"], "left"
    )
    return with_signature_counts.join(
        _count_set_bits(member_bitmaps, "member"), "member", "left"
    ).selectExpr(
        "member",
        "largest_size - 1 + zeroifnull(circle_bits) + zeroifnull(member_bits) AS neighbour_count",
    )


def _compute_group_signatures(memberships: DataFrame) -> DataFrame:
    """Return each member's ``largest`` group, large-group hash (``circle``) and index ordered by both (``place``)."""
    signature = bit_xor(
        when(col("size") > SHARD_SIZE, xxhash64("group")).otherwise(0)
    ).alias("circle")
    members = memberships.groupBy("member").agg(
        signature, F.max(struct("size", "group")).alias("top")
    )
    members = members.selectExpr(
        "member", "circle", "top.group AS largest", "top.size AS largest_size"
    )
    return written(number_rows(members, ["largest", "circle", "member"]), "circles")


def _subtract_bitmaps(bitmaps: DataFrame, masks: DataFrame, key: str) -> DataFrame:
    """Clear the bits in ``bitmaps`` that are set in ``masks`` for the same ``key``."""
    joined = join_lookup(
        bitmaps, masks.selectExpr(key, "word", "bits AS counted"), [key, "word"], "left"
    )
    return (
        joined.withColumn("bits", expr("bits & ~zeroifnull(counted)"))
        .filter("bits <> 0")
        .drop("counted")
    )


def _count_set_bits(bitmaps: DataFrame, key: str) -> DataFrame:
    return bitmaps.groupBy(key).agg(F.sum(bit_count("bits")).alias(f"{key}_bits"))


def page_rank(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``member`` in the output of :func:`drop_singleton_groups`.

    Edges are weighted by shared group count but never materialised. Each member sends its per-edge contribution
    to its groups, receives each group's total and subtracts its own contribution. An iteration is linear in the
    number of memberships, which are partitioned once by member and once by group and never reshuffled.
    """
    members = checkpoint(
        memberships.groupBy("member").agg(
            F.count("*").alias("degree"), F.sum(col("size") - 1).alias("links")
        )
    )
    uniform_score = 1 / max(members.count(), 1)
    scores = members.withColumn("score", lit(uniform_score))
    with (
        _partition_by_sender(
            memberships.join(members, "member"), "member", "group"
        ) as member_to_group,
        _partition_by_sender(
            memberships.withColumnRenamed("size", "degree"), "group", "member"
        ) as group_to_member,
    ):
        for _ in range(iterations):
            contributions = scores.selectExpr(
                "member", "degree", "links", "score / links AS amount"
            )
            messages = _propagate_amounts(contributions, member_to_group)
            group_totals = messages.groupBy("group").agg(
                F.count("*").alias("degree"), F.sum("amount").alias("amount")
            )
            self_corrections = contributions.withColumn(
                "amount", expr("-degree * amount")
            )
            scores = checkpoint(
                self_corrections.unionByName(
                    _propagate_amounts(group_totals, group_to_member),
                    allowMissingColumns=True,
                )
                .groupBy("member")
                .agg(
                    F.max("degree").alias("degree"),
                    F.max("links").alias("links"),
                    ((1 - damping) * uniform_score + damping * F.sum("amount")).alias(
                        "score"
                    ),
                )
            )
    return scores.select("member", "score")


@contextmanager
def _partition_by_sender(
    memberships: DataFrame, sender: str, receiver: str
) -> Iterator[DataFrame]:
    """Yield persisted memberships partitioned by sender, salting high-``degree`` senders to avoid skew."""
    salt = pmod(xxhash64(receiver), _salt_count()).alias("lane")
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    edges = (
        memberships.select(sender, salt, receiver)
        .repartition(num_partitions, sender, "lane")
        .persist()
    )
    try:
        yield edges
    finally:
        edges.unpersist()


def _propagate_amounts(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Emit each sender's ``amount`` once per receiver."""
    sender, salt_col, receiver = edges.columns
    salted_amounts = amounts.withColumn(salt_col, _explode_range(_salt_count()))
    return edges.join(salted_amounts.hint("shuffle_hash"), [sender, salt_col]).select(
        receiver, "amount"
    )


def _salt_count() -> Column:
    return ceil(col("degree") / LANE_SIZE)


def _shard_count() -> Column:
    return ceil(col("size") / SHARD_SIZE)


def _shard_id(key: str) -> Column:
    return pmod(xxhash64(key), _shard_count()).alias("shard")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _join_sharded_groups(probes: DataFrame, sharded_groups: DataFrame) -> DataFrame:
    """Join on ``group``, replicating each probe row to every shard so that a large group spans many tasks."""
    return probes.withColumn("shard", _explode_range(_shard_count())).join(
        sharded_groups, ["group", "shard"]
    )
