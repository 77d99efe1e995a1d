"""Near-duplicate detection with SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

The pipeline avoids enumerating all pairs in a bucket, without capping bucket size:

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Each bucket member is verified against one leader, which connects a group of near duplicates in linear time.
3. For buckets that still span several components, an exact search finds the edges between them; see
   :mod:`tillrank.llm.set_links`.

Text that is null or has no words has an empty shingle set and matches nothing. Rows are compared by text, so rows
that share an id may end up in different groups. A null id represents a group only if the group has no other id.
Empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    struct,
)

from tillrank.llm import set_links
from tillrank.llm.batches import map_texts
from tillrank.llm.corpus import KEY_COLUMN, to_keyed_rows, row_key, exclude_keys
from tillrank.llm.superminhash import (
    MAX_SLOTS,
    compute_band_hashes,
    shingle_sets,
    compute_signatures,
)
from tillrank.llm.union_find import find_components
from tillrank.operators.broadcasting import broadcast_if_small
from tillrank.operators.joins import join_lookup
from tillrank.workspace import written


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match if their shingle sets' Jaccard similarity is at least ``percent``.

    With the default bands, the probability that a pair shares no bucket is about 5 in a million at exactly 75%
    similarity and 5 in 100 million at 80%. Use more or shorter bands for a lower threshold.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or not 0 < self.slots <= MAX_SLOTS
        ):
            raise ValueError(
                f"need 1 to 100 percent, at least one word, and 1 to {MAX_SLOTS} slots in all bands"
            )

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's row ``key``, ``doc_id``, ``n_shingles`` and canonical row key (``keeper``).

    The canonical row has the smallest id in the document's connected component and may be the document itself.
    """
    sketches = written(_compute_sketches(docs, config), "sketches")
    nodes = written(_deduplicate_shingle_sets(sketches), "distinct-sets")
    members = written(_bucket_members(nodes), "bucket-members")
    sets = written(
        _compute_shingle_sets(docs, nodes.join(members, "node", "left_semi"), config),
        "shingle-sets",
    )

    singletons = members.select("node", col("node").alias("component")).distinct()
    initial = _merge_components(
        singletons,
        set_links.verified(_leader_pairs(members, config), sets, config.percent),
    )
    components = _merge_components(
        initial,
        set_links.find_cross_component_edges(
            _unresolved_bucket_members(members, initial), sets, config.percent
        ),
    )

    labelled = nodes.select("node", "fingerprint", "first").join(components, "node")
    canonical = join_lookup(
        labelled,
        labelled.groupBy("component").agg(F.min("first").alias("keeper")),
        ["component"],
    )
    exact_matches = (
        nodes.filter("copies > 1")
        .join(components, "node", "left_anti")
        .withColumnRenamed("first", "keeper")
    )
    lookup = canonical.select("fingerprint", "keeper").unionByName(
        exact_matches.select("fingerprint", "keeper")
    )
    return join_lookup(sketches, lookup, ["fingerprint"], "left").select(
        "key", "key.doc_id", "n_shingles", coalesce("keeper.key", "key").alias("keeper")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, even if the canonical row is itself duplicated."""
    key_counts = group_near_duplicates(docs, config).groupBy("key", "keeper").count()
    duplicates = written(key_counts.filter("key <> keeper OR count > 1"), "surplus")
    unique_docs = exclude_keys(docs, duplicates)
    repeated_keys = duplicates.filter("key = keeper").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = (
        to_keyed_rows(docs)
        .join(broadcast_if_small(repeated_keys), "key")
        .dropDuplicates(["key"])
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
        buckets = compute_band_hashes(
            compute_signatures(shingles, offsets, config.slots), config.bands
        )
        return {
            "key": batch["key"],
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "buckets": _to_lists(
                buckets.ravel(), config.bands * np.arange(len(offsets))
            ),
        }

    schema = (
        f"{KEY_COLUMN}, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    return map_texts(docs.select(row_key(), "text"), sketch_batch, schema)


def _to_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), hashes.view(np.int64)
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set and record the ``first`` row that has it."""
    nulls_last = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    grouped = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", col("n_shingles").alias("size")
    )
    return grouped.agg(
        F.min(nulls_last).alias("first"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    ).withColumn("node", monotonically_increasing_id())


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each LSH ``bucket`` with at least two nodes, along with the bucket size (``crowd``)."""
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return entries.join(broadcast_if_small(shared_buckets), "bucket")


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` only for the given nodes, since shingle sets take more storage than the original text."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        return {
            "node": batch["node"],
            "shingles": _to_lists(*shingle_sets(batch["text"], config.shingle_words)),
        }

    texts = docs.select(row_key(), "text").join(
        broadcast_if_small(nodes.select("first.key", "node")), "key"
    )
    return map_texts(
        texts.drop("key").dropDuplicates(["node"]),
        shingle_batch,
        "node bigint, shingles array<bigint>",
    )


def _leader_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each member with its bucket's leader: the most central node, measured by the total size of its buckets."""
    centrality = F.sum("crowd").over(Window.partitionBy("node"))
    scored = members.select(
        "bucket", struct(centrality.alias("centrality"), "node", "size").alias("leader")
    )
    pairs = join_lookup(
        members,
        scored.groupBy("bucket").agg(F.max("leader").alias("leader")),
        ["bucket"],
    )
    size_filter = 100 * least("size", "leader.size") >= config.percent * greatest(
        "size", "leader.size"
    )
    pairs = pairs.filter(size_filter & (col("node") != col("leader.node")))
    return pairs.selectExpr(
        "node", "leader.node AS other", "node AS a", "leader.node AS b"
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel components connected by ``edges`` with a single component id."""
    merged = find_components(edges).selectExpr(
        "node AS component", "component AS merged"
    )
    relabelled = join_lookup(components, merged, ["component"], "left")
    return written(
        relabelled.select("node", coalesce("merged", "component").alias("component")),
        "components",
    )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes in buckets that may still contain an undetected edge between two components."""
    candidates = members.filter("crowd > 2").join(components, "node")
    mixed = (
        candidates.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        join_lookup(candidates, mixed, ["bucket"])
        .select("node", "component")
        .distinct()
    )
