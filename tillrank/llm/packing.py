"""Pack documents into training sequences using best-fit vector bin packing (after Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its squared chunk lengths).
Chunks are hash-partitioned into pools of a few thousand documents. Each pool is processed longest chunk first, and
each chunk is assigned to the open sequence that minimises the weighted norm of the remaining capacity.

Null or empty text produces one chunk containing the end token. Every row is packed, whether its id is null,
duplicated or unique. The result does not depend on row order. Empty input produces no sequences.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillrank.llm.batches import (
    Batches,
    split_batches,
    from_binaries,
    map_partitions,
    lengths_to_offsets,
    offsets_to_run_ids,
    to_binaries,
)
from tillrank.llm.tokenizing import ID_TYPE, Encoder

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence resource limits and the weight of each resource in the best-fit score.

    ``attention_share`` is relative to the cost of one full-length chunk. A chunk over the limit gets its own sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-7, 1e-7)

    def __post_init__(self):
        if min(self.limits) <= 0:
            raise ValueError("every capacity must be positive")

    @property
    def limits(self) -> tuple[float, float, float]:
        return self.tokens, self.documents, self.attention_share * self.tokens**2


class OpenSequences:
    """Track a pool's sequences with spare capacity, closing the fullest when ``max_open`` would be exceeded."""

    def __init__(self, capacity: SequenceCapacity, max_open: int):
        self._limits = np.array(capacity.limits, float)
        self._norm_weights = np.array(capacity.weights) / self._limits**2
        self._room = np.empty((len(self._limits), max_open))
        self._numbers = np.empty(max_open, np.int64)
        self._open = self._begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence and return the sequence number and token offset."""
        demand = np.array([length, 1, length * length], float)
        slot = self._best_slot(demand)
        if slot is None:
            slot = self._begin()
        placement = int(self._numbers[slot]), int(self._limits[0] - self._room[0, slot])
        self._room[:, slot] -= demand
        if self._room[:, slot].min() < 1:
            self._close(slot)
        return placement

    def _best_slot(self, demand: np.ndarray) -> int | None:
        slots = np.flatnonzero(self._room[0, : self._open] >= demand[0])
        if not len(slots):
            return None
        residuals = self._room.take(slots, axis=1) - demand[:, None]
        norms = np.where(
            residuals.min(axis=0) >= 0, self._norm_weights @ residuals**2, np.inf
        )
        best = norms.argmin()
        return slots[best] if norms[best] < np.inf else None

    def _begin(self) -> int:
        if self._open == len(self._numbers):
            self._close(self._room[0].argmin())
        slot = self._open
        self._room[:, slot], self._numbers[slot] = self._limits, self._begun
        self._open += 1
        self._begun += 1
        return slot

    def _close(self, slot: int) -> None:
        self._open -= 1
        self._room[:, slot], self._numbers[slot] = (
            self._room[:, self._open],
            self._numbers[self._open],
        )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: SequenceCapacity = SequenceCapacity(),
    docs_per_pool: int = 4096,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per chunk.

    Columns are ``doc_id``, ``piece`` (the chunk index), ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are split. ``ids`` holds little-endian uint32 token ids. Each pool may leave
    one sequence partially filled, so larger pools pack slightly better but run more slowly.
    """
    n_pools = max(1, math.ceil(docs.count() / docs_per_pool))
    # Use the smallest dtype that fits the token ids to reduce shuffle size.
    id_dtype = np.min_scalar_type(encoder.id_count() - 1)
    chunks = _split_documents(docs, encoder, capacity.tokens, id_dtype).withColumn(
        "draw", xxhash64("row_hash", "copy", "piece")
    )
    pooled = chunks.withColumn("pool", pmod("draw", lit(n_pools))).repartition("pool")
    sorted_chunks = pooled.sortWithinPartitions("pool", desc("length"), "draw").drop(
        "row_hash", "copy", "draw"
    )

    def pack_partition(batches: Batches) -> Batches:
        current_pool = sequences = None
        for batch in batches:
            sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
            for row, (pool, length) in enumerate(
                zip(batch["pool"].to_pylist(), batch["length"].to_pylist())
            ):
                if pool != current_pool:
                    current_pool = pool
                    sequences = OpenSequences(capacity, 2 * docs_per_pool)
                sequence_number, offsets[row] = sequences.place(length)
                sequence_ids[row] = sequence_number * n_pools + pool
            ids, bounds = from_binaries(batch["ids"], id_dtype)
            packed = {
                "ids": to_binaries(ids.astype(ID_TYPE), bounds),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "piece", "start", "length")}
                | packed
            )

    return map_partitions(
        sorted_chunks,
        pack_partition,
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-chunk ``doc_ids`` and ``lengths`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        chunks.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("parts.doc_id AS doc_ids"),
            expr("parts.length AS lengths"),
        )
    )


def _split_documents(
    docs: DataFrame, encoder: Encoder, max_tokens: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize and chunk documents. Duplicate rows within a task are numbered to spread them across pools."""

    def split_partition(batches: Batches) -> Batches:
        hash_counts = Counter()
        for batch in split_batches(batches):
            copy_numbers = np.empty(len(batch), np.int64)
            for row, row_hash in enumerate(batch["row_hash"].to_pylist()):
                hash_counts[row_hash] = copy_numbers[row] = hash_counts[row_hash] + 1
            ids, offsets = encoder.encode(batch["text"])
            chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_tokens))
            row_indices = offsets_to_run_ids(chunk_offsets)
            chunk_indices = np.arange(len(row_indices)) - chunk_offsets[row_indices]
            bounds = np.append(
                offsets[row_indices] + chunk_indices * max_tokens, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": np.diff(bounds),
                    "ids": to_binaries(ids.astype(id_dtype), bounds),
                    "row_hash": batch["row_hash"].take(row_indices),
                    "copy": copy_numbers[row_indices],
                }
            )

    hashed_docs = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        xxhash64("doc_id", "text").alias("row_hash"),
    )
    return map_partitions(
        hashed_docs, split_partition, f"{_PIECE_SCHEMA}, row_hash bigint, copy bigint"
    )
