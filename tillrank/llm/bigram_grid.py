"""2D hash partitioning of a corpus's bigrams over a square grid, in compressed blocks (parcels).

Words are 63-bit hashes, bucketed into stripes by ``hash % side``. A bigram's grid row is its context's stripe,
and its grid column is its word's stripe. This limits skew: even the most frequent word is spread over ``side``
cells, and each cell needs only two stripes of the vocabulary.

In memory, bigrams are an int64 array with the rows context, word and value. Serialized as a parcel, they take
about six bytes each; one Spark row per bigram would take five times that.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tillrank.llm.batches import (
    Batches,
    Words,
    split_batches,
    map_partitions,
    run_bounds,
)

# Serves as both the context of a text's first word and the end-of-text token.
BOUNDARY_TOKEN = 0

_PARCEL_SCHEMA = "cell bigint, parcel binary"
_BUFFERED_BIGRAMS = 4_000_000


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays one byte plane at a time, delta-encoding the non-decreasing ones first."""
    header, planes = [len(arrays)], []
    for values in arrays:
        values = np.ascontiguousarray(values, "<i8")
        is_sorted = bool((values[1:] >= values[:-1]).all())
        values = (np.diff(values, prepend=0) if is_sorted else values).view("<u8")
        width = -(-int(values.max(initial=0)).bit_length() // 8)
        header += [len(values), width, is_sorted]
        planes += [values.view(np.uint8)[plane::8].tobytes() for plane in range(width)]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [
        compressor.compress(block) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for block in (np.array(header, "<i8").tobytes(), *planes)
    ]
    return b"".join([*blocks, compressor.flush()])


def thaw(frozen: bytes) -> Iterator[np.ndarray]:
    """Decompress the output of :func:`compress_arrays`, yielding one int64 array at a time."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(frozen), np.uint8
    )
    offset = 8 + 24 * int(data[:8].view("<i8")[0])
    for length, width, is_sorted in data[8:offset].view("<i8").reshape(-1, 3).tolist():
        values = np.zeros(length, "<i8")
        for plane in range(width):
            values.view(np.uint8)[plane::8] = data[offset : offset + length]
            offset += length
        yield values.cumsum(out=values) if is_sorted else values


def rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them (its zero-based dense rank)."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty(len(distinct), np.int64)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class Parcel:
    """A block of bigrams sorted by context and word. Each of the three rows is encoded against a sorted dictionary."""

    contexts: np.ndarray
    words: np.ndarray
    values: np.ndarray
    context_codes: np.ndarray
    word_codes: np.ndarray
    value_codes: np.ndarray

    @classmethod
    def of(cls, bigrams: np.ndarray, add_up: bool) -> "Parcel":
        """Sort and encode bigrams. With ``add_up``, merge duplicates by summing their values."""
        (contexts, pairs), (words, word_codes) = rank(bigrams[0]), rank(bigrams[1])
        pairs <<= 32
        pairs |= word_codes
        values = bigrams[2][np.argsort(pairs)]
        pairs.sort()
        if add_up:
            run_starts = run_bounds(pairs)[:-1]
            pairs = pairs[run_starts]
            values = np.add.reduceat(values, run_starts)
        values, value_codes = rank(values)
        return cls(
            contexts, words, values, pairs >> 32, pairs & 0xFFFFFFFF, value_codes
        )

    @classmethod
    def from_bytes(cls, frozen: bytes) -> "Parcel":
        return cls(*thaw(frozen))

    def to_bytes(self) -> bytes:
        return compress_arrays(*vars(self).values())

    def bigrams(self) -> np.ndarray:
        return np.stack(
            [
                self.contexts[self.context_codes],
                self.words[self.word_codes],
                self.values[self.value_codes],
            ]
        )


def merge_parcels(serialized_parcels: Iterable[bytes]) -> Parcel:
    """Merge parcels by summing their counts. Memory is bounded by the number of distinct bigrams."""
    parts = [np.empty((3, 0), np.int64)]
    n_merged = 0
    n_pending = 0
    for serialized in serialized_parcels:
        parts.append(Parcel.from_bytes(serialized).bigrams())
        n_pending += parts[-1].shape[1]
        if n_pending > max(n_merged // 2, _BUFFERED_BIGRAMS // 4):
            parts = [np.hstack(parts)]
            parts = [Parcel.of(parts.pop(), add_up=True).bigrams()]
            n_merged, n_pending = parts[0].shape[1], 0
    parts = [np.hstack(parts)]
    return Parcel.of(parts.pop(), add_up=True)


@dataclass(frozen=True)
class Grid:
    """A 2D partitioner. Tasks split bigrams into at most ``fan_out`` parcels, so larger grids need several shuffles."""

    side: int
    fan_out: int = 4096

    def deal(self, texts: DataFrame, add_up: bool) -> DataFrame:
        """Partition the bigrams of ``text`` into (``cell``, ``parcel``) rows. Each bigram gets its row's ``value``."""
        stride = 1
        while stride * self.fan_out < self.side**2:
            stride *= self.fan_out
        parcels = self._hop(
            texts,
            lambda batches: map(_extract_bigrams, split_batches(batches)),
            stride,
            add_up,
        )
        while stride := stride // self.fan_out:
            shuffled_df = parcels.hint("rebalance", "cell").sortWithinPartitions("cell")
            parcels = self._hop(shuffled_df, _deserialize_bigrams, stride, add_up)
        return parcels

    def cells_along(self, axis: str) -> Column:
        """Explode each ``stripe`` into every ``cell`` of its grid ``"row"`` or ``"column"``."""
        first, step = (
            (col("stripe") * self.side, 1)
            if axis == "row"
            else (col("stripe"), self.side)
        )
        return explode(
            sequence(first, first + step * (self.side - 1), lit(step))
        ).alias("cell")

    def with_stripes(
        self, cells: DataFrame, stripes: DataFrame, row_field: str, column_field: str
    ) -> DataFrame:
        """Join each ``cell`` to its two stripes, adding ``row_field`` as ``row`` and ``column_field`` as ``column``."""
        for axis, name in (("row", row_field), ("column", column_field)):
            cells = cells.join(
                stripes.select(self.cells_along(axis), col(name).alias(axis)).hint(
                    "merge"
                ),
                "cell",
            )
        return cells

    def _hop(
        self,
        df: DataFrame,
        read_bigrams: Callable[[Batches], Iterable],
        stride: int,
        add_up: bool,
    ) -> DataFrame:
        """Run one partitioning round, bucketing bigrams into parcels that each span ``stride`` consecutive cells."""

        def flush_buffers(buffers: dict[int, list]) -> Batches:
            cells = list(buffers)
            parcels = [
                Parcel.of(np.hstack(buffers.pop(cell)), add_up).to_bytes()
                for cell in cells
            ]
            yield pa.record_batch(
                {
                    "cell": pa.array(cells, pa.int64()),
                    "parcel": pa.array(parcels, pa.binary()),
                }
            )

        def partition_bigrams(batches: Batches) -> Batches:
            buffers, n_buffered = defaultdict(list), 0
            for bigrams in read_bigrams(batches):
                cells, codes = rank(
                    (bigrams[0] % self.side * self.side + bigrams[1] % self.side)
                    // stride
                )
                order = np.argsort(
                    codes.astype(np.min_scalar_type(len(cells))), kind="stable"
                )
                for cell, indices in zip(
                    cells.tolist(), np.split(order, np.bincount(codes).cumsum())
                ):
                    buffers[cell].append(bigrams.take(indices, axis=1))
                n_buffered += len(order)
                if n_buffered >= _BUFFERED_BIGRAMS:
                    n_buffered = 0
                    yield from flush_buffers(buffers)
            yield from flush_buffers(buffers)

        return map_partitions(df, partition_bigrams, _PARCEL_SCHEMA)


def map_rows(df: DataFrame, function: Callable[[dict], dict], schema: str) -> DataFrame:
    """Map each row to one output row. Intended for DataFrames with a few large rows."""
    return map_partitions(
        df,
        lambda batches: (single_row_batch(function(row)) for row in _rows(batches)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    function: Callable[[Iterator[dict]], Batches],
    schema: str,
    order_by: Column | str,
) -> DataFrame:
    """Apply ``function`` to an iterator over each group's rows, so a group need not fit in memory."""

    def apply(batches: Batches) -> Batches:
        for _, rows in groupby(_rows(batches), itemgetter(*keys)):
            yield from function(rows)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, order_by), apply, schema
    )


def single_row_batch(row: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row])


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _extract_bigrams(batch: pa.RecordBatch) -> np.ndarray:
    words = Words.of(pc.ascii_lower(batch["text"]))
    tokens = np.insert(
        (words.hashes() >> 1).view(np.int64), words.offsets[1:], BOUNDARY_TOKEN
    )
    return np.stack(
        [
            np.roll(tokens, 1),
            tokens,
            np.repeat(batch["value"].to_numpy(), np.diff(words.offsets) + 1),
        ]
    )


def _deserialize_bigrams(batches: Batches) -> Iterator[np.ndarray]:
    return (Parcel.from_bytes(row["parcel"]).bigrams() for row in _rows(batches))
