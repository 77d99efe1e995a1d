"""Shared utilities for the NumPy operators: worker setup, size-bounded text batching and ragged arrays."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

# Process texts in batches of about this size, so task memory does not depend on partition size.
BATCH_BYTES = 2 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]

# Objects a worker reuses across tasks, such as a tokenizer. Cleared to free memory for other text processing.
WORKER_CACHE: dict = {}


def prepare_workers(spark: SparkSession) -> None:
    """Add this library's driver-side path to the workers' ``PYTHONPATH`` and default to small Arrow batches.

    Spark's default batch size is 64 MB, and the JVM and the worker each retain several copies per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    # Sharing an allocator lets Arrow and NumPy reuse each other's freed memory.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*paths, str(Path(__file__).resolve().parents[2])])
    )


def map_partitions(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of Arrow batches."""

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``function`` to batches bounded by ``text`` size. It must return a dict of output columns by name."""

    def apply(batches: Batches) -> Batches:
        WORKER_CACHE.clear()
        return (pa.record_batch(function(batch)) for batch in split_batches(batches))

    return map_partitions(df, apply, schema)


def split_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds at most ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges whose total size, excluding the last item, is less than ``limit``."""
    bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return zip(bounds, bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each run. Empty runs sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as one binary value per run, which Spark transfers much faster than lists."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binaries(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. The column must not contain nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Per-word results are computed once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace and dictionary-encode the words.

        Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``; a null text has none.
        """
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        # Drop the empty tokens produced by leading or trailing whitespace.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
        )

    def distinct_hashes(self) -> np.ndarray:
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return self.distinct_hashes()[self.codes]
