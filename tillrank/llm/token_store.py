"""Store a corpus as a single stream of bit-packed token ids, split across files in ascending ``doc_id`` order.

A store is a folder of token files (see :mod:`tillrank.llm.bit_packing`) and a Parquet ``manifest`` that lists
them. Each task attempt writes its own file, and Spark commits manifest rows only for successful attempts.
Losing an executor can therefore leave an orphan file, but cannot corrupt the store.

Null or empty text is stored as just the end token id. Null ids sort first. Rows with duplicate ids are all stored,
in a deterministic order. Empty input produces a store with no token files.
"""

import uuid
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tillrank.llm.batches import (
    Batches,
    split_batches,
    map_partitions,
    chunk_ranges,
    to_binaries,
)
from tillrank.llm.bit_packing import (
    BLOCK_IDS,
    TokenFileReader,
    TokenFileWriter,
    bit_width,
)
from tillrank.llm.tokenizing import Encoder
from tillrank.operators.ranking import running_total
from tillrank.sources import files

_MANIFEST_SCHEMA = "part int, file_name string, n_documents bigint, n_tokens bigint"
_IDS_PER_READ = 2**20


def write_tokens(
    docs: DataFrame, folder: str, encoder: Encoder, block_ids: int = BLOCK_IDS
) -> None:
    """Encode all documents into a new store. The file system must be accessible to both Spark and PyArrow."""
    files.require_path_absent(docs.sparkSession, folder)
    folder = files.qualify_path(docs.sparkSession, folder)
    bits_per_id = bit_width(encoder.id_count())

    def write_partition(batches: Batches) -> Batches:
        batches = split_batches(batches)
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.tokens"
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
            writer = TokenFileWriter(stream, bits_per_id, block_ids)
            for batch in chain([first_batch], batches):
                writer.append(batch["doc_id"], *encoder.encode(batch["text"]))
            writer.finish()
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "file_name": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )

    # The last two sort keys let a skewed id, or even a heavily duplicated row, be split across partitions.
    keyed_docs = docs.select(
        "doc_id",
        "text",
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = keyed_docs.orderBy("doc_id", "text_hash", "origin").select(
        "doc_id", "text"
    )
    map_partitions(sorted_docs, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the store's manifest and add ``start``, the offset of each file's first token in the stream."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.escape_glob(f"{folder}/manifest")
    )
    start = (col("running") - col("n_tokens")).alias("start")
    return running_total(manifest, "n_tokens", ["part"]).select(
        *manifest.columns, start
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _map_files(read_manifest(spark, folder), folder, _documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)`` as rows of bounded size, with columns ``start`` and ``ids``.

    Only files and blocks that overlap the range are read. Positions outside the stream are ignored.
    """

    def read_range(reader: TokenFileReader, file_start: int) -> Batches:
        end = min(stop - file_start, int(reader.offsets[-1]))
        for chunk_start in range(max(start - file_start, 0), end, _IDS_PER_READ):
            ids = reader.ids(chunk_start, min(chunk_start + _IDS_PER_READ, end))
            yield pa.record_batch(
                {"start": [file_start + chunk_start], "ids": [ids.tobytes()]}
            )

    overlaps_range = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    return _map_files(
        read_manifest(spark, folder).filter(overlaps_range),
        folder,
        read_range,
        "start bigint, ids binary",
    )


def _map_files(
    manifest: DataFrame,
    folder: str,
    read_fn: Callable[[TokenFileReader, int], Batches],
    schema: str,
) -> DataFrame:
    """Call ``read_fn`` with a reader and the starting stream offset of each file in the manifest."""
    folder = files.qualify_path(manifest.sparkSession, folder)

    def read_files(batches: Batches) -> Batches:
        filesystem, path = _resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file_name']}") as file:
                yield from read_fn(TokenFileReader(file), entry["start"])

    one_file_per_task = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return map_partitions(one_file_per_task, read_files, schema)


def _documents(reader: TokenFileReader, file_start: int) -> Batches:
    lengths = reader.offsets[1:] - reader.offsets[:-1]
    for start, stop in chunk_ranges(lengths, _IDS_PER_READ):
        offsets = reader.offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:stop],
                "start": file_start + offsets[:-1],
                "n_tokens": lengths[start:stop],
                "ids": to_binaries(
                    reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
