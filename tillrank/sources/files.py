"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Folders published by this process. It may delete these, but never folders from other runs.
_published: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI without a trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"the output path already exists: {path}")


@contextmanager
def own_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a temporary folder at ``path``, which must not exist, and delete it on exit."""
    require_path_absent(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def basename(path: str) -> str:
    return path.rpartition("/")[2]


def glob_paths(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted absolute paths in ``folder`` whose names match a glob, or ``[]`` if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return _extract_sorted_paths(
        spark,
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)),
    )


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted absolute paths of all files under ``path``, which may itself be a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    paths, statuses = None, fs.listStatus(hadoop_path)
    # Listing a file returns the file itself, so the result stops changing once all folders are expanded.
    while paths != (paths := _extract_sorted_paths(spark, statuses)):
        statuses = fs.listStatus(
            spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
    return paths


def _extract_sorted_paths(spark: SparkSession, statuses) -> list[str]:
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    # Fetch the listing as one string: one JVM call per path is slow for large folders.
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\n")
    return sorted(path for path in listing.split("\n") if path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on any file system. Fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def claim_output_folder(
    spark: SparkSession, folder: str, job: str, *arguments: int
) -> None:
    """Reserve a folder for one job and its arguments, so that a resumed run never mixes in unrelated results."""
    marker = "_".join(map(str, ("_job", job, *arguments)))
    existing_markers = [basename(path) for path in glob_paths(spark, folder, "_job_*")]
    if not existing_markers:
        create_marker(spark, f"{folder}/{marker}")
    elif existing_markers != [marker]:
        raise FileExistsError(
            f"{folder} belongs to another job, other arguments or other inputs ({existing_markers[0]})"
        )


def publish(spark: SparkSession, finished: str, path: str) -> None:
    """Rename the staging folder ``finished`` to its final ``path``, which must not exist."""
    _rename(spark, finished, path)
    _published.add(qualify_path(spark, path))


def unpublish_folder(spark: SparkSession, path: str) -> None:
    """Make a published folder unavailable to readers.

    A folder published by this run is deleted. A folder from another run is never deleted: it is renamed to
    ``_withdrawn-*``, which Spark's readers ignore, and left for a retention policy to expire.
    """
    path = qualify_path(spark, path)
    if path in _published:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _published.remove(path)
    else:
        _rename(spark, path, f"{path.rpartition('/')[0]}/_withdrawn-{uuid.uuid4().hex}")


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    require_path_absent(spark, new_path)
    fs, source = _get_filesystem_and_path(spark, path)
    if not fs.rename(source, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")
