"""List and read the deliveries in a landing directory, each identified by name.

A delivery is a text file or a directory of part files. A Spark partition directory ``file_name=<name>``
uses the partition value as its name. Part files are identified by their path relative to the landing directory.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from tillrank.sources import files

_PARTITION_PREFIX = "file_name="

# Metadata and in-progress files created by Hadoop writers.
_METADATA_PATH_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|_temporary/|_spark_metadata/|\.[^/]*\.crc$)|\._COPYING_$"
)
# Spark treats these paths as hidden and will not read them.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]")


class LandingFiles(NamedTuple):
    """Files under ``root``, split into readable ``parts`` and ``hidden`` files that Spark cannot read."""

    root: str
    parts: list[str]
    hidden: list[str]


def list_landing_files(spark: SparkSession, path: str) -> LandingFiles:
    """Recursively list the data files in a landing directory. ``path`` may also be a single file."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there are no deliveries at {path}")
    root, file_paths = files.qualify_path(spark, path), files.list_files_recursive(
        spark, path
    )
    if file_paths == [root]:
        root = root.rpartition("/")[0]
    data_files = [
        part
        for file_path in file_paths
        if not _METADATA_PATH_PATTERN.search(part := file_path.removeprefix(f"{root}/"))
    ]
    return LandingFiles(
        root,
        [part for part in data_files if not _HIDDEN_PATH_PATTERN.search(part)],
        list(filter(_HIDDEN_PATH_PATTERN.search, data_files)),
    )


def read_parts(spark: SparkSession, root: str, parts: Sequence[str]) -> DataFrame:
    """Read part files as lines (``value``), with their relative path (``part``) and delivery name (``file_name``)."""
    root_depth = urlsplit(quote(root, safe="/:")).path.count("/")
    # Strip the URI scheme, the optional host and the directories above the delivery.
    part = _percent_decode(
        regexp_extract(
            "_metadata.file_path",
            rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/(.+)",
            1,
        )
    )
    first_component = substring_index(part, "/", 1)
    delivery_name = when(
        first_component.startswith(_PARTITION_PREFIX),
        _percent_decode(substring_index(first_component, "=", -1)),
    ).otherwise(first_component)
    lines = spark.read.text(
        [files.escape_glob(f"{root}/{part}") for part in parts],
        recursiveFileLookup=True,
    )
    return lines.select("value", part.alias("part"), delivery_name.alias("file_name"))


def _percent_decode(encoded: Column) -> Column:
    # A plus sign is literal in a path, but url_decode uses form encoding and would turn it into a space.
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
