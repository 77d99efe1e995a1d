"""Versioned Parquet tables with atomic commits, so an interrupted write never exposes a mix of old and new data.

Each version is written to a new folder and becomes visible only once its commit marker exists. Nothing is
overwritten, renamed or deleted, which also makes this safe on object stores. A table supports one
writer at a time; a writer that detects a concurrent commit fails instead of committing.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillrank.sources import files


class TableVersion(NamedTuple):
    number: int
    is_whole: bool
    folder: str


class VersionStore:
    """Tracks the committed versions under ``root``. A version's folder may contain several tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def committed(self) -> list[TableVersion]:
        """Return all committed versions, oldest first."""
        return [
            self._version(marker)
            for marker in files.glob_paths(self.spark, f"{self.root}/_commits")
        ]

    def live(self) -> list[TableVersion]:
        """Return the latest full snapshot and the incremental versions after it."""
        versions = self.committed()
        latest_snapshot_number = max(
            (version.number for version in versions if version.is_whole), default=0
        )
        return [
            version for version in versions if version.number >= latest_snapshot_number
        ]

    def newest(self) -> TableVersion:
        committed = self.committed()
        if not committed:
            raise FileNotFoundError(f"nothing has been committed at {self.root}")
        return committed[-1]

    def next_number(self) -> int:
        return max((version.number + 1 for version in self.committed()), default=0)

    def is_retry(self, number: int) -> bool:
        """Return whether ``number`` is already the latest version. Raise if it is older, as the writer is stale."""
        latest_number = self.next_number() - 1
        if number < latest_number:
            raise RuntimeError(
                f"{self.root} is at version {latest_number}, but its writer is back at {number}"
            )
        return number == latest_number

    def superseded(self) -> list[str]:
        """Return the version folders that new readers no longer need, for a retention policy to expire."""
        committed, live = self.committed(), self.live()
        return [version.folder for version in committed if version not in live]

    @contextmanager
    def commit(self, is_whole: bool, number: int | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the ``with`` block succeeds."""
        number = self.next_number() if number is None else number
        name = f"{number:010d}-{'whole' if is_whole else 'part'}-{uuid.uuid4().hex}"
        yield f"{self.root}/{name}"
        if number < self.next_number():
            raise RuntimeError(
                f"another writer has committed to {self.root} in the meantime"
            )
        files.create_marker(self.spark, f"{self.root}/_commits/{name}")

    def _version(self, marker: str) -> TableVersion:
        name = files.basename(marker)
        number, kind, _ = name.split("-")
        return TableVersion(int(number), kind == "whole", f"{self.root}/{name}")


class SnapshotTable:
    """A versioned table in which every write is a full snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionStore(spark, root)

    def exists(self) -> bool:
        return bool(self.versions.committed())

    def read(self) -> DataFrame:
        return self.spark.read.parquet(files.escape_glob(self.versions.newest().folder))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as the new snapshot. Skipped if ``version`` is already the latest, so retries are idempotent."""
        if version is None or not self.versions.is_retry(version):
            with self.versions.commit(is_whole=True, number=version) as folder:
                df.write.parquet(folder)
