"""The manifest of a log's data files and their id ranges."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from gatelag.sources import storage
from gatelag.sources.commits import CommitLog

COMMITS, DATA = "commits", "data"
# In compacted files, this column stores the number of the commit that added each row.
ADDED_BY_COLUMN = "_added_by"
# Retain recent superseded manifests for concurrent readers that have just listed them.
MAX_RETAINED_MANIFESTS = 8


@dataclass(frozen=True)
class LogFile:
    """Metadata for one Parquet file in a log.

    ``part`` is the folder of the append or compaction that wrote it. No row was added after commit ``added_by``.
    """

    part: str
    name: str
    rows: int
    rows_with_id: int
    lowest_id: int | None
    highest_id: int | None
    added_by: int = 0

    def path(self, log_path: str) -> str:
        return storage.join_path(log_path, DATA, self.part, self.name)


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a log as of a commit: its data files and the names of its ingested batches."""

    number: int = 0
    files: tuple[LogFile, ...] = ()
    batches: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, log_path: str) -> Self:
        """Read the latest manifest, or return an empty one with number 0 if there is no log at this path."""
        version, content = CommitLog(
            spark, storage.join_path(log_path, COMMITS)
        ).latest()
        if not version:
            return cls()
        return cls(
            version,
            tuple(LogFile(**file) for file in content["files"]),
            tuple(content["batches"]),
        )

    def commit(self, spark: SparkSession, log_path: str) -> None:
        """Commit this manifest as the successor of commit ``number - 1``."""
        commit_log = CommitLog(spark, storage.join_path(log_path, COMMITS))
        commit_log.add(asdict(self), after=self.number - 1)
        storage.delete_if_owned(
            spark, commit_log.path(self.number - MAX_RETAINED_MANIFESTS)
        )
