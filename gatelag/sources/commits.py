"""A commit log of sequentially numbered files, where the latest commit defines the current state.

To replace a model or a log's files, a writer first writes the new data to a separate folder, and
then adds a commit that references it. Commits are atomic, so a reader sees either the
old state or the new one, and a crash at any point leaves the old state intact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from gatelag.errors import ConcurrentWriteError
from gatelag.sources import storage

_COMMIT_FILE_PATTERN = re.compile(r"(\d+)\.json")


class Commit(NamedTuple):
    number: int
    content: Any


NO_COMMIT = Commit(0, None)


@dataclass(frozen=True)
class CommitLog:
    spark: SparkSession
    folder: str

    def latest(self) -> Commit:
        return next(self.latest_first(), NO_COMMIT)

    def latest_first(self) -> Iterator[Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_FILE_PATTERN.fullmatch,
                storage.list_names(self.spark, self.folder),
            ),
        )
        for number in sorted((int(match[1]) for match in matches), reverse=True):
            yield Commit(
                number,
                storage.read_json(self.spark, self.path(number), "a committed record"),
            )

    def add(self, content: Any, after: int) -> None:
        """Atomically write commit ``after + 1``, raising ``ConcurrentWriteError`` if another writer already has."""
        if not storage.write_json_atomic(self.spark, self.path(after + 1), content):
            raise ConcurrentWriteError(
                f"another writer has changed {self.folder} in the meantime"
            )

    def path(self, number: int) -> str:
        return storage.join_path(self.folder, f"{number:010}.json")
