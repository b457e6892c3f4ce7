"""A Parquet table with one row per key, maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelag.errors import InputError
from gatelag.sources import storage
from gatelag.sources.commits import Commit, CommitLog
from gatelag.sources.manifest import COMMITS, DATA, MAX_RETAINED_MANIFESTS

MAX_LAYERS = 8

# Maps each layer's folder name to its row count, ordered from oldest to newest.
Layers = dict[str, int]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert writes its rows as a new layer, and reads return the latest row per key.

    Above ``MAX_LAYERS``, the newest layers are compacted; an older layer is included only once they total at least
    half its row count. Upserts become visible on commit, so readers never see partial writes and a crash leaves
    the last version intact. Compacted layers are retained until the next compaction for in-flight readers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest snapshot, which is empty before the first commit."""
        return self._newest_rows(self._latest().content["layers"])

    def mark(self) -> Any:
        """Return the latest commit's progress marker, such as an input offset. Initially ``None``."""
        return self._latest().content["mark"]

    def upsert(self, updates_df: DataFrame, mark: Any = None) -> None:
        """Update rows with matching keys and insert the rest. The operation is idempotent.

        ``updates_df`` must have one row per key. ``mark`` can be any JSON value and is stored in the same commit.
        """
        version, state = self._latest()
        layers, retired, expired = (
            state["layers"] | self._write(updates_df),
            state["retired"],
            [],
        )
        if len(layers) > MAX_LAYERS:
            retired, expired = _select_layers_to_compact(layers), retired
            retained = {
                name: row_count
                for name, row_count in layers.items()
                if name not in retired
            }
            layers = retained | self._write(self._newest_rows(retired))
        self._commits.add(
            {"layers": layers, "retired": retired, "mark": mark}, after=version
        )
        for path in (
            *map(self._folder, expired),
            self._commits.path(version + 1 - MAX_RETAINED_MANIFESTS),
        ):
            storage.delete_if_owned(self.spark, path)

    def add(self, totals_df: DataFrame, mark: Any) -> None:
        """Add ``totals_df`` to the stored totals by key. Callers can use ``mark`` to avoid double counting."""
        combined_df = (
            self.read()
            .withColumn("_fresh", F.lit(False))
            .unionByName(totals_df.withColumn("_fresh", F.lit(True)))
        )
        sums = (F.sum(name).alias(name) for name in self._values)
        self.upsert(
            combined_df.groupBy(*self.keys)
            .agg(*sums, F.max("_fresh").alias("_fresh"))
            .filter("_fresh"),
            mark,
        )

    @property
    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, storage.join_path(self.path, COMMITS))

    def _folder(self, layer: str) -> str:
        return storage.join_path(self.path, DATA, layer)

    def _latest(self) -> Commit:
        if (commit := self._commits.latest()).number:
            return commit
        if set(storage.list_names(self.spark, self.path)) - {COMMITS, DATA}:
            raise InputError(
                f"{self.path} holds something other than a keyed table; choose a new output folder"
            )
        return Commit(0, {"layers": {}, "retired": [], "mark": None})

    def _write(self, df: DataFrame) -> Layers:
        folder = storage.new_owned_path(storage.join_path(self.path, DATA), "layer")
        df.select(*self.schema.names).write.parquet(folder)
        if row_count := self._read(folder).count():
            return {folder.rpartition("/")[2]: row_count}
        storage.delete_if_owned(self.spark, folder)
        return {}

    def _read(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _newest_rows(self, layers: Iterable[str]) -> DataFrame:
        folders = [self._folder(layer) for layer in layers]
        if len(folders) < 2:
            return self._read(*folders)
        layer_dfs = (
            self._read(folder).withColumn("_layer", F.lit(index))
            for index, folder in enumerate(folders)
        )
        latest_values = (F.max_by(name, "_layer").alias(name) for name in self._values)
        return (
            reduce(DataFrame.union, layer_dfs)
            .groupBy(*self.keys)
            .agg(*latest_values)
            .select(*self.schema.names)
        )


def _select_layers_to_compact(layers: Layers) -> list[str]:
    """Select the last two layers, then earlier ones while each has at most twice the rows selected so far."""
    row_counts = list(layers.values())
    start = len(layers) - 2
    while start and row_counts[start - 1] <= 2 * sum(row_counts[start:]):
        start -= 1
    return list(layers)[start:]
