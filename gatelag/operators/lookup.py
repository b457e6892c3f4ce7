"""Joins from a large, possibly skewed table to a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gatelag.functions.numbers import null_to_zero
from gatelag.sources import storage
from gatelag.sources.tables import table_path, write_table

BROADCAST_LIMIT_SETTING = "spark.gatelag.broadcastLimitBytes"
# The default limit is a capped fraction of the driver heap, since one plan can broadcast several tables.
BROADCAST_HEAP_FRACTION = 1 / 16
MAX_BROADCAST_BYTES = 256 * 2**20

# Files smaller than the limit by this factor are assumed to fit regardless of compression.
MAX_COMPRESSION_RATIO = 256
# Per-row and per-column overhead in a broadcast hash table, excluding string data.
ROW_OVERHEAD_BYTES = 48
COLUMN_OVERHEAD_BYTES = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    if (configured_limit := spark.conf.get(BROADCAST_LIMIT_SETTING, None)) is not None:
        return int(configured_limit)
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(int(heap_bytes * BROADCAST_HEAP_FRACTION), MAX_BROADCAST_BYTES)


@dataclass(frozen=True)
class Lookup:
    """A file-backed lookup table that uses a broadcast join if small enough and a sort-merge join otherwise."""

    table: DataFrame
    stored_bytes: int
    whole: Lookup | None = None

    @classmethod
    def stored(cls, df: DataFrame, path: str) -> Lookup:
        """Create a lookup from a DataFrame that was read from ``path``."""
        return cls(df, storage.size_in_bytes(df.sparkSession, path))

    @classmethod
    def read(cls, spark: SparkSession, folder: str, name: str, schema: str) -> Lookup:
        """Read a lookup table saved by an earlier job."""
        path = storage.require_path(
            spark, table_path(folder, name), f"saved table '{name}'"
        )
        return cls.stored(spark.read.schema(schema).parquet(path), path)

    @classmethod
    def written(cls, df: DataFrame, folder: str, name: str) -> Lookup:
        """Write a DataFrame and return a lookup backed by the written files."""
        return cls.stored(write_table(df, folder, name), table_path(folder, name))

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize a DataFrame in the shared folder so that it is computed once and its size is known."""
        return cls.written(
            df, storage.new_scratch_folder(df.sparkSession, "lookup"), "rows"
        )

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return a filtered or projected view of the table. ``transform`` must not add rows."""
        return Lookup(transform(self.table), self.stored_bytes, self)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table fits the broadcast limit, based on file size if conclusive and on a scan otherwise.

        Views reuse the parent table's result and are measured separately only if the parent is too large.
        """
        if self.whole is not None and self.whole.fits_broadcast:
            return True
        limit = broadcast_limit(self.table.sparkSession)
        return limit > 0 and (
            self.stored_bytes * MAX_COMPRESSION_RATIO <= limit
            or self._bytes_in_memory() <= limit
        )

    def _bytes_in_memory(self) -> int:
        fixed_bytes = F.lit(
            ROW_OVERHEAD_BYTES + COLUMN_OVERHEAD_BYTES * len(self.table.columns)
        )
        non_numeric_cols = (
            field.name
            for field in self.table.schema
            if not isinstance(field.dataType, NumericType)
        )
        string_bytes = (
            null_to_zero(F.octet_length(F.col(name).cast("string")))
            for name in non_numeric_cols
        )
        return self.table.agg(
            null_to_zero(F.sum(sum(string_bytes, fixed_bytes)))
        ).first()[0]

    def join(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``df``, as the left side, to this table using the join keys ``on``.

        Above the broadcast limit, both sides are shuffled. The lookup table is read directly from
        its files, which lets adaptive query execution split skewed partitions across tasks.
        """
        return df.join(
            (
                F.broadcast(self.table)
                if self.fits_broadcast
                else self.table.hint("merge")
            ),
            list(on),
            how,
        )
