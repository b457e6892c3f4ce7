"""A streaming sink that keeps the curated table and its daily ledger consistent in one pass over the raw flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelag.curation.curated import CURATED_TABLE, IS_KEPT_COLUMN
from gatelag.errors import InputError
from gatelag.functions.delays import is_delayed
from gatelag.operators.columns import alias_columns
from gatelag.sources import storage
from gatelag.sources.keyed_table import KeyedTable
from gatelag.sources.tables import table_path, write_partitioned

DAY_KEYS = ("month", "day")
_LEDGER_SCHEMA = (
    "month int, day int, received bigint, kept bigint, dropped bigint, delayed bigint"
)


def daily_ledger(flagged_df: DataFrame) -> DataFrame:
    """Count the rows received, kept and dropped per day, and the kept rows that were delayed."""
    is_valid = F.col(IS_KEPT_COLUMN)
    counts = {
        "kept": F.count_if(is_valid),
        "dropped": F.count_if(~is_valid),
        "delayed": F.count_if(is_valid & is_delayed()),
    }
    return flagged_df.groupBy(*DAY_KEYS).agg(
        *alias_columns({"received": F.count("*"), **counts})
    )


class FlightIngestor:
    """Ingests each micro-batch of validity-flagged flights exactly once, in three steps.

    1. Stage the batch, partitioned by validity flag and month. Only this step reads the raw files.
    2. Add the staged row counts to the ledger, recording the batch id and staging folder in the same commit.
    3. Move the month partitions of valid rows into the curated table, which remains plain partitioned Parquet.

    A batch replayed before its commit is reprocessed in full. After the commit, a replay only finishes the moves.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.ledger = KeyedTable(
            spark,
            storage.join_path(folder, "daily_ledger"),
            StructType.fromDDL(_LEDGER_SCHEMA),
            DAY_KEYS,
        )
        self._table = table_path(folder, CURATED_TABLE)
        self._staging = storage.join_path(folder, "staging")
        if self.ledger.mark() is None and storage.list_names(spark, self._table):
            raise InputError(
                f"{self._table} holds flights that this stream did not write; choose a new output folder"
            )
        storage.make_folder(spark, self._table)

    def take(self, flagged_df: DataFrame, batch: int) -> None:
        progress = self.ledger.mark()
        if progress is None or progress["batch"] < batch:
            staging_path = storage.new_owned_path(self._staging, f"batch-{batch}")
            write_partitioned(flagged_df, staging_path, (IS_KEPT_COLUMN, "month"))
            progress = {"batch": batch, "folder": staging_path.rpartition("/")[2]}
            self.ledger.add(
                daily_ledger(
                    self.spark.read.schema(flagged_df.schema).parquet(staging_path)
                ),
                progress,
            )
        elif progress["batch"] > batch:
            raise InputError(
                f"the stream's checkpoint is older than {self._table}; choose a new output folder"
            )
        self._publish(progress["folder"])

    def _publish(self, name: str) -> None:
        staging_path = storage.join_path(self._staging, name)
        valid_path = storage.join_path(staging_path, f"{IS_KEPT_COLUMN}=true")
        for partition in storage.list_names(self.spark, valid_path):
            storage.move(
                self.spark,
                storage.join_path(valid_path, partition),
                storage.join_path(self._table, partition, name),
            )
        storage.delete_if_owned(self.spark, staging_path)
