"""Read corpus tables and assign documents to folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.operators.columns import require_columns
from gatelag.sources import storage
from gatelag.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, raising a clear error if the table or a required column is missing."""
    df = spark.read.parquet(
        storage.require_path(spark, table_path(data_dir, name), f"table '{name}'")
    )
    require_columns(df.columns, REQUIRED_COLUMNS[name], f"table '{name}' in {data_dir}")
    return df


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold. Assignment depends only on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
