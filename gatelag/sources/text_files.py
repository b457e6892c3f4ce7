"""Read text files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.operators.lookup import Lookup
from gatelag.sources.tables import materialize

_BLOCK_KEYS = ["file_name", "block"]


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, a 1-based ``line_no`` and ``line`` for every line of the files in a folder.

    Large files are split into blocks and read in parallel. Each task numbers its own lines, and those
    numbers are then offset by the line counts of the file's preceding blocks.
    """
    lines_df = materialize(
        spark.read.text(folder).select(
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = Lookup.of(
        blocks_df.select(
            *_BLOCK_KEYS, (last_line_no - F.col("last_serial")).alias("shift")
        )
    )
    return offsets.join(lines_df, _BLOCK_KEYS).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )
