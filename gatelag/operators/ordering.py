"""Distributed running totals for groups of any size.

A plain window would process each group in a single task. Instead, the sort range is split into
slices of similar size. A window computes the running total within each slice, and the total of
all preceding slices is added from an offset table with one row per slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.functions.numbers import null_to_zero
from gatelag.sources.tables import materialize

# More slices would require quantile sketches too large to merge across many tasks.
MAX_SLICES = 4096
_SLICE_COLUMN = "_slice"


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def with_bucket(
    df: DataFrame, value_col: str, edges: Sequence[float], name: str
) -> DataFrame:
    """Add a bucket index: the number of ``edges`` (finite, ascending) at or below the value, or 0 for null."""
    if not edges:
        return df.withColumn(name, F.lit(0))
    bucketed_df = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol=name + "_value", outputCol=name
    ).transform(
        # Add zero to normalize -0.0, which a binary search would otherwise place below 0.0.
        df.withColumn(name + "_value", F.col(value_col) + 0.0)
    )
    return bucketed_df.select(
        *df.columns, null_to_zero(F.col(name).cast("int")).alias(name)
    )


def compute_slice_edges(df: DataFrame, value_col: str) -> list[float]:
    """Return approximate quantiles that split a numeric column evenly. They affect load balancing, not results."""
    num_slices = min(shuffle_partition_count(df.sparkSession), MAX_SLICES)
    quantiles = df.approxQuantile(
        value_col, [i / num_slices for i in range(1, num_slices + 1)], 0.25 / num_slices
    )
    return sorted({edge + 0.0 for edge in quantiles if math.isfinite(edge)})


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Sequence[str],
    edges: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add ``<measure>_running`` (including the current row) and ``<measure>_total`` for each measure.

    ``df`` must have one row per group and numeric ``order_col`` value, and no nulls in the grouping ``keys``.
    ``edges`` come from ``compute_slice_edges``.
    """
    return _running_totals_across_slices(
        with_bucket(df, order_col, edges, _SLICE_COLUMN),
        keys,
        order_col,
        measures,
        descending,
    )


def running_totals_by_text(
    df: DataFrame, keys: Sequence[str], order_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` ordered by a string column, in code point order.

    Range partitioning resamples on every evaluation, so the slices are materialized to ensure that
    the offsets and the per-slice window see the same assignment.
    """
    sliced_df = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    return _running_totals_across_slices(
        sliced_df, keys, order_col, measures, descending=False
    )


def _running_totals_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Sequence[str],
    descending: bool,
) -> DataFrame:
    direction = F.desc if descending else F.asc
    group_window = Window.partitionBy(*keys).orderBy(direction(_SLICE_COLUMN))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            _SLICE_COLUMN,
            *(
                null_to_zero(F.sum(name).over(preceding_window)).alias(
                    f"{name}_running"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(direction(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(offsets_df, [*keys, _SLICE_COLUMN])
        .withColumns(
            {
                f"{name}_running": F.col(f"{name}_running")
                + F.sum(name).over(running_window)
                for name in measures
            }
        )
        .drop(_SLICE_COLUMN)
    )
