"""Partition rows into equally sized shards of similar content with a k-d tree, using only DataFrame functions.

Each leaf is a shard, and each node covers ``span`` consecutive shards starting at ``shard``. At every
level, each node is split along its widest dimension: at the weighted median if its span is even, and
otherwise at the quantile proportional to each side's shard count. No node is sorted in a single task.
Its rows are range-partitioned, the partition totals identify the partition that contains the split
point, and only that partition is searched.

A group of rows is treated as one weighted point. A large group at the median would skew the split, so
large groups are assigned a side first, and the split of the remaining points compensates for them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gatelag.operators.columns import alias_columns
from gatelag.operators.lookup import Lookup
from gatelag.sources.tables import materialize, table_path

# Capped because tables with one row per node are broadcast.
MAX_SHARDS = 2**20
# Allowed deviation from the mean shard size, as a fraction of the mean, on top of the largest row weight.
DEFAULT_SIZE_TOLERANCE = 0.05
# Points below this fraction of the tolerance cannot cause it to be exceeded, wherever the splits fall.
_LARGE_GROUP_TOLERANCE_RATIO = 0.4
_SLICE_SENTINEL = 2**31 - 1


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int | None = None,
    target_bytes: int | None = None,
    weight: str = "size",
    group: str = "doc_id",
    tolerance: float = DEFAULT_SIZE_TOLERANCE,
    shard_as: str = "shard",
    slot_as: str = "slot",
) -> DataFrame:
    """Add each row's shard and its slot within the shard, numbered consecutively from 0 in ``doc_id`` order.

    Specify either ``num_shards`` or ``target_bytes`` per shard. ``df`` should be a narrow metadata
    table, since it is shuffled once per tree level; ``write_shards`` moves the texts.

    A dimension's width in a node is its range in that node relative to its global range. Non-numeric
    dimensions are hashed, which keeps equal values together. Null, NaN and infinite values sort first.
    Null or negative weights count as 0. Shards may be empty if there are very few rows, or rows heavier
    than a shard.

    Rows of the same ``group`` are placed at their minimum coordinates and share a shard; ties are broken
    by group. The heaviest groups are split by id only if keeping them intact leaves a shard further from
    the mean than ``tolerance`` allows. Duplicate rows each get their own slot, other columns are preserved
    unless they share a name with an output column, and empty input produces empty output.
    """
    if (num_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either the number of shards or their target size"
        )
    points = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.array(*(_finite_coordinate(df, name) for name in dimensions)).alias(
                "point"
            ),
            F.greatest(F.col(weight).cast("bigint"), F.lit(0)).alias("weight"),
            F.xxhash64(group).alias("group"),
        )
    )
    total_weight, max_row_weight, *extents = points.agg(
        F.sum("weight"), F.max("weight"), *_axis_ranges(len(dimensions))
    ).first()
    total_weight = total_weight or 0
    max_row_weight = max_row_weight or 0
    num_shards = (
        max(math.ceil(total_weight / target_bytes), 1)
        if num_shards is None
        else num_shards
    )
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must lie between 1 and {MAX_SHARDS}, not at {num_shards}"
        )

    mean_size = total_weight / num_shards
    groups = _aggregate_groups(points, len(dimensions))
    allowed_deviation = tolerance * mean_size + max_row_weight
    large_threshold = _LARGE_GROUP_TOLERANCE_RATIO * tolerance * mean_size
    split_threshold = mean_size + allowed_deviation
    scales = [extent or 1.0 for extent in extents]
    while True:
        large_groups = groups.table.filter(
            (F.col("together") > large_threshold)
            & (F.col("together") <= split_threshold)
        )
        max_group_weight = large_groups.agg(F.max("together")).first()[0]
        grouped = _attach_group_info(points, groups, large_threshold, split_threshold)
        assigned = _with_slots(
            _assign_leaf_shards(
                grouped, large_groups if max_group_weight else None, num_shards, scales
            )
        )
        if (
            not max_group_weight
            or _max_shard_deviation(assigned, num_shards, mean_size)
            <= allowed_deviation
        ):
            passthrough_cols = {
                name: F.col("row")[name]
                for name in df.columns
                if name not in (shard_as, slot_as)
            }
            return assigned.select(
                *alias_columns(passthrough_cols | {shard_as: "shard", slot_as: "slot"})
            )
        split_threshold = max_group_weight / 2


def write_shards(
    docs: DataFrame, assignment: DataFrame, output_dir: str, name: str = "shards"
) -> DataFrame:
    """Write the documents as a Parquet table partitioned by shard and sorted by slot within each shard.

    The table must not already exist.
    """
    doc_assignments = assignment.groupBy("doc_id").agg(
        F.min_by("shard", "slot").alias("shard"), F.min("slot").alias("slot")
    )
    assigned = Lookup.of(doc_assignments).join(docs.drop("shard", "slot"), ["doc_id"])
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(table_path(output_dir, name), partitionBy="shard")
    return docs.sparkSession.read.schema(ordered.schema).parquet(
        table_path(output_dir, name)
    )


def _finite_coordinate(df: DataFrame, name: str) -> Column:
    if not isinstance(df.schema[name].dataType, NumericType):
        return F.when(F.col(name).isNotNull(), F.hash(name).cast("double"))
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _axis_ranges(num_dimensions: int) -> list[Column]:
    return [
        F.max(F.col("point")[axis]) - F.min(F.col("point")[axis])
        for axis in range(num_dimensions)
    ]


def _aggregate_groups(points: DataFrame, num_dimensions: int) -> Lookup:
    """Return the total weight (``together``) and minimum coordinates (``corner``) of each multi-row group."""
    min_coordinates = F.array(
        *(F.min(F.col("point")[axis]) for axis in range(num_dimensions))
    ).alias("corner")
    groups = points.groupBy("group").agg(
        F.count("*").alias("rows"), F.sum("weight").alias("together"), min_coordinates
    )
    return Lookup.of(groups.filter("rows > 1").drop("rows"))


def _attach_group_info(
    points: DataFrame, groups: Lookup, large_threshold: float, split_threshold: float
) -> DataFrame:
    """Move each point to its group's minimum coordinates and add the ``bulky`` and ``member`` columns.

    ``bulky`` flags large groups that are kept intact. ``member`` is a tiebreaker that distinguishes the
    rows of a group to be split, including duplicates.
    """
    joined = groups.join(
        points.withColumn("copy", _physical_row_id()), ["group"]
    ).fillna({"together": 0})
    member = F.when(F.col("together") > split_threshold, F.struct("row.doc_id", "copy"))
    is_large = (F.col("together") > large_threshold) & (
        F.col("together") <= split_threshold
    )
    relocated = joined.withColumn("point", F.coalesce("corner", "point"))
    return relocated.select(
        *points.columns, member.alias("member"), is_large.alias("bulky")
    )


def _assign_leaf_shards(
    points: DataFrame,
    large_groups: DataFrame | None,
    num_shards: int,
    scales: Sequence[float],
) -> DataFrame:
    """Add each row's ``shard``. Each large group is represented by a single point while the tree is built."""
    nodes = points.filter("NOT bulky")
    if large_groups is not None:
        representatives = large_groups.selectExpr(
            "group", "corner AS point", "together AS weight", "true AS bulky"
        )
        nodes = nodes.unionByName(representatives, allowMissingColumns=True)
    nodes = nodes.withColumns({"shard": F.lit(0), "span": F.lit(num_shards)})
    for _ in range(math.ceil(math.log2(num_shards))):
        nodes = _split(nodes, scales, large_groups is not None)
    if large_groups is None:
        return nodes
    large_group_rows = Lookup.of(nodes.filter("bulky").select("group", "shard")).join(
        points.filter("bulky"), ["group"]
    )
    return nodes.filter("NOT bulky").unionByName(
        large_group_rows, allowMissingColumns=True
    )


def _max_shard_deviation(
    assigned: DataFrame, num_shards: int, mean_size: float
) -> float:
    sizes = assigned.groupBy("shard").agg(F.sum("weight").alias("weight"))
    num_non_empty, max_deviation = sizes.agg(
        F.count("*"), F.max(F.abs(F.col("weight") - mean_size))
    ).first()
    return (
        max_deviation if num_non_empty == num_shards else max(max_deviation, mean_size)
    )


def _physical_row_id() -> Column:
    """Hash the file name and row index of a materialized row into an id that is stable across reads."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def _split(
    nodes: DataFrame, scales: Sequence[float], has_large_groups: bool
) -> DataFrame:
    """Split every node that spans multiple shards, assigning its rows to the two child nodes."""
    widths = F.array(
        *(
            extent / scale
            for extent, scale in zip(_axis_ranges(len(scales)), scales, strict=True)
        )
    )
    widest_axis = F.array_position(widths, F.array_max(widths)).cast("int") - 1
    split_axes = (
        nodes.filter("span > 1").groupBy("shard").agg(widest_axis.alias("axis"))
    )
    sort_key = F.struct(F.get("point", "axis").alias("value"), "group", "member")
    keyed = nodes.join(F.broadcast(split_axes), "shard", "left").select(
        *nodes.columns, sort_key.alias("key")
    )
    # Range partitioning resamples on every run, so materialize the partition ids before relying on them.
    partitioned = materialize(
        keyed.repartitionByRange("shard", "key").withColumn(
            "slice", F.spark_partition_id()
        )
    )

    left_span = (F.col("span") / 2).cast("int")
    goes_right = (F.col("key") > F.col("cut")) | (
        (F.col("key") == F.col("cut")) & ~F.col("cut_goes_left")
    )
    child_cols = {
        "shard": F.col("shard") + F.when(goes_right, left_span).otherwise(0),
        "span": F.when(goes_right, F.col("span") - left_span).otherwise(
            F.greatest(left_span, F.lit(1))
        ),
    }

    def with_split_points(df: DataFrame) -> DataFrame:
        return Lookup.of(
            _weighted_split_points(df.filter("span > 1"), left_span / F.col("span"))
        ).join(df, ["shard"])

    if has_large_groups:
        # Pin each large group to the extreme of its side, so the final split point falls among the other points.
        side = F.when(F.col("bulky"), F.when(goes_right, 1).otherwise(-1))
        sort_key = F.col("key").withField(
            "value",
            F.coalesce(side * math.inf, "key.value", F.lit(-sys.float_info.max)),
        )
        pinned_cols = {
            "key": sort_key,
            "slice": F.coalesce(side * _SLICE_SENTINEL, "slice"),
        }
        partitioned = (
            with_split_points(partitioned)
            .withColumns(pinned_cols)
            .select(*partitioned.columns)
        )
    return with_split_points(partitioned).withColumns(child_cols).select(*nodes.columns)


def _cumulative_window(order_col: str) -> WindowSpec:
    return (
        Window.partitionBy("shard")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _weighted_split_points(partitioned: DataFrame, quantile: Column) -> DataFrame:
    """Return each node's split key (``cut``) at the weighted ``quantile``, and the side for it that balances best."""

    def find_target_row(totals: DataFrame, order_col: str) -> DataFrame:
        preceding_weight = F.sum("weight").over(_cumulative_window(order_col)) - F.col(
            "weight"
        )
        return totals.withColumn("goal", F.col("goal") - preceding_weight).filter(
            "0 < goal AND goal <= weight"
        )

    partition_totals = partitioned.groupBy("shard", "span", "slice").agg(
        F.sum("weight").alias("weight")
    )
    partition_totals = partition_totals.withColumn(
        "goal", F.sum("weight").over(Window.partitionBy("shard")) * quantile
    )
    target_partitions = find_target_row(partition_totals, "slice").select(
        "shard", "slice", "goal"
    )
    candidates = partitioned.join(
        F.broadcast(target_partitions), ["shard", "slice"]
    ).repartition("shard")
    split_points = find_target_row(
        candidates.groupBy("shard", "key", "goal").agg(F.sum("weight").alias("weight")),
        "key",
    )
    return split_points.selectExpr(
        "shard", "key AS cut", "2 * goal >= weight AS cut_goes_left"
    )


def _with_slots(nodes: DataFrame) -> DataFrame:
    """Add ``slot`` by numbering rows in sorted range partitions, offset by the shard's rows in earlier partitions."""
    sort_cols = ("shard", "row.doc_id", "member")
    ordered = nodes.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    row_id = F.monotonically_increasing_id().alias("serial")
    numbered = materialize(
        ordered.select(
            "row", "weight", "shard", F.spark_partition_id().alias("slice"), row_id
        )
    )
    partition_stats = numbered.groupBy("shard", "slice").agg(
        F.count("*").alias("rows"), F.max("serial").alias("last")
    )
    last_slot = F.sum("rows").over(_cumulative_window("slice")) - 1
    offsets = partition_stats.select(
        "shard", "slice", (last_slot - F.col("last")).alias("shift")
    )
    return numbered.join(F.broadcast(offsets), ["shard", "slice"]).withColumn(
        "slot", F.col("serial") + F.col("shift")
    )
