"""Single-scan aggregation over multiple dimensions, and window functions over the resulting groups.

The window helpers are for aggregated rows whose cardinality is bounded by a calendar or a
catalogue. Use ``gatelag.operators.ordering`` when the row count grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName
from gatelag.functions.numbers import percent
from gatelag.operators.columns import alias_columns


def aggregate_by_dimension(
    df: DataFrame,
    dimensions: Mapping[str, str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Aggregate by each dimension separately, returning one row per ``dimension`` and non-null ``member``.

    ``dimensions`` maps each dimension name to its column. ``within`` adds keys to every grouping
    set, and ``total``, if given, labels an additional total row over all members.
    """
    grouping_sets = [[*within, column] for column in dimensions.values()] + (
        [[*within]] if total else []
    )
    dimension_names = [
        F.when(F.grouping(column) == 0, name) for name, column in dimensions.items()
    ]
    members = [F.col(column).cast("string") for column in dimensions.values()]
    return (
        df.groupingSets(grouping_sets, *within, *dimensions.values())
        .agg(
            F.coalesce(*dimension_names, F.lit(total)).alias("dimension"),
            *alias_columns(measures),
        )
        .withColumn(
            "member",
            F.coalesce(
                *members, F.when(F.col("dimension") == F.lit(total), F.lit(total))
            ),
        )
        .filter(F.col("member").isNotNull())
        .select(*within, "dimension", "member", *measures)
    )


def aggregate_over_groups(aggregate: Column, *within: ColumnOrName) -> Column:
    """Evaluate ``aggregate`` over a window partitioned by the ``within`` keys."""
    return aggregate.over(Window.partitionBy(*within))


def percent_of_total(count_col: str, *within: ColumnOrName) -> Column:
    return percent(count_col, aggregate_over_groups(F.sum(count_col), *within))


def rank_groups(*order_by: ColumnOrName, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number in each ``within`` partition. ``order_by`` must break all ties."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def top(
    df: DataFrame, k: int, *order_by: ColumnOrName, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows for each ``within`` key, with their rank in the ``place`` column."""
    return df.withColumn("place", rank_groups(*order_by, within=within)).filter(
        F.col("place") <= k
    )
