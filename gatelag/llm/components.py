"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName
from gatelag.operators.lookup import Lookup
from gatelag.sources.tables import materialize


def connected_components(edge_list: DataFrame) -> Lookup:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component. ``edge_list`` has two id columns.

    A node's parent is its smallest neighbour. Each iteration points a node at its grandparent (pointer jumping)
    and moves its other edges to its parent, until every component is a star. The edge count never grows, paths
    halve each iteration, and high-degree nodes only go through partial aggregations and lookups, avoiding skew.
    """
    edges = _orient_edges(edge_list, *edge_list.columns)
    while True:
        parents = Lookup.of(edges.groupBy("node").agg(F.min("root").alias("root")))
        parent_lookup = parents.view(lambda df: df.toDF("node", "parent"))
        grandparent_lookup = parents.view(lambda df: df.toDF("root", "above"))
        moved_edges = (
            parent_lookup.join(edges, ["node"], "inner")
            .filter("root != parent")
            .select("parent", "root", F.lit(True))
        )
        next_edges = grandparent_lookup.join(
            parents.table.withColumn("moved", F.lit(False)).union(moved_edges), ["root"]
        )
        observation = Observation()
        next_edges = next_edges.observe(
            observation,
            F.count_if(F.col("moved") | F.col("above").isNotNull()).alias("changes"),
        )
        edges = _orient_edges(next_edges, "node", F.coalesce("above", "root"))
        if not observation.get.get("changes"):
            return parents


def _orient_edges(edges: DataFrame, src: ColumnOrName, dst: ColumnOrName) -> DataFrame:
    """Orient edges from the larger id to the smaller, drop self-loops, and materialise to truncate the lineage."""
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return materialize(oriented.filter("node > root"))
