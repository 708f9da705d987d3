"""Distributed connected components for graphs of any size.

Alternates large-star and small-star steps until each component is a star rooted at its minimum node.
Converges in O(log^2 n) iterations without increasing the edge count (Kiveris et al., SoCC 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.operators.frames import hint_sort_merge_join
from laneledger.operators.skew import join_lookup
from laneledger.runtime import ScratchTable


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` to its `root`, the minimum node in its component.

    Each edge has endpoints `high` and `low`, with `high` > `low`. Each iteration is checkpointed to
    shared storage, replacing the previous one, so losing an executor only reruns its own tasks.
    """
    scratch_table = ScratchTable(edges.sparkSession)
    edges = scratch_table.replace(edges.select("high", "low"))
    while not _is_star_forest(edges):
        edges = scratch_table.replace(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _with_parent(edges: DataFrame, node_col: str) -> DataFrame:
    """Add `parent`, the minimum lower neighbour of the node in `node_col`, or null if none."""
    parents = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("parent")
    )
    return join_lookup(edges, hint_sort_merge_join(parents), [node_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    new_edges = _with_parent(edges, "low").select(
        "high", F.coalesce("parent", "low").alias("low")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    high = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = _with_parent(edges, "high").select(
        high.alias("high"), F.col("parent").alias("low")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
