"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation, which is combined map-side, and a many-to-one join, where adaptive query
execution (AQE) handles skewed nodes. No step adds edges, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.llm.workspace import Workspace


def aggregate_for_skew_join(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to a DataFrame whose join key may be skewed.

    AQE only splits a skewed partition if both sides are shuffled for the join. Returning the key as an aggregate
    forces that shuffle, because Spark can no longer reuse the groupBy partitioning.
    """
    return (
        df.groupBy(F.col(key).alias("_grouping"))
        .agg(F.min(key).alias(key), agg_expr)
        .drop("_grouping")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(((F.max("points") == 1) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_roots = aggregate_for_skew_join(edges, "node", F.min("root")).toDF(
        "root", "smallest"
    )
    return edges.join(min_roots, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = aggregate_for_skew_join(edges, "node", F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_roots, "node")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def connected_components(input_edges: DataFrame, ws: Workspace) -> DataFrame:
    """Map each node to its root, the smallest node in its component, given edges (node, root) with root <= node.

    The root of a component has no row of its own in the output.
    """
    edges = ws.store(
        input_edges.filter(F.col("root") < F.col("node"))
        .select("node", "root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = ws.store(_small_star(_large_star(edges)))
    return edges
