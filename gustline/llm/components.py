"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.skew import lookup
from gustline.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``peer``) edges, label each ``node`` with its ``component``, the smallest reachable node.

    That smallest node is omitted from the output. In each iteration, every node picks its smallest neighbour as its
    parent. Its edge to the parent is redirected to the grandparent, and its other edges to the parents of both
    endpoints. The edge count never grows, chains halve in each iteration, and each component converges to a star.
    """
    edges = materialize(
        _canonicalize_edges(input_edges.withColumn("moved", F.lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("node").agg(F.min("peer").alias("parent")))
        with_parents = lookup(
            lookup(edges, parents, ["node"]),
            parents.toDF("peer", "peer_parent"),
            ["peer"],
            "left",
        )
        is_parent_edge = F.col("peer") == F.col("parent")
        updated_edges = with_parents.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("peer_parent", "peer").alias("peer"),
            (~is_parent_edge | F.col("peer_parent").isNotNull()).alias("moved"),
        )
        edges = materialize(_canonicalize_edges(updated_edges))
    return edges.select("node", F.col("peer").alias("component"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if no smaller node is reachable."""
    return lookup(df, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller and deduplicate. Drop self-loops and edges with a null node."""
    endpoints = F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias(
        "peer"
    )
    return (
        edges.filter("node != peer")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
