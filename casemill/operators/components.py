"""Connected components of an undirected graph.

Implements the alternating large-star / small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). It converges in few iterations even for long chains and never increases
the edge count. Each node's smallest neighbour is found by aggregation, so the neighbours of a
high-degree node are never collected in one task.
Every edge is directed from its larger ``node`` to its smaller ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.operators.joins import join_salted
from casemill.workspace import stage


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the ``smallest`` neighbour and degree of each ``centre`` with a smaller neighbour and degree above 1.

    An empty result means that every component is a star.
    """
    endpoints = F.array(
        F.struct(F.col("node").alias("centre"), F.col("root").alias("smaller")),
        F.struct(F.col("root").alias("centre"), F.lit(None).alias("smaller")),
    )
    centres = edges.select(F.inline(endpoints)).groupBy("centre")
    centres = centres.agg(
        F.min("smaller").alias("smallest"), F.count("*").alias("degree")
    )
    return stage(centres.filter(F.col("smallest").isNotNull() & (F.col("degree") > 1)))


def _large_star(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = join_salted(
        edges.withColumnRenamed("root", "centre"),
        centres,
        ["centre"],
        "degree",
        "node",
        "left",
    )
    return neighbours.select("node", F.coalesce("smallest", "centre").alias("root"))


def _small_star(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = join_salted(
        edges.withColumnRenamed("node", "centre"),
        centres,
        ["centre"],
        "degree",
        "root",
        "left",
    )
    source_node = F.when(F.col("root") != F.col("smallest"), F.col("root")).otherwise(
        F.col("centre")
    )
    return neighbours.select(
        source_node.alias("node"), F.coalesce("smallest", "root").alias("root")
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the component's smallest node.

    Roots and isolated nodes have no row of their own.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    step, next_step = _small_star, _large_star
    while True:
        # A checkpoint would inherit Spark's size estimate, which every join squares until computing
        # it takes longer than the iteration itself. Writing a table resets the estimate to the actual size.
        edges = stage(edges.distinct())
        centres = _summarize_neighbourhoods(edges)
        if centres.isEmpty():
            return edges
        edges = step(edges, centres)
        step, next_step = next_step, step
