"""Connected components of a graph, computed with joins and aggregations.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows with the logarithm of the graph size rather than its
diameter, and no adjacency list is ever collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join
from fundlake.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the component's smallest node. Roots and isolated nodes have no row in the result.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.where(F.col("node") != F.col("root")).distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect the larger neighbours of each node to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its smaller neighbours, to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has no other edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name")
    node_status = endpoints.groupBy("name").agg(
        (F.bool_or(F.col("end") == "node") & (F.count("*") > 1)).alias("unsettled")
    )
    return not node_status.agg(F.bool_or("unsettled")).first()[0]
