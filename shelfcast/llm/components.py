"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node min
aggregation and a join, so a node's adjacency list is never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import RollingCheckpoint, store
from shelfcast.operators.sizes import broadcast_if_small
from shelfcast.sources.scratch import temporary


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``node``-``other`` edge list to the minimum node in its component, as ``other``.

    The minimum node itself gets no row. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    oriented = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = RollingCheckpoint(input_edges)
    edges.replace(oriented.filter(F.col("node") > F.col("other")))
    is_unconverged = (F.col("downward") > 0) & (F.col("degree") > 1)
    while True:
        with temporary(input_edges.sparkSession):
            neighbour_stats = store(_aggregate_neighbours(edges.rows))
            num_nodes, num_unconverged = neighbour_stats.agg(
                F.count("*"), F.count_if(is_unconverged)
            ).first()
            if not num_unconverged:
                return edges.rows
            edges.replace(
                _small_star(
                    _large_star(edges.rows, neighbour_stats, num_nodes), num_nodes
                )
            )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute per node the minimum of itself and its neighbours, its degree, and its edge count to smaller nodes."""
    endpoints = edges.select(F.explode(F.array("node", "other")).alias("end"), "other")
    return endpoints.groupBy("end").agg(
        F.min("other").alias("lowest"),
        F.count("*").alias("degree"),
        F.count_if(F.col("end") > F.col("other")).alias("downward"),
    )


def _large_star(
    edges: DataFrame, neighbour_stats: DataFrame, num_nodes: int
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = broadcast_if_small(
        neighbour_stats.select(F.col("end").alias("other"), "lowest"), num_nodes
    )
    return edges.join(min_nodes, "other").select("node", F.col("lowest").alias("other"))


def _small_star(edges: DataFrame, num_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    # The rebalance hint puts the join and the aggregation in separate stages, so AQE can split a skewed key.
    min_nodes = broadcast_if_small(
        edges.groupBy("node").agg(F.min("other").alias("lowest")).hint("rebalance"),
        num_nodes,
    )
    endpoints = F.explode(F.array("node", "other")).alias("node")
    new_edges = edges.join(min_nodes, "node").select(
        endpoints, F.col("lowest").alias("other")
    )
    return new_edges.filter(F.col("node") > F.col("other")).distinct()
