"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in path length, and no step collects a component, or even
a node's adjacency list, into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from spokeline.sources.scratch import materialize, materialize_observed, release


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``links`` contains undirected (src, dst) edges. Self-loops are ignored.
    """
    high, low = col("high"), col("low")
    node = col("node")
    neighbour = col("neighbour")
    component = col("component")
    edges = links.select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    previous_dfs: list[DataFrame] = []
    while True:
        edges = materialize(edges.filter(high != low).distinct())
        release(*previous_dfs)
        symmetric_edges = edges.toDF("node", "neighbour").unionByName(
            edges.toDF("neighbour", "node")
        )
        # At convergence, each node is either a star's centre or has the centre as its only neighbour.
        is_converged = (F.min(neighbour) > node) | (count("*") == 1)
        nodes, metrics = materialize_observed(
            symmetric_edges.groupBy("node").agg(
                least(F.min(neighbour), node).alias("component"),
                is_converged.alias("is_settled"),
            ),
            unsettled=count_if(~col("is_settled")),
        )
        if not metrics["unsettled"]:
            release(edges)
            return nodes.select("node", "component")
        previous_dfs = [edges, nodes]
        large_star_edges = edges.join(nodes, low == node).select(
            high, component.alias("low")
        )
        edges = _small_star(large_star_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    centres = edges.groupBy("high").agg(F.min("low").alias("centre"))
    neighbours = edges.join(centres, "high").select("low", "centre")
    return centres.union(neighbours).toDF("high", "low")
