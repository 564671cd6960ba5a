"""Bellman-Ford shortest paths, relaxing only the edges of nodes whose cost just improved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from spokeline.sources.scratch import materialize, materialize_observed, release


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``source`` to every reachable ``node``.

    ``edges`` are directed (src, dst, cost) rows with non-negative costs. They are read once per
    iteration, so pass a materialized DataFrame.
    """
    distances = materialize(
        sources.select(
            "source",
            col("source").alias("node"),
            lit(0.0).alias("best"),
            lit(True).alias("came_closer"),
        )
    )
    while True:
        candidates = (
            distances.filter("came_closer")
            .join(edges, col("node") == col("src"))
            .select(
                "source",
                col("dst").alias("node"),
                (col("best") + col("cost")).alias("offer"),
            )
        )
        current_cost = F.min("best")
        candidate_cost = F.min("offer")
        previous_distances = distances
        distances, metrics = materialize_observed(
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("source", "node")
            .agg(
                least(current_cost, candidate_cost).alias("best"),
                (current_cost.isNull() | (candidate_cost < current_cost)).alias(
                    "came_closer"
                ),
            ),
            closer=count_if("came_closer"),
        )
        release(previous_distances)
        if not metrics["closer"]:
            return distances.select("source", "node", col("best").alias("cost"))
