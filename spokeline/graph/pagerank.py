"""Weighted PageRank by power iteration (Page, Brin, Motwani and Winograd, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from spokeline.sources.scratch import materialize, materialize_observed, release

DAMPING = 0.85
RELATIVE_ERROR = 0.001


def pagerank(
    links: DataFrame, damping: float = DAMPING, relative_error: float = RELATIVE_ERROR
) -> DataFrame:
    """Compute a ``score`` per ``node`` from directed (src, dst, weight) edges. Scores sum to 1.

    Dangling nodes (those with no outgoing edges) distribute their score evenly over all nodes.
    Every node receives a fixed teleport contribution in each iteration. Once no score changes by
    more than ``relative_error`` times that contribution, each score is within that relative error
    of its limit, so the error bound holds for every individual node.
    """
    links = materialize(links)
    score = col("score")
    out_weight = col("out_weight")
    dangling_score = F.sum(when(out_weight == 0, score).otherwise(0.0))

    endpoints = links.select(col("src").alias("node"), "weight").unionByName(
        links.select(col("dst").alias("node"), lit(0).alias("weight"))
    )
    # Scores have a mean of 1 during iteration and are normalized at the end.
    nodes, metrics = materialize_observed(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"), lit(1.0).alias("score")
        ),
        node_count=count("*"),
        stranded=dangling_score,
        change=F.max(score),
    )
    node_count = metrics["node_count"]

    while node_count and metrics["change"] > relative_error * (1 - damping):
        contributions = links.join(nodes, col("src") == col("node")).select(
            col("dst").alias("node"),
            (score * col("weight") / out_weight).alias("inflow"),
        )
        teleport_score = 1 - damping + damping * metrics["stranded"] / node_count
        updated_nodes = (
            nodes.select("node", "out_weight", "score", lit(0.0).alias("inflow"))
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max(out_weight).alias("out_weight"),
                F.max(score).alias("previous"),
                (teleport_score + damping * F.sum("inflow")).alias("score"),
            )
        )
        previous_nodes = nodes
        nodes, metrics = materialize_observed(
            updated_nodes,
            stranded=dangling_score,
            change=F.max(F.abs(score - col("previous"))),
        )
        release(previous_nodes)
    release(links)
    return nodes.select("node", (score / node_count).alias("score"))
