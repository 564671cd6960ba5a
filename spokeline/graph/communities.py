"""Modularity-based community detection using a parallel variant of the Louvain method.

Nodes move to the neighbouring community with the highest modularity gain, communities become the
nodes of a coarser graph (Blondel et al., 2008), and the result is refined during uncoarsening
(Rotta and Noack, 2011). Every step is a join and an aggregation over the edges.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from spokeline.graph.components import connected_components
from spokeline.sources.scratch import (
    materialize,
    materialize_observed,
    release,
    scratch_scope,
)

# Convergence threshold: stop when the total possible gain is below this fraction of modularity.
MIN_RELATIVE_GAIN = 0.005

# Simultaneous moves can cancel each other's gains, so only a fraction of nodes move per iteration.
_MAX_MOVE_FRACTION = 0.75
# Modularity is summed in fixed-point units of this size, so summation order cannot affect results.
_MODULARITY_UNIT = 1e-15
_HASH_BUCKETS = 1 << 30


@dataclass(frozen=True)
class _CommunityAssignment:
    """A scored assignment of nodes to communities.

    ``nodes`` has the columns ``node``, ``degree``, ``community`` and ``wish`` (the best target
    community). ``possible_gain`` is the sum of each node's gain if it were the only one to move,
    and ``best_mover`` is the node with the largest gain.
    """

    nodes: DataFrame
    modularity: int
    possible_gain: int
    best_mover: str | None


def detect_communities(
    edges: DataFrame, min_relative_gain: float = MIN_RELATIVE_GAIN
) -> DataFrame:
    """Assign a ``community`` label to each ``node``, given undirected (src, dst, weight) edges.

    Weights must be integers. Every community is internally connected, and the result is
    deterministic.
    """
    reversed_edges = edges.select(
        col("dst").alias("src"), col("src").alias("dst"), "weight"
    )
    symmetric_edges, metrics = materialize_observed(
        _merge_parallel_edges(edges.unionByName(reversed_edges)), weight=F.sum("weight")
    )
    if not metrics["weight"]:
        return _init_singleton_communities(symmetric_edges).drop("degree")
    with scratch_scope() as scope:
        nodes, _ = _ModularityOptimizer(metrics["weight"], min_relative_gain).group(
            symmetric_edges
        )
        result = scope.keep(
            materialize(_split_disconnected_communities(symmetric_edges, nodes))
        )
    release(symmetric_edges)
    return result


@dataclass(frozen=True)
class _ModularityOptimizer:
    total_weight: int
    min_relative_gain: float

    def group(self, edges: DataFrame) -> tuple[DataFrame, bool]:
        """Recursively cluster one level. Return the assignment and whether any nodes merged."""
        nodes, any_moved = self._improve(edges, _init_singleton_communities(edges))
        if any_moved:
            coarse_edges = _with_communities(edges, nodes).select(
                col("src_community").alias("src"),
                col("dst_community").alias("dst"),
                "weight",
            )
            coarse_nodes, any_merged = self.group(
                materialize(_merge_parallel_edges(coarse_edges))
            )
            if any_merged:
                coarse_labels = coarse_nodes.select(
                    col("node").alias("part"), "community"
                )
                projected = nodes.withColumnRenamed("community", "part").join(
                    coarse_labels, "part"
                )
                nodes, _ = self._improve(edges, materialize(projected.drop("part")))
        return nodes, any_moved

    def _improve(self, edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, bool]:
        """Run local moves until convergence, rejecting iterations that do not raise modularity.

        The highest-gain node always moves, so a small enough move fraction guarantees a gain.
        """
        initial = best = self._assess(edges, nodes)
        move_fraction = _MAX_MOVE_FRACTION
        for iteration in count():
            can_improve = best.possible_gain > self.min_relative_gain * max(
                best.modularity, 0
            )
            if not can_improve or move_fraction * _HASH_BUCKETS < 1:
                break
            is_sampled = (
                pmod(xxhash64("node", lit(iteration)), _HASH_BUCKETS)
                < move_fraction * _HASH_BUCKETS
            )
            should_move = is_sampled | (col("node") == best.best_mover)
            community = when(should_move, col("wish")).otherwise(col("community"))
            trial = self._assess(
                edges, best.nodes.select("node", "degree", community.alias("community"))
            )
            gain = trial.modularity - best.modularity
            is_low_gain = gain < move_fraction * best.possible_gain / 4
            move_fraction = (
                move_fraction / 2
                if is_low_gain
                else min(1.5 * move_fraction, _MAX_MOVE_FRACTION)
            )
            best, discarded = (trial, best) if gain > 0 else (best, trial)
            release(discarded.nodes)
        return best.nodes.select("node", "degree", "community"), best is not initial

    def _assess(self, edges: DataFrame, nodes: DataFrame) -> _CommunityAssignment:
        """Compute an assignment's modularity and find each node's best target community."""
        degree = col("degree")
        candidate = col("option")
        volume = col("volume")
        memberships = nodes.select(
            col("node").alias("dst"), col("community").alias("option")
        )
        is_self_loop = col("src") == col("dst")
        # Zero-weight self-loops ensure that each node's current community is a candidate.
        self_loops = memberships.withColumns({"src": col("dst"), "weight": lit(0)})
        candidate_weights = (
            edges.join(memberships, "dst")
            .unionByName(self_loops)
            .groupBy(col("src").alias("node"), candidate)
            .agg(
                F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("pull"),
                F.sum("weight").alias("weight"),
            )
        )
        community_stats = nodes.groupBy(col("community").alias("option")).agg(
            F.sum(degree).alias("volume"), (F.count("*") == 1).alias("is_single")
        )

        is_current = candidate == col("community")
        degree_fraction = degree / self.total_weight
        score = col("pull") - degree_fraction * when(
            is_current, volume - degree
        ).otherwise(volume)
        # To prevent two singletons from swapping, only the lower-degree one may join the other.
        is_smaller_singleton = col("is_single") & (
            (volume < degree) | ((volume == degree) & (candidate < col("community")))
        )
        scale = 1 / (self.total_weight * _MODULARITY_UNIT)
        contribution = F.max(when(is_current, col("weight") - degree_fraction * volume))
        scored_nodes, metrics = materialize_observed(
            candidate_weights.join(community_stats, "option")
            .join(nodes, "node")
            .filter(is_current | ~is_smaller_singleton)
            .groupBy("node", "degree", "community")
            .agg(
                min_by(candidate, struct(-score, ~is_current, candidate)).alias("wish"),
                floor((F.max(score) - F.max(when(is_current, score))) * scale).alias(
                    "gain"
                ),
                floor(contribution * scale).alias("modularity"),
            ),
            modularity=F.sum("modularity"),
            possible_gain=F.sum("gain"),
            best_mover=max_by("node", struct("gain", "node")),
        )
        return _CommunityAssignment(scored_nodes, **metrics)


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    nodes = edges.groupBy(col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    return nodes.withColumn("community", col("node"))


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _with_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.select("node", "community").toDF(endpoint, f"{endpoint}_community"),
            endpoint,
        )
    return edges


def _split_disconnected_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split each community into its connected components, which never lowers modularity."""
    internal_edges = _with_communities(edges, nodes).filter(
        col("src_community") == col("dst_community")
    )
    components = nodes.join(connected_components(internal_edges), "node", "left")
    return components.select("node", coalesce("component", "node").alias("community"))
