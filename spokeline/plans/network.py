"""Station graph analysis. Trips are aggregated by route once, before any iterative algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, desc, lit

from spokeline.functions.text import name_order, min_name
from spokeline.graph.communities import detect_communities
from spokeline.graph.components import connected_components
from spokeline.graph.pagerank import pagerank
from spokeline.graph.shortest_paths import shortest_paths
from spokeline.operators.lookup import join_lookup
from spokeline.operators.metrics import sum_counts, build_metrics_from_counts, tally
from spokeline.operators.percentiles import exact_percentiles
from spokeline.operators.ranking import rank_key
from spokeline.operators.trips import routed_trips, explode_trip_stations, valid_trips
from spokeline.sources.scratch import materialize


def station_pagerank(df: DataFrame) -> DataFrame:
    """Compute each station's PageRank, weighting edges by trip count and including round trips."""
    return pagerank(_count_trips_per_edge(df)).withColumnRenamed("node", "station")


def service_areas(df: DataFrame) -> DataFrame:
    """Detect station communities, labeling each with its first station name in sort order."""
    edges_df = _count_trips_per_edge(df).filter(col("src") != col("dst"))
    stations_df = detect_communities(edges_df).toDF("station", "label")
    communities_df = stations_df.groupBy("label").agg(
        min_name("station").alias("community"), count("*").alias("community_size")
    )
    return join_lookup(stations_df, communities_df, ["label"]).drop("label")


def ride_times_from_busiest(df: DataFrame) -> DataFrame:
    """Compute shortest-path times from the top start station, using median route durations."""
    edges_df = materialize(
        exact_percentiles(_to_edges(df), ["src", "dst"], "seconds", {"cost": 50})
    )
    source_df = (
        edges_df.groupBy(col("src").alias("source"))
        .agg(F.sum("row_count").alias("departures"))
        .orderBy(desc("departures"), name_order("source"))
        .limit(1)
    )
    return shortest_paths(edges_df, source_df).select(
        col("node").alias("station"),
        col("source").alias("source_station"),
        col("cost").alias("ride_sec"),
    )


def identity_groups(df: DataFrame) -> DataFrame:
    """Group (station id, name) pairs into connected components linked by a shared id or name."""
    pairs_df = materialize(
        explode_trip_stations(df)
        .groupBy("station_id", "station_name")
        .agg(count("*").alias("uses"))
    )
    # Prefix the node keys so that an id cannot collide with an identical name.
    edges_df = pairs_df.withColumns(
        {
            "src": concat(lit("id "), "station_id"),
            "dst": concat(lit("name "), "station_name"),
        }
    )
    labeled_df = edges_df.join(
        connected_components(edges_df), col("src") == col("node")
    )
    groups_df = (
        labeled_df.groupBy("component", "station_name")
        .agg(
            min_name("station_id").alias("station_id"),
            F.sum("uses").alias("uses"),
            count("*").alias("pairs"),
        )
        .groupBy("component")
        .agg(
            min_name("station_id").alias("group_id"),
            F.min(rank_key(col("uses"), col("station_name")))["name"].alias(
                "group_name"
            ),
            F.sum("pairs").alias("group_size"),
        )
    )
    members_df = labeled_df.select("component", "station_id", "station_name")
    return join_lookup(members_df, groups_df, ["component"]).drop("component")


def metrics_by_physical_station(df: DataFrame) -> DataFrame:
    """Compute the daily metrics, mapping stations to their identity group's most frequent name."""
    is_alias = col("station_name") != col("group_name")
    aliases_df = (
        identity_groups(df)
        .filter(is_alias)
        .select("station_name", "group_name")
        .distinct()
    )
    # Counts are additive, so aliases are resolved after aggregation rather than per trip.
    canonical_df = join_lookup(
        tally(valid_trips(df)),
        aliases_df.toDF("station", "group_name"),
        ["station"],
        "left",
    ).withColumn("station", coalesce("group_name", "station"))
    return build_metrics_from_counts(sum_counts(canonical_df))


def _to_edges(df: DataFrame) -> DataFrame:
    return routed_trips(df).select(
        col("fromStation").alias("src"),
        col("toStation").alias("dst"),
        col("durationSec").alias("seconds"),
    )


def _count_trips_per_edge(df: DataFrame) -> DataFrame:
    return _to_edges(df).groupBy("src", "dst").agg(count("*").alias("weight"))
