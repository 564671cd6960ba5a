"""Cluster stations by the hourly distribution of their departures."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    when,
    zip_with,
)

from spokeline.models import UNBOUNDED_MAX_ITER
from spokeline.operators.lookup import join_lookup
from spokeline.operators.trips import has_start_station, trip_count
from spokeline.sources.scratch import materialize

CLUSTERS = 3
MIN_TRIPS = 24
RESTARTS = 6

_HOURS = range(24)
# Convergence tolerance: a run stops when no centroid moves further than this.
_TOLERANCE = 1e-6


def cluster_stations(
    trips: DataFrame,
    k: int = CLUSTERS,
    min_trips: int = MIN_TRIPS,
    restarts: int = RESTARTS,
) -> DataFrame:
    """Cluster stations with at least ``min_trips`` timed trips by their hourly departure profile.

    Uses the lowest-cost model from several k-means runs. Returns fewer than ``k`` clusters only
    if there are fewer distinct profiles. ``distance`` is the Euclidean distance from a station's
    profile to its cluster centroid.
    """
    start_hour = F.hour("started_at")
    hourly_fractions = [count_if(col("hour") == hour) / count("*") for hour in _HOURS]
    profiles = materialize(
        trips.filter(has_start_station())
        .select(col("fromStation").alias("station"), start_hour.alias("hour"))
        .groupBy("station")
        .agg(trip_count(), array(*hourly_fractions).alias("profile"))
        .filter(col("tripCount") >= min_trips)
    )
    k = min(k, profiles.select("profile").distinct().count())
    if k > 1:
        features = profiles.withColumn("features", array_to_vector("profile"))
        assignments = (
            _best_kmeans(features, k, restarts).transform(features).drop("features")
        )
        assignments = fill_empty_clusters(materialize(assignments), k)
    else:
        assignments = profiles.withColumn("cluster", lit(0))
    return _with_distance(assignments).select(
        "station", "tripCount", "cluster", "distance"
    )


def _best_kmeans(features: DataFrame, k: int, restarts: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            initSteps=k + 1,
            seed=seed,
            tol=_TOLERANCE,
            maxIter=UNBOUNDED_MAX_ITER,
            predictionCol="cluster",
        )
        return kmeans.fit(features)

    with ThreadPoolExecutor(restarts) as pool:
        return min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )


def fill_empty_clusters(df: DataFrame, k: int) -> DataFrame:
    """Fill each empty cluster by reassigning the profile farthest from its centroid.

    Profiles are only taken from clusters with more than one distinct profile.
    """
    cluster = col("cluster")
    profile = col("profile")
    used_ids = {row.cluster for row in df.select(cluster).distinct().collect()}
    for empty_id in sorted(set(range(k)) - used_ids):
        mixed_flags = df.groupBy(cluster).agg(
            (F.min(profile) != F.max(profile)).alias("is_mixed")
        )
        candidates = join_lookup(_with_distance(df), mixed_flags, ["cluster"]).filter(
            "is_mixed"
        )
        farthest = candidates.orderBy(desc("distance"), "station").first()
        if farthest is None:
            break
        new_cluster = when(profile == lit(farthest.profile), empty_id).otherwise(
            cluster
        )
        df = df.withColumn("cluster", new_cluster)
    return df


def _with_distance(assignments: DataFrame) -> DataFrame:
    centroid = array(*[avg(col("profile")[hour]) for hour in _HOURS])
    centroids = assignments.groupBy("cluster").agg(centroid.alias("mean"))
    squared_diffs = zip_with("profile", "mean", lambda x, mean: F.pow(x - mean, 2))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return join_lookup(assignments, centroids, ["cluster"]).withColumn(
        "distance", distance
    )
