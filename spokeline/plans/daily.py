"""Batch computation of the daily metrics and their breakdowns from loaded trip rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, least, lit, substring, xxhash64

from spokeline.functions.text import blank_to_null, is_blank, is_not_blank, or_empty
from spokeline.functions.trip_fields import four_digit_year
from spokeline.operators.metrics import (
    TOP_STATIONS,
    CountKind,
    daily_metrics,
    get_top_stations,
    tally,
)
from spokeline.operators.percentiles import exact_percentiles
from spokeline.operators.ranking import latest_per_key, top_per_group
from spokeline.operators.trips import ROUTE, mean_duration, trip_count, valid_trips
from spokeline.schemas import LOAD_ORDER

SAMPLE_SIZE = 20


def all_metrics(df: DataFrame, size: int = TOP_STATIONS) -> DataFrame:
    """Compute all four daily metrics, with one row per day."""
    return daily_metrics(valid_trips(df), size)


def average_duration(df: DataFrame) -> DataFrame:
    """Compute the mean trip duration per day, in seconds."""
    return valid_trips(df).groupBy("day").agg(mean_duration())


def count_trips(df: DataFrame) -> DataFrame:
    """Count valid trips per day, including duplicates."""
    return valid_trips(df).groupBy("day").agg(trip_count())


def departures(df: DataFrame) -> DataFrame:
    """Count trips per day and start station."""
    counts_df = tally(valid_trips(df), [CountKind.DEPARTURES])
    return counts_df.select("day", "station", col("count").alias("tripCount"))


def top_start_station(df: DataFrame) -> DataFrame:
    """Return the station with the most departures per day, breaking ties by ascending name."""
    return get_top_stations(tally(valid_trips(df), [CountKind.DEPARTURES]), 1).select(
        "day", col("station").alias("topStartStation"), col("count").alias("tripCount")
    )


def traffic(df: DataFrame) -> DataFrame:
    """Count departures plus arrivals per day and station, for trips with both station names."""
    return tally(valid_trips(df), [CountKind.TRAFFIC]).select("day", "station", "count")


def busiest_stations(df: DataFrame, size: int = TOP_STATIONS) -> DataFrame:
    """Return the top ``size`` stations by traffic for each day, with one row per rank."""
    top_stations_df = get_top_stations(
        tally(valid_trips(df), [CountKind.TRAFFIC]), size
    )
    return top_stations_df.select("day", "rank", "station", "count")


def deduplicated_metrics(df: DataFrame, size: int = TOP_STATIONS) -> DataFrame:
    """Compute the daily metrics after deduplicating by trip id.

    Keeps the latest valid record for each id, and all valid trips without an id.
    """
    trips_df = valid_trips(df).select(
        "trip_id", *LOAD_ORDER, "day", "durationSec", *ROUTE
    )
    latest_df = latest_per_key(
        trips_df.filter(is_not_blank("trip_id")), ["trip_id"], LOAD_ORDER
    )
    return daily_metrics(
        latest_df.unionByName(trips_df.filter(is_blank("trip_id"))), size
    )


def rider_segments(df: DataFrame) -> DataFrame:
    """Compute daily trip count, mean duration and share by user type, gender and birth decade."""
    decade = concat(substring(four_digit_year(col("birthyear")), 1, 3), lit("0"))
    segments_df = (
        valid_trips(df)
        .groupBy(
            "day",
            or_empty(blank_to_null(col("usertype"))).alias("usertype"),
            or_empty(blank_to_null(col("gender"))).alias("gender"),
            or_empty(decade).alias("birth_decade"),
        )
        .agg(trip_count(), mean_duration())
    )
    daily_total = F.sum("tripCount").over(Window.partitionBy("day"))
    return segments_df.withColumn("day_share", col("tripCount") / daily_total)


def duration_percentiles(df: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum trip duration per day."""
    percentiles = {"p50_sec": 50, "p90_sec": 90, "p99_sec": 99, "max_sec": 100}
    daily_df = exact_percentiles(valid_trips(df), ["day"], "durationSec", percentiles)
    return daily_df.withColumnRenamed("row_count", "tripCount")


def sample(df: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Return a uniform sample of up to ``size`` valid trips per day, with sampling weights.

    Rows are selected by a seeded hash of their key, so the sample does not depend on row order.
    """
    trips_df = valid_trips(df).select("load_id", "row_no", "day")
    row_hash = xxhash64(lit(seed), "load_id", "row_no")
    sampled_df = top_per_group(
        trips_df, ["day"], [row_hash, col("load_id"), col("row_no")], size
    )
    weight = col("tripCount") / least("tripCount", lit(size))
    return sampled_df.join(count_trips(df), "day").select(
        *trips_df.columns, weight.alias("weight")
    )
