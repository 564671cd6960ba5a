"""Trip validation filters and aggregates, shared by loaded rows and parsed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, struct

from spokeline.functions.clock import parse_timestamp
from spokeline.functions.evaluation import evaluate_once
from spokeline.functions.text import is_not_blank, or_empty
from spokeline.functions.trip_fields import day_of, parse_duration, is_finite

ROUTE = ("fromStation", "toStation")


def with_metric_inputs(df: DataFrame) -> DataFrame:
    """Add the metric input columns: ``day``, ``durationSec``, ``fromStation`` and ``toStation``."""
    return df.select(
        "*",
        evaluate_once(
            day=day_of("start_time"), durationSec=parse_duration("tripduration")
        ),
        or_empty("from_station_name").alias("fromStation"),
        or_empty("to_station_name").alias("toStation"),
    )


def with_start_timestamp(df: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``trip_date``, both null unless ``start_time`` is a valid timestamp."""
    parsed = df.select(
        "*", evaluate_once(started_at=parse_timestamp(col("start_time")))
    )
    return parsed.withColumn("trip_date", col("started_at").cast("date"))


def is_valid() -> Column:
    """Check that the row has a non-blank day and a finite, non-negative duration. Never null."""
    duration = col("durationSec")
    return is_not_blank("day") & is_finite(duration) & (duration >= 0)


def is_timed_trip() -> Column:
    """Check that the row is valid and has a parsed start timestamp. Never null."""
    return is_valid() & col("started_at").isNotNull()


def has_start_station() -> Column:
    """Check that the start station name is non-blank."""
    return is_not_blank("fromStation")


def has_route() -> Column:
    """Check that both station names are non-blank."""
    return is_not_blank("fromStation") & is_not_blank("toStation")


def valid_trips(df: DataFrame) -> DataFrame:
    """Return the valid trips used for the daily metrics, without deduplication."""
    return with_metric_inputs(df).filter(is_valid())


def timed_trips(df: DataFrame) -> DataFrame:
    """Return the valid trips that have a parseable start timestamp."""
    return with_start_timestamp(with_metric_inputs(df)).filter(is_timed_trip())


def routed_trips(df: DataFrame) -> DataFrame:
    """Return the valid trips that have both station names."""
    return valid_trips(df).filter(has_route())


def explode_trip_stations(df: DataFrame) -> DataFrame:
    """Return one row per trip endpoint with a non-blank ``station_id`` and ``station_name``."""
    endpoints = [
        struct(
            col(f"{prefix}_station_id").alias("station_id"),
            col(f"{prefix}_station_name").alias("station_name"),
        )
        for prefix in ("from", "to")
    ]
    exploded = df.select("*", inline(array(*endpoints)))
    return exploded.filter(is_not_blank("station_id") & is_not_blank("station_name"))


def trip_count() -> Column:
    """Return an aggregate for the number of trips, aliased as ``tripCount``."""
    return count("*").alias("tripCount")


def mean_duration() -> Column:
    """Return an aggregate for the unrounded mean duration, aliased as ``avgTripDurationSec``."""
    return avg("durationSec").alias("avgTripDurationSec")


def total_duration() -> Column:
    """Return an aggregate for the total duration, aliased as ``total_duration_sec``."""
    return F.sum("durationSec").alias("total_duration_sec")
