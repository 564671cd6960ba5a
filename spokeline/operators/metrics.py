"""The four daily metrics: average duration, trip count, top start station, top stations.

Batch and streaming jobs share a two-step computation. Only ``tally`` reads individual trips. It is
a single additive aggregation by day, kind and station, so it can be kept as streaming state or
merged across loads. ``build_metrics_from_counts`` turns those counts into one row per day.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spokeline.functions.text import name_order
from spokeline.operators.ranking import rank_key, top_per_group
from spokeline.operators.trips import has_route, has_start_station, total_duration

TOP_STATIONS = 3

STATION_LIST_TYPE = "ARRAY<STRUCT<station: STRING, count: BIGINT>>"
DAILY_METRICS_SCHEMA = (
    "day STRING, avgTripDurationSec DOUBLE, tripCount BIGINT, "
    f"topStartStation STRING, topStartTripCount BIGINT, topStations {STATION_LIST_TYPE}"
)


class CountKind(Enum):
    """The quantity that a count row measures."""

    TRIPS = "trips"
    DEPARTURES = "departures"
    TRAFFIC = "traffic"


ALL_COUNT_KINDS = tuple(CountKind)


def tally(
    trips: DataFrame,
    kinds: Sequence[CountKind] = ALL_COUNT_KINDS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate valid trips into (day, station, kind, count, total_duration_sec) rows.

    ``TRIPS`` counts every trip; its rows have an empty station and hold the total duration.
    ``DEPARTURES`` counts trips at their start station, if they have one. ``TRAFFIC`` counts trips
    with both stations once at each endpoint, on the start day, so a round trip counts twice.
    """
    # Explode each trip into up to three events so that one aggregation covers all count kinds.
    events = []
    if CountKind.TRIPS in kinds:
        events.append(_mark(lit(""), starts=True, routed=lit(False)))
    if CountKind.DEPARTURES in kinds or CountKind.TRAFFIC in kinds:
        origin = when(has_start_station(), col("fromStation"))
        events.append(_mark(origin, starts=True, routed=has_route()))
    if CountKind.TRAFFIC in kinds:
        destination = when(has_route(), col("toStation"))
        events.append(_mark(destination, starts=False, routed=lit(True)))
    aggregated = (
        trips.select(*extra_keys, "day", "durationSec", inline(array(*events)))
        .filter(col("station").isNotNull())
        .groupBy(*extra_keys, "day", "station")
        .agg(
            count_if("starts").alias("starts"),
            count_if("routed").alias("routed"),
            total_duration(),
        )
    )

    is_daily_total = col("station") == ""
    count_exprs = {
        CountKind.TRIPS: when(is_daily_total, col("starts")),
        CountKind.DEPARTURES: when(~is_daily_total, col("starts")),
        CountKind.TRAFFIC: col("routed"),
    }
    entries = [
        struct(lit(kind.value).alias("kind"), count_exprs[kind].alias("count"))
        for kind in kinds
    ]
    duration = when(is_daily_total, col("total_duration_sec")).alias(
        "total_duration_sec"
    )
    counts = aggregated.select(
        *extra_keys, "day", "station", inline(array(*entries)), duration
    )
    return counts.filter(col("count") > 0)


def _mark(station: Column, starts: bool, routed: Column) -> Column:
    return struct(
        station.alias("station"), lit(starts).alias("starts"), routed.alias("routed")
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts and durations by day, station and kind."""
    sum_exprs = [F.sum(name).alias(name) for name in ("count", "total_duration_sec")]
    return counts.groupBy("day", "station", "kind").agg(*sum_exprs)


def get_top_stations(counts: DataFrame, top_n: int = TOP_STATIONS) -> DataFrame:
    """Return the ``top_n`` highest counts per day and kind, breaking ties by ascending name."""
    return top_per_group(
        counts, ["day", "kind"], [desc("count"), name_order("station")], top_n
    )


def build_metrics_from_counts(
    counts: DataFrame, top_n: int = TOP_STATIONS
) -> DataFrame:
    """Build one ``DAILY_METRICS_SCHEMA`` row per day. Metrics with no counts that day are null."""

    def when_kind(kind: CountKind, value: Column) -> Column:
        return when(col("kind") == kind.value, value)

    sort_key = rank_key(col("count"), col("station"))
    daily_df = (
        get_top_stations(counts, top_n)
        .groupBy("day")
        .agg(
            F.max(when_kind(CountKind.TRIPS, col("count"))).alias("tripCount"),
            F.max(when_kind(CountKind.TRIPS, col("total_duration_sec"))).alias(
                "total_duration_sec"
            ),
            F.min(when_kind(CountKind.DEPARTURES, sort_key)).alias("top_start"),
            collect_list(when_kind(CountKind.TRAFFIC, sort_key)).alias("busiest"),
        )
    )
    return daily_df.select(
        "day",
        (col("total_duration_sec") / col("tripCount")).alias("avgTripDurationSec"),
        "tripCount",
        col("top_start.name").alias("topStartStation"),
        col("top_start.count").alias("topStartTripCount"),
        build_top_station_list(col("busiest"), top_n).alias("topStations"),
    )


def build_top_station_list(rank_keys: Column, top_n: int) -> Column:
    """Return the ``top_n`` of a ``rank_key`` array as a ``STATION_LIST_TYPE``, or null if empty."""
    top_stations = transform(
        F.slice(sort_array(rank_keys), 1, top_n),
        lambda entry: struct(
            entry["name"].alias("station"), entry["count"].alias("count")
        ),
    )
    return when(size(rank_keys) > 0, top_stations)


def daily_metrics(trips: DataFrame, top_n: int = TOP_STATIONS) -> DataFrame:
    """Compute all four daily metrics in a single pass over the valid trips."""
    return build_metrics_from_counts(tally(trips), top_n)
