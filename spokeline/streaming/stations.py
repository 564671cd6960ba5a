"""Streaming trip counts per station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    call_function,
    col,
    concat,
    count,
    explode,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    transform,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from spokeline.functions.sketches import get_max_items_tracked
from spokeline.operators.messages import parse_trips
from spokeline.operators.metric_messages import (
    MetricTopic,
    get_latest_values,
    encode_metrics,
)
from spokeline.operators.metrics import (
    STATION_LIST_TYPE,
    TOP_STATIONS,
    CountKind,
    build_top_station_list,
    tally,
)
from spokeline.operators.ranking import rank_key
from spokeline.operators.trips import (
    ROUTE,
    has_start_station,
    routed_trips,
    timed_trips,
    trip_count,
)
from spokeline.schemas import TRIP_TOPIC
from spokeline.sources.keyed_table import KeyedTable
from spokeline.sources.topics import Topics
from spokeline.streaming.runner import StreamSettings, start, start_upserts

SLIDING_HOUR_TOPIC = "departures-by-station-hour"
ESTIMATED_STATIONS = MetricTopic(
    "approx-top3-stations-by-day",
    CountKind.TRAFFIC,
    {"topStations": STATION_LIST_TYPE, "day_total": "BIGINT"},
)
ESTIMATE_ERROR_SHARE = 0.01


def start_station_tally(
    topics: Topics,
    settings: StreamSettings,
    table: str,
    input_topic: str = TRIP_TOPIC,
) -> StreamingQuery:
    """Maintain each station's daily count of departures plus arrivals, queryable as ``table``."""
    schema = "day STRING, station STRING, count BIGINT"
    sink = KeyedTable(
        topics.spark, settings.folder("tally"), schema, ["day", "station"], table
    )
    trips = routed_trips(parse_trips(topics.stream(input_topic)))
    return start_upserts(tally(trips, [CountKind.TRAFFIC]), settings, sink)


def start_sliding_hour(
    topics: Topics,
    settings: StreamSettings,
    input_topic: str = TRIP_TOPIC,
    output_topic: str = SLIDING_HOUR_TOPIC,
) -> StreamingQuery:
    """Publish departure counts per station over one-hour windows that slide every 15 minutes."""
    windowed_counts = (
        timed_trips(parse_trips(topics.stream(input_topic)))
        .filter(has_start_station())
        .groupBy("fromStation", window("started_at", "60 minutes", "15 minutes"))
        .agg(trip_count())
    )
    key_columns = [
        col("fromStation").alias("station"),
        col("window.start").alias("window_start"),
    ]
    messages = windowed_counts.select(
        lit(output_topic).alias("topic"),
        to_json(struct(*key_columns)).alias("msg_key"),
        to_json(struct(*key_columns, "tripCount")).alias("msg_value"),
    )
    return _start_publishing(messages, topics, settings)


def current_sliding_hours(changelog: DataFrame) -> DataFrame:
    """Return the latest count for each station and window in the sliding hour topic."""
    schema = "station STRING, window_start TIMESTAMP_NTZ, tripCount BIGINT"
    return (
        get_latest_values(changelog)
        .select(from_json("msg_value", schema).alias("row"))
        .select("row.*")
    )


def start_estimated_stations(
    topics: Topics,
    settings: StreamSettings,
    input_topic: str = TRIP_TOPIC,
    metric: MetricTopic = ESTIMATED_STATIONS,
    size: int = TOP_STATIONS,
    error_share: float = ESTIMATE_ERROR_SHARE,
) -> StreamingQuery:
    """Publish each day's approximate top stations, using one fixed-size sketch per day.

    The error in each count is at most ``error_share`` of the day's departures plus arrivals.
    """
    station = col("station")
    # A station missing from the sketch's result can have a count of up to twice the error bound.
    max_items_tracked = get_max_items_tracked(error_share / 2)
    top_k = call_function("approx_top_k", station, lit(size), lit(max_items_tracked))
    # The sketch returns nothing when there are no heavy hitters. Any station is then a valid
    # result, so pick one fallback per hash bucket to keep them distinct.
    hash_bucket = pmod(xxhash64(station), size)
    fallback_stations = [
        F.min(when(hash_bucket == bucket, station)) for bucket in range(size)
    ]
    daily_metrics = (
        routed_trips(parse_trips(topics.stream(input_topic)))
        .select("day", explode(array(*ROUTE)).alias("station"))
        .groupBy("day")
        .agg(
            count("*").alias("day_total"),
            top_k.alias("reported"),
            array(*fallback_stations).alias("stand_ins"),
        )
        .withColumn(
            "topStations", _pad_stations(col("reported"), col("stand_ins"), size)
        )
    )
    return _start_publishing(encode_metrics(daily_metrics, [metric]), topics, settings)


def _pad_stations(top_k: Column, fallback_stations: Column, size: int) -> Column:
    """Pad ``top_k`` up to ``size`` with fallback stations, each given a lower-bound count of 1."""
    padding = array_except(array_compact(fallback_stations), top_k["item"])
    rank_keys = concat(
        transform(top_k, lambda entry: rank_key(entry["count"], entry["item"])),
        transform(padding, lambda name: rank_key(lit(1).cast("bigint"), name)),
    )
    return build_top_station_list(rank_keys, size)


def _start_publishing(
    messages: DataFrame, topics: Topics, settings: StreamSettings
) -> StreamingQuery:
    return start(
        messages, settings, lambda batch: topics.publish(batch.rows, batch.commit_id)
    )
