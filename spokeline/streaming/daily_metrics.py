"""Streaming daily metrics: read the trip topic and write one changelog topic per metric."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    least,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokeline.operators.messages import parse_trips
from spokeline.operators.metric_messages import ALL_METRICS, MetricTopic, encode_metrics
from spokeline.operators.metrics import (
    DAILY_METRICS_SCHEMA,
    TOP_STATIONS,
    CountKind,
    build_metrics_from_counts,
    build_top_station_list,
    tally,
)
from spokeline.operators.ranking import rank_key
from spokeline.operators.trips import valid_trips
from spokeline.schemas import TRIP_TOPIC
from spokeline.sources.keyed_table import KeyedTable
from spokeline.sources.topics import Topics
from spokeline.streaming.runner import Batch, StreamSettings, start


def start_daily_metrics(
    topics: Topics,
    settings: StreamSettings,
    input_topic: str = TRIP_TOPIC,
    metrics: Sequence[MetricTopic] = ALL_METRICS,
    size: int = TOP_STATIONS,
) -> StreamingQuery:
    """Publish ``metrics`` for every day that receives a valid trip, however late it arrives.

    Messages are decoded once and feed a single stateful aggregation for all selected metrics.
    Spark cannot rank a streaming aggregate, so each batch ranks the updated counts together with
    each day's previous top stations. This is exact because counts only increase: a station
    outside the top N cannot enter it unless its count changes.
    """
    count_kinds = [
        kind for kind in CountKind if any(metric.tally is kind for metric in metrics)
    ]
    published_table = KeyedTable(
        topics.spark, settings.folder("published"), DAILY_METRICS_SCHEMA, ["day"]
    )

    def publish_batch(batch: Batch) -> None:
        daily_metrics = build_metrics_from_counts(batch.rows, size)
        if count_kinds != [CountKind.TRIPS]:
            daily_metrics = _merge_previous_top_stations(
                daily_metrics, published_table.read(before=batch.id), size
            )
            daily_metrics = published_table.upsert(daily_metrics, batch.id)
        topics.publish(encode_metrics(daily_metrics, metrics), batch.commit_id)

    trips = valid_trips(parse_trips(topics.stream(input_topic)))
    return start(tally(trips, count_kinds), settings, publish_batch)


def _merge_previous_top_stations(
    updated_metrics: DataFrame, previous_metrics: DataFrame, size: int
) -> DataFrame:
    """For each updated day, merge this batch's top stations with the previous ones and re-rank."""
    current, previous = col("now"), col("before")
    joined_metrics = updated_metrics.select("day", struct("*").alias("now")).join(
        previous_metrics.select("day", struct("*").alias("before")), "day", "left"
    )

    def get_top_start_rank_key(day_metrics: Column) -> Column:
        count = day_metrics["topStartTripCount"]
        return when(count.isNotNull(), rank_key(count, day_metrics["topStartStation"]))

    def get_station_rank_keys(day_metrics: Column) -> Column:
        top_stations = coalesce(day_metrics["topStations"], array())
        return transform(
            top_stations, lambda entry: rank_key(entry["count"], entry["station"])
        )

    top_start_station = least(
        get_top_start_rank_key(current), get_top_start_rank_key(previous)
    )
    unchanged_stations = F.filter(
        get_station_rank_keys(previous),
        lambda key: ~array_contains(
            get_station_rank_keys(current)["name"], key["name"]
        ),
    )
    return joined_metrics.select(
        "day",
        "now.avgTripDurationSec",
        "now.tripCount",
        top_start_station["name"].alias("topStartStation"),
        top_start_station["count"].alias("topStartTripCount"),
        build_top_station_list(
            concat(get_station_rank_keys(current), unchanged_stations), size
        ).alias("topStations"),
    )
