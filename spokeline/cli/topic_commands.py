"""Streaming and batch commands that read the trip topics."""

import math
from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession

from spokeline.cli import options
from spokeline.operators.metric_messages import get_latest_metrics
from spokeline.operators.metrics import TOP_STATIONS
from spokeline.plans import topic_upkeep
from spokeline.schemas import MIRROR_TOPIC, TRIP_TOPIC
from spokeline.streaming import bikes, stations
from spokeline.streaming.daily_metrics import start_daily_metrics
from spokeline.streaming.distinct_totals import start_distinct_totals
from spokeline.streaming.landing import start_landing
from spokeline.streaming.mirror import MirrorMonitor

_PUBLISHING_JOBS = {
    "distinct-totals": start_distinct_totals,
    "estimated-stations": stations.start_estimated_stations,
    "sliding-hour": stations.start_sliding_hour,
}
_TABLE_JOBS = {
    "bike-positions": bikes.start_bike_positions,
    "bike-sessions": bikes.start_bike_sessions,
    "station-tally": stations.start_station_tally,
    "trips": start_landing,
}


def register(subparsers: options.Subparsers) -> None:
    """Register the topic subcommands."""
    read_options = (options.add_topics, _add_input_topic_option)
    stream_options = (*read_options, options.add_stream)

    parser = options.add_command(
        subparsers, metrics, *stream_options, options.add_metrics
    )
    parser.add_argument(
        "--top", type=int, default=TOP_STATIONS, help="stations to list per day"
    )
    options.add_command(
        subparsers,
        show_metrics,
        options.add_topics,
        options.add_metrics,
        options.add_output,
    )
    options.add_command(subparsers, backfill, *read_options, options.add_metrics)
    options.add_command(subparsers, quarantine, *read_options, options.add_table)
    options.add_command(subparsers, compact_topic, *read_options).add_argument(
        "target_topic"
    )
    options.add_command(subparsers, publish, *stream_options).add_argument(
        "job", choices=_PUBLISHING_JOBS
    )

    parser = options.add_command(
        subparsers, maintain, *stream_options, options.add_format
    )
    parser.add_argument("job", choices=_TABLE_JOBS)
    options.add_table(parser)

    options.add_command(subparsers, repair_mirror, *read_options, _add_mirror)
    parser = options.add_command(
        subparsers, watch_mirror, *stream_options, _add_mirror, options.add_table
    )
    parser.add_argument(
        "--max-lag",
        type=float,
        default=math.inf,
        help="seconds to wait for a lagging topic",
    )
    parser.add_argument(
        "--finish",
        action="store_true",
        help="the topics have ended: judge the last messages too",
    )


def metrics(spark: SparkSession, arguments: Namespace) -> None:
    """Stream updates of the running daily metrics to their topics."""
    start_daily_metrics(
        options.topics(spark, arguments),
        options.stream(arguments),
        arguments.input_topic,
        options.metrics(arguments),
        arguments.top,
    ).awaitTermination()


def show_metrics(spark: SparkSession, arguments: Namespace) -> None:
    """Read each day's latest values from the metric topics."""
    selected_metrics = options.metrics(arguments)
    messages_df = options.topics(spark, arguments).read(
        *[metric.name for metric in selected_metrics]
    )
    options.output_result(
        get_latest_metrics(messages_df, selected_metrics).orderBy("day"), arguments
    )


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill the daily metric topics from the entire trip topic in one batch."""
    topic_store = options.topics(spark, arguments)
    messages_df = topic_store.read(arguments.input_topic)
    topic_upkeep.backfill_metrics(messages_df, topic_store, options.metrics(arguments))


def quarantine(spark: SparkSession, arguments: Namespace) -> None:
    """Quarantine messages excluded from all metrics, with the rejection reason for each."""
    messages_df = options.topics(spark, arguments).read(arguments.input_topic)
    topic_upkeep.quarantine(messages_df, arguments.table)


def compact_topic(spark: SparkSession, arguments: Namespace) -> None:
    """Copy the latest message per trip to another topic."""
    topic_store = options.topics(spark, arguments)
    topic_upkeep.compact_topic(
        topic_store.read(arguments.input_topic), topic_store, arguments.target_topic
    )


def repair_mirror(spark: SparkSession, arguments: Namespace) -> None:
    """Reconcile the two trip topics by republishing the messages missing from each."""
    topic_store = options.topics(spark, arguments)
    topic_names = (arguments.input_topic, arguments.mirror)
    topic_upkeep.repair_mirror(
        topic_store.read(*topic_names), topic_store, *topic_names
    )


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Run the selected streaming aggregation and publish its results to its topic."""
    topic_store = options.topics(spark, arguments)
    stream_settings = options.stream(arguments)
    _PUBLISHING_JOBS[arguments.job](
        topic_store, stream_settings, arguments.input_topic
    ).awaitTermination()


def maintain(spark: SparkSession, arguments: Namespace) -> None:
    """Stream updates from the trip topic to a catalog table; --format applies only to "trips"."""
    topic_store = options.topics(spark, arguments)
    stream_settings = options.stream(arguments)
    start_job = _TABLE_JOBS[arguments.job]
    if start_job is start_landing:
        start_job = partial(start_landing, provider=arguments.format)
    start_job(
        topic_store, stream_settings, arguments.table, arguments.input_topic
    ).awaitTermination()


def watch_mirror(spark: SparkSession, arguments: Namespace) -> None:
    """Record an alert for each message that is not mirrored on the other topic in time."""
    monitor = MirrorMonitor(
        options.topics(spark, arguments),
        options.stream(arguments),
        arguments.table,
        (arguments.input_topic, arguments.mirror),
        max_lag_sec=arguments.max_lag,
    )
    monitor.start().awaitTermination()
    if arguments.finish:
        monitor.finish()


def _add_input_topic_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input-topic", default=TRIP_TOPIC, help="default: %(default)s"
    )


def _add_mirror(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mirror", default=MIRROR_TOPIC, help="its copy (default: %(default)s)"
    )
