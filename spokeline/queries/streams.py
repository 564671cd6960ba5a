"""Replay the stored logs through the streaming jobs, with one restart mid-replay.

Each query returns the job's output as a downstream consumer would see it after the replay.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spokeline.operators.metric_messages import (
    ALL_METRICS,
    BUSIEST_STATIONS,
    DAILY_TOTALS,
    TOP_START_STATION,
    MetricTopic,
    get_latest_metrics,
    explode_top_stations,
)
from spokeline.queries.workspace import Workspace
from spokeline.schemas import MIRROR_TOPIC, TRIP_TOPIC
from spokeline.sources.datasets import message_log, trip_topic_log
from spokeline.streaming import bikes, stations
from spokeline.streaming.daily_metrics import start_daily_metrics
from spokeline.streaming.distinct_totals import DISTINCT_TOTALS, start_distinct_totals
from spokeline.streaming.landing import start_landing
from spokeline.streaming.mirror import MirrorMonitor

_StartJob = Callable[..., StreamingQuery]


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published values of all four running metrics for each day."""
    return _run_metrics_stream(spark, data_dir, ALL_METRICS)


def stream_metrics_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the running metrics after the initial run and after the resumed run."""
    workspace = Workspace(spark)
    start_query = partial(start_daily_metrics, workspace.topics, workspace.stream)
    snapshots = [
        _read_published_metrics(workspace, ALL_METRICS).select(
            lit(run_no).cast("bigint").alias("run_no"), "*"
        )
        for run_no in workspace.runs(trip_topic_log(spark, data_dir), start_query)
    ]
    return reduce(DataFrame.unionByName, snapshots)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the running average duration and trip count per day."""
    return _run_metrics_stream(spark, data_dir, DAILY_TOTALS)


def stream_top_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the running top start station per day."""
    metrics_df = _run_metrics_stream(spark, data_dir, [TOP_START_STATION])
    return metrics_df.withColumnRenamed("topStartTripCount", "tripCount")


def stream_top_three_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the running top three stations by traffic per day."""
    return explode_top_stations(
        _run_metrics_stream(spark, data_dir, [BUSIEST_STATIONS])
    )


def stream_approx_top_three_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's three busiest stations using fixed-size state per day."""
    workspace = _replay_stream(spark, data_dir, stations.start_estimated_stations)
    metrics_df = _read_published_metrics(workspace, [stations.ESTIMATED_STATIONS])
    return explode_top_stations(metrics_df).withColumnRenamed("count", "count_estimate")


def stream_distinct_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily totals without double-counting resent or corrected trips."""
    return _read_published_metrics(
        _replay_stream(spark, data_dir, start_distinct_totals), DISTINCT_TOTALS
    )


def stream_station_sliding_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station in one-hour event-time windows sliding every 15 minutes."""
    workspace = _replay_stream(spark, data_dir, stations.start_sliding_hour)
    return stations.current_sliding_hours(
        workspace.topics.read(stations.SLIDING_HOUR_TOPIC)
    )


def stream_station_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming output table of traffic per station and day."""
    return _run_table_stream(
        spark, data_dir, stations.start_station_tally, "station_tally"
    )


def stream_trips_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid trip message to a catalog table exactly once and return the table."""
    return _run_table_stream(spark, data_dir, start_landing, "trips")


def stream_bike_last_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming output table of each bike's last known station."""
    return _run_table_stream(
        spark, data_dir, bikes.start_bike_positions, "bike_positions"
    )


def stream_bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming output table of each bike's sessions of continuous use."""
    return _run_table_stream(
        spark, data_dir, bikes.start_bike_sessions, "bike_sessions"
    )


def stream_unmirrored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for messages with no match on the other trip topic within one minute."""
    workspace = Workspace(spark)
    table = workspace.table("unmirrored_messages")
    monitor = MirrorMonitor(workspace.topics, workspace.stream, table)
    log_df = message_log(spark, data_dir).filter(
        col("topic").isin(TRIP_TOPIC, MIRROR_TOPIC)
    )
    workspace.replay(log_df, monitor.start)
    monitor.finish()
    return spark.table(table)


def _run_metrics_stream(
    spark: SparkSession, data_dir: str, metrics: Sequence[MetricTopic]
) -> DataFrame:
    workspace = _replay_stream(
        spark, data_dir, partial(start_daily_metrics, metrics=metrics)
    )
    return _read_published_metrics(workspace, metrics)


def _replay_stream(
    spark: SparkSession, data_dir: str, start_job: _StartJob
) -> Workspace:
    workspace = Workspace(spark)
    start_query = partial(start_job, workspace.topics, workspace.stream)
    workspace.replay(trip_topic_log(spark, data_dir), start_query)
    return workspace


def _run_table_stream(
    spark: SparkSession, data_dir: str, start_job: _StartJob, name: str
) -> DataFrame:
    workspace = Workspace(spark)
    table = workspace.table(name)
    start_query = partial(start_job, workspace.topics, workspace.stream, table)
    workspace.replay(trip_topic_log(spark, data_dir), start_query)
    return spark.table(table)


def _read_published_metrics(
    workspace: Workspace, metrics: Sequence[MetricTopic]
) -> DataFrame:
    return get_latest_metrics(
        workspace.topics.read(*[metric.name for metric in metrics]), metrics
    )
