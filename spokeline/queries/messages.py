"""Batch jobs that publish to topics or analyze their stored logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from spokeline.operators.messages import decode_trips
from spokeline.operators.metric_messages import ALL_METRICS
from spokeline.plans import topic_history, topic_upkeep
from spokeline.plans.ingest import publish_trips
from spokeline.queries.workspace import Workspace
from spokeline.schemas import MIRROR_TOPIC, TRIP_TOPIC
from spokeline.sources.datasets import message_log, raw_trips, trip_topic_log


def encode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw rows to the trip topic as keyed JSON and return the messages."""
    topics = Workspace(spark).topics
    raw_df = raw_trips(spark, data_dir).withColumnRenamed("load_id", "source")
    publish_trips(raw_df, topics, [TRIP_TOPIC])
    return topics.read(TRIP_TOPIC).select(
        col("source").cast("bigint").alias("load_id"),
        "row_no",
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
    )


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize the trip topic into typed trips, dropping malformed messages."""
    return decode_trips(trip_topic_log(spark, data_dir))


def quarantine_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages excluded from every metric for later repair, and return the table."""
    table = Workspace(spark).table("quarantined_messages")
    topic_upkeep.quarantine(trip_topic_log(spark, data_dir), table)
    return spark.table(table)


def backfill_metric_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four metric topics and return their messages with payload fields as columns."""
    topics = Workspace(spark).topics
    topic_upkeep.backfill_metrics(trip_topic_log(spark, data_dir), topics)
    field_types = {
        name: dtype for metric in ALL_METRICS for name, dtype in metric.members.items()
    }
    payload = from_json("msg_value", ", ".join(map(" ".join, field_types.items())))
    return topics.read(*[metric.name for metric in ALL_METRICS]).select(
        "topic",
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        *[payload[name].alias(name) for name in field_types],
    )


def compact_trip_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compacted copy of the trip topic with only the latest message per trip."""
    topics = Workspace(spark).topics
    compacted_topic = f"{TRIP_TOPIC}-compacted"
    topic_upkeep.compact_topic(trip_topic_log(spark, data_dir), topics, compacted_topic)
    return topics.read(compacted_topic).select(
        "partition_no", "log_offset", "msg_key", "msg_value"
    )


def reconcile_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that are missing or duplicated in either of the two trip topics."""
    return topic_upkeep.reconcile(message_log(spark, data_dir))


def repair_trip_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return messages that are in one trip topic but missing from the other."""
    topics = Workspace(spark).topics
    topic_upkeep.repair_mirror(message_log(spark, data_dir), topics)
    return topics.read(TRIP_TOPIC, MIRROR_TOPIC).select("topic", "msg_key", "msg_value")


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize partition sizes and skew for each topic."""
    return topic_upkeep.partition_summary(message_log(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the stored logs."""
    return topic_upkeep.offset_gaps(message_log(spark, data_dir))


def daily_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-message changelog of the running daily count and average."""
    return topic_history.totals_changelog(trip_topic_log(spark, data_dir))


def top_start_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in each day's top start station."""
    return topic_history.top_start_station_changes(trip_topic_log(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of each day's trip messages to show when its metrics become final."""
    return topic_history.late_arrivals(trip_topic_log(spark, data_dir))
