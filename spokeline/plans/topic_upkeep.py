"""Topic auditing and repair. ``log_df`` holds messages as returned by ``Topics.read``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
)

from spokeline.functions.text import or_empty
from spokeline.operators.messages import parse_trips, rejected_messages
from spokeline.operators.metric_messages import ALL_METRICS, MetricTopic, encode_metrics
from spokeline.operators.metrics import daily_metrics
from spokeline.operators.ranking import latest_per_key
from spokeline.operators.running import running_max, with_running_aggregates
from spokeline.operators.trips import valid_trips
from spokeline.schemas import LOG_ORDER, MIRROR_TOPIC, TRIP_TOPIC
from spokeline.sources import catalog
from spokeline.sources.topics import Topics

_FALLBACK_KEY = r"\Arow-[0-9]+\z"
_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def quarantine(log_df: DataFrame, table: str) -> None:
    """Idempotently append a single topic's rejected messages and their reasons to ``table``."""
    catalog.append_new(rejected_messages(log_df), table, ["partition_no", "log_offset"])


def backfill_metrics(
    log_df: DataFrame, topic_store: Topics, metrics: Sequence[MetricTopic] = ALL_METRICS
) -> None:
    """Recompute the final daily metrics from the full trip log and publish them in one batch."""
    topic_store.publish(
        encode_metrics(daily_metrics(valid_trips(parse_trips(log_df))), metrics)
    )


def latest_per_trip(log_df: DataFrame) -> DataFrame:
    """Return the latest message for each key.

    Null and fallback keys do not identify a trip, so those messages are not deduplicated.
    """
    key = col("msg_key")
    has_trip_key = key.isNotNull() & ~key.rlike(_FALLBACK_KEY)
    latest_df = latest_per_key(log_df.filter(has_trip_key), ["msg_key"], LOG_ORDER)
    return latest_df.unionByName(log_df.filter(~has_trip_key))


def compact_topic(log_df: DataFrame, topic_store: Topics, target_topic: str) -> None:
    """Copy the latest message per trip to ``target_topic``, leaving the source unchanged."""
    topic_store.publish(latest_per_trip(log_df).withColumn("topic", lit(target_topic)))


def reconcile(
    log_df: DataFrame, topic1: str = TRIP_TOPIC, topic2: str = MIRROR_TOPIC
) -> DataFrame:
    """Return the key-value pairs whose message counts differ between the two topics."""
    topic = col("topic")
    return (
        log_df.filter(topic.isin(topic1, topic2))
        .groupBy("msg_key", "msg_value")
        .agg(
            count_if(topic == topic1).alias("topic1_count"),
            count_if(topic == topic2).alias("topic2_count"),
        )
        .filter(col("topic1_count") != col("topic2_count"))
    )


def missing_copies(
    log_df: DataFrame, topic1: str = TRIP_TOPIC, topic2: str = MIRROR_TOPIC
) -> DataFrame:
    """Return one message per key-value pair found in only one topic, addressed to the other.

    If both topics contain a pair, a count mismatch indicates a retry rather than data loss, so
    it is not copied.
    """
    missing_in_topic1 = col("topic1_count") == 0
    missing_in_topic2 = col("topic2_count") == 0
    target_topic = when(missing_in_topic1, topic1).otherwise(topic2).alias("topic")
    missing_df = reconcile(log_df, topic1, topic2).filter(
        missing_in_topic1 | missing_in_topic2
    )
    return missing_df.select(target_topic, "msg_key", "msg_value")


def repair_mirror(
    log_df: DataFrame,
    topic_store: Topics,
    topic1: str = TRIP_TOPIC,
    topic2: str = MIRROR_TOPIC,
) -> None:
    """Republish messages found in only one of the two topics to the other."""
    topic_store.publish(missing_copies(log_df, topic1, topic2))


def partition_summary(log_df: DataFrame) -> DataFrame:
    """Summarize each partition's size, offset and time ranges, and share of topic messages."""
    size_bytes = octet_length(or_empty("msg_key")) + octet_length(or_empty("msg_value"))
    partitions_df = log_df.groupBy("topic", "partition_no").agg(
        count("*").alias("message_count"),
        F.sum(size_bytes).alias("size_bytes"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.min("appended_at").alias("first_appended_at"),
        F.max("appended_at").alias("last_appended_at"),
    )
    topic_total = F.sum("message_count").over(Window.partitionBy("topic"))
    return partitions_df.withColumn("topic_share", col("message_count") / topic_total)


def offset_gaps(log_df: DataFrame) -> DataFrame:
    """Find the missing offset ranges between each partition's first and last message."""
    partition_cols = ["topic", "partition_no"]
    runs_df = with_running_aggregates(
        _offset_runs(log_df, partition_cols),
        partition_cols,
        ["first_offset"],
        {"previous_offset": running_max(col("last_offset")).before_row()},
    )
    missing_count = col("first_offset") - col("previous_offset") - 1
    return runs_df.filter(missing_count > 0).select(
        *partition_cols,
        (col("previous_offset") + 1).alias("first_missing"),
        (col("first_offset") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
    )


def _offset_runs(log_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Find runs of consecutive offsets, packed into 64-bit words to shuffle one bit per message."""
    offset, bits = col("log_offset"), col("bits")
    bit_position = pmod(offset, _WORD_BITS).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    bitmap_df = log_df.groupBy(
        *partition_cols, shiftright(offset, _WORD_SHIFT).alias("word")
    ).agg(bit_or(bit_mask).alias("bits"))

    def get_boundary_offsets(adjacent_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(bitwise_not(adjacent_bits))
        positions = sequence(lit(0), lit(_WORD_BITS - 1))
        boundary_positions = F.filter(
            positions, lambda pos: bit_get(boundary_bits, pos) == 1
        )
        return transform(boundary_positions, lambda pos: col("word") * _WORD_BITS + pos)

    runs = arrays_zip(
        get_boundary_offsets(shiftleft(bits, 1)),
        get_boundary_offsets(shiftrightunsigned(bits, 1)),
    )
    return bitmap_df.select(
        *partition_cols, inline(runs).alias("first_offset", "last_offset")
    )
