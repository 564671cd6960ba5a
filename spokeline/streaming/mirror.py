"""Alerts for messages that are not mirrored to the other trip topic within a time tolerance.

A stream-stream join would explode quadratically on heavily duplicated messages. Instead, messages
are bucketed into time slots as long as the tolerance, keeping only the min and max timestamp per
content fingerprint, slot and topic. That is enough to check every message without a pairwise join.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokeline.functions.clock import MICROSECONDS_PER_SECOND, to_microseconds
from spokeline.functions.text import FINGERPRINT_TYPE, fingerprint
from spokeline.operators.lookup import join_lookup
from spokeline.schemas import MIRROR_TOPIC, TRIP_TOPIC
from spokeline.sources.keyed_table import KeyedTable
from spokeline.sources.scratch import materialize_observed, scratch_scope
from spokeline.sources.topics import Topics
from spokeline.streaming.runner import Batch, StreamSettings, start

MIRROR_TOLERANCE_SEC = 60

_MESSAGE_KEYS = ("topic", "partition_no", "log_offset")
_ALERTS_SCHEMA = (
    "topic STRING, partition_no BIGINT, log_offset BIGINT, appended_at TIMESTAMP_NTZ, "
    "msg_key STRING"
)
_RECENT_MESSAGES_SCHEMA = (
    f"{_ALERTS_SCHEMA}, content {FINGERPRINT_TYPE}, time BIGINT, is_judged BOOLEAN"
)


class MirrorMonitor:
    """Monitors two topics for unmirrored messages and exposes the alerts as ``table``.

    Writes to each topic must be ordered by ``appended_at``; one topic may lag behind the other.
    By default the monitor waits for the slower topic. With ``max_lag_sec`` it stops waiting once
    the lag exceeds that limit, so an idle topic also triggers alerts.
    """

    def __init__(
        self,
        topics: Topics,
        settings: StreamSettings,
        table: str,
        topic_names: tuple[str, str] = (TRIP_TOPIC, MIRROR_TOPIC),
        tolerance_sec: int = MIRROR_TOLERANCE_SEC,
        max_lag_sec: float = math.inf,
    ):
        spark = topics.spark
        self._topics = topics
        self._settings = settings
        self._topic_names = topic_names
        self._tolerance = tolerance_sec * MICROSECONDS_PER_SECOND
        self._max_lag = max_lag_sec * MICROSECONDS_PER_SECOND
        self._alerts = KeyedTable(
            spark, settings.folder("alerts"), _ALERTS_SCHEMA, _MESSAGE_KEYS, table
        )
        self._recent = KeyedTable(
            spark, settings.folder("recent"), _RECENT_MESSAGES_SCHEMA, _MESSAGE_KEYS
        )

    def start(self) -> StreamingQuery:
        """Start the query, checking each message once both topics pass its mirroring deadline."""
        # Files within a write are not ordered by time, so a batch must contain complete writes.
        messages = self._topics.stream(*self._topic_names, bounded=False)
        return start(messages, self._settings, self._advance)

    def finish(self) -> None:
        """Signal the end of input on both topics and check all pending messages."""
        last_batch_id = self._recent.last_batch_id()
        if last_batch_id is not None:
            with scratch_scope():
                alerts = self._unmirrored(self._recent.read()).filter(~col("is_judged"))
                self._alerts.upsert(alerts, 2 * last_batch_id + 1)

    def _advance(self, batch: Batch) -> None:
        timestamp = col("time")
        recent_messages = self._recent.read(before=batch.id)
        new_messages = batch.rows.withColumns(
            {
                "content": fingerprint(col("msg_key"), col("msg_value")),
                "time": to_microseconds(col("appended_at")),
                "is_judged": lit(False),
            }
        )
        messages, max_timestamps = materialize_observed(
            new_messages.select(*recent_messages.columns).unionByName(recent_messages),
            first=F.max(when(self._on_first_topic(), timestamp)),
            second=F.max(when(~self._on_first_topic(), timestamp)),
        )
        lagging_ts, leading_ts = sorted(
            max_ts or 0 for max_ts in max_timestamps.values()
        )
        watermark = int(max(lagging_ts, leading_ts - self._max_lag)) - self._tolerance

        is_due = ~col("is_judged") & (timestamp < watermark)
        # Use even batch ids, reserving the odd ones so that ``finish`` can write after any batch.
        self._alerts.upsert(self._unmirrored(messages).filter(is_due), 2 * batch.id)
        retained_messages = messages.filter(timestamp >= watermark - self._tolerance)
        self._recent.replace(
            retained_messages.withColumn("is_judged", timestamp < watermark), batch.id
        )

    def _unmirrored(self, messages: DataFrame) -> DataFrame:
        """Return rows of ``messages`` with no match from the other topic within the tolerance."""
        timestamp = col("time")
        is_first_topic = self._on_first_topic()
        slotted_messages = messages.withColumn(
            "slot", timestamp - timestamp % self._tolerance
        )

        def get_time_bounds(topic_filter: Column) -> Column:
            topic_ts = when(topic_filter, timestamp)
            return struct(
                F.min(topic_ts).alias("earliest"), F.max(topic_ts).alias("latest")
            )

        def get_adjacent_timestamps(side: str) -> Column:
            """Return a topic's last timestamp in the previous slot and its first in the next."""
            slot_window = Window.partitionBy("content").orderBy("slot")
            previous_ts = lag(f"{side}.latest")
            next_ts = lead(f"{side}.earliest")
            return array(previous_ts.over(slot_window), next_ts.over(slot_window))

        missing_in_first = isnull("first.latest")
        missing_in_second = isnull("second.latest")
        single_topic_slots = (
            slotted_messages.groupBy("content", "slot")
            .agg(
                get_time_bounds(is_first_topic).alias("first"),
                get_time_bounds(~is_first_topic).alias("second"),
            )
            .withColumn(
                "nearest",
                when(missing_in_first, get_adjacent_timestamps("first")).otherwise(
                    get_adjacent_timestamps("second")
                ),
            )
            .filter(missing_in_first | missing_in_second)
            .select("content", "slot", array_compact("nearest").alias("nearest"))
        )
        is_mirrored = exists(
            "nearest", lambda other_ts: F.abs(other_ts - timestamp) <= self._tolerance
        )
        return join_lookup(
            slotted_messages, single_topic_slots, ["content", "slot"]
        ).filter(~is_mirrored)

    def _on_first_topic(self) -> Column:
        return col("topic") == self._topic_names[0]
