"""Topics: append-only logs of keyed text messages, backed by files or Kafka.

Jobs publish rows of ``topic``, ``msg_key`` and ``msg_value``. The optional ``source`` and
``row_no`` columns record a message's origin, and ``source_no`` orders the sources. Reads return
each message with its origin and log metadata: ``partition_no``, ``log_offset`` and
``appended_at``.
"""

import re
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from spokeline.functions.clock import timestamp_literal
from spokeline.session import default_conf
from spokeline.sources.folders import Folder, StagedFolder, unique_name

_ORIGIN_TYPES = {"source": "STRING", "row_no": "BIGINT"}
_STORED_TYPES = {
    "partition_no": "BIGINT",
    "log_offset": "BIGINT",
    "appended_at": "TIMESTAMP_NTZ",
    "msg_key": "STRING",
    "msg_value": "STRING",
    **_ORIGIN_TYPES,
}
_TOPIC_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
# With one open file per topic, a task does not have to sort its messages by topic.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Moved or restored files keep their mtime, and Spark would skip any a week older than the newest.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Cap the micro-batch size so that a crash reprocesses at most one batch of a backlog.
_FILE_BATCH_LIMITS = {"maxBytesPerTrigger": str(256 << 30)}
_KAFKA_BATCH_LIMITS = {"maxOffsetsPerTrigger": str(10**9)}


class Topics(Protocol):
    """A topic storage backend bound to a Spark session."""

    spark: SparkSession

    def publish(self, messages: DataFrame, commit_id: str | None = None) -> None:
        """Append each message to its topic, or raise. ``commit_id`` identifies a retried write."""

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the topics."""

    def stream(self, *topics: str, bounded: bool = True) -> DataFrame:
        """Stream the topics from the earliest offset.

        If ``bounded``, micro-batches are size-limited and may contain any subset of a write.
        Otherwise per-trigger limits are ignored and each batch reads all available messages, so
        no earlier message is deferred to a later batch.
        """


class FileTopicStore:
    """A topic store backed by Parquet files in ``<root>/<topic>/<commit id>/``.

    Writes are atomic per topic, and a retry with the same commit ID is ignored. This gives
    streaming jobs exactly-once publishing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stream_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._root = Folder(spark, root)
        self._stream_options = dict(stream_options or {})

    def publish(self, messages: DataFrame, commit_id: str | None = None) -> None:
        """Append the messages, preserving the log metadata of any copied from another log."""
        commit_id = commit_id or unique_name("commit")
        with StagedFolder(self._root.child("_staging")) as staged:
            log_df = _with_log_metadata(messages, commit_id)
            with default_conf(messages.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                log_df.write.mode("append").partitionBy("topic").parquet(staged.path)
            targets = {
                name: self._folder(name.removeprefix("topic="))
                for name in staged.names()
            }
            for name, topic_folder in targets.items():
                staged.hand_over(name, topic_folder.child(commit_id))

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the topics. A missing topic is treated as empty."""
        # A glob pins the current commits. Spark would treat two scans of the directory as equal.
        logs = []
        for topic in topics:
            folder = self._folder(topic).create()
            commits_path = f"{folder.path}/[^_.]*" if folder.names() else folder.path
            logs.append(_read_topic_log(self.spark.read, topic, commits_path))
        return reduce(DataFrame.unionByName, logs)

    def stream(self, *topics: str, bounded: bool = True) -> DataFrame:
        """Stream the topics from the earliest offset."""
        reader = self.spark.readStream.options(
            **file_stream_options(self._stream_options, bounded)
        )
        logs = [
            _read_topic_log(reader, topic, self._folder(topic).create().path)
            for topic in topics
        ]
        return reduce(DataFrame.unionByName, logs)

    def _folder(self, topic: str) -> Folder:
        if not _TOPIC_NAME.fullmatch(topic):
            raise ValueError(f"not a topic name: {topic!r}")
        return self._root.child(topic)


def file_stream_options(overrides: Mapping[str, str], bounded: bool) -> dict[str, str]:
    """Build file source options that avoid skipping old files and cap batches if ``bounded``."""
    return {
        **_MAX_FILE_AGE_OPTIONS,
        **_with_batch_limit(overrides, _FILE_BATCH_LIMITS, bounded),
    }


def _with_batch_limit(
    options: Mapping[str, str], default_limits: Mapping[str, str], bounded: bool
) -> dict[str, str]:
    limits = {
        key: value
        for key, value in options.items()
        if key.lower().endswith("pertrigger")
    }
    other_options = {key: value for key, value in options.items() if key not in limits}
    return {**other_options, **(limits or default_limits)} if bounded else other_options


def _read_topic_log(
    reader: DataFrameReader | DataStreamReader, topic: str, path: str
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _STORED_TYPES.items())
    log_df = reader.load(path, "parquet", schema, recursiveFileLookup=True)
    return log_df.select(lit(topic).alias("topic"), "*")


def _with_log_metadata(messages: DataFrame, commit_id: str) -> DataFrame:
    """Conform messages to the log schema, filling missing columns with defaults.

    Each source in a write gets its own partition, with its row numbers as offsets. Partition
    numbers increase with ``source_no``, so log order matches publish order without a shuffle.
    """

    def column_or_default(name: str, default: Column) -> Column:
        return col(name) if name in messages.columns else default

    now = datetime.now(timezone.utc).replace(tzinfo=None)
    base_partition = shiftrightunsigned(xxhash64(lit(commit_id)), 2)
    source_hash = shiftrightunsigned(xxhash64(column_or_default("source", lit(""))), 2)
    defaults = {
        "partition_no": base_partition + column_or_default("source_no", source_hash),
        "log_offset": column_or_default("row_no", monotonically_increasing_id()),
        "appended_at": timestamp_literal(now.isoformat()),
    }
    columns = [
        column_or_default(name, defaults.get(name, lit(None))).cast(dtype).alias(name)
        for name, dtype in _STORED_TYPES.items()
    ]
    return messages.select("topic", *columns)


class KafkaTopicStore:
    """A topic store backed by Kafka. Requires Spark's ``spark-sql-kafka`` connector.

    Delivery is at-least-once: a retried write appends duplicate messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def publish(self, messages: DataFrame, commit_id: str | None = None) -> None:
        """Append the messages, by default waiting for all in-sync replicas to acknowledge."""
        options = {"kafka.acks": "all", "kafka.linger.ms": "5", **self._options}
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def read(self, *topics: str) -> DataFrame:
        """Read all messages currently in the topics."""
        return self._scan(self.spark.read, topics, bounded=False)

    def stream(self, *topics: str, bounded: bool = True) -> DataFrame:
        """Stream the topics from the earliest offset."""
        return self._scan(self.spark.readStream, topics, bounded)

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        topics: tuple[str, ...],
        bounded: bool,
    ) -> DataFrame:
        overrides = _with_batch_limit(self._options, _KAFKA_BATCH_LIMITS, bounded)
        options = {"startingOffsets": "earliest", "includeHeaders": "true", **overrides}
        records = (
            reader.format("kafka").options(**options, subscribe=",".join(topics)).load()
        )
        return from_kafka_records(records)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, storing origin columns as headers."""
    columns = ["topic", col("msg_key").alias("key"), col("msg_value").alias("value")]
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _ORIGIN_TYPES
        if name in messages.columns
    ]
    if headers:
        columns.append(array(*headers).alias("headers"))
    return messages.select(*columns)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, with ``appended_at`` in UTC."""

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return get(matches, 0)["value"].cast("string")

    since_epoch = unix_micros("timestamp") * expr("INTERVAL 1 MICROSECOND")
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("log_offset"),
        (timestamp_literal("1970-01-01") + since_epoch).alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        *[
            get_header(name).try_cast(dtype).alias(name)
            for name, dtype in _ORIGIN_TYPES.items()
        ],
    )
