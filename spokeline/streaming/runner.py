"""Helpers for starting streaming jobs. None sets a Spark watermark, so late trips always count."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeline.executors import make_arrow_udf
from spokeline.session import default_conf, local_defaults
from spokeline.sources.keyed_table import KeyedTable
from spokeline.sources.scratch import scratch_scope

_STATE_STORE = "spark.sql.streaming.stateStore"

# State never expires, so it is kept on disk and not on the executors' heap.
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """State directory and trigger interval for a streaming job.

    A job restarted with the same ``state_dir`` resumes from its checkpoint; a different query
    needs a new directory. With an ``interval`` such as ``"30 seconds"`` the job runs until stopped.
    Without one it processes the available data and terminates.
    """

    state_dir: str
    interval: str | None = None

    def folder(self, name: str) -> str:
        """Return the path of the subdirectory ``name`` under ``state_dir``."""
        return f"{self.state_dir}/{name}"


@dataclass(frozen=True)
class Batch:
    """A micro-batch. When replayed after a failure, it has the same rows and ids."""

    rows: DataFrame
    id: int
    commit_id: str


def current_batch_id() -> Column:
    """Return the id of the micro-batch that reads a row. Unlike the wall clock, it is monotonic."""
    return make_arrow_udf(_batch_ids, "BIGINT")(lit(True))


def _batch_ids(rows: pa.Array) -> pa.Array:
    return pa.repeat(
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
    )


def build_stream_writer(rows: DataFrame, settings: StreamSettings) -> DataStreamWriter:
    """Build a stream writer with the job's checkpoint location and trigger."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    checkpoint_dir = settings.folder("checkpoint")
    return rows.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def start(
    rows: DataFrame, settings: StreamSettings, batch_handler: Callable[[Batch], object]
) -> StreamingQuery:
    """Pass each batch of new or updated rows to ``batch_handler``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id:012d}"))

    spark = rows.sparkSession
    with default_conf(spark, {**_ROCKSDB_STATE_CONFIG, **local_defaults(spark)}):
        return (
            build_stream_writer(rows, settings)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def start_upserts(
    rows: DataFrame, settings: StreamSettings, table: KeyedTable
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the changed rows."""
    return start(rows, settings, lambda batch: table.upsert(batch.rows, batch.id))
