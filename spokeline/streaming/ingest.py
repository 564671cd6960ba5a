"""Streaming ingestion of trip files, and the end-to-end pipeline from files to metrics."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeline.operators.metric_messages import ALL_METRICS, MetricTopic
from spokeline.plans.ingest import (
    FULL_LOAD,
    LoaderSettings,
    LoadReport,
    ingest_files,
    send_files,
)
from spokeline.plans.trip_files import conform_files, report_hidden
from spokeline.sources.csv_lines import read_lines
from spokeline.sources.keyed_table import KeyedTable
from spokeline.sources.topics import Topics, file_stream_options
from spokeline.streaming.daily_metrics import start_daily_metrics
from spokeline.streaming.runner import Batch, StreamSettings, start


def start_ingest(
    path: str,
    topics: Topics,
    settings: StreamSettings,
    loader: LoaderSettings = FULL_LOAD,
) -> StreamingQuery:
    """Ingest each file that arrives under ``path`` exactly once, even across restarts.

    Files must be delivered by an atomic rename. A file that cannot be loaded is logged and
    recorded in ``rejected_files`` without failing the job.
    """
    rejected_table = rejected_files(topics.spark, settings)

    def ingest_batch(batch: Batch) -> None:
        files = conform_files(batch.rows, loader.dialect)
        if send_files(files, topics, loader, batch.commit_id).rejected:
            rejected_table.upsert(files.rejected, batch.id)

    report_hidden(topics.spark, path)
    # A batch size limit could split the parts of one file across batches.
    reader = topics.spark.readStream.options(**file_stream_options({}, bounded=False))
    return start(read_lines(reader, path), settings, ingest_batch)


def rejected_files(spark: SparkSession, settings: StreamSettings) -> KeyedTable:
    """Return the table of rejected files and rejection reasons for the job with ``settings``."""
    schema = "file STRING, status STRING, header_columns BIGINT"
    return KeyedTable(spark, settings.folder("rejected_files"), schema, ["file"])


def load_then_start_metrics(
    path: str,
    topics: Topics,
    settings: StreamSettings,
    loader: LoaderSettings = FULL_LOAD,
    metrics: Sequence[MetricTopic] = ALL_METRICS,
) -> tuple[LoadReport, StreamingQuery]:
    """Batch load the files into the trip topics, then start the daily metrics stream."""
    report = ingest_files(path, topics, loader)
    return report, start_daily_metrics(topics, settings, loader.topic_names[0], metrics)
