"""Readers for the input tables, each a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeline import schemas
from spokeline.sources import catalog
from spokeline.sources.folders import Folder

_COLUMNS = {
    "raw_trips": schemas.RAW_TRIPS_SCHEMA,
    "trip_messages": schemas.MESSAGE_LOG_SCHEMA,
    "trip_file_lines": schemas.FILE_LINES_SCHEMA,
    "customer_accounts": schemas.CUSTOMERS_SCHEMA,
    "customer_edits": schemas.CUSTOMER_EDITS_SCHEMA,
}


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trips as unvalidated string fields."""
    return _read(spark, data_dir, "raw_trips")


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log for all topics, one row per message."""
    return _read(spark, data_dir, "trip_messages")


def trip_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log for the trip topic, which feeds the metrics."""
    return message_log(spark, data_dir).filter(col("topic") == schemas.TRIP_TOPIC)


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered trip files, one row per CSV record."""
    return _read(spark, data_dir, "trip_file_lines")


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source records for the customer table."""
    return _read(spark, data_dir, "customer_accounts")


def customer_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending upserts and deletes for the customer table."""
    return _read(spark, data_dir, "customer_edits")


def register_tables(spark: SparkSession, data_dir: str, schema: str) -> None:
    """Register each existing input table as the view ``schema.name``, without copying data."""
    catalog.create_schema(spark, schema)
    for name in _COLUMNS:
        folder = Folder(spark, _path(data_dir, name))
        if folder.exists():
            view = catalog.identifier(f"{schema}.{name}")
            quoted_path = catalog.quoted(folder.path)
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{quoted_path}"
            )


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_COLUMNS[name]).parquet(_path(data_dir, name))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
