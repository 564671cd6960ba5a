"""Load, compact and upsert trip tables in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeline.functions.clock import parse_timestamp
from spokeline.functions.text import blank_to_null, is_not_blank
from spokeline.functions.trip_fields import four_digit_year
from spokeline.operators.trips import (
    ROUTE,
    is_timed_trip,
    timed_trips,
    total_duration,
    trip_count,
    valid_trips,
    with_start_timestamp,
    with_metric_inputs,
)
from spokeline.schemas import LOAD_ORDER
from spokeline.sources import catalog, table_rewrites
from spokeline.sources.catalog import DEFAULT_PROVIDER
from spokeline.sources.versioned_table import VersionedTable

_ROW_KEY_COLUMNS = ("load_id", "row_no")
_DATE_PARTITION_COLUMNS = ("trip_date",)


def typed_trips(raw_df: DataFrame) -> DataFrame:
    """Return timed trips with timestamps and numbers parsed and blank strings set to null."""

    def clean_strings(*fields: str) -> list:
        return [blank_to_null(col(field)).alias(field) for field in fields]

    return timed_trips(raw_df).select(
        *_ROW_KEY_COLUMNS,
        "trip_date",
        *clean_strings("trip_id"),
        col("started_at").alias("start_time"),
        parse_timestamp(col("end_time")).alias("end_time"),
        *clean_strings("bikeid"),
        "durationSec",
        *clean_strings(
            "from_station_id", "from_station_name", "to_station_id", "to_station_name"
        ),
        *clean_strings("usertype", "gender"),
        four_digit_year(col("birthyear")).cast("int").alias("birthyear"),
    )


def load_typed_table(
    raw_df: DataFrame,
    table: str,
    quarantine_table: str,
    provider: str = DEFAULT_PROVIDER,
) -> None:
    """Write timed trips to a typed, date-partitioned table and quarantine other rows unchanged.

    Existing rows are skipped, so the load is idempotent for both tables.
    """
    table_exists = raw_df.sparkSession.catalog.tableExists(table)
    load_filter = (
        catalog.build_range_filter(raw_df, "load_id") if table_exists else None
    )
    invalid_df = (
        with_start_timestamp(with_metric_inputs(raw_df))
        .filter(~is_timed_trip())
        .select(*raw_df.columns)
    )
    catalog.append_new(
        typed_trips(raw_df),
        table,
        _ROW_KEY_COLUMNS,
        _DATE_PARTITION_COLUMNS,
        provider,
        load_filter,
    )
    catalog.append_new(
        invalid_df, quarantine_table, _ROW_KEY_COLUMNS, (), provider, load_filter
    )


def load_raw_table(
    raw_df: DataFrame, table: str, provider: str = DEFAULT_PROVIDER
) -> None:
    """Append raw rows without validation, skipping those already in the table."""
    catalog.append_new(raw_df, table, _ROW_KEY_COLUMNS, provider=provider)


def append_by_date(
    raw_df: DataFrame, table: str, provider: str = DEFAULT_PROVIDER
) -> None:
    """Append timed trips, with all input columns and their duration, to a date-partitioned table."""
    trips_df = timed_trips(raw_df).select(*raw_df.columns, "durationSec", "trip_date")
    spark = raw_df.sparkSession
    schema_ddl = trips_df.schema.toNullable().toDDL()
    catalog.create_table(
        spark,
        table,
        schema_ddl,
        _DATE_PARTITION_COLUMNS,
        exist_ok=True,
        provider=provider,
    )
    catalog.append(trips_df, table, _DATE_PARTITION_COLUMNS)


def compact_by_date(
    spark: SparkSession,
    table: str,
    target_bytes: int = table_rewrites.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files of a trips table and return totals and file counts per date."""
    file_counts_df = table_rewrites.compact(spark, table, "trip_date", target_bytes)
    totals_df = (
        spark.table(table).groupBy("trip_date").agg(trip_count(), total_duration())
    )
    return totals_df.join(file_counts_df, "trip_date")


def upsert_trips(
    raw_df: DataFrame, table: str, provider: str = DEFAULT_PROVIDER
) -> int:
    """Upsert raw rows into a table that holds the latest valid record for each trip ID.

    Only new and updated trips are written, and the commit is atomic. Returns the table's new
    version number.
    """
    trips_df = valid_trips(raw_df).filter(is_not_blank("trip_id"))
    trips_df = trips_df.select("trip_id", *LOAD_ORDER, "day", "durationSec", *ROUTE)
    schema_ddl = trips_df.schema.toNullable().toDDL()
    target_table = VersionedTable.ensure(
        raw_df.sparkSession, table, schema_ddl, "trip_id", provider=provider
    )
    return target_table.merge(trips_df, LOAD_ORDER)
