"""Run the catalog table jobs over the trip and customer datasets."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, count_distinct, lit, trunc

from spokeline.plans import customers, metrics_table, trip_tables
from spokeline.plans.table_profile import profile_columns
from spokeline.queries.workspace import Workspace, split_by_time
from spokeline.schemas import TRIP_FIELDS
from spokeline.sources import catalog, table_rewrites
from spokeline.sources.datasets import (
    customer_accounts,
    customer_edits,
    raw_trips,
    register_tables,
)
from spokeline.sources.sql_scripts import run_sql
from spokeline.sources.versioned_table import VersionedTable

# Cutoff dates that split the input into an initial batch and an incremental batch.
LATER_LOADS_FROM = "2024-12-01"
LATER_EDITS_FROM = "2024-11-15"
RETAINED_VERSIONS = 2

_KEY_AUDIT_SQL = """
    SELECT 'customer_accounts' AS table_name, count(*) AS row_count,
           count(DISTINCT customer_id) AS distinct_ids, count_if(customer_id IS NULL) AS null_ids
    FROM {schema}.customer_accounts
    UNION ALL
    SELECT 'raw_trips', count(*), count(DISTINCT trip_id), count_if(trip_id IS NULL)
    FROM {schema}.raw_trips
"""
_CUSTOMER_SCRIPT = """
    CREATE SCHEMA IF NOT EXISTS {schema};
    CREATE TABLE {schema}.customers (
        customer_id BIGINT, first_name VARCHAR, last_name VARCHAR, email VARCHAR
    );
    INSERT INTO {schema}.customers
    SELECT customer_id, first_name, last_name, email FROM {schema}.customer_accounts;
"""


def run_catalog_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit customer and trip ID uniqueness in SQL and save the result as a table."""
    workspace = Workspace(spark)
    register_tables(spark, data_dir, workspace.schema)
    statement = _KEY_AUDIT_SQL.format(schema=catalog.identifier(workspace.schema))
    return run_sql(spark, [statement], into=workspace.table("key_audit"))


def customer_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the customer table, then read it back from the catalog."""
    table = Workspace(spark).table("customers")
    customers.load_table(customer_accounts(spark, data_dir), table)
    return spark.table(table)


def customer_table_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the customer table with a SQL script, then profile its columns."""
    workspace = Workspace(spark)
    register_tables(spark, data_dir, workspace.schema)
    run_sql(
        spark, [_CUSTOMER_SCRIPT.format(schema=catalog.identifier(workspace.schema))]
    )
    return profile_columns(spark, workspace.table("customers"))


def customer_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending edits into the customer table and return the result."""
    table = _load_and_merge_customers(spark, data_dir, customer_edits(spark, data_dir))
    return spark.table(table.name)


def customer_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use time travel to read the customer table as of the initial load and each of two merges."""
    table = _build_customer_history(spark, data_dir)
    return _union_versions(
        {version: table.read(version) for version in table.versions()}
    )


def customer_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table's change feed (inserts, updates and deletes) for two merges."""
    table = _build_customer_history(spark, data_dir)
    merge_versions = table.versions()[1:]
    return _union_versions(
        {version: table.changes(version - 1, version) for version in merge_versions}
    )


def customer_table_expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire all but the latest two customer table versions and report each version's status."""
    table = _build_customer_history(spark, data_dir)
    all_versions = table.versions()
    table.expire(RETAINED_VERSIONS)
    expired_df = spark.range(1).select(lit("expired").alias("status"))
    retained_stats = {
        version: table.read(version).agg(
            lit("kept").alias("status"),
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        for version in table.versions()
    }
    return _union_versions(
        {version: retained_stats.get(version, expired_df) for version in all_versions}
    )


def customer_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses shared by multiple customers."""
    return customers.duplicate_emails(customer_accounts(spark, data_dir))


def trips_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed trips table, routing invalid rows to a quarantine table."""
    workspace = Workspace(spark)
    table = workspace.table("trips")
    quarantine_table = workspace.table("quarantined_trips")
    trip_tables.load_typed_table(raw_trips(spark, data_dir), table, quarantine_table)
    return spark.table(table).select(
        *trip_tables.typed_trips(raw_trips(spark, data_dir)).columns
    )


def trips_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the initial and incremental batches in order and return one row per trip."""
    table = Workspace(spark).table("current_trips")
    for batch_df in split_by_time(
        raw_trips(spark, data_dir), "loaded_at", LATER_LOADS_FROM
    ):
        trip_tables.upsert_trips(batch_df, table)
    return spark.table(table).select(
        "trip_id", "load_id", "row_no", "day", "durationSec", "fromStation", "toStation"
    )


def trips_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly batches, compact the table and return totals and file counts per date."""
    table = Workspace(spark).table("trips")
    raw_df = raw_trips(spark, data_dir)
    loaded_at = col("loaded_at")
    month = trunc(loaded_at.cast("date"), "month")
    month_ranges = sorted(
        raw_df.select(month, add_months(month, 1)).distinct().collect()
    )
    batches = [
        raw_df.filter((loaded_at >= start) & (loaded_at < end))
        for start, end in month_ranges
    ]
    for batch_df in batches or [raw_df]:
        trip_tables.append_by_date(batch_df, table)
    return trip_tables.compact_by_date(spark, table)


def trips_table_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw trips table from Parquet to ORC and return all its rows."""
    table = Workspace(spark).table("loaded_trips")
    trip_tables.load_raw_table(raw_trips(spark, data_dir), table, "parquet")
    table_rewrites.convert(spark, table, "orc")
    table_format = lit(catalog.get_provider(spark, table)).alias("table_format")
    return spark.table(table).select(
        "load_id", "row_no", "loaded_at", *TRIP_FIELDS, table_format
    )


def daily_metrics_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics table from the initial batch and refresh it with the incremental batch."""
    table = Workspace(spark).table("daily_metrics")
    initial_df, incremental_df = split_by_time(
        raw_trips(spark, data_dir), "loaded_at", LATER_LOADS_FROM
    )
    metrics_table.refresh(initial_df, table)
    return metrics_table.refresh(incremental_df, table)


def _load_and_merge_customers(
    spark: SparkSession, data_dir: str, *merges: DataFrame
) -> VersionedTable:
    table = customers.enable_versioning(spark, Workspace(spark).table("customers"))
    table.append(customer_accounts(spark, data_dir))
    for edits_df in merges:
        customers.merge_edits(edits_df, table.name)
    return table


def _build_customer_history(spark: SparkSession, data_dir: str) -> VersionedTable:
    edit_batches = split_by_time(
        customer_edits(spark, data_dir), "edited_at", LATER_EDITS_FROM
    )
    return _load_and_merge_customers(spark, data_dir, *edit_batches)


def _union_versions(dfs_by_version: Mapping[int, DataFrame]) -> DataFrame:
    versioned_dfs = [
        df.select(lit(version).cast("bigint").alias("version_no"), "*")
        for version, df in dfs_by_version.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), versioned_dfs
    )
