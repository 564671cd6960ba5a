"""Commands that write and read catalog tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from spokeline.cli import options
from spokeline.cli.options import (
    add_command,
    add_data,
    add_format,
    add_output,
    add_table,
)
from spokeline.plans import customers, metrics_table, trip_tables
from spokeline.plans.table_profile import profile_columns
from spokeline.sources import datasets, table_rewrites, versioned_table
from spokeline.sources.versioned_table import VersionedTable


def register(subparsers: options.Subparsers) -> None:
    """Register the table subcommands."""
    for handler in (
        load_trips,
        upsert_trips,
        refresh_metrics,
        load_customers,
        rebuild_customers,
    ):
        add_command(subparsers, handler, add_table, add_data, add_format)
    for handler in (add_customers, merge_customers):
        add_command(subparsers, handler, add_table, add_data)
    for report_handler in (compact_trips, describe_table):
        add_command(subparsers, report_handler, add_table, add_output)
    add_command(subparsers, convert_table, add_table).add_argument("format")
    add_command(subparsers, drop_table, add_table)
    add_command(subparsers, read_version, add_table, add_output).add_argument(
        "version", type=int
    )
    parser = add_command(subparsers, read_changes, add_table, add_output)
    parser.add_argument("versions", type=int, nargs=2, metavar="VERSION")
    parser = add_command(subparsers, expire_versions, add_table)
    parser.add_argument(
        "--keep", type=int, required=True, help="how many versions stay"
    )


def load_trips(spark: SparkSession, arguments: Namespace) -> None:
    """Append raw trips to a typed, date-partitioned table; invalid rows go to TABLE_quarantine."""
    raw_df = datasets.raw_trips(spark, arguments.data)
    table = arguments.table
    trip_tables.load_typed_table(raw_df, table, f"{table}_quarantine", arguments.format)


def upsert_trips(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert raw trips into a table with one row per trip."""
    raw_df = datasets.raw_trips(spark, arguments.data)
    _report_version(
        arguments, trip_tables.upsert_trips(raw_df, arguments.table, arguments.format)
    )


def refresh_metrics(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh a daily metrics table from raw trips."""
    raw_df = datasets.raw_trips(spark, arguments.data)
    daily_df = metrics_table.refresh(raw_df, arguments.table, arguments.format)
    daily_df.groupBy("refresh_action").count().show()


def load_customers(spark: SparkSession, arguments: Namespace) -> None:
    """Create and populate the customer table."""
    accounts_df = datasets.customer_accounts(spark, arguments.data)
    customers.load_table(accounts_df, arguments.table, arguments.format)


def add_customers(spark: SparkSession, arguments: Namespace) -> None:
    """Append accounts as a new version of the customer table."""
    accounts_df = datasets.customer_accounts(spark, arguments.data)
    _report_version(
        arguments,
        customers.enable_versioning(spark, arguments.table).append(accounts_df),
    )


def merge_customers(spark: SparkSession, arguments: Namespace) -> None:
    """Merge pending edits into the customer table as a new version."""
    edits_df = datasets.customer_edits(spark, arguments.data)
    _report_version(arguments, customers.merge_edits(edits_df, arguments.table))


def rebuild_customers(spark: SparkSession, arguments: Namespace) -> None:
    """Drop the customer table and all its data, then recreate and reload it."""
    accounts_df = datasets.customer_accounts(spark, arguments.data)
    customers.rebuild_table(accounts_df, arguments.table, arguments.format)


def compact_trips(spark: SparkSession, arguments: Namespace) -> None:
    """Compact small files in a date-partitioned trips table."""
    options.output_result(
        trip_tables.compact_by_date(spark, arguments.table), arguments
    )


def describe_table(spark: SparkSession, arguments: Namespace) -> None:
    """Profile a table's columns: data types, nulls and longest values."""
    options.output_result(profile_columns(spark, arguments.table), arguments)


def convert_table(spark: SparkSession, arguments: Namespace) -> None:
    """Convert an unversioned table to another format, keeping its name."""
    backup_table = table_rewrites.convert(spark, arguments.table, arguments.format)
    print(f"the earlier table is kept as {backup_table}")


def drop_table(spark: SparkSession, arguments: Namespace) -> None:
    """Drop a table with all its data and versions."""
    versioned_table.drop_table(spark, arguments.table)


def read_version(spark: SparkSession, arguments: Namespace) -> None:
    """Read a table as of an earlier version (time travel)."""
    options.output_result(
        VersionedTable(spark, arguments.table).read(arguments.version), arguments
    )


def read_changes(spark: SparkSession, arguments: Namespace) -> None:
    """List the rows inserted, updated and deleted between two versions of a table."""
    options.output_result(
        VersionedTable(spark, arguments.table).changes(*arguments.versions), arguments
    )


def expire_versions(spark: SparkSession, arguments: Namespace) -> None:
    """Expire a table's old versions and list the files that can now be deleted."""
    for path in VersionedTable(spark, arguments.table).expire(arguments.keep):
        print(path)


def _report_version(arguments: Namespace, version: int) -> None:
    print(f"{arguments.table} is at version {version}")
