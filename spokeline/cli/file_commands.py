"""Commands for trip CSV files. Load commands exit with code 1 if any file is rejected."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from spokeline.cli import options
from spokeline.functions.csv_cells import CsvDialect
from spokeline.plans.ingest import (
    DEFAULT_RECORD_LIMIT,
    NO_RECORD_LIMIT,
    LoaderSettings,
    ingest_files,
    store_files,
)
from spokeline.plans.trip_files import check_folder, export_by_month
from spokeline.schemas import MIRROR_TOPIC, TRIP_TOPIC
from spokeline.sources.datasets import raw_trips
from spokeline.streaming.ingest import load_then_start_metrics, start_ingest


def register(subparsers: options.Subparsers) -> None:
    """Register the file subcommands."""
    load_options = (_add_files, _add_loader_options, options.add_topics)
    options.add_command(subparsers, check_files, _add_files, options.add_output)
    options.add_command(
        subparsers, conform_files, _add_files, options.add_table, options.add_format
    )
    options.add_command(subparsers, export_files, options.add_data).add_argument("path")
    options.add_command(subparsers, ingest, *load_options).set_defaults(
        limit=DEFAULT_RECORD_LIMIT
    )
    options.add_command(subparsers, watch_files, *load_options, options.add_stream)
    options.add_command(
        subparsers,
        files_to_metrics,
        *load_options,
        options.add_stream,
        options.add_metrics
    )


def check_files(spark: SparkSession, arguments: Namespace) -> None:
    """Report which files can be loaded and how many rows each would publish."""
    options.output_result(
        check_folder(spark, arguments.path, _build_csv_dialect(arguments)), arguments
    )


def conform_files(spark: SparkSession, arguments: Namespace) -> int:
    """Append the files' rows to a table with the 12-field trip schema."""
    path, table = arguments.path, arguments.table
    return _get_exit_code(
        store_files(spark, path, table, _build_csv_dialect(arguments), arguments.format)
    )


def export_files(spark: SparkSession, arguments: Namespace) -> None:
    """Export raw trips to a new directory as CSV files, split by month."""
    export_by_month(raw_trips(spark, arguments.data), arguments.path)


def ingest(spark: SparkSession, arguments: Namespace) -> int:
    """Publish the files' rows to the trip topics as keyed JSON messages."""
    report = ingest_files(
        arguments.path,
        options.topics(spark, arguments),
        _build_loader_settings(arguments),
    )
    return _get_exit_code(report.rejected)


def watch_files(spark: SparkSession, arguments: Namespace) -> None:
    """Watch for new files and publish each to the trip topics once."""
    topic_store = options.topics(spark, arguments)
    stream_settings = options.stream(arguments)
    start_ingest(
        arguments.path, topic_store, stream_settings, _build_loader_settings(arguments)
    ).awaitTermination()


def files_to_metrics(spark: SparkSession, arguments: Namespace) -> int:
    """Load the files, then run the daily metrics job on the trip topic."""
    report, query = load_then_start_metrics(
        arguments.path,
        options.topics(spark, arguments),
        options.stream(arguments),
        _build_loader_settings(arguments),
        options.metrics(arguments),
    )
    query.awaitTermination()
    return _get_exit_code(report.rejected)


def _add_files(parser: ArgumentParser) -> None:
    parser.add_argument("path", help="a CSV file or a folder of them")
    parser.add_argument(
        "--backslash-escapes",
        action="store_true",
        help="a backslash escapes a quote or backslash",
    )


def _add_loader_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--to",
        nargs="+",
        default=[TRIP_TOPIC, MIRROR_TOPIC],
        metavar="TOPIC",
        help="the topics that get every row (default: %(default)s)",
    )
    parser.add_argument(
        "--limit",
        type=int,
        default=NO_RECORD_LIMIT,
        help="data rows to send from each file, 0 for all (default: %(default)s)",
    )
    parser.add_argument(
        "--key-partitions",
        type=int,
        metavar="N",
        help="partition folder topics by key, N ways",
    )


def _build_csv_dialect(arguments: Namespace) -> CsvDialect:
    return CsvDialect(arguments.backslash_escapes)


def _build_loader_settings(arguments: Namespace) -> LoaderSettings:
    dialect = _build_csv_dialect(arguments)
    return LoaderSettings(
        arguments.to, arguments.limit, dialect, arguments.key_partitions
    )


def _get_exit_code(rejected_files: dict[str, str]) -> int:
    return 1 if rejected_files else 0
