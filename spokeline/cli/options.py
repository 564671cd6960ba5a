"""Shared CLI options and helpers that build settings from the parsed arguments."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators.metric_messages import ALL_METRICS, MetricTopic
from spokeline.sources.catalog import DEFAULT_PROVIDER
from spokeline.sources.topics import FileTopicStore, KafkaTopicStore, Topics
from spokeline.streaming.runner import StreamSettings

Subparsers = Any
Handler = Callable[[SparkSession, Namespace], int | None]
AddOptions = Callable[[ArgumentParser], None]


def add_command(
    subparsers: Subparsers, handler: Handler, *option_groups: AddOptions
) -> ArgumentParser:
    """Register a handler as a subcommand of the same name, using its docstring as help text."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=summary(handler),
        description=inspect.getdoc(handler),
        formatter_class=RawDescriptionHelpFormatter,
    )
    for add_options in option_groups:
        add_options(parser)
    parser.set_defaults(run=handler)
    return parser


def summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).splitlines()[0]


def add_topics(parser: ArgumentParser) -> None:
    """Add the options that select and configure the topic store (files or Kafka)."""
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--topics", metavar="FOLDER", help="keep topics as files in this folder"
    )
    backend_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="keep topics in Kafka"
    )
    parser.add_argument(
        "--option",
        action="append",
        nargs=2,
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option for Spark's file or Kafka source, such as maxOffsetsPerTrigger",
    )


def topics(spark: SparkSession, arguments: Namespace) -> Topics:
    """Build the topic store from the ``add_topics`` options."""
    if arguments.brokers:
        return KafkaTopicStore(spark, arguments.brokers, dict(arguments.option))
    return FileTopicStore(spark, arguments.topics, dict(arguments.option))


def add_stream(parser: ArgumentParser) -> None:
    """Add the state directory and trigger interval options for a streaming job."""
    parser.add_argument(
        "--state", required=True, help="the folder for this job's progress"
    )
    parser.add_argument(
        "--interval", help='keep running, with a batch every e.g. "30 seconds"'
    )


def stream(arguments: Namespace) -> StreamSettings:
    """Build the stream settings from the ``add_stream`` options."""
    return StreamSettings(arguments.state, arguments.interval)


def add_metrics(parser: ArgumentParser) -> None:
    """Add the option that selects the metrics to publish and their output topics."""
    metric_names = ", ".join(metric.name for metric in ALL_METRICS)
    parser.add_argument(
        "--metric",
        action="append",
        type=_metric,
        metavar="NAME[=TOPIC]",
        help=f"publish this metric, optionally to another topic; by default all of {metric_names}",
    )


def metrics(arguments: Namespace) -> list[MetricTopic]:
    """Return the metrics selected with the ``add_metrics`` option, or all by default."""
    return arguments.metric or list(ALL_METRICS)


def add_table(parser: ArgumentParser) -> None:
    """Add the positional argument for the catalog table name."""
    parser.add_argument("table", help="a catalog name such as db.trips")


def add_format(parser: ArgumentParser) -> None:
    """Add the option for the format of newly created tables."""
    parser.add_argument(
        "--format",
        default=DEFAULT_PROVIDER,
        help="the table's format (default: %(default)s)",
    )


def add_data(parser: ArgumentParser) -> None:
    """Add the option for the input data directory."""
    parser.add_argument(
        "--data", required=True, help="the folder of stored Parquet tables"
    )


def add_output(parser: ArgumentParser) -> None:
    """Add the option for the output directory."""
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def output_result(df: DataFrame, arguments: Namespace) -> None:
    """Write the result as Parquet if ``--output`` is set; otherwise show its first rows."""
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=100)


def _metric(text: str) -> MetricTopic:
    name, _, topic = text.partition("=")
    for metric in ALL_METRICS:
        if metric.name == name:
            return metric.named(topic or name)
    raise ValueError(name)
