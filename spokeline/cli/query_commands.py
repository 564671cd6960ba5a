"""Commands that run named queries and ad hoc SQL."""

from argparse import Namespace

from pyspark.sql import SparkSession

from spokeline.cli import options
from spokeline.queries import named_queries
from spokeline.sources.datasets import register_tables
from spokeline.sources.sql_scripts import run_sql

_STORED_SCHEMA = "stored"


def register(subparsers: options.Subparsers) -> None:
    """Register the query subcommands."""
    queries = named_queries()
    parser = options.add_command(
        subparsers, query, options.add_data, options.add_output
    )
    parser.add_argument("name", choices=queries, metavar="NAME")
    parser.epilog = "\n".join(
        f"{name:36}{options.summary(func)}" for name, func in queries.items()
    )

    parser = options.add_command(
        subparsers, sql, options.add_format, options.add_output
    )
    parser.add_argument(
        "scripts", nargs="+", metavar="SQL", help="statements, parted by ;"
    )
    parser.add_argument(
        "--into", metavar="TABLE", help="store the result as a new table"
    )
    parser.add_argument(
        "--data", help=f"offer this folder's tables as {_STORED_SCHEMA}.NAME"
    )


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query over the stored tables; "query --help" lists the available queries."""
    options.output_result(
        named_queries()[arguments.name](spark, arguments.data), arguments
    )


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run SQL statements against the catalog and output the result of the last one."""
    if arguments.data:
        register_tables(spark, arguments.data, _STORED_SCHEMA)
    options.output_result(
        run_sql(spark, arguments.scripts, arguments.into, arguments.format), arguments
    )
