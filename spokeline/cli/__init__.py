"""Load bike-share trips, keep their daily metrics current, and query them with Spark."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from spokeline.cli import file_commands, query_commands, table_commands, topic_commands
from spokeline.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="spokeline", description=__doc__)
    parser.add_argument("--scratch", metavar="FOLDER", help="sets spark.checkpoint.dir")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (file_commands, topic_commands, table_commands, query_commands):
        module.register(subparsers)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spokeline").setLevel(logging.INFO)
    conf = {"spark.checkpoint.dir": arguments.scratch} if arguments.scratch else {}
    try:
        return arguments.run(build_session(conf=conf), arguments) or 0
    except AnalysisException as error:
        # User errors (missing path, unknown table, invalid SQL) don't need a stack trace.
        log.error("%s", error.getMessage())
        return 1
