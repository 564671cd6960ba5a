"""Named queries over a folder of stored tables.

A query takes a session and the data folder, and returns a DataFrame. Those that write topics,
tables or models do so in a workspace of their own, so they can be run any number of times
without touching live data.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeline.queries import messages, predictions, reports, streams, tables

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """The public functions of the query modules, by name."""
    return {
        name: member
        for module in (messages, streams, tables, reports, predictions)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
