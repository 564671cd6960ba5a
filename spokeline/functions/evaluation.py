"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once(**columns: Column) -> Column:
    """Wrap the columns in a generator expression so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into the filter, so a parsed value would be
    reparsed for every condition on it. The generator acts as a pushdown barrier.
    """
    return inline(array(struct(*[expr.alias(name) for name, expr in columns.items()])))
