"""Exact percentiles over arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spokeline.operators.running import running_sum, with_running_aggregates


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group, with ``row_count`` and a column for each entry of ``percentiles``.

    Uses the nearest-rank method without interpolation: percentile p of n values is the value at
    rank ceil(n * p / 100). Spark's built-in exact percentiles hold all of a group's values in one
    task, so ranks are derived from the cumulative frequencies of the distinct values instead.
    """
    frequencies = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    cumulative_count = running_sum(col("frequency"))
    ranked = with_running_aggregates(
        frequencies,
        keys,
        [value_col],
        {"position": cumulative_count, "row_count": cumulative_count.whole_group()},
    )
    percentile_exprs = [
        F.min(
            when(col("position") * 100 >= col("row_count") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*keys, "row_count").agg(*percentile_exprs)
