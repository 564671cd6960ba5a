"""Top-N and latest-row selection without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from spokeline.functions.text import name_order


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based ``rank``.

    Each task limits its rows to ``top_n`` per group before the shuffle, as long as ``top_n`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("rank", row_number)
        .filter(col("rank") <= top_n)
        .withColumn("rank", col("rank").cast("bigint"))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key.

    With partial aggregation, each task shuffles one row per key, however often the key repeats.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)


def rank_key(count: Column, name: Column) -> Column:
    """Build a struct that sorts by count descending, then by name, and exposes both as fields."""
    return struct(
        (-count).alias("count_order"),
        name_order(name).alias("name_order"),
        name.alias("name"),
        count.alias("count"),
    )
