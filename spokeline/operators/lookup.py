"""Skew-tolerant joins against lookup tables with one row per join key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from spokeline.sources.scratch import materialize, materialize_observed

# Session config key for the maximum size of a broadcast lookup, in uncompressed bytes.
BROADCAST_LIMIT_SETTING = "spark.spokeline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIELD_OVERHEAD_BYTES = 16

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


@dataclass(frozen=True)
class Lookup:
    """A materialized table and its estimated in-memory size, which file sizes would understate."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def store(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` to scratch space, estimating its size during the write."""
        materialized, observed_metrics = materialize_observed(
            df, size_bytes=_estimate_size_bytes(df)
        )
        return cls(materialized, observed_metrics["size_bytes"])

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Create a lookup from an already materialized table, estimating its size."""
        return cls(df, df.agg(_estimate_size_bytes(df)).first()[0])

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Lookup,
    join_keys: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` without shuffling all rows of a hot key to one task.

    Broadcasts the lookup to avoid a shuffle if it fits within the broadcast limit. Otherwise
    falls back to a salted join.
    """
    if not isinstance(lookup, Lookup):
        lookup = Lookup.store(lookup)
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if lookup.size_bytes <= limit:
        return df.join(broadcast(lookup.rows), list(join_keys), how)
    key_counts = materialize(df.groupBy(*join_keys).agg(count("*").alias("_rows")))
    return salted_join(df, lookup.rows, key_counts, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key_counts: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join with salting, giving each hot key one salt per shuffle partition its rows would fill.

    ``key_counts`` is a materialized table of the join keys followed by each key's row count in
    ``df``. It may omit rare keys. If any key is hot, ``df`` is scanned twice: once for the hot
    keys and once for the rest.
    """
    *join_keys, count_col = key_counts.columns
    total_rows, max_key_rows = key_counts.agg(
        F.sum(count_col), F.max(count_col)
    ).first()
    partition_size = (total_rows or 0) / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if (max_key_rows or 0) <= partition_size:
        return df.join(lookup, join_keys, how)

    # Hot keys are safe to broadcast: there are fewer of them than shuffle partitions.
    num_salts = ceil(col(count_col) / partition_size).alias("_salts")
    hot_keys = broadcast(
        key_counts.filter(col(count_col) > partition_size).select(*join_keys, num_salts)
    )
    num_replicas = coalesce("_salts", lit(1))
    salted_lookup = lookup.join(hot_keys, join_keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), num_replicas - 1)).alias("_salt")
    )
    return (
        _with_salt(df, hot_keys, join_keys)
        .join(salted_lookup, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _with_salt(df: DataFrame, hot_keys: DataFrame, join_keys: list[str]) -> DataFrame:
    """Add ``_salt``. Only rows with hot keys are sorted and salted; all others get salt 0."""
    # Salt by row position so that duplicate rows are spread out too. Sorting first keeps the salt
    # deterministic across task retries, regardless of input order.
    salt = pmod(xxhash64(monotonically_increasing_id()), col("_salts"))
    sort_key = xxhash64(*[col(name).cast("string") for name in df.columns])
    hot_rows = (
        # Unlike an inner join, a semi join is pushed down toward the scan and filters rows early.
        df.join(hot_keys, join_keys, "left_semi")
        .join(hot_keys, join_keys)
        # A separate sort key column lets Spark prune unused columns before the sort.
        .withColumn("_order", sort_key)
        .sortWithinPartitions("_order")
        .select(*df.columns, salt.alias("_salt"))
    )
    other_rows = df.join(hot_keys, join_keys, "left_anti").withColumn("_salt", lit(0))
    return hot_rows.unionByName(other_rows)


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df``, erring on the high side."""
    row_text = concat_ws("", *[col(name).cast("string") for name in df.columns])
    row_bytes = octet_length(row_text) + _FIELD_OVERHEAD_BYTES * len(df.columns)
    return coalesce(F.sum(row_bytes), lit(0))
