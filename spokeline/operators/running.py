"""Running aggregates over arbitrarily large groups.

A plain window sorts each entire group in one task, so groups are split into consecutive segments
instead. One window runs within each segment. A second runs over per-segment partial aggregates to
compute the carry-over from earlier segments. Only non-null carry-overs are joined back.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, spark_partition_id

from spokeline.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_PREVIOUS_ROW = -1


@dataclass(frozen=True)
class Running:
    """A running aggregate whose default frame spans a group's first row to the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before_row(self) -> "Running":
        """Return a copy that excludes the current row, yielding null on a group's first row."""
        return replace(self, last_row=_PREVIOUS_ROW)

    def whole_group(self) -> "Running":
        """Return a copy that aggregates over all rows of the group."""
        return replace(self, last_row=Window.unboundedFollowing)


def running_sum(value: Column) -> Running:
    """Define a cumulative sum of ``value``."""
    return Running(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column) -> Running:
    """Define a cumulative minimum of ``value``."""
    return Running(value, F.min, least)


def running_max(value: Column) -> Running:
    """Define a cumulative maximum of ``value``."""
    return Running(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
    segment: str | None = None,
) -> DataFrame:
    """Add running aggregates within each group of non-null ``keys``, sorted by ``order_by``.

    The ``segment`` column must be non-decreasing in that order, with a bounded number of rows per
    value. If omitted, the rows are range-partitioned into equal-sized segments. Either way they
    are scanned twice, so materialize ``df`` first if it is expensive to compute.
    """
    if segment is None:
        # Range boundaries are sampled, so materialize the result to keep them stable across scans.
        partitioned = df.repartitionByRange(*keys, *order_by)
        segmented = materialize(
            partitioned.withColumn(_RANGE_COLUMN, spark_partition_id())
        )
        return with_running_aggregates(
            segmented, keys, order_by, aggregates, _RANGE_COLUMN
        ).drop(_RANGE_COLUMN)

    segment_keys = [*keys, segment]
    segment_window = Window.partitionBy(*segment_keys).orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(segment)
    carry_exprs = []
    carry_conditions = []
    result_exprs = []
    for name, spec in aggregates.items():
        carry_col = f"_carried_{name}"
        partial_agg = spec.aggregate(spec.value)
        if spec.last_row == Window.unboundedFollowing:
            frame_end = Window.unboundedFollowing
            result = col(carry_col)
        else:
            local_agg = partial_agg.over(
                segment_window.rowsBetween(Window.unboundedPreceding, spec.last_row)
            )
            frame_end = _PREVIOUS_ROW
            result = spec.combine(col(carry_col), local_agg)
        carry_window = group_window.rowsBetween(Window.unboundedPreceding, frame_end)
        carry_exprs.append(
            spec.aggregate(partial_agg).over(carry_window).alias(carry_col)
        )
        carry_conditions.append(col(carry_col).isNotNull())
        result_exprs.append(result.alias(name))

    carry_df = (
        df.groupBy(*segment_keys)
        .agg(*carry_exprs)
        .filter(reduce(or_, carry_conditions))
    )
    keyed_df = df.filter(reduce(and_, [col(key).isNotNull() for key in segment_keys]))
    # The window needs this shuffle anyway. Without the hint, Spark may broadcast highly compressed
    # data and process every segment in one task.
    joined_df = keyed_df.join(carry_df.hint("shuffle_hash"), segment_keys, "left")
    return joined_df.select(*df.columns, *result_exprs)
