"""Apply an Arrow function to batches of many small groups."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.executors import map_batches, get_function_name
from spokeline.llm.arrays import run_offsets


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but call ``function`` with complete groups and their offsets.

    ``key`` must be non-null and numeric, and the caller must bound the number of rows per key. Each
    call receives many groups, whereas ``applyInArrow`` would pass them one at a time.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for groups in _rebatch_by_group(batches, key):
            yield from function(groups, run_offsets(groups[key].to_numpy()))

    map_partition.__name__ = get_function_name(function)
    return map_batches(
        df.repartition(key).sortWithinPartitions(key), map_partition, schema
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(rows[key].to_numpy())[-2]
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending
