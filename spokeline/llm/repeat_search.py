"""Find repeated windows in text fragments by merging Burrows-Wheeler transforms (BWTs).

Fragments are hash-partitioned into buckets by anchor, so identical windows share a bucket. Each
task builds a shard from its fragments for a bucket, and only the shard's BWT is shuffled. The
shards in each bucket are then merged, and every interval of rows whose common prefix is at least
one window long is a repeat.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from spokeline.executors import map_batches
from spokeline.llm import arrays
from spokeline.llm.bwt import ShardTransforms, merge_transforms, transform_shards
from spokeline.llm.groups import map_groups

# Target text size per merge, chosen so the working arrays roughly fit in the CPU cache.
_BUCKET_BYTES = 1 << 17

_FRAGMENT_FIELDS = ("anchor", "digest", "n_windows", "weight")
_SHARD_SCHEMA = """
    bucket LONG, symbols BINARY, start_rows ARRAY<INT>,
    anchor ARRAY<LONG>, digest ARRAY<LONG>, n_windows ARRAY<INT>, weight ARRAY<LONG>
"""


def find_repeats_in_fragments(
    fragments: DataFrame, total_bytes: int, window: int
) -> DataFrame:
    """Return runs of repeated windows as (anchor, digest, first, last).

    ``first`` and ``last`` are window start offsets within the fragment. ``fragments`` must have
    the columns anchor, digest, data, n_windows and weight (the fragment's occurrence count).
    """
    n_buckets = total_bytes // _BUCKET_BYTES + 1
    bucketed = fragments.withColumn("bucket", pmod(xxhash64("anchor"), lit(n_buckets)))
    shards = map_batches(
        bucketed.sortWithinPartitions("bucket"), _build_shards, _SHARD_SCHEMA
    )
    merge = partial(_merge_buckets, window=window)
    return map_groups(
        shards, "bucket", merge, "anchor LONG, digest LONG, first INT, last INT"
    )


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in arrays.balanced_slices(
            arrays.flatten_bytes(batch["data"])[1], _BUCKET_BYTES
        ):
            fragments = batch[row_slice]
            buckets = fragments["bucket"].to_numpy()
            shard_offsets = arrays.run_offsets(buckets)
            shards = transform_shards(
                *arrays.flatten_bytes(fragments["data"]), shard_offsets
            )
            yield {
                "bucket": buckets[shard_offsets[:-1]],
                "symbols": arrays.to_binary_array(shards.symbols, shards.row_offsets),
                "start_rows": arrays.to_list_array(
                    shards.start_rows.astype(np.int32), shard_offsets
                ),
                **{
                    name: arrays.to_list_array(fragments[name], shard_offsets)
                    for name in _FRAGMENT_FIELDS
                },
            }


def _merge_buckets(
    shards: pa.RecordBatch, offsets: np.ndarray, window: int
) -> Iterator[dict]:
    for start, stop in zip(offsets[:-1], offsets[1:]):
        yield _find_repeats_in_bucket(shards[start:stop], window)


def _find_repeats_in_bucket(shards: pa.RecordBatch, window: int) -> dict:
    anchor, digest, n_windows, weight = (
        shards[name].flatten().to_numpy() for name in _FRAGMENT_FIELDS
    )
    transforms = ShardTransforms(
        *arrays.flatten_bytes(shards["symbols"]),
        *arrays.flatten_lists(shards["start_rows"])
    )
    merged = merge_transforms(transforms, window)
    row_to_interval = np.empty_like(merged.interleave)
    row_to_interval[merged.interleave] = np.cumsum(merged.common_prefix < window)

    offsets = arrays.lengths_to_offsets(n_windows)
    fragment_ids = arrays.offsets_to_row_indices(offsets)
    interval_ids = row_to_interval[
        _find_window_rows(transforms.first_rows(), merged.successor, offsets)
    ]
    repeated = np.flatnonzero(
        np.bincount(interval_ids, weight[fragment_ids])[interval_ids] > 1
    )

    # Gaps and islands: this difference changes only at a gap between windows or at a new fragment.
    run_offsets = arrays.run_offsets(
        repeated + fragment_ids[repeated] - np.arange(len(repeated))
    )
    first = repeated[run_offsets[:-1]]
    last = repeated[run_offsets[1:] - 1]
    run_fragment_ids = fragment_ids[first]
    return {
        "anchor": anchor[run_fragment_ids],
        "digest": digest[run_fragment_ids],
        "first": first - offsets[run_fragment_ids],
        "last": last - offsets[run_fragment_ids],
    }


def _find_window_rows(
    rows: np.ndarray, successor: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each window's BWT row by traversing all fragments in lockstep from their first rows."""
    window_rows = np.empty(offsets[-1], np.int64)
    positions, ends = offsets[:-1], offsets[1:]
    while len(rows):
        window_rows[positions] = rows
        has_next = positions + 1 < ends
        rows = successor[rows[has_next]]
        positions = positions[has_next] + 1
        ends = ends[has_next]
    return window_rows
