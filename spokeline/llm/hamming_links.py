"""Link 64-bit fingerprints within a small Hamming distance by comparing them at anchor points."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spokeline.executors import map_batches
from spokeline.llm import arrays
from spokeline.llm.covering_code import replicate
from spokeline.llm.groups import map_groups
from spokeline.operators.lookup import join_lookup

_COMPARISON_BATCH_SIZE = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 4096
) -> DataFrame:
    """Return (src, dst) edges with the same connected components as all pairs within the distance.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column. The full set of pairs
    is never shuffled. To handle skew, an anchor with more than ``cell_size`` fingerprints is hashed
    into groups, and each pair of groups is compared in its own cell, so no single task has to
    process all of a skewed anchor.
    """
    replicate_batches = partial(_replicate_to_anchors, max_distance=max_distance)
    replicas = map_batches(
        fingerprints.select("fingerprint"),
        replicate_batches,
        "fingerprint LONG, anchor LONG, is_home BOOLEAN",
    )
    skewed_anchors = (
        replicas.groupBy("anchor")
        .agg(
            ceil(count("*") / cell_size).alias("n_groups"),
            F.max("is_home").alias("is_used"),
        )
        .filter("n_groups > 1")
    )
    n_groups = coalesce("n_groups", lit(1))
    own_group = pmod(xxhash64("fingerprint"), n_groups)
    other_group = col("other_group")
    cell = xxhash64(
        "anchor", least(own_group, other_group), greatest(own_group, other_group)
    )
    members = (
        join_lookup(replicas, skewed_anchors, ["anchor"], "left")
        .filter(coalesce("is_used", lit(True)))
        .withColumn("other_group", explode(sequence(lit(0), n_groups - 1)))
        .select(cell.alias("cell"), "fingerprint", "is_home")
    )
    compare = partial(_compare_in_cells, max_distance=max_distance)
    return map_groups(members, "cell", compare, "src LONG, dst LONG")


def _replicate_to_anchors(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[dict]:
    for batch in batches:
        for half in (0, 1):
            yield replicate(
                batch["fingerprint"].to_numpy(), half, max_distance
            )._asdict()


def _compare_in_cells(
    members: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Iterator[dict]:
    """Compare each fingerprint at its home anchor with all members of the same cell."""
    fingerprints = members["fingerprint"].to_numpy()
    home_indices = np.flatnonzero(members["is_home"].to_numpy(zero_copy_only=False))
    cells = arrays.offsets_to_row_indices(offsets)[home_indices]
    starts = offsets[cells]
    sizes = np.diff(offsets)[cells]
    for batch_slice in arrays.balanced_slices(
        arrays.lengths_to_offsets(sizes), _COMPARISON_BATCH_SIZE
    ):
        left = np.repeat(fingerprints[home_indices[batch_slice]], sizes[batch_slice])
        right = fingerprints[
            arrays.concat_ranges(starts[batch_slice], sizes[batch_slice])
        ]
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        is_edge = (distances > 0) & (distances <= max_distance)
        if is_edge.any():
            yield _build_spanning_forest(left[is_edge], right[is_edge])


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> dict:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return {"src": nodes[is_non_root], "dst": nodes[root[is_non_root]]}
