"""Split byte strings into fragments so that identical windows share the same anchor.

A window's anchor is its minimizer: the smallest hash of its n-grams (Schleimer et al., 2003). It
depends only on the window's bytes. A fragment is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from spokeline.llm.arrays import is_run_start

_MAX_WINDOWS_PER_FRAGMENT = 512
_SLICE_WINDOWS = 1 << 15
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Fragments as parallel arrays. ``recurs`` flags those that may repeat their anchor n-gram."""

    string: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Iterator[Fragments]:
    """Yield fragments covering every window of the strings exactly once, in bounded-size chunks."""
    # Positions where windows enter a new string or start to extend past the end of their own.
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for base in range(0, len(data) - window + 1, _SLICE_WINDOWS):
        chunk = data[base : base + _SLICE_WINDOWS + window - 1]
        hashes = _rolling_reduce(chunk.astype(np.uint64), gram, _mix_hashes).view(
            np.int64
        )
        anchors = _rolling_reduce(hashes, window - gram + 1, np.minimum)
        inner_boundaries = boundaries[
            slice(*boundaries.searchsorted([base, base + len(anchors)]))
        ]
        starts, lengths = _find_anchor_runs(anchors, inner_boundaries - base)

        string_ids = offsets.searchsorted(base + starts, "right") - 1
        anchors = anchors[starts]
        low_hashes = np.sort(hashes[hashes <= anchors.max()])
        recurs = (
            low_hashes.searchsorted(anchors, "right")
            - low_hashes.searchsorted(anchors, "left")
            > 1
        )
        runs = string_ids, base + starts - offsets[string_ids], lengths, anchors, recurs
        in_bounds = base + starts + window <= offsets[string_ids + 1]
        yield Fragments(*(values[in_bounds] for values in runs))


def _find_anchor_runs(
    anchors: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of equal-anchor runs, split at boundaries and the length limit."""
    is_start = is_run_start(anchors)
    is_start[boundaries] = True
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(anchors))
    for run in np.flatnonzero(ends - starts > _MAX_WINDOWS_PER_FRAGMENT):
        is_start[starts[run] : ends[run] : _MAX_WINDOWS_PER_FRAGMENT] = True
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(anchors))


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
