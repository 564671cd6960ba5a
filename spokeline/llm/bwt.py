"""Burrows-Wheeler transforms (BWTs) of string collections, mergeable without the original text.

A shard's BWT lists the byte preceding each suffix, in sorted suffix order. Every string ends in a
unique terminator that sorts before all bytes, so no common prefix crosses a string boundary.

BWTs are merged by refining their interleave (Holt and McMillan, 2014). Rows whose order is already
resolved are skipped, and the pass that separates two adjacent rows gives the length of their
longest common prefix, or LCP (Egidi and Manzini, 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spokeline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    is_run_start,
)

_BITS_PER_SYMBOL = 9
_TERMINATOR = 0
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class ShardTransforms:
    """The concatenated BWTs of several shards.

    A shard with k strings starts with their k terminator rows. ``start_rows`` gives each string's
    row within its shard, and that row of ``symbols`` represents a terminator.
    """

    symbols: np.ndarray
    row_offsets: np.ndarray
    start_rows: np.ndarray
    string_offsets: np.ndarray

    def first_rows(self) -> np.ndarray:
        """Return the global row index of each full string, across all shards."""
        return (
            self.start_rows
            + self.row_offsets[offsets_to_row_indices(self.string_offsets)]
        )


@dataclass(frozen=True)
class MergedTransform:
    """Shard rows in merged order.

    ``interleave`` maps merged positions to rows, and ``common_prefix`` holds each position's LCP
    with the previous one, in bytes. ``successor`` maps a row to that of its next shorter suffix.
    """

    interleave: np.ndarray
    common_prefix: np.ndarray
    successor: np.ndarray


def transform_shards(
    data: np.ndarray, offsets: np.ndarray, string_offsets: np.ndarray
) -> ShardTransforms:
    """Compute each shard's BWT independently. ``string_offsets`` groups the strings into shards."""
    text = np.insert(data.astype(np.int64) + 1, offsets[1:], _TERMINATOR)
    starts = lengths_to_offsets(np.diff(offsets) + 1)
    row_offsets = starts[string_offsets]
    suffix_ranks = _rank_suffixes(text, starts, offsets_to_row_indices(row_offsets))
    symbols = np.empty(len(text), np.uint8)
    symbols[suffix_ranks] = (np.roll(text, 1) - 1).astype(np.uint8)
    start_rows = (
        suffix_ranks[starts[:-1]] - row_offsets[offsets_to_row_indices(string_offsets)]
    )
    return ShardTransforms(symbols, row_offsets, start_rows, string_offsets)


def merge_transforms(
    shards: ShardTransforms, depth: int, max_stride: int = 32
) -> MergedTransform:
    """Interleave the shards' rows by their first ``depth`` bytes.

    Each pass sorts the rows of every unresolved block by their successors' positions in the current
    interleave. It advances by up to ``max_stride`` bytes, a power of two. LCP values are capped at
    ``depth`` and rounded down to a depth that a pass reached, so a stride of 1 makes them exact.
    """
    first_symbols, successor = _invert_transforms(shards)
    jump_tables = _iter_jump_tables(successor, depth, max_stride)
    interleave = np.argsort(first_symbols, kind="stable")
    position = _invert_permutation(interleave)
    block_ids = np.empty_like(position)
    common_prefix = np.zeros(len(position), np.int32)

    sorted_symbols = first_symbols[interleave]
    is_block_start = is_run_start(sorted_symbols) | (sorted_symbols == _TERMINATOR)
    unresolved = np.arange(len(position))
    prefix_len = 1
    while True:
        common_prefix[unresolved[~is_block_start]] = prefix_len
        block_ids[unresolved] = np.maximum.accumulate(unresolved * is_block_start)
        unresolved = unresolved[_is_tied(is_block_start)]
        if prefix_len == depth or not len(unresolved):
            return MergedTransform(interleave, common_prefix, successor)

        stride, forward, backward = next(jump_tables)
        blocks = block_ids[unresolved]
        next_pos = (
            np.sort(blocks << 32 | position[forward[interleave[unresolved]]])
            & _LOW_32_BITS_MASK
        )
        rows = backward[interleave[next_pos]]
        interleave[unresolved] = rows
        position[rows] = unresolved
        is_block_start = is_run_start(blocks) | is_run_start(block_ids[next_pos])
        prefix_len += stride


def _invert_transforms(shards: ShardTransforms) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's first symbol and successor by counting sorts of the BWTs."""
    prev_symbols = shards.symbols.astype(np.uint16) + 1
    prev_symbols[shards.first_rows()] = _TERMINATOR
    shard_ids = offsets_to_row_indices(shards.row_offsets).astype(
        np.min_scalar_type(len(shards.row_offsets))
    )
    symbol_order = np.argsort(prev_symbols, kind="stable")
    successor = symbol_order[np.argsort(shard_ids[symbol_order], kind="stable")]
    return prev_symbols[successor], successor


def _iter_jump_tables(
    successor: np.ndarray, depth: int, max_stride: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each pass's stride and the tables that jump that many bytes forward and backward.

    Tables are built lazily: keeping them for all strides would use more memory than the rest of
    the merge.
    """
    prefix_len = 1
    stride = 1
    forward = successor
    backward = _invert_permutation(successor)
    while prefix_len < depth:
        stride_limit = min(prefix_len, depth - prefix_len, max_stride)
        if not stride <= stride_limit < 2 * stride:
            if stride > stride_limit:
                stride, forward = 1, successor
            while 2 * stride <= stride_limit:
                stride, forward = 2 * stride, forward[forward]
            backward = _invert_permutation(forward)
        yield stride, forward, backward
        prefix_len += stride


def _rank_suffixes(
    text: np.ndarray, starts: np.ndarray, shard_ids: np.ndarray
) -> np.ndarray:
    """Rank suffixes by shard and then lexicographically, using prefix doubling."""
    # The initial sort key packs the shard id and as many symbols as fit, up to the string's end.
    prefix_len = (63 - int(shard_ids[-1]).bit_length()) // _BITS_PER_SYMBOL
    remaining_bytes = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(len(text))
    keys = shard_ids
    for offset in range(prefix_len):
        keys = keys << _BITS_PER_SYMBOL | np.roll(text, -offset) * (
            remaining_bytes > offset
        )

    rank = np.empty(len(text), np.int64)
    suffixes = unresolved = np.arange(len(text))
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_block_start = is_run_start(keys[order])
        rank[suffixes] = np.maximum.accumulate(unresolved * is_block_start)
        is_tied = _is_tied(is_block_start)
        suffixes = suffixes[is_tied]
        unresolved = unresolved[is_tied]
        # Suffixes that are equal up to their terminators keep the order of their strings.
        has_ended = remaining_bytes[suffixes] < prefix_len
        tiebreaker = np.where(
            has_ended, suffixes, rank.take(suffixes + prefix_len, mode="clip")
        )
        keys = rank[suffixes] << 32 | tiebreaker
        prefix_len = 2 * prefix_len
    return rank


def _is_tied(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask marking the entries of blocks that have more than one entry."""
    return ~(is_block_start & np.append(is_block_start[1:], True))


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
