"""Anchor points for joining 64-bit fingerprints by Hamming distance (Afrati et al., 2014).

The anchors are the codewords of a Hamming code with covering radius 1: every bit string is within
one bit of exactly one anchor, called its home anchor. A string within a threshold t of another is
thus within 1 + t of the other's home anchor, so replicating it to every anchor in that radius
co-locates the pair.

Over all 64 bits and with t = 3, that would take 10,000 replicas of each fingerprint. But two
fingerprints within distance t differ in at most t // 2 bits in one of their halves. So each half
is covered independently, which takes 33 replicas on average and still gives 2^28 anchors.
"""

from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

from spokeline.llm.arrays import concat_ranges

COVERING_RADIUS = 1

_HALF_BITS = 32
# Parity check j covers the bit positions that have bit j set. No check covers position 0.
_PARITY_CHECKS = [
    sum(1 << position for position in range(_HALF_BITS) if position >> check & 1)
    for check in range(_HALF_BITS.bit_length() - 1)
]


class Replicas(NamedTuple):
    """Parallel arrays of fingerprints, their target anchors, and flags marking home anchors."""

    fingerprint: np.ndarray
    anchor: np.ndarray
    is_home: np.ndarray


def replicate(fingerprints: np.ndarray, half: int, max_distance: int) -> Replicas:
    """Replicate fingerprints to all anchors of half 0 or 1 within covering radius + threshold."""
    flip_masks, offsets = _flips_by_syndrome(COVERING_RADIUS + max_distance // 2)
    bits = fingerprints >> half * _HALF_BITS & (1 << _HALF_BITS) - 1
    # The code is linear, so the masks that produce an anchor are those with the same syndrome.
    syndromes = _compute_syndromes(bits)
    n_anchors = np.diff(offsets)[syndromes]
    matching_masks = flip_masks[concat_ranges(offsets[syndromes], n_anchors)]
    return Replicas(
        fingerprint=np.repeat(fingerprints, n_anchors),
        anchor=half << _HALF_BITS | np.repeat(bits, n_anchors) ^ matching_masks,
        is_home=np.bitwise_count(matching_masks) <= COVERING_RADIUS,
    )


def _compute_syndromes(bits: np.ndarray) -> np.ndarray:
    return sum(
        (np.bitwise_count(bits & mask) & 1) << j
        for j, mask in enumerate(_PARITY_CHECKS)
    )


@cache
def _flips_by_syndrome(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks with up to ``radius`` set bits, sorted by syndrome, and syndrome offsets."""
    single_bits = [1 << position for position in range(_HALF_BITS)]
    subsets = (
        bits
        for n_bits in range(radius + 1)
        for bits in combinations(single_bits, n_bits)
    )
    flip_masks = np.fromiter(map(sum, subsets), np.int64)
    flip_masks = flip_masks[np.argsort(_compute_syndromes(flip_masks), kind="stable")]
    return flip_masks, _compute_syndromes(flip_masks).searchsorted(
        np.arange(_HALF_BITS + 1)
    )
