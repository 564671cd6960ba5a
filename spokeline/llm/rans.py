"""Static range asymmetric numeral system (rANS) codec (Duda, 2013), interleaved as in Giesen (2014).

Token i of a block is assigned to lane i modulo the number of lanes. Each lane has a 64-bit state,
and all lanes emit 32-bit words to a shared stream, so each step is vectorized across lanes.

Blocks are split into segments. Each segment's checkpoint stores the lane states, the word stream
position and the CRC-32 of its tokens, so segments can be decoded and verified independently.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_SCALE_BITS = 20
_SLOTS = 1 << _SCALE_BITS
_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << 31

_MAX_LANES = 1024
_MIN_LANE_TOKENS = 128
_SEGMENT_STEPS = 256

_U32, _U64 = np.dtype("<u4"), np.dtype("<u8")


class CorruptDataError(ValueError):
    """Raised when stored data is truncated or fails checksum validation."""


@dataclass(frozen=True)
class FrequencyTable:
    """Quantized frequency (slot count) per token id. Every observed id has at least one slot."""

    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table by scaling token counts to sum to ``_SLOTS``. They must not all be zero."""
        is_present = counts > 0
        spare_slots = _SLOTS - int(is_present.sum())
        if spare_slots < 0:
            raise ValueError(f"a table holds at most {_SLOTS} distinct ids")
        frequencies = is_present + counts * spare_slots // counts.sum()
        frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
        return cls(frequencies.astype(_U64))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table written by ``to_bytes``."""
        return cls(np.frombuffer(zlib.decompress(data), _U32).astype(_U64))

    def to_bytes(self) -> bytes:
        """Serialize the frequencies as zlib-compressed 32-bit integers."""
        return zlib.compress(self.frequencies.astype(_U32))

    @cached_property
    def first_slots(self) -> np.ndarray:
        """First slot of each token id (its exclusive cumulative frequency)."""
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def slot_ids(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode token ids as checkpoints followed by the word stream.

    ``ids`` must be non-empty, and every id must have a nonzero frequency in ``table``.
    """
    layout = _BlockLayout(len(ids))
    checkpoints = np.zeros(layout.n_segments, layout.checkpoint)
    states = np.full(layout.n_lanes, _STATE_LOWER_BOUND, _U64)
    word_chunks, n_words = [], 0
    # rANS is last-in, first-out, so encode in reverse to let the decoder read forward.
    for start in reversed(range(0, len(ids), layout.n_lanes)):
        step_ids = ids[start : start + layout.n_lanes].astype(np.intp)
        active_states = states[: len(step_ids)]
        frequencies = table.frequencies[step_ids]
        renorm_lanes = np.flatnonzero(
            active_states >> (63 - _SCALE_BITS) >= frequencies
        )
        word_chunks.append(active_states[renorm_lanes].astype(_U32))
        n_words += len(renorm_lanes)
        active_states[renorm_lanes] >>= _WORD_BITS
        quotients, remainders = np.divmod(active_states, frequencies)
        active_states[:] = (
            (quotients << _SCALE_BITS) + remainders + table.first_slots[step_ids]
        )
        if start % layout.segment_tokens == 0:
            checksum = zlib.crc32(
                ids[start : start + layout.segment_tokens].astype(_U32)
            )
            checkpoints[start // layout.segment_tokens] = (n_words, checksum, states)
    return checkpoints.tobytes() + np.concatenate(word_chunks[::-1]).tobytes()


def decode_block(
    data: bytes, n_tokens: int, table: FrequencyTable, token_range: range | None = None
) -> np.ndarray:
    """Decode a whole block, or only ``token_range`` using the nearest preceding checkpoint."""
    layout = _BlockLayout(n_tokens)
    token_range = range(n_tokens) if token_range is None else token_range
    checkpoints = np.frombuffer(data, layout.checkpoint, layout.n_segments)
    words = np.frombuffer(data, _U32, offset=checkpoints.nbytes)
    size = layout.segment_tokens
    aligned_start = token_range.start - token_range.start % size
    segments = [
        _decode_segment(
            checkpoints[start // size], words, min(size, n_tokens - start), table
        )
        for start in range(aligned_start, token_range.stop, size)
    ]
    return np.concatenate(segments)[
        token_range.start - aligned_start : token_range.stop - aligned_start
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, n_tokens: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].copy()
    cursor = len(words) - int(checkpoint["words_left"])
    ids = np.empty(n_tokens, _U32)
    for start in range(0, n_tokens, len(states)):
        active_states = states[: n_tokens - start]
        slots = active_states & (_SLOTS - 1)
        step_ids = table.slot_ids[slots.view(np.int64)].astype(np.intp)
        ids[start : start + len(step_ids)] = step_ids
        remainders = slots - table.first_slots[step_ids]
        active_states[:] = (
            table.frequencies[step_ids] * (active_states >> _SCALE_BITS) + remainders
        )
        renorm_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
        next_words = words[cursor : cursor + len(renorm_lanes)]
        if len(next_words) < len(renorm_lanes):
            raise CorruptDataError("the word stream ends early")
        active_states[renorm_lanes] = (
            active_states[renorm_lanes] << _WORD_BITS | next_words
        )
        cursor += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint["checksum"]:
        raise CorruptDataError("decoded ids do not match their checksum")
    return ids


class _BlockLayout:
    """Lane and segment layout of a block, derived from its token count."""

    def __init__(self, n_tokens: int):
        self.n_lanes = max(1, min(_MAX_LANES, n_tokens // _MIN_LANE_TOKENS))
        self.segment_tokens = self.n_lanes * _SEGMENT_STEPS
        self.n_segments = -(-n_tokens // self.segment_tokens)
        self.checkpoint = np.dtype(
            [
                ("words_left", _U32),
                ("checksum", _U32),
                ("states", _U64, (self.n_lanes,)),
            ]
        )
