"""Binary format of a token file. All numbers are little-endian.

    file   = magic, stripe...
    stripe = frequency table frame, frames of the blocks that share the table
    frame  = frame type (1 byte), body length (u64), CRC-32 of the body (u32), body
    block  = document count (u32), one entry per document, token ids encoded by ``rans``
    entry  = doc_id (i64), doc_id non-null flag (1 byte), token count (u32)

A block contains whole documents and can be decoded with only its stripe's frequency table.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spokeline.llm.arrays import lengths_to_offsets
from spokeline.llm.rans import (
    CorruptDataError,
    FrequencyTable,
    decode_block,
    encode_block,
)

MAGIC = b"RANSTOK1"
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_FRAME_HEADER = struct.Struct("<cQI")
_COUNT = struct.Struct("<I")
_TABLE, _BLOCK = b"T", b"B"


class Block(NamedTuple):
    """Consecutive documents: one ``ENTRY_DTYPE`` entry each, and their concatenated token ids."""

    entries: np.ndarray
    ids: np.ndarray


class EncodedBlock(NamedTuple):
    """A block whose token ids are still rANS-encoded."""

    entries: np.ndarray
    coded_ids: memoryview

    def decode(self, table: FrequencyTable, doc_slice: slice) -> Block:
        """Decode the segments that contain the documents in ``doc_slice``."""
        offsets = lengths_to_offsets(self.entries["n_tokens"]).tolist()
        token_range = range(offsets[doc_slice.start], offsets[doc_slice.stop])
        ids = decode_block(self.coded_ids, offsets[-1], table, token_range)
        return Block(self.entries[doc_slice], ids)


def write_stripe(
    file: pa.NativeFile, blocks: Sequence[Block]
) -> Iterator[tuple[int, int]]:
    """Write blocks with a shared frequency table, yielding (table offset, block offset) for each."""
    vocab_size = max(int(block.ids.max()) for block in blocks) + 1
    table = FrequencyTable.of(
        sum(np.bincount(block.ids, minlength=vocab_size) for block in blocks)
    )
    table_offset = _write_frame(file, _TABLE, table.to_bytes())
    for entries, ids in blocks:
        body = _COUNT.pack(len(entries)) + entries.tobytes() + encode_block(ids, table)
        yield table_offset, _write_frame(file, _BLOCK, body)


def read_table(file: pa.NativeFile, offset: int) -> FrequencyTable:
    """Read the frequency table at the given byte offset."""
    return FrequencyTable.from_bytes(_read_frame(file, _TABLE, offset))


def read_block(file: pa.NativeFile, offset: int) -> EncodedBlock:
    """Read the block at the given byte offset without decoding its token ids."""
    body = _read_frame(file, _BLOCK, offset)
    entries = np.frombuffer(
        body, ENTRY_DTYPE, *_COUNT.unpack_from(body), offset=_COUNT.size
    )
    return EncodedBlock(entries, memoryview(body)[_COUNT.size + entries.nbytes :])


def _write_frame(file: pa.NativeFile, frame_type: bytes, body: bytes) -> int:
    offset = file.tell()
    file.write(_FRAME_HEADER.pack(frame_type, len(body), zlib.crc32(body)))
    file.write(body)
    return offset


def _read_frame(file: pa.NativeFile, expected_type: bytes, offset: int) -> bytes:
    available_bytes = file.size() - offset - _FRAME_HEADER.size
    if available_bytes >= 0:
        frame_type, length, checksum = _FRAME_HEADER.unpack(
            file.read_at(_FRAME_HEADER.size, offset)
        )
        if frame_type == expected_type and length <= available_bytes:
            body = file.read_at(length, offset + _FRAME_HEADER.size)
            if zlib.crc32(body) == checksum:
                return body
    raise CorruptDataError(f"the frame at byte {offset} fails its checksum")
