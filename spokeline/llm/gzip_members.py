"""Read a single gzip member in bounded memory, even if it contains an entire archive."""

import io
import zlib
from functools import lru_cache
from typing import BinaryIO, NamedTuple

GZIP_HEADER = b"\x1f\x8b\x08"

_WINDOW_BITS = 31
_READ_BYTES = 1 << 14
_CHUNK_BYTES = 1 << 25

_Decompressor = type(zlib.decompressobj())


class GzipMember(NamedTuple):
    """A member's content and end offset. If ``damage`` is set, the content stops at the error."""

    content: BinaryIO
    end: int
    damage: str | None


def compress_member(content: bytes) -> bytes:
    """Compress the content into a standalone gzip member."""
    compressor = zlib.compressobj(wbits=_WINDOW_BITS)
    return compressor.compress(content) + compressor.flush()


def open_member(file: BinaryIO) -> GzipMember:
    """Validate and open the member at the current file position.

    A member larger than one chunk is decompressed again as it is read.
    """
    decompressor = zlib.decompressobj(_WINDOW_BITS)
    checkpoints = []
    size = 0
    error = None
    while not (decompressor.eof or error):
        checkpoints.append((file.tell(), decompressor.copy()))
        chunk, error = _decompress_chunk(file, decompressor)
        size += len(chunk)
    if len(checkpoints) == 1:
        return GzipMember(io.BytesIO(chunk), file.tell(), error)
    return GzipMember(
        io.BufferedReader(_SeekableMemberReader(file, checkpoints, size)),
        file.tell(),
        error,
    )


def _decompress_chunk(
    file: BinaryIO, decompressor: _Decompressor
) -> tuple[bytearray, str | None]:
    chunk = bytearray()
    while len(chunk) < _CHUNK_BYTES and not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            decompressed = decompressor.decompress(
                compressed, _CHUNK_BYTES - len(chunk)
            )
        except zlib.error:
            return chunk, "gzip member is corrupt"
        if not (compressed or decompressed):
            return chunk, "gzip member is cut off"
        chunk += decompressed
        file.seek(
            -len(decompressor.unused_data or decompressor.unconsumed_tail), io.SEEK_CUR
        )
    return chunk, None


class _SeekableMemberReader(io.RawIOBase):
    """Seeks using ``checkpoints``: the file offset and decompressor state before each chunk."""

    def __init__(
        self, file: BinaryIO, checkpoints: list[tuple[int, _Decompressor]], size: int
    ):
        @lru_cache(maxsize=2)
        def load_chunk(chunk_index: int) -> memoryview:
            offset, decompressor = checkpoints[chunk_index]
            file.seek(offset)
            return memoryview(_decompress_chunk(file, decompressor.copy())[0])

        self._chunk = load_chunk
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        chunk_index, start = divmod(self._position, _CHUNK_BYTES)
        data = self._chunk(chunk_index)[start : start + len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
