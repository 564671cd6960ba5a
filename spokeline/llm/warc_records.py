"""Serialize and parse WARC records (ISO 28500), recovering valid records from corrupt files.

A file is a sequence of gzip members or uncompressed records. When validation fails, the reader
resynchronizes at the next gzip header or version line that passes all checks, and reports the
skipped bytes as a corrupt range. Every byte therefore belongs to a record or a corrupt range.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple

from spokeline.llm.gzip_members import GZIP_HEADER, compress_member, open_member

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(GZIP_HEADER) + b"|" + _VERSION_LINE.pattern)
_MAX_RECORD_START_BYTES = len(b"WARC/0.18\r\n")
_FIELD = re.compile(r"([\w-]+):(.*)\r\n")
_SHA1_DIGEST = re.compile(r"sha1:([A-Z2-7]{32})")
_LENGTH = re.compile(r"[0-9]{1,18}")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "content-length"}
_READ_BYTES = 1 << 14
# Header lines longer than this are treated as corrupt.
_MAX_LINE_BYTES = 1 << 26


class Record(NamedTuple):
    """A valid record with lowercase field names. If compressed, its byte range is its gzip member's.

    A record recovered from a corrupt member has length 0, since those bytes are reported as corrupt.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A quarantined byte range and its first validation error."""

    offset: int
    length: int
    damage: str


class _CorruptRecordError(Exception):
    pass


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header with its trailing blank line, omitting fields set to None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def format_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its block digest and length, optionally as its own gzip member."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": len(block),
    }
    record = (
        format_header("WARC/1.1", {**fields, **integrity_fields}) + block + _BLANK_LINE
    )
    return compress_member(record) if compress else record


def read_records_with_recovery(
    file: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[Record | CorruptRange]:
    """Yield valid records and corrupt ranges in file order, keeping one record in memory at a time.

    Reading begins at ``start`` and ends with the record or corrupt range that reaches ``stop``.
    """
    file_size = file.seek(0, io.SEEK_END)
    stop = file_size if stop is None else min(stop, file_size)
    corrupt_start = start
    position = start
    first_error = None
    while position < (file_size if first_error else stop):
        entries, end, error = _read_at(file, position, file_size)
        if first_error and entries:
            yield CorruptRange(corrupt_start, position - corrupt_start, first_error)
            if position >= stop:
                return
            corrupt_start, first_error = position, None
        yield from entries
        if error:
            first_error = first_error or error
            position = _find_next_record_offset(file, position + 1, file_size)
        else:
            corrupt_start = position = end
    if first_error:
        yield CorruptRange(corrupt_start, file_size - corrupt_start, first_error)


class _ReadResult(NamedTuple):
    """Entries read at an offset, with the end offset or error. ``entries`` is falsy if unrecoverable."""

    entries: Iterable[Record | CorruptRange] = ()
    end: int | None = None
    damage: str | None = None


def _read_at(file: BinaryIO, offset: int, file_size: int) -> _ReadResult:
    file.seek(offset)
    is_gzip_member = file.read(len(GZIP_HEADER)) == GZIP_HEADER
    file.seek(offset)
    if is_gzip_member:
        return _read_member(file, offset)
    try:
        fields = _read_fields(file)
        block = _read_block(file, fields, file_size)
    except _CorruptRecordError as exc:
        return _ReadResult(damage=str(exc))
    return _ReadResult(
        [Record(offset, file.tell() - offset, fields, block)], file.tell()
    )


def _read_member(file: BinaryIO, offset: int) -> _ReadResult:
    content, end, error = open_member(file)
    if not error:
        byte_range = {"offset": offset, "length": end - offset}
        return _ReadResult(
            (
                entry._replace(**byte_range)
                for entry in read_records_with_recovery(content)
            ),
            end,
        )
    recovered = (
        record._replace(offset=offset, length=0)
        for record in _recover_verified_records(content)
    )
    first_record = next(recovered, None)
    return _ReadResult(
        chain([first_record], recovered) if first_record else (), damage=error
    )


def _recover_verified_records(content: BinaryIO) -> Iterator[Record]:
    """Yield a corrupt member's leading records that have a valid digest and are followed by data."""
    for entry, _ in pairwise(read_records_with_recovery(content)):
        if isinstance(entry, CorruptRange):
            return
        if _get_declared_digest(entry.fields):
            yield entry


def _get_declared_digest(fields: Mapping[str, str]) -> str | None:
    match = _SHA1_DIGEST.fullmatch(fields.get("warc-block-digest", ""))
    return match and match[1]


def _read_fields(file: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(file.readline(_MAX_RECORD_START_BYTES)):
        raise _CorruptRecordError("no version line")
    fields, name = {}, None
    while (line := file.readline(_MAX_LINE_BYTES).decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        match = _FIELD.fullmatch(line)
        name = match and match[1].lower()
        # A duplicate type, id or length means a truncated header has run into the next one.
        if not name or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("header is malformed")
        fields[name] = match[2].strip()
    if _REQUIRED_FIELDS - fields.keys() or not _LENGTH.fullmatch(
        fields["content-length"]
    ):
        raise _CorruptRecordError("header lacks a required field")
    return fields


def _read_block(file: BinaryIO, fields: Mapping[str, str], file_size: int) -> bytes:
    start = file.tell()
    length = int(fields["content-length"])
    # Check the record terminator first, so an invalid length never causes a huge read.
    file.seek(min(start + length, file_size))
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end at its length")
    file.seek(start)
    block = file.read(length)
    if (
        declared_digest := _get_declared_digest(fields)
    ) and declared_digest != sha1_digest(block):
        raise _CorruptRecordError("block does not match its digest")
    file.seek(len(_BLANK_LINE), io.SEEK_CUR)
    return block


def _find_next_record_offset(file: BinaryIO, position: int, file_size: int) -> int:
    """Return the offset of the next gzip header or version line from ``position``, or of EOF."""
    for offset in range(position, file_size, _READ_BYTES):
        file.seek(offset)
        match = _RECORD_START.search(file.read(_READ_BYTES + _MAX_RECORD_START_BYTES))
        if match and match.start() < _READ_BYTES:
            return offset + match.start()
    return file_size
