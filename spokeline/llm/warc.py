"""Write pages as WARC (web archive) files, and read WARC files with corruption recovery."""

import io
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    unhex,
)

from spokeline.executors import map_batches
from spokeline.llm import task_files
from spokeline.llm.columns import to_utf8_bytes
from spokeline.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    format_header,
    read_records_with_recovery,
    sha1_digest,
)
from spokeline.operators.lookup import join_lookup
from spokeline.sources.scratch import materialize

_log = logging.getLogger(__name__)

# The profile that the WARC 1.1 standard defines for a revisit of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "WARC-Page-ID"
_INVALID_HEADER_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_HTTP_CONTENT_LENGTH = re.compile(
    rb"^content-length:\s*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_ENTRY_TYPES = {
    "file": "STRING",
    "offset": "LONG",
    "length": "LONG",
    "damage": "STRING",
    "record_type": "STRING",
    "record_id": "STRING",
    "refers_to_record": "STRING",
    "page_id": "LONG",
    "url": "STRING",
    "payload_digest": "STRING",
    "payload_bytes": "LONG",
    "payload": "BINARY",
}
_BYTES_PER_BATCH = 1 << 21
_BYTES_PER_READ_TASK = 1 << 24


def write_warc(
    pages: DataFrame,
    path: str,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Identical payloads are deduplicated: the page with the highest id is written as a response and
    the rest as revisits that refer to it. Rows tied on that id are all responses; null ids sort
    lowest. Null HTML becomes an empty payload, a missing URL becomes about:blank, and whitespace
    in URLs is percent-encoded. Files roll over after the record that reaches ``file_bytes``.
    Returns the file manifest.
    """
    folder = task_files.create_output_folder(pages.sparkSession, path)
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        hashed_pages.groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(
        _write_files, folder=folder, file_bytes=file_bytes, date=date
    )
    pages_with_original = join_lookup(hashed_pages, originals, ["content"], "left")
    files = map_batches(
        pages_with_original, write_partition, "file STRING, length LONG"
    )
    return task_files.commit_manifest(files, folder)


def scan_warc(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    split_bytes: int = 1 << 31,
) -> DataFrame:
    """Return one row per valid record or corrupt byte range, with its file, offset and length.

    Corrupt ranges have ``damage`` set and are also logged. Reads the files in the folder's manifest
    or, without one, all ``*.warc`` and ``*.warc.gz`` under the path. The payload is the HTTP body
    as stored. Revisits have no payload, but report its digest and size.

    Files larger than ``split_bytes`` are split across tasks, which requires a second pass.
    """
    files = _list_archive_files(spark, path)
    is_large = col("length") > split_bytes
    n_splits, total_bytes, n_large_files = files.agg(
        F.sum(ceil(col("length") / split_bytes)), F.sum("length"), count_if(is_large)
    ).first()
    n_tasks = max(1, min(n_splits or 0, (total_bytes or 0) // _BYTES_PER_READ_TASK))
    whole_file_cols = (
        "file",
        lit(0).cast("long").alias("start"),
        col("length").alias("stop"),
    )
    splits = files.filter(~is_large).select(*whole_file_cols, "length")
    if n_large_files:
        splits = splits.union(
            _split_files(files.filter(is_large), split_bytes, n_tasks)
        )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENTRY_TYPES.items()
    )
    read_partition = partial(_read_splits, with_payloads=with_payloads)
    return map_batches(splits.repartition(n_tasks), read_partition, schema)


def get_valid_records(entries: DataFrame) -> DataFrame:
    """Filter ``scan_warc`` output to the valid records."""
    return entries.filter(col("damage").isNull()).drop("damage")


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Filter ``scan_warc`` output to the corrupt byte ranges."""
    return entries.filter(col("damage").isNotNull()).select(
        "file", "offset", "length", "damage"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the page id of a revisit's original record, or null if it is missing.

    ``records`` is scanned several times, so materialize it first.
    """
    referenced_ids = records.select("refers_to_record").dropna().distinct()
    originals = (
        records.select(col("record_id").alias("refers_to_record"), "page_id")
        .join(referenced_ids, "refers_to_record", "left_semi")
        .groupBy("refers_to_record")
        .agg(F.max("page_id").alias("refers_to"))
    )
    return join_lookup(records, originals, ["refers_to_record"], "left")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[dict]:
    records = (
        _build_page_record(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_record in records:
        file_name = task_files.make_attempt_file_name(".warc.gz")
        with task_files.create_file(f"{folder}/{file_name}") as file:
            file.write(first_record)
            while file.tell() < file_bytes and (record := next(records, None)):
                file.write(record)
            length = file.tell()
        yield {"file": [file_name], "length": [length]}


def _build_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    url = _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        _PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    if not is_revisit:
        return format_record(fields, http_header + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _make_record_id(page["original_id"], page["content"])
    return format_record(fields, http_header)


def _make_record_id(page_id: int | None, content_hash: bytes) -> str:
    """Build a deterministic record id, so a revisit can reference its original from any task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{content_hash.hex()}')}>"


def _list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    if task_files.has_manifest(spark, path):
        full_path = concat(lit(f"{task_files.qualify_path(spark, path)}/"), "file")
        return task_files.read_manifest(spark, path).withColumn("file", full_path)
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    listing = spark.read.format("binaryFile").options(**options).load(path)
    return listing.select(col("path").alias("file"), "length")


def _split_files(files: DataFrame, split_bytes: int, n_tasks: int) -> DataFrame:
    """Return materialized splits (file, start, stop, length) aligned to record boundaries.

    A task that starts mid-record can mistake an archive nested in the payload for top-level records.
    The task that read the whole record ends later, so the running max end offset is a true boundary.
    """
    split_offsets = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    splits = files.withColumn("cut", explode(split_offsets)).repartition(n_tasks)
    find_ends = partial(_find_split_ends, split_bytes=split_bytes)
    split_ends = map_batches(
        splits, find_ends, "file STRING, length LONG, cut LONG, end LONG"
    )
    file_window = Window.partitionBy("file").orderBy("cut")
    return materialize(
        split_ends.withColumn("stop", least(F.max("end").over(file_window), "length"))
        .select(
            "file",
            lag("stop", default=0).over(file_window).alias("start"),
            "stop",
            "length",
        )
        .filter("start < stop")
    )


def _find_split_ends(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[dict]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        end = stop = split["cut"] + split_bytes
        if stop < split["length"]:
            with _open_archive(split["file"]) as file:
                entries = read_records_with_recovery(file, split["cut"], stop)
                end = max((entry.offset + entry.length for entry in entries), default=0)
        yield {name: [value] for name, value in {**split, "end": end}.items()}


def _open_archive(path: str) -> BinaryIO:
    return io.BufferedReader(task_files.open_file(path), _BYTES_PER_BATCH)


def _read_splits(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[dict]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        path, rows, n_bytes = split["file"], [], 0
        # Read the last split to EOF: a corrupt file may be longer than its manifest says.
        stop = split["stop"] if split["stop"] < split["length"] else None
        with _open_archive(path) as file:
            for entry in read_records_with_recovery(file, split["start"], stop):
                if isinstance(entry, CorruptRange):
                    _log.warning(
                        "%s: at byte %d, %d bytes are quarantined: %s", path, *entry
                    )
                    row = entry._asdict()
                else:
                    row = _record_to_row(entry, with_payloads)
                rows.append({**row, "file": path})
                n_bytes += entry.length + len(row.get("payload") or b"")
                if n_bytes >= _BYTES_PER_BATCH:
                    yield _rows_to_columns(rows)
                    rows, n_bytes = [], 0
        yield _rows_to_columns(rows)


def _record_to_row(record: Record, with_payloads: bool) -> dict:
    fields = record.fields
    payload = record.block
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_CONTENT_LENGTH.search(http_header)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload = None
        size = length_match and int(length_match[1])
    else:
        digest, size = sha1_digest(payload), len(payload)
    return {
        "offset": record.offset,
        "length": record.length,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": _long_or_none(fields.get(_PAGE_ID_FIELD.lower(), "")),
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if with_payloads else None,
    }


def _long_or_none(text: str) -> int | None:
    is_valid_long = (
        re.fullmatch(r"-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_valid_long else None


def _rows_to_columns(rows: list[dict]) -> dict:
    return {name: [row.get(name) for row in rows] for name in _ENTRY_TYPES}
