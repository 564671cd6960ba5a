"""Tests for WARC reading, writing and recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from spokeline.llm import gzip_members, warc
from spokeline.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    read_records_with_recovery,
)
from spokeline.sources.scratch import materialize
from tests.llm.support import PAGES_SCHEMA, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows


def make_records(compress):
    return [
        format_record(
            {"WARC-Type": "resource", "WARC-Record-ID": record_id},
            generate_prose(6000 if record_id == 2 else 40, record_id).encode(),
            compress,
        )
        for record_id in range(5)
    ]


def recover_ids_and_gaps(content):
    """Return valid record IDs and corrupt ranges, asserting the entries cover the file exactly."""
    entries = list(read_records_with_recovery(io.BytesIO(content)))
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [0, *end_offsets] == [*(entry.offset for entry in entries), len(content)]
    ids = [
        entry.fields["warc-record-id"] for entry in entries if isinstance(entry, Record)
    ]
    return "".join(ids), [
        entry[:2] for entry in entries if isinstance(entry, CorruptRange)
    ]


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize(
    "damage",
    [
        lambda record: record[:900] + b"????" + record[904:],
        lambda record: record[:-700],
        lambda record: record[:25],
        lambda record: record[2:],
        lambda record: b"\x1f\x8b\x08 WARC/1.1\r\n" * 9
        + random.Random(0).randbytes(50_000),
    ],
    ids=["overwritten", "cut block", "cut header", "lost start", "false starts"],
)
def test_quarantines_only_the_corrupt_record(compress, damage):
    records = make_records(compress)
    records[2] = damage(records[2])
    assert recover_ids_and_gaps(b"".join(records)) == (
        "0134",
        [(len(records[0] + records[1]), len(records[2]))],
    )


def test_recovers_mixed_compression_records_with_corruption_at_both_ends():
    compressed = make_records(True)
    uncompressed = make_records(False)
    content = (
        b"junk" + compressed[0] + uncompressed[1] + compressed[3] + compressed[4][:-1]
    )
    tail_length = len(compressed[4]) - 1
    assert recover_ids_and_gaps(content) == (
        "013",
        [(0, 4), (len(content) - tail_length, tail_length)],
    )
    assert recover_ids_and_gaps(b"") == ("", [])


def test_ignores_record_nested_in_valid_block():
    outer_record = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": 9}, make_records(False)[0], False
    )
    assert recover_ids_and_gaps(outer_record) == ("9", [])


@pytest.mark.parametrize("chunk_bytes", [100, 4096, 1 << 20])
def test_reads_single_member_gzip_archive_in_chunks(monkeypatch, chunk_bytes):
    monkeypatch.setattr(gzip_members, "_CHUNK_BYTES", chunk_bytes)
    member = gzip.compress(b"".join(make_records(False)))
    records = list(read_records_with_recovery(io.BytesIO(gzip.decompress(member))))
    last_member = make_records(True)[1]
    assert list(read_records_with_recovery(io.BytesIO(member + last_member))) == [
        *[record._replace(offset=0, length=len(member)) for record in records],
        records[1]._replace(offset=len(member), length=len(last_member)),
    ]


@pytest.mark.parametrize("chunk_bytes", [100, 1 << 20])
def test_recovers_leading_records_from_truncated_gzip_member(monkeypatch, chunk_bytes):
    monkeypatch.setattr(gzip_members, "_CHUNK_BYTES", chunk_bytes)
    truncated = gzip.compress(b"".join(make_records(False)))[:5000]
    assert recover_ids_and_gaps(truncated) == ("01", [(0, 5000)])
    assert recover_ids_and_gaps(b"junk" + truncated) == ("01", [(0, 4), (4, 5000)])


def test_pages_round_trip_with_revisit_records_for_duplicate_payloads(spark, tmp_path):
    long_page = generate_prose(50_000, 0)
    rows = [
        (1, "http://a.example/", "same é"),
        (9, "http://b.example/ x\r\nWARC-Type: x", "same é"),
        (9, "http://b.example/", "same é"),
        (None, None, "same é"),
        (2, "", None),
        (-3, "http://c.example/", ""),
        (4, "http://d.example/", f"\r\n\r\nWARC/1.1\r\n{long_page}"),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, rows, PAGES_SCHEMA), "payload", "content"
    ).coalesce(2)
    manifest_df = warc.write_warc(pages_df, str(tmp_path), file_bytes=500)
    entries_df = materialize(warc.scan_warc(spark, str(tmp_path)))
    resolved_df = warc.resolve_revisits(warc.get_valid_records(entries_df))

    expected = []
    for (page_id, _, html), original_id in zip(rows, [9, None, None, 9, None, 2, None]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (page_id, record_type, original_id, len(payload), digest, stored_payload)
        )
    columns = (
        "page_id record_type refers_to payload_bytes payload_digest payload".split()
    )
    assert_same_rows(resolved_df.select(*columns), expected)
    assert manifest_df.count() > 2 and warc.get_quarantined_gaps(entries_df).isEmpty()
    archive = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert b"WARC-Target-URI: http://b.example/%20x%0D%0AWARC-Type:%20x\r\n" in archive


def test_recovers_records_from_directory_without_manifest(spark, tmp_path):
    records = make_records(True)
    (tmp_path / "crawl 1.warc.gz").write_bytes(
        records[0] + records[1][:-1] + records[3]
    )
    (tmp_path / "one member.warc.gz").write_bytes(
        gzip.compress(b"".join(make_records(False)[:2]))
    )
    (tmp_path / "notes.txt").write_text("no archive")
    entries_df = materialize(warc.scan_warc(spark, str(tmp_path)))

    assert collect_sorted_rows(
        warc.get_valid_records(entries_df).select("record_id")
    ) == [(n,) for n in "0013"]
    expected_gap = (
        f"file:{tmp_path}/crawl 1.warc.gz",
        len(records[0]),
        len(records[1]) - 1,
    )
    assert collect_sorted_rows(warc.get_quarantined_gaps(entries_df)) == [
        (*expected_gap, "gzip member is corrupt")
    ]


@pytest.mark.parametrize("split_bytes", [700, 30_000])
def test_split_scan_matches_sequential_read(spark, tmp_path, split_bytes):
    compressed = make_records(True)
    uncompressed = make_records(False)
    fields = {"WARC-Type": "resource", "WARC-Record-ID": 9, "WARC-Page-ID": "9" * 19}
    nested_archive = format_record(fields, b"".join(uncompressed + compressed), False)
    parts = [
        b"junk",
        *compressed,
        nested_archive,
        uncompressed[2][:-9],
        *uncompressed,
        compressed[2][:-9],
    ]
    (tmp_path / "long.warc").write_bytes(b"".join(parts))
    (tmp_path / "short.warc").write_bytes(compressed[0])

    entries_df = warc.scan_warc(spark, str(tmp_path), split_bytes=split_bytes)

    expected = [
        *read_records_with_recovery(io.BytesIO(b"".join(parts))),
        *read_records_with_recovery(io.BytesIO(compressed[0])),
    ]
    assert recover_ids_and_gaps(b"".join(parts))[0] == "01234901234"
    assert_same_rows(
        entries_df.select("offset", "length", "payload"),
        [
            (entry.offset, entry.length, getattr(entry, "block", None))
            for entry in expected
        ],
    )


@pytest.mark.parametrize("split_bytes", [900, 1 << 20])
def test_reads_to_eof_when_file_exceeds_size_in_manifest(spark, tmp_path, split_bytes):
    pages_df = make_dataframe(
        spark, [(n, None, generate_prose(80, n)) for n in range(6)], PAGES_SCHEMA
    ).coalesce(1)
    warc.write_warc(pages_df, str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "left by a lost task.warc.gz").write_bytes(file.read_bytes())
    file.write_bytes(bytes(2000) + file.read_bytes())

    entries_df = warc.scan_warc(spark, str(tmp_path), split_bytes=split_bytes)

    expected = [(None, "no version line"), *[(n, None) for n in range(6)]]
    assert_same_rows(entries_df.select("page_id", "damage"), expected)
