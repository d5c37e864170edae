"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from smeltery.llm.queries import archived_pages
from smeltery.llm.queries_sql import ARCHIVED_PAGES
from smeltery.llm.warc import read_warc, write_warc
from smeltery.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    read_archive,
    serialize_record,
    write_archive,
)
from tests.comparison import assert_same_rows, run_duckdb_query, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.sessions import override_broadcast_threshold

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
NOON = datetime(2025, 3, 1, 12)
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2025-03-01T12:00:00Z",
}
VALID_RECORD = serialize_record(WARC_HEADERS, b"hello")


def read_entries(content, max_record_bytes=1 << 24):
    return list(read_archive(io.BytesIO(content), max_record_bytes))


def test_archived_pages_match_duckdb(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        archived_pages(spark, data_dir).toArrow(),
        run_duckdb_query(ARCHIVED_PAGES, data_dir),
    )


@pytest.mark.parametrize("limit", [10 << 20, -1])
def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_min_id(
    spark, tmp_path, limit
):
    warc_like_payload = "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 9
    payloads = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "a" * 99,
        warc_like_payload,
        generate_text(1, 300_000),
    ] * 3
    rows = [
        (100 - n, f"http://example.com/{n}", html, "x")
        for n, html in enumerate(payloads)
    ]
    rows += [
        rows[-1],
        rows[-4],
        (None, None, "é" * 50, None),
        (None, "", "b" * 200, None),
    ]
    table(spark, PAGES_SCHEMA, rows).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with override_broadcast_threshold(spark, limit):
        result = archived_pages(spark, str(tmp_path)).toArrow()
    assert_same_rows(result, run_duckdb_query(ARCHIVED_PAGES, str(tmp_path)))
    assert result["record_type"].to_pylist().count("revisit") == 7


def test_payloads_and_urls_round_trip_without_header_injection(spark, tmp_path):
    output_dir = str(tmp_path / "odd name%20")
    rows = [
        (1, "http://é.example/a b\r\nWARC-Type: x", "<p>é</p>", ""),
        (2, None, None, ""),
    ]
    write_warc(table(spark, PAGES_SCHEMA, rows), output_dir, NOON)
    assert collect_sorted_rows(
        read_warc(spark, output_dir), "url", "record_type", "payload"
    ) == [
        ("about:blank", "response", b""),
        ("http://é.example/a%20b%0D%0AWARC-Type:%20x", "response", "<p>é</p>".encode()),
    ]
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGES_SCHEMA, rows), output_dir, NOON)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path), NOON) == 0
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_records_decompress_independently_with_leading_dictionary():
    records = [
        serialize_record(WARC_HEADERS, generate_text(n, 99).encode())
        for n in range(200)
    ]
    file = io.BytesIO()
    write_archive(file, records)
    content = file.getvalue()
    magic, size = struct.unpack("<II", content[:8])
    dictionary = zstandard.decompress(content[8 : 8 + size])
    decoder = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    frames = [
        content[entry.offset :][: entry.length] for entry in read_entries(content)
    ]
    assert (
        magic == DICTIONARY_FRAME_MAGIC
        and [*map(decoder.decompress, frames)] == records
    )

    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    uncompressed_dict_archive = (
        struct.pack("<II", magic, len(dictionary))
        + dictionary
        + extension_frame.join(frames)
    )
    assert [entry.error for entry in read_entries(uncompressed_dict_archive)] == [
        None
    ] * 200
    assert all("ictionary" in entry.error for entry in read_entries(b"".join(frames)))


def test_reads_folded_headers_base32_digests_and_rle_blocks():
    block = b"\x00" * 500_000
    digest = f"SHA1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
    raw = serialize_record(
        WARC_HEADERS | {"WARC-Block-Digest": digest, "Note": "two\r\n\tlines"}, block
    )
    (entry,) = read_entries(zstandard.compress(raw))
    assert (entry.record.payload, entry.record.fields["note"]) == (block, "two lines")


@pytest.mark.parametrize(
    "raw, reason",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9"), "does not open"),
        (VALID_RECORD.replace(b"WARC-Type: ", b"WARC-Type "), "no field name"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (VALID_RECORD.replace(b"12:00:00Z", b"noon"), "not a UTC date"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "does not end"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: -5"), "does not end"),
        (VALID_RECORD[:-2], "does not end"),
        (VALID_RECORD + VALID_RECORD, "does not end"),
        (
            serialize_record(
                WARC_HEADERS | {"WARC-Payload-Digest": "md5:" + "0" * 32}, b"x"
            ),
            "not match",
        ),
        (serialize_record(WARC_HEADERS, b"x" * 999_999), "longer than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_continues_reading(raw, reason):
    invalid, valid = read_entries(
        zstandard.compress(raw) + zstandard.compress(VALID_RECORD), max_record_bytes=999
    )
    assert (
        reason in invalid.error
        and invalid.length == valid.offset
        and valid.record.payload == b"hello"
    )


def test_truncated_file_ends_with_single_error():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    for length in range(1, len(frame)):
        errors = [entry.error for entry in read_entries(frame + frame[:length])]
        assert errors == [None, "the file ends inside a frame"]
    assert "checksum" in read_entries(frame[:-1] + bytes([frame[-1] ^ 1]))[0].error
    assert read_entries(b"") == []


def test_corrupt_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(zstandard.compress(VALID_RECORD) + b"junk")
    rows = collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False), "error", "payload"
    )
    assert rows == [(None, b"hello"), ("no Zstandard frame starts here", None)]
    with pytest.raises(PythonException, match="a.warc.zst at byte"):
        read_warc(spark, str(tmp_path)).collect()
