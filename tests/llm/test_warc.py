"""Test reading and writing WARC archives of synthetic pages."""

from __future__ import annotations

import hashlib
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from lendloom.llm.warc import (
    DICTIONARY_FRAME_MAGIC,
    fetch_records,
    parse_archive,
    read_archives,
    write_archives,
)
from lendloom.sources.scratch import create_small_df
from tests.llm.corpus import generate_words, collect_sorted_rows, text_of

FETCHED_AT = datetime(2024, 1, 2, tzinfo=timezone.utc)
HTML_TEMPLATE = (
    "<html><nav>" + text_of(generate_words("menu", 100)) + "</nav><p>{}</p></html>"
)
PAGES = [
    (n, f"http://x.test/{n}", HTML_TEMPLATE.format(text_of(generate_words(n, 20))))
    for n in range(300)
]


def make_pages_df(spark, rows):
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    return pages_df.selectExpr("*", "'x' AS payload", "'x' AS refers_to")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    return (
        archive_dir,
        write_archives(
            make_pages_df(spark, PAGES), str(archive_dir), FETCHED_AT
        ).collect(),
    )


def test_edge_case_pages_round_trip(either, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    rows = [
        (5, "a", at_threshold),
        (3, "b", at_threshold),
        (3, "b", at_threshold),
        (None, "c", at_threshold),
    ]
    rows += [
        (6, "d", below_threshold),
        (7, "é", below_threshold),
        (8, None, None),
        (9, "", ""),
    ]
    rows += [
        (10, "f\r\n g", warc_like_html),
        (11, "h", text_of(generate_words("long", 500_000))),
    ]
    index_df = write_archives(
        make_pages_df(either, rows), str(tmp_path / "out"), file_bytes=500_000
    )
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        is_revisit = page_id == 5
        size_and_digest = len(payload), hashlib.sha256(payload).hexdigest()
        record_fields = (
            ("revisit", *size_and_digest, 3, None)
            if is_revisit
            else ("response", *size_and_digest, None, payload)
        )
        expected.append(
            (page_id, "f%0D%0A%20g" if page_id == 10 else url, *record_fields)
        )
    actual = collect_sorted_rows(read_archives(either, str(tmp_path / "out")))
    assert actual == sorted(expected, key=lambda row: row[0] or -1)
    assert collect_sorted_rows(fetch_records(index_df, str(tmp_path / "out"))) == actual


def test_record_decompresses_from_offset_with_embedded_dictionary(archive):
    archive_dir, index = archive
    entry = next(entry for entry in index if entry.page_id == 7)
    content = (archive_dir / entry.file).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == DICTIONARY_FRAME_MAGIC and len(index) == len(PAGES)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[entry.offset : entry.offset + entry.length]
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"WARC-Date: 2024-01-02T00:00:00Z\r\n" in record
    assert record.endswith(PAGES[7][2].encode() + b"\r\n\r\n")
    assert len(frame) < len(zstandard.compress(record)) / 2


def test_fetch_reads_only_requested_frames(spark, archive, tmp_path):
    archive_dir, index = archive
    requested_entries = [entry for entry in index if entry.page_id in (7, 250)]
    # Zero out all unrequested records in the copy so that reading any of them raises an error.
    for entry in index:
        copy_path = tmp_path / entry.file
        content = bytearray(
            (copy_path if copy_path.exists() else archive_dir / entry.file).read_bytes()
        )
        if entry not in requested_entries:
            content[entry.offset : entry.offset + entry.length] = bytes(entry.length)
        copy_path.write_bytes(content)
    schema = "page_id long, file string, offset long, length long"
    requests_df = create_small_df(
        spark, [*requested_entries, requested_entries[0], (1, None, 0, 9)], schema
    )
    actual = collect_sorted_rows(
        fetch_records(requests_df, str(tmp_path)), "page_id", "payload"
    )
    assert actual == [(n, PAGES[n][2].encode()) for n in (7, 250)]
    assert fetch_records(requests_df.limit(0), str(tmp_path)).collect() == []


def test_write_is_deterministic_and_never_overwrites(spark, archive, tmp_path):
    archive_dir, index = archive
    write_archives(make_pages_df(spark, PAGES[::-1]), str(tmp_path), FETCHED_AT)
    for file_name in {entry.file for entry in index}:
        assert (tmp_path / file_name).read_bytes() == (
            archive_dir / file_name
        ).read_bytes()
    with pytest.raises(Exception, match="already exists"):
        write_archives(make_pages_df(spark, PAGES[:1]), str(archive_dir))


def test_corrupt_record_raises():
    # Two deliberately corrupted records: one has a digest mismatch, the other is truncated.
    header = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:00\r\n"
    record = header + b"Content-Length: 5\r\n\r\n\r\n\r\nx\r\n\r\n"
    for content, expected_error in [(record, "damaged"), (record[:-3], "cut short")]:
        with pytest.raises(ValueError, match=expected_error):
            list(parse_archive(zstandard.compress(content)))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
