"""Tests that each WARC record is read exactly once for any split size. All pages and corrupt data are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from frostline.llm.gzip_members import MAGIC, GzipMemberScanner
from frostline.llm.warc import read_archives, write_archives
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def record(payload: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n %d\r\n\r\n%s\r\n\r\n"
        % (len(payload), payload)
    )


def scan(data: bytes, split_bytes: int) -> list[bytes | None]:
    return [
        member.content
        for start in range(0, len(data), split_bytes)
        for member in GzipMemberScanner(io.BytesIO(data), len(data), b"WARC/").owned(
            start, min(start + split_bytes, len(data))
        )
    ]


@pytest.mark.parametrize("split", [1, 2, 7, 100, 10**6])
def test_reads_each_member_once_despite_embedded_magic_bytes_and_nested_archives(split):
    nested = b"".join(gzip.compress(record(b"inner %d" % n)) for n in range(3))
    payloads = [
        b"",
        MAGIC * 40,
        nested,
        gzip.compress(b"no record"),
        b"WARC/1.1\r\n\r\n",
        nested + b"tail",
        nested,
    ]
    contents = [record(payload) for payload in payloads]
    assert (
        scan(
            b"".join(gzip.compress(content, compresslevel=0) for content in contents),
            split,
        )
        == contents
    )


@pytest.mark.parametrize("split", [5000, 70_000])
def test_nested_archive_spanning_stored_blocks_is_read_as_payload(split):
    rng = random.Random(1)
    nested = b"".join(gzip.compress(record(rng.randbytes(900))) for _ in range(300))
    contents = [
        record(payload)
        for payload in [*(rng.randbytes(3000) for _ in range(60)), nested, b"after"]
    ]
    assert (
        scan(
            b"".join(gzip.compress(content, compresslevel=0) for content in contents),
            split,
        )
        == contents
    )


@pytest.mark.parametrize("split", [1, 13, 10**6])
def test_reports_corruption_once_and_reads_subsequent_records(split):
    first, second, third = (record(generate_text(n, 30).encode()) for n in range(3))
    corrupt_member = bytearray(gzip.compress(second))
    corrupt_member[-6] ^= 1
    data = (
        b"junk"
        + gzip.compress(first)
        + corrupt_member
        + gzip.compress(third)
        + gzip.compress(first)[:-9]
    )
    assert scan(data, split) == [None, first, None, third, None]


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    large_html = generate_text(1, 60)
    threshold_html = "é" * 50
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 300_000),
        *[large_html, threshold_html, "x" * 99] * 20,
    ]
    pages = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    output_dir = str(tmp_path / "a folder%20")
    input_df = with_conflicting_columns(
        table(spark, pages[::-1], PAGES_SCHEMA), "digest", "original", "payload"
    )
    assert write_archives(input_df, output_dir, file_bytes=8000) == len(pages)
    rows = sorted(
        read_archives(spark, output_dir, split_bytes=3000).collect(),
        key=lambda row: row.page_id,
    )

    assert len({row.path for row in rows}) > 2
    for (page_id, url, html), row in zip(pages, rows, strict=True):
        payload = (html or "").encode()
        first_page_id = htmls.index(html)
        assert (row.url, row.payload_bytes) == (url, len(payload))
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        is_revisit = first_page_id < page_id and len(payload) >= 100
        expected = (
            ("revisit", first_page_id, b"")
            if is_revisit
            else ("response", None, payload)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected

    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "a folder%20").iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)
    assert (
        decompressed.count(
            f"WARC-Refers-To: {rows[htmls.index(large_html)].record_id}".encode()
        )
        == 19
    )


def test_writes_pages_with_malformed_urls_and_duplicate_or_null_ids(spark, tmp_path):
    html = generate_text(1, 60)
    pages = [
        (5, None, html),
        (5, None, html),
        (None, "http://example.org/a b\r\nWARC-Type: x", html),
        (6, "", html),
    ]
    write_archives(table(spark, pages, PAGES_SCHEMA), str(tmp_path))
    rows = (
        read_archives(spark, str(tmp_path))
        .select("page_id", "url", "record_type")
        .collect()
    )
    assert sorted(map(tuple, rows), key=str) == [
        (5, "about:blank", "response"),
        (5, "about:blank", "response"),
        (6, "about:blank", "revisit"),
        (None, "http://example.org/a%20b%0D%0AWARC-Type:%20x", "response"),
    ]
    with pytest.raises(FileExistsError):
        write_archives(table(spark, pages, PAGES_SCHEMA), str(tmp_path))


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(record(b"one") + record(b"two") + record(b"cut")[:-6])
    )
    (tmp_path / "empty.warc.gz").touch()
    rows = (
        read_archives(spark, str(tmp_path))
        .select("record_type", "payload", "page_id")
        .collect()
    )
    assert rows == [
        ("resource", b"one", None),
        ("resource", b"two", None),
        ("damaged", None, None),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "new")) == 0
    assert (
        read_archives(spark, str(tmp_path / "new")).collect()
        == read_archives(spark, str(tmp_path)).collect()
        == []
    )
