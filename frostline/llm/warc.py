"""Write web pages as WARC archives, and read archives of any size in parallel using byte-range splits.

Each record is a separate gzip member. Tasks open files through PyArrow, which supports local and mounted directories,
HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.llm.batches import MAX_SLICE_LENGTH, slice_batches
from frostline.llm.frames import text_or_empty, with_group_totals
from frostline.llm.gzip_members import GzipMember, GzipMemberScanner
from frostline.session import materialize
from frostline.sources.files import HadoopDirectory

FILE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100

# Constants from the WARC 1.1 standard.
VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_HEADER_PATTERN = re.compile(rb"(.*?)\r?\n\r?\n", re.DOTALL)
_RECORD_START_PATTERN = re.compile(rb"[\r\n]*WARC/\d+\.\d+\r?\n")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 4,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is a ``response`` and the
    others are ``revisit`` records without a payload. A task rolls over to a new file after ``file_bytes``. Files are
    staged until all have been written, and only those from the task attempts that Spark accepted are committed.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Pages with a null id are always responses and are never referenced by a revisit. Duplicate rows are
    each written. Empty input produces no files, and other columns are ignored.
    """
    target = HadoopDirectory(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} isn't empty")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    staging_dir = f"_unfinished-{uuid.uuid4().hex}"
    staging_uri = f"{target.uri}/{staging_dir}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        members = (
            zlib.compress(
                _serialize_record(timestamp, **row), compression_level, wbits=31
            )
            for row in rows
        )
        for name, num_records in _write_files(members, staging_uri, file_bytes):
            yield pa.record_batch({"name": [name], "records": [num_records]})

    files = (
        _mark_revisits(pages, min_revisit_bytes)
        .mapInArrow(write_partition, "name string, records long")
        .collect()
    )
    for name, _ in files:
        target.rename(f"{staging_dir}/{name}", name)
    target.remove(staging_dir)
    return sum(num_records for _, num_records in files)


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files under a directory as one row per record, with schema ``RECORD_SCHEMA``.

    Each split of ``split_bytes`` is scanned independently and yields the records that start in it. ``payload`` is the
    raw record block without its HTTP headers. ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from
    it; for a revisit they come from the headers and describe the original. ``page_id`` and ``refers_to`` are null in
    archives written by other tools. Bytes that can't be parsed as a record produce a row of type ``damaged``. A missing
    or empty directory returns no rows.
    """
    if not HadoopDirectory(spark, input_dir).has():
        return spark.createDataFrame([], from_arrow_schema(RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, size, start in zip(*batch.to_pydict().values()):
                file_system, path = _resolve_filesystem(uri)
                with file_system.open_input_file(path) as file:
                    members = GzipMemberScanner(file, size, b"WARC/").owned(
                        start, min(start + split_bytes, size)
                    )
                    yield from _to_record_batches(
                        row
                        for member in members
                        for row in _parse_member_records(uri, member)
                    )

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(input_dir)
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = files.select("path", "length", F.explode(starts).alias("start"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (files.agg(F.sum("length")).first()[0] or 0) // SPLIT_BYTES,
    )
    return splits.repartition(num_partitions).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, its digest and, for revisits, the id of the ``original`` page."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    candidates = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    grouped = with_group_totals(
        candidates, "digest", "page_id", original=F.min("page_id")
    )
    revisits = grouped.where(F.col("page_id") > F.col("original")).distinct()
    return pages.join(revisits, ["page_id", "digest"], "left")


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if original is None else b""
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Page-ID"] = original
    return _serialize_headers(VERSION_LINE, fields) + block + b"\r\n\r\n"


def _record_id(page_key: int | str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key}:{digest}').urn}>"


def _serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _write_files(
    members: Iterator[bytes], output_uri: str, file_bytes: int
) -> Iterator[tuple[str, int]]:
    """Write gzip members to files named uniquely per task attempt, yielding each file's name and record count."""
    file_system, output_dir = _resolve_filesystem(output_uri)
    task = TaskContext.get()
    for file_index, first_member in enumerate(members):
        name = f"part-{task.partitionId():05d}-{file_index:03d}-{task.taskAttemptId()}.warc.gz"
        num_records = 0
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(
            f"{output_dir}/{name}", compression=None, buffer_size=MAX_SLICE_LENGTH
        ) as file:
            for member in itertools.chain([first_member], members):
                file.write(member)
                num_records += 1
                if file.tell() >= file_bytes:
                    break
        yield name, num_records


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(
        urllib.parse.quote(re.sub("^s3[an]:", "s3:", uri), "/:@")
    )


def _parse_member_records(path: str, member: GzipMember) -> Iterator[dict]:
    """Parse the records in a gzip member. There is only one unless the file was compressed as a whole."""
    location = {
        "path": path,
        "offset": member.start,
        "stored_bytes": member.stop - member.start,
    }
    content, position = member.content or b"", 0
    while (start_line := _RECORD_START_PATTERN.match(content, position)) and (
        header := _HEADER_PATTERN.match(content, start_line.end())
    ):
        fields = _fields(header[1])
        length = _parse_int64(fields.get("content-length"))
        if length is None or not 0 <= length <= len(content) - header.end():
            break
        position = header.end() + length
        yield location | _extract_record_fields(
            fields, content[header.end() : position]
        )
    if not position or content[position:].strip():
        yield location | {"record_type": "damaged"}


def _extract_record_fields(fields: Mapping[str, str], block: bytes) -> dict:
    http_match = (
        _HEADER_PATTERN.match(block)
        if fields.get("content-type", "").startswith("application/http")
        else None
    )
    http_headers, payload = (
        (http_match[1], block[http_match.end() :]) if http_match else (b"", block)
    )
    if fields.get("warc-type") == "revisit":
        digest_match = re.fullmatch(
            r"sha-?256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
        )
        size = _parse_int64(_fields(http_headers).get("content-length"))
        digest = digest_match and digest_match[1]
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "refers_to": _parse_int64(fields.get("warc-refers-to-page-id")),
        "http_headers": http_headers.decode("latin-1") or None,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding lines that start with whitespace."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += len(row.get("payload", b"")) + 1024
        if pending_bytes >= MAX_SLICE_LENGTH:
            yield pa.RecordBatch.from_pylist(pending, RECORD_SCHEMA)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, RECORD_SCHEMA)
