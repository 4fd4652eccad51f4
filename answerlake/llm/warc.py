"""Write pages as indexed WARC 1.1 archives, and read selected records by byte range.

Each record is a separate gzip member, which allows random access. The index is a Parquet table
of record locations: filter or join it like any other table and pass the result to
:func:`read_records`. Use :func:`index_archives` to index externally written archives.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    floor,
    lit,
    sha1,
    sha2,
    unhex,
    when,
)

from answerlake.file_tasks import map_files, repartition_by_file_size
from answerlake.llm.frames import materialize_lookup_table
from answerlake.sources.folders import list_tree
from answerlake.storage import TaskFolder, exists, make_folder, open_file

INDEX_SCHEMA = (
    "page_id LONG, url STRING, record_type STRING, payload_digest STRING, refers_to LONG, "
    "file STRING, offset LONG, length LONG"
)
RECORD_SCHEMA = (
    "page_id LONG, url STRING, record_type STRING, payload_digest STRING, refers_to LONG, "
    "payload_bytes LONG, content BINARY"
)

# The standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation that needs no percent-encoding in a URI.
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Magic bytes at the start of every gzip member.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_SHA1_BASE32 = re.compile("[A-Z2-7]{32}")
_CORRUPT_RECORD_ERRORS = (zlib.error, KeyError, ValueError)
_SCAN_BYTES = 16 << 10
# Selected records are assigned to tasks by file splits of this size.
_SPLIT_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the persisted index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id``
    becomes a response and the others revisits of it. Only digests are shuffled to find duplicates.

    Each task attempt writes uniquely named files, and only successful attempts are committed to
    the index, so a lost executor can leave an orphaned file but never an incorrect entry. Raises
    ``FileExistsError`` if ``location`` already has an index.

    A null ``html`` is written as an empty payload. A null or empty ``url`` is written as
    ``about:blank``, and invalid URI characters are percent-encoded; the index keeps the original
    url. A row with a null id becomes a response that is never referenced. Duplicate rows produce
    duplicate records. Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    if exists(spark, f"{location}/index"):
        raise FileExistsError(f"{location} already holds archives")
    make_folder(spark, f"{location}/archives")
    folder = TaskFolder.of(spark, location)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, root = folder.open()
        for first_row in rows:
            path = f"archives/{uuid.uuid4().hex}.warc.gz"
            offset = 0
            with filesystem.open_output_stream(
                f"{root}/{path}", None, 1 << 20
            ) as stream:
                for page in chain([first_row], rows):
                    entry, record = _format_record(page, date)
                    member = zlib.compress(record, compression_level, _GZIP_WBITS)
                    stream.write(member)
                    yield {
                        **entry,
                        "file": path,
                        "offset": offset,
                        "length": len(member),
                    }
                    offset += len(member)
                    if offset >= max_file_bytes:
                        break

    deduplicated = _deduplicate_payloads(pages, min_revisit_bytes)
    map_files(deduplicated, write_partition, INDEX_SCHEMA).write.parquet(
        f"{location}/index"
    )
    return read_index(spark, location)


def index_archives(spark: SparkSession, location: str) -> DataFrame:
    """Index records of every type in all ``.warc.gz`` files under ``location``.

    Each file is streamed by one task, one record at a time. Persist the result, as every action
    rescans the files. ``page_id`` and ``refers_to`` are null unless set in the record headers.

    Every byte of a file is covered by exactly one row. A byte range that is not a gzip member with
    one valid record gets the ``record_type`` 'damaged', and the scan resumes at the next member.
    """

    def scan_partition(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            with io.BufferedReader(
                open_file(file["location"]), _SPLIT_BYTES
            ) as archive:
                while (offset := archive.tell()) < file["n_bytes"]:
                    try:
                        entry = {
                            **_parse_record(_inflate_member(archive)),
                            "content": None,
                        }
                    except _CORRUPT_RECORD_ERRORS:
                        entry = {"record_type": "damaged"}
                        archive.seek(
                            _find_next_member(archive, offset + 1, file["n_bytes"])
                        )
                    length = archive.tell() - offset
                    yield {
                        **entry,
                        "file": file["path"],
                        "offset": offset,
                        "length": length,
                    }

    listing = list_tree(spark, location).filter(col("path").endswith(".warc.gz"))
    return map_files(
        repartition_by_file_size(listing.drop("modified_at")),
        scan_partition,
        INDEX_SCHEMA,
    )


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index of the archives at ``location``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")


def read_records(
    selected: DataFrame,
    location: str,
    *,
    max_gap: int = 64 << 10,
    max_read: int = 8 << 20,
) -> DataFrame:
    """Read the record for each ``selected`` index row; all output columns come from the archive.

    Records at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes.
    A payload digest mismatch raises an error. A revisit has the digest and size of the full
    payload, but null ``content``; use :func:`resolve_revisits` to find the original responses. The
    payload is the raw body for an HTTP message, and the entire block for any other record.
    """
    folder = TaskFolder.of(selected.sparkSession, location)

    def read_partition(entries: Iterator[dict]) -> Iterator[dict]:
        filesystem, root = folder.open()
        for path, group in groupby(entries, itemgetter("file")):
            ranges = (
                (entry["offset"], entry["offset"] + entry["n_bytes"]) for entry in group
            )
            with filesystem.open_input_file(f"{root}/{path}") as archive:
                for batch in coalesce_ranges(ranges, max_gap, max_read):
                    base = batch[0][0]
                    data = archive.read_at(batch[-1][1] - base, base)
                    for start, end in batch:
                        yield _read_member(
                            data[start - base : end - base], f"{path} at {start}"
                        )

    split_id = floor(col("offset") / _SPLIT_BYTES)
    entries = selected.select("file", "offset", col("length").alias("n_bytes"))
    splits = repartition_by_file_size(
        entries.withColumn("stretch", split_id), "file", "stretch"
    )
    return map_files(
        splits.sortWithinPartitions("file", "offset"), read_partition, RECORD_SCHEMA
    )


def resolve_revisits(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Return the index rows of the responses that store the payloads of the ``selected`` rows."""
    response_keys = selected.select("payload_digest", coalesce("refers_to", "page_id"))
    response_keys = response_keys.toDF("wanted_digest", "holder").distinct()
    join_on = [
        col("payload_digest") == col("wanted_digest"),
        equal_null("page_id", "holder"),
    ]
    return index.filter("record_type = 'response'").join(
        response_keys, join_on, "left_semi"
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Batch sorted ``(start, end)`` ranges into reads. A range over ``max_read`` is read alone."""
    batch: list[tuple[int, int]] = []
    for start, end in ranges:
        if batch and (start - batch[-1][1] > max_gap or end - batch[0][0] > max_read):
            yield batch
            batch = []
        batch.append((start, end))
    if batch:
        yield batch


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id``, ``url``, ``sha1``, and either ``payload`` or ``refers_to``."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
        unhex(sha2(payload, 256)).alias("identity"),
    )
    originals = (
        hashed.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
    )
    is_revisit = col("page_id") > col("original")
    return hashed.join(
        materialize_lookup_table(originals.drop("last")), "identity", "left"
    ).select(
        "page_id",
        "url",
        "payload_bytes",
        unhex(sha1("payload")).alias("sha1"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
        when(is_revisit, col("original")).alias("refers_to"),
    )


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index entry and its uncompressed record."""
    page_id = page["page_id"]
    refers_to = page["refers_to"]
    digest = base64.b32encode(page["sha1"]).decode()
    record_type = "response" if refers_to is None else "revisit"
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http) + (page["payload"] or b"")
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(refers_to, digest, date)
        headers["Refers-To-Page-ID"] = refers_to
    entry = {
        "page_id": page_id,
        "url": page["url"],
        "record_type": record_type,
        "payload_digest": digest,
        "refers_to": refers_to,
    }
    return entry, _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _inflate_member(archive: io.BufferedReader) -> bytes:
    """Decompress the gzip member at the current file position and seek to its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while not decompressor.eof:
        if not (chunk := archive.read(_SCAN_BYTES)):
            raise ValueError("the file ends within a record")
        parts.append(decompressor.decompress(chunk))
    archive.seek(archive.tell() - len(decompressor.unused_data))
    return b"".join(parts)


def _find_next_member(archive: io.BufferedReader, start: int, end: int) -> int:
    """Return the offset of the first gzip magic bytes at or after ``start``, or ``end`` if none."""
    for offset in range(start, end, _SCAN_BYTES):
        archive.seek(offset)
        if (
            match_pos := archive.read(_SCAN_BYTES + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)
        ) >= 0:
            return offset + match_pos
    return end


def _read_member(member: bytes, record_location: str) -> dict:
    try:
        return _parse_record(zlib.decompress(member, _GZIP_WBITS))
    except _CORRUPT_RECORD_ERRORS as error:
        raise ValueError(
            f"no sound WARC record in {record_location}: {error}"
        ) from error


def _parse_record(record: bytes) -> dict:
    headers, body = _parse_headers(record)
    length = int(headers["content-length"])
    if not 0 <= length <= len(body) or body[length:].strip():
        raise ValueError("the block does not have its stated length")
    http, payload = {}, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http, payload = _parse_headers(payload)
    expected = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "revisit":
        digest = None
        n_bytes = _parse_long(http.get("content-length"))
        payload = None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        n_bytes = len(payload)
        # Crawlers disagree on whether a digest covers the framing of a chunked body.
        if (
            _SHA1_BASE32.fullmatch(expected)
            and expected != digest
            and "transfer-encoding" not in http
        ):
            raise ValueError("the payload does not match its digest")
    return {
        "page_id": _parse_long(headers.get("page-id")),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "record_type": headers["warc-type"],
        "payload_digest": expected or digest,
        "refers_to": _parse_long(headers.get("refers-to-page-id")),
        "payload_bytes": n_bytes,
        "content": payload,
    }


def _parse_long(value: str | None) -> int | None:
    is_long = (
        re.fullmatch(r"-?[0-9]{1,19}", value or "")
        and -(1 << 63) <= int(value) < 1 << 63
    )
    return int(value) if is_long else None


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and the body. Accepts CRLF or LF endings."""
    head, *body = re.split(rb"\n\r?\n", data, maxsplit=1)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, b"".join(body)


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"
