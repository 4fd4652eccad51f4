"""Test WARC round trips and byte-range reads. The pages and the corruption are synthetic."""

import base64
import gzip
import hashlib

import pytest

from answerlake.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from answerlake.storage import materialize
from tests.lakes import collect_tuples
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def write_test_archives(spark, output_dir, pages, **options):
    return write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        str(output_dir),
        **options,
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_payloads_round_trip_and_duplicates_become_revisits_of_lowest_id(
    spark, tmp_path
):
    pages = [(None, "a"), (1, None), (2, ""), (3, "a"), (3, "a"), (4, "a")]
    pages += [(5, FAKE_WARC_HEADER), (6, prose(0, 300_000))]
    original_ids = [None, None, 1, None, None, 3, None, None]
    index_df = write_test_archives(
        spark, tmp_path, [(page_id, None, html) for page_id, html in reversed(pages)]
    )
    expected = []
    for (page_id, html), original_id in zip(pages, original_ids):
        payload = (html or "").encode()
        record_type, content = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                "about:blank",
                record_type,
                digest(html),
                original_id,
                len(payload),
                content,
            )
        )
    assert collect_tuples(read_records(index_df, str(tmp_path))) == expected
    resolved_df = resolve_revisits(index_df.filter("page_id IN (2, 5)"), index_df)
    assert collect_tuples(read_records(resolved_df, str(tmp_path)), "page_id") == [
        (1,),
        (5,),
    ]


def test_index_points_to_valid_warc_records_and_files_roll_over(spark, tmp_path):
    url = "http://example.com/é\r\nWARC-Type: forged"
    pages = [(page_id, url, "same") for page_id in range(40)]
    index_rows = write_test_archives(
        spark, tmp_path, pages, min_revisit_bytes=5, max_file_bytes=1000
    ).collect()
    files = {
        f"archives/{path.name}": path.read_bytes()
        for path in tmp_path.glob("archives/*")
    }
    assert len(files) > 8 and sum(row.length for row in index_rows) == sum(
        map(len, files.values())
    )
    for row in index_rows:
        record = gzip.decompress(files[row.file][row.offset : row.offset + row.length])
        header, block = record.decode().split("\r\n\r\n", 1)
        lines = header.split("\r\n")
        assert lines[:2] == ["WARC/1.1", "WARC-Type: response"] and row.url == url
        assert (
            "WARC-Target-URI: http://example.com/%C3%A9%0D%0AWARC-Type:%20forged"
            in lines
        )
        assert f"WARC-Payload-Digest: sha1:{row.payload_digest}" in lines
        assert f"Content-Length: {len(block) - 4}" in lines and block.endswith(
            "same\r\n\r\n"
        )


def test_corrupt_record_raises_only_when_selected(spark, tmp_path):
    index_df = write_test_archives(
        spark, tmp_path, [(page_id, "", prose(page_id, 50)) for page_id in range(20)]
    )
    corrupt_entry = index_df.filter("page_id = 7").first()
    with open(tmp_path / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"damage")
    assert (
        len(read_records(index_df.filter("page_id <> 7"), str(tmp_path)).collect())
        == 19
    )
    with pytest.raises(
        Exception, match=f"{corrupt_entry.file} at {corrupt_entry.offset}"
    ):
        read_records(index_df, str(tmp_path)).collect()


def test_rebuilt_index_matches_written_index(spark, tmp_path):
    pages = [
        (n - 5, f"http://example.com/{n}", prose(0, 5 ** (n % 9))) for n in range(14)
    ]
    index_df = write_test_archives(spark, tmp_path, pages)
    assert collect_tuples(index_archives(spark, str(tmp_path))) == collect_tuples(
        index_df
    )


def test_indexes_third_party_archives_past_corrupt_records(spark, tmp_path):
    def make_record(record_type, block, *fields):
        header_lines = [
            "WARC/1.0",
            f"warc-type:{record_type}",
            *fields,
            f"Content-Length: {len(block)}",
        ]
        return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http_fields = [
        "Content-Type: application/http",
        "WARC-Target-URI: <http://example.com/>",
    ]
    digest_field = f"WARC-Payload-Digest: sha1:{digest('body')}"
    response = make_record(
        "response", b"HTTP/1.0 200 OK\nServer: \xff\n\nbody", *http_fields, digest_field
    )
    members = [
        ("warcinfo", gzip.compress(make_record("warcinfo", b"software: made up"))),
        ("damaged", gzip.compress(response)[:40]),
        (
            "request",
            gzip.compress(
                make_record("request", b"GET / HTTP/1.0\r\n\r\n", *http_fields)
            ),
        ),
        ("damaged", b"no gzip " * 5000),
        ("response", gzip.compress(response)),
        ("damaged", gzip.compress(response.replace(b"body", b"BODY"))),
        ("damaged", gzip.compress(response + response)),
        (
            "revisit",
            gzip.compress(make_record("revisit", b"", *http_fields, digest_field)),
        ),
        ("damaged", gzip.compress(response)[:-3]),
    ]
    (tmp_path / "_part").mkdir()
    (tmp_path / "_part/a.warc.gz").write_bytes(
        b"".join(member for _, member in members)
    )
    (tmp_path / "empty.warc.gz").touch()
    index_df = materialize(index_archives(spark, str(tmp_path)))
    actual = [
        row[1:] for row in collect_tuples(index_df, "offset", "record_type", "length")
    ]
    assert actual == [(record_type, len(member)) for record_type, member in members]
    resolved_df = resolve_revisits(index_df.filter("record_type = 'revisit'"), index_df)
    records_df = read_records(
        resolved_df.union(index_df.filter("offset = 0")), str(tmp_path)
    )
    assert collect_tuples(records_df, "url", "content") == [
        (None, b"software: made up"),
        ("http://example.com/", b"body"),
    ]


def test_coalesces_nearby_ranges_up_to_max_size():
    ranges = [(0, 10), (12, 20), (12, 20), (20, 35), (60, 70), (70, 200)]
    assert list(coalesce_ranges(ranges, 5, 30)) == [
        ranges[:3],
        [ranges[3]],
        [ranges[4]],
        [ranges[5]],
    ]


def test_empty_input_writes_empty_index_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        read_records(write_test_archives(spark, tmp_path, []), str(tmp_path)).collect()
        == []
    )
    assert index_archives(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_test_archives(spark, tmp_path, [])
