"""Tests for WARC validity, lossless round trips and capture assembly. Pages and corrupt records are synthetic."""

import gzip
import re
import zlib

import pytest

from hashpulse.llm import captures, queries, queries_sql, warc
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import assert_query_matches_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"
FAKE_WARC_RECORD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0é"
)


def build_warc_record(record_type, record_id, block=b"", **headers):
    header_lines = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    header_lines += [
        f"WARC-{field.replace('_', '-')}: <{value}>" for field, value in headers.items()
    ]
    return (
        "\r\n".join(["WARC/1.0", *header_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(
        spark,
        queries.archived_pages,
        sample_dir,
        "pages",
        queries_sql.ARCHIVED_PAGES_SQL,
    )


@pytest.mark.parametrize("copies", [0, 400], ids=["empty", "odd"])
def test_revisits_reference_lowest_page_id_for_large_payloads_only(
    spark, tmp_path, copies
):
    bodies = ["é" * 50, "é" * 50, "x" * 99, None, "", FAKE_WARC_RECORD * 3]
    urls = [
        "http://a.example/WARC/1.1",
        None,
        "broken\r\nWARC-Type: x",
        "https://b.example?q#f",
        "",
    ]
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(-n, urls[n % 5], bodies[n % 6]) for n in range(copies)]
    )
    pages_df.selectExpr("*", "1 AS digest", "2 AS capture", "3 AS uri").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_query_matches_sql(
        spark, queries.archived_pages, tmp_path, "pages", queries_sql.ARCHIVED_PAGES_SQL
    )


def test_writes_one_gzip_member_per_record_and_payloads_round_trip(spark, tmp_path):
    rows = [
        (1, "http://a.example/", FAKE_WARC_RECORD),
        (2, None, "long " * 3_500_000),
        (None, "u", None),
    ]
    rows += [(3, "u", "x")] * 2
    warc.write_archives(create_df(spark, PAGE_SCHEMA, rows), f"{tmp_path}/out")
    members = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
            assert decompressor.eof
    records = [member.partition(b"\r\n\r\n") for member in members if member]
    assert len(records) == 3 * len(rows)
    assert all(
        len(block) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
        for header, _, block in records
    )

    capture_rows = captures.assemble_captures(
        warc.read_records(spark, f"{tmp_path}/out")
    ).collect()
    assert sorted(
        bytes(row.response.payload).decode() for row in capture_rows
    ) == sorted(html or "" for *_, html in rows)
    assert all(len(row.requests) == len(row.metadata) == 1 for row in capture_rows)


def test_joins_third_party_records_in_either_direction_and_across_files(
    spark, tmp_path
):
    http_response = b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\n\x89PNG\r\n\r\n\xfe"
    records_a = [
        build_warc_record("warcinfo", "i"),
        build_warc_record("request", "q1", b"GET /1"),
        build_warc_record("metadata", "m1", Concurrent_To="q1"),
    ]
    records_a += [
        build_warc_record("request", "q2", Concurrent_To="r2"),
        build_warc_record("request", "lost"),
    ]
    records_b = [
        build_warc_record("response", "r1", http_response, Concurrent_To="q1"),
        build_warc_record("revisit", "r2", Refers_To="r1"),
    ]
    records_b += [build_warc_record("revisit", "r3", Refers_To="elsewhere")]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures_df = captures.assemble_captures(warc.read_records(spark, str(tmp_path)))
    columns = (
        "capture_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
        "original.payload_bytes",
    )
    assert collect_sorted_rows(captures_df, *columns) == [
        ("<lost>", None, ["<lost>"], [], None),
        ("<r1>", b"\x89PNG\r\n\r\n\xfe", ["<q1>"], ["<m1>"], None),
        ("<r2>", b"", ["<q2>"], [], 9),
        ("<r3>", b"", [], [], None),
    ]


def test_reader_reports_corrupt_bytes_and_continues(spark, tmp_path):
    valid_record = build_warc_record("resource", "good", b"data")
    long_record = build_warc_record("resource", "long", b"x" * 70)
    corrupt_chunks = [b"noise", long_record[:-40], long_record[:20], long_record[:-1]]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(valid_record.join(corrupt_chunks))
    )
    records = warc.read_records(spark, str(tmp_path)).collect()
    assert [row.block for row in records if row.header] == [b"data"] * 3
    assert [row.block for row in records if not row.header] == corrupt_chunks
