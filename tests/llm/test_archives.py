"""Tests for parsing ARC files, converting them and writing standard WARC files."""

import gzip
import hashlib
import io
import random
import uuid
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.llm.support import LARGE_SCALE_CONF, configured, table
from tillwatch.llm.archives.arc import parse_arc_records
from tillwatch.llm.archives.conversion import convert_arc
from tillwatch.llm.archives.files import read_files
from tillwatch.llm.archives.members import GzipMembers
from tillwatch.llm.archives.warc import parse_warc_records, write_warc

# All crawl data in these tests, including the corruption, is synthetic.
FILES_SCHEMA = "path string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = b"<p>" + b"long enough to be stored once " * 5


def make_arc_record(url, block, version=1, date="19961104142103", kind="text/html"):
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 crawl.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version):
    return make_arc_record(
        "filedesc://crawl.arc",
        b"%d 0 Example\nURL IP-address\n" % version,
        version,
        kind="text/plain",
    )


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_parses_arc_v1_and_v2_using_declared_lengths(spark):
    record_like_payload = (
        b"\n\n"
        + make_arc_record("http://inner.example/", b"not a record")
        + bytes(range(256))
    )
    arc_records = [
        description(1),
        make_arc_record(
            "http://a.example/with space",
            HTTP_HEADERS + record_like_payload,
            kind="text/html; charset=latin1",
        ),
        description(2),
        make_arc_record("ftp://b.example/empty", b"", 2),
    ]
    compressed = b"".join(map(gzip.compress, arc_records))
    files = [
        ("plain", b"".join(arc_records)),
        ("zipped", compressed),
        ("none", None),
        ("empty", b""),
    ]
    records = (
        parse_arc_records(table(spark, files, FILES_SCHEMA))
        .orderBy("path", "offset")
        .collect()
    )

    assert [row[1:] for row in records[:4]] == [row[1:] for row in records[4:]]
    assert [row.offset for row in records[:4]] == [
        len(b"".join(arc_records[:count])) for count in range(4)
    ]
    assert [(row.version, row.result_code) for row in records[1:4:2]] == [
        (1, None),
        (2, "200"),
    ]
    assert not any(row.problem for row in records)
    page = records[1]
    assert (page.url, page.content_type) == (
        "http://a.example/with space",
        "text/html; charset=latin1",
    )
    assert (page.http_headers, page.payload, records[3].payload) == (
        HTTP_HEADERS,
        record_like_payload,
        b"",
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40_000), st.integers(0, 100_000), st.integers(0, 3)),
        max_size=4,
    )
)
def test_reads_gzip_members_of_any_size_and_padding_as_one_stream(sizes):
    parts = [
        (
            random.Random(random_size).randbytes(random_size) + b"a" * run_length,
            bytes(padding),
        )
        for random_size, run_length, padding in sizes
    ]
    stream = io.BufferedReader(
        GzipMembers(b"".join(gzip.compress(part) + padding for part, padding in parts))
    )
    assert stream.readline() + stream.read(30_000) + stream.read() == b"".join(
        part for part, _ in parts
    )


def test_corrupt_gzip_member_does_not_affect_other_records(spark):
    pages = [
        make_arc_record(f"http://a.example/{i}", HTTP_HEADERS + b"%d" % i + PAGE, 2)
        for i in range(7)
    ]
    members = [gzip.compress(page, mtime=0) for page in pages]
    members[1] = members[1][:40] + bytes(20) + members[1][60:]
    members[3] = members[3][:-30]
    members[5] = b"??" + members[5][2:]
    files_df = table(
        spark,
        [("damaged", gzip.compress(description(2)) + b"".join(members))],
        FILES_SCHEMA,
    )

    _, *records = parse_arc_records(files_df).orderBy("offset").collect()
    assert [(row.version, row.payload) for row in records[::2]] == [
        (2, b"%d" % i + PAGE) for i in (0, 2, 4, 6)
    ]
    assert [row.problem for row in records] == [None, *["broken compression", None] * 3]
    assert len({row.record_id for row in convert_arc(files_df).collect()}) == 8


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid_record = make_arc_record("http://a.example/", HTTP_HEADERS + PAGE)
    files = [
        ("cut", description(1) + valid_record[:-20]),
        (
            "garbled",
            description(1) + b"\xff\xfe not a header\nnor this\n" + valid_record,
        ),
        (
            "half zipped",
            gzip.compress(description(1)) + gzip.compress(valid_record)[:-30],
        ),
    ]
    records_df = (
        parse_arc_records(table(spark, files, FILES_SCHEMA))
        .filter("url IS NULL OR offset > 0")
        .orderBy("path", "offset")
    )
    assert [(row.problem, row.payload) for row in records_df.collect()] == [
        ("truncated", PAGE[:-19]),
        ("unreadable", b"\xff\xfe not a header\nnor this\n"),
        (None, PAGE),
        ("broken compression", b""),
    ]
    converted = (
        convert_arc(table(spark, files[:2], FILES_SCHEMA))
        .filter("record_type != 'warcinfo'")
        .collect()
    )
    assert {(row.record_type, row.truncated) for row in converted} == {
        ("response", "unspecified"),
        ("metadata", None),
        ("response", None),
    }


def test_conversion_generates_ids_dates_types_and_digests(spark):
    arc_records = [
        description(1),
        make_arc_record(
            "http://a.example/a b", HTTP_HEADERS + PAGE, date="20210314023000"
        ),
        make_arc_record(
            "dns:a.example",
            b"a.example. 60 IN A 192.0.2.7",
            date="199611041421",
            kind="text/dns",
        ),
        make_arc_record(
            "ftp://a.example/f", b"file", date="19961399000000", kind="no-type"
        ),
    ]
    files_df = table(
        spark,
        [("crawl.arc", b"".join(arc_records), "clash")],
        f"{FILES_SCHEMA}, payload string",
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        records = convert_arc(files_df).collect()

    assert [
        (row.record_type, row.date, row.target_uri, row.content_type) for row in records
    ] == [
        ("warcinfo", "1996-11-04T14:21:03Z", None, "text/plain"),
        (
            "response",
            "2021-03-14T02:30:00Z",
            "http://a.example/a%20b",
            "application/http; msgtype=response",
        ),
        ("response", "1996-11-04T14:21:00Z", "dns:a.example", "text/dns"),
        (
            "resource",
            "1970-01-01T00:00:00Z",
            "ftp://a.example/f",
            "application/octet-stream",
        ),
    ]
    assert (
        records[1].record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'crawl.arc#{len(arc_records[0])}').urn}>"
    )
    assert records[1].payload_digest == "sha256:" + hashlib.sha256(PAGE).hexdigest()
    assert (
        records[1].block_digest
        == "sha256:" + hashlib.sha256(HTTP_HEADERS + PAGE).hexdigest()
    )


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF])
def test_duplicate_payloads_become_revisits_of_earliest_record_unless_small(
    spark, plan
):
    def make_arc_file(year):
        payloads = {
            "hundred": b"x" * 100,
            "less": b"x" * 99,
            "own": PAGE + b"%d" % year,
        }
        records = [
            make_arc_record(
                f"http://{host}/{year}",
                HTTP_HEADERS + payloads[host],
                date=f"{year}0101",
            )
            for host in payloads
        ]
        return f"{year}.arc", b"".join(records)

    with configured(spark, plan):
        converted = convert_arc(
            table(spark, map(make_arc_file, range(2030, 1999, -1)), FILES_SCHEMA)
        ).collect()
    earliest = next(row for row in converted if row.target_uri == "http://hundred/2000")
    revisits = [row for row in converted if row.record_type == "revisit"]
    assert len(converted) == 93
    assert {row.target_uri for row in revisits} == {
        f"http://hundred/{year}" for year in range(2001, 2031)
    }
    for row in revisits:
        assert (row.refers_to, row.refers_to_date) == (
            earliest.record_id,
            earliest.date,
        )
        assert (row.payload_digest, row.http_headers, row.payload) == (
            earliest.payload_digest,
            HTTP_HEADERS,
            b"",
        )


def test_written_warc_files_are_valid_and_round_trip(spark, tmp_path):
    bodies = [PAGE, PAGE, b"", b"\r\n\r\nWARC/1.1\r\n\0", bytes(range(256)) * 70_000]
    captures = [
        make_arc_record(f"http://a.example/{i}", HTTP_HEADERS + body, 2)
        for i, body in enumerate(bodies)
    ]
    arc_content = description(2) + b"".join(captures)
    records_df = convert_arc(
        table(spark, [("crawl.arc", arc_content)], FILES_SCHEMA),
        precedence=col("target_uri"),
    )
    output_dir = str(tmp_path / "warc")
    write_warc(records_df, output_dir)

    parsed_df = parse_warc_records(read_files(spark, output_dir))
    assert (
        parsed_df.select(*records_df.columns, "problem").collect()
        == records_df.select("*", lit(None)).collect()
    )
    members = [
        member
        for file in sorted(Path(output_dir).glob("*.warc.gz"))
        for member in iter_gzip_members(file.read_bytes())
    ]
    assert sum(member.startswith(b"WARC/1.1\r\nWARC-Type: ") for member in members) == 6
    assert members[1].endswith(
        b"\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(HTTP_HEADERS + PAGE), HTTP_HEADERS + PAGE)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(records_df, output_dir)


def test_warc_parser_unfolds_headers_and_reports_corruption(spark):
    digest = b"WARC-Block-Digest: sha256:" + b"0" * 64
    content = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: text/plain;\r\n charset=utf-8\r\nContent-Length: 2\r\n\r\nok"
        b"\r\n\r\nnoise\r\nmore noise\r\n"
        b"WARC/1.1\r\n" + digest + b"\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
        b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\nshort"
    )
    records = parse_warc_records(
        table(spark, [("a.warc", content)], FILES_SCHEMA)
    ).collect()
    assert [row.problem for row in records] == [
        None,
        "unreadable",
        "wrong digest",
        "truncated",
    ]
    assert (records[0].record_type, records[0].content_type) == (
        "resource",
        "text/plain; charset=utf-8",
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(convert_arc(table(spark, [], FILES_SCHEMA)), str(tmp_path / "warc"))
    assert parse_warc_records(read_files(spark, str(tmp_path / "warc"))).collect() == []
