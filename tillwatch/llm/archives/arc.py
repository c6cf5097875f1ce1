"""Parser for ARC, the web archive format that preceded WARC.

Each record is a header line followed by a block of the declared length. The first record is the file description.
Its block starts with the format version (1 or 2), which determines the fields of all subsequent header lines.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.archives.files import MEGABYTE, parse_files, read_block

FILE_DESCRIPTION_PREFIX = "filedesc://"

# Old crawlers left spaces in URLs and content types, so the fixed-format fields anchor the match.
_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<ip_address>[\da-fA-F.:]+|-) (?P<archive_date>\d{8,17}) (?P<content_type>.{0,255}?) "
_VERSION_2_FIELDS = r"(?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<declared_offset>\d+|-) (?P<filename>\S+) "
_LENGTH_FIELD = r"(?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD, re.ASCII),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD, re.ASCII),
}

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "version": pa.int32(),
        **{
            name: pa.string()
            for name in HEADER_PATTERNS[2].groupindex
            if name != "length"
        },
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def parse_arc_records(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC ``files`` (columns ``path`` and ``content``) into one row per record.

    Each row has the record's ``offset`` in the uncompressed file, the ``version``, the header fields as strings, and
    the block split into ``http_headers`` (empty if absent) and ``payload``. Fields the version lacks are null.

    Corruption is reported in ``problem`` and never fails the job. A record cut off by EOF is marked ``truncated``.
    If a header is invalid, the bytes up to the next valid header become the payload of an ``unreadable`` row.
    A corrupt gzip member produces one ``broken compression`` row, and later offsets exclude the lost bytes.
    Null or empty files produce no records, and the version may change between concatenated files.
    """
    return parse_files(files, _parse_stream, _RECORD_SCHEMA)


def _parse_stream(stream: BinaryIO, last_whole: dict) -> Iterator[dict]:
    version = last_whole.get("version", 1)
    offset = stream.tell()
    skipped = bytearray()
    while line := stream.readline(MEGABYTE):
        header = _parse_header(line.decode(errors="replace"), version)
        if skipped and (header or len(skipped) >= MEGABYTE):
            yield _make_unreadable_record(skipped, offset)
            skipped = bytearray()
        if header:
            record = read_block(stream, int(header.pop("length")))
            if header["url"].startswith(FILE_DESCRIPTION_PREFIX):
                version = 2 if record["payload"].startswith(b"2 ") else 1
            yield {"offset": offset, "version": version, **header, **record}
            offset += len(record["http_headers"]) + len(record["payload"])
        elif skipped or line.strip():
            skipped += line
        offset += len(line)
    if skipped:
        yield _make_unreadable_record(skipped, offset)


def _parse_header(line: str, version: int) -> dict | None:
    """Parse a header line into fields. A file description's header precedes its version, so both versions are tried."""
    for candidate in (2, 1) if line.startswith(FILE_DESCRIPTION_PREFIX) else (version,):
        if match := HEADER_PATTERNS[candidate].fullmatch(line):
            return match.groupdict()
    return None


def _make_unreadable_record(skipped: bytearray, end: int) -> dict:
    return {
        "offset": end - len(skipped),
        "http_headers": b"",
        "payload": bytes(skipped),
        "problem": "unreadable",
    }
