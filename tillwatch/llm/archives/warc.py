"""Reader and writer for WARC 1.1 files (ISO 28500).

Each record is a row with one column per entry in ``HEADER_FIELDS`` and its block in ``http_headers`` and ``payload``.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    octet_length,
    replace,
    sha2,
    when,
)

from tillwatch.llm.archives.files import (
    MEGABYTE,
    parse_files,
    read_block,
    write_gzipped,
)

# Maps column names to the supported WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}

_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")
_FIELD_TO_COLUMN = {field.lower(): column for column, field in HEADER_FIELDS.items()}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["path", *HEADER_FIELDS], pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def labelled_digest(content: Column) -> Column:
    """Return the digest of ``content`` in WARC header format, ``sha256:<hex>``."""
    return concat(lit("sha256:"), sha2(content, 256))


def write_warc(
    records: DataFrame, folder: str, file_megabytes: int = 64, gzip_level: int = 1
) -> None:
    """Write ``records`` as ``.warc.gz`` files of up to roughly ``file_megabytes`` each, without a shuffle.

    ``folder`` must not already exist. Null fields are omitted, and line breaks in a field are replaced with spaces.
    """
    block = concat(*[coalesce(part, lit(b"")) for part in ("http_headers", "payload")])
    lines = [
        concat(lit(f"{field}: "), _replace_newlines(column))
        for column, field in HEADER_FIELDS.items()
    ]
    length = format_string("Content-Length: %d\r\n\r\n", octet_length(block))
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, length)
    record = concat(header.cast("binary"), block, lit(b"\r\n\r\n")).alias("record")
    write_gzipped(
        records.select(record), folder, ".warc.gz", file_megabytes, gzip_level
    )


def parse_warc_records(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC ``files`` (columns ``path`` and ``content``) into one row per record.

    Corruption is reported in ``problem`` and never fails the job: ``truncated`` for an incomplete record,
    ``wrong digest`` if the block does not match its declared SHA-256, and ``unreadable`` for data skipped up to the
    next record. A corrupt gzip member produces one ``broken compression`` row.
    """
    records = parse_files(files, _parse_stream, _RECORD_SCHEMA)
    digest = col("block_digest")
    mismatch = digest.rlike("^sha256:[0-9a-f]{64}$") & (
        digest != labelled_digest(concat("http_headers", "payload"))
    )
    return records.withColumn(
        "problem", coalesce("problem", when(mismatch, "wrong digest"))
    )


def _replace_newlines(column: str) -> Column:
    return replace(replace(column, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def _parse_stream(stream: BinaryIO, _last_whole: dict) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline(MEGABYTE):
        if line.isspace():
            continue
        fields = (
            _read_header_fields(stream) if _VERSION_LINE_PATTERN.fullmatch(line) else {}
        )
        length = fields.get("content-length", "")
        if length.isdecimal() and len(length) < 19:
            columns = {
                column: fields.get(field) for field, column in _FIELD_TO_COLUMN.items()
            }
            is_http = fields.get("content-type", "").startswith("application/http")
            yield columns | read_block(stream, int(length), is_http)
            is_resyncing = False
        elif not is_resyncing:
            yield {"http_headers": b"", "payload": line, "problem": "unreadable"}
            is_resyncing = True


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next empty line, keyed by lowercase name. Continuation lines are unfolded."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
