"""Archive file I/O through Spark, on any file system that the cluster supports."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.archives.members import GZIP_MAGIC, GzipMembers
from tillwatch.llm.common.kernels import map_small_batches
from tillwatch.session import run_concurrently

MEGABYTE = 1024 * 1024
# A gzip member ends with its uncompressed size in little-endian order, so up to this size its last byte is zero.
MAX_MEMBER_BYTES = 2**24 - 1

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")

# A parser takes a stream and, when resuming after corruption, the last valid record (otherwise an empty dict).
Parser = Callable[[BinaryIO, dict], Iterator[dict]]


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each file under ``path``. A task holds one compressed file at a time."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )


def parse_files(files: DataFrame, parser: Parser, schema: pa.Schema) -> DataFrame:
    """Parse each plain or gzipped file with ``parser`` and add the file's ``path`` to its records.

    A corrupt gzip member produces an empty record with ``problem`` set, and parsing resumes at the next member.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from (
                    {"path": path, **record}
                    for record in _iter_records(content.as_py() or b"", parser)
                )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_by_size(
            read_records(batches),
            lambda record: len(record["payload"]) + 1024,
            4 * MEGABYTE,
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return map_small_batches(
        files.select("path", "content"), parse, from_arrow_schema(schema).toDDL()
    )


def read_block(stream: BinaryIO, length: int, may_be_http: bool = True) -> dict:
    """Read a block into ``http_headers`` and ``payload``, setting ``problem`` on EOF before ``length`` bytes."""
    chunks, remaining = [], length
    # A corrupt header may declare any length, so read in chunks instead of allocating it all up front.
    while remaining and (chunk := stream.read(min(remaining, 16 * MEGABYTE))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block, boundary = b"".join(chunks), 0
    if may_be_http and block.startswith(b"HTTP/"):
        blank_line = _END_OF_HTTP_HEADERS.search(block)
        boundary = blank_line.end() if blank_line else len(block)
    return {
        "http_headers": block[:boundary],
        "payload": block[boundary:],
        "problem": "truncated" if remaining else None,
    }


def write_gzipped(
    records: DataFrame, folder: str, extension: str, file_megabytes: int, level: int
) -> None:
    """Write the binary ``record`` column to a new ``folder``, gzipping each record separately.

    Uses Spark's text writer so that only the output of successful tasks is committed. The writer appends a line
    separator to every row, so the trailing zero byte of each row's last gzip member is stripped and then restored
    by a NUL separator.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _gzip_record(record, level)
            for batch in batches
            for record in batch["record"].to_pylist()
        )
        for chunk in _batch_by_size(members, len, MEGABYTE):
            yield pa.record_batch({"members": [b"".join(chunk).removesuffix(b"\0")]})

    compressed = map_small_batches(records, compress, "members binary").select(
        col("members").cast("string")
    )
    compressed.write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=file_megabytes
    ).text(folder)
    _rename_part_files(records.sparkSession, folder, extension)


def _iter_records(content: bytes, parser: Parser) -> Iterator[dict]:
    if not content.startswith(GZIP_MAGIC):
        yield from parser(io.BytesIO(content), {})
        return
    members = GzipMembers(content)
    last_valid_record = {}
    while True:
        try:
            for record in parser(io.BufferedReader(members), last_valid_record):
                last_valid_record = last_valid_record if record["problem"] else record
                yield record
            return
        except zlib.error:
            yield {
                "offset": members.tell(),
                "http_headers": b"",
                "payload": b"",
                "problem": "broken compression",
            }
            members = members.after_damage()


def _gzip_record(record: bytes, level: int) -> bytes:
    starts = range(0, len(record), MAX_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[start : start + MAX_MEMBER_BYTES], level, mtime=0)
        for start in starts
    )


def _batch_by_size[Item](
    items: Iterable[Item], size_of: Callable[[Item], int], threshold: int
) -> Iterator[list[Item]]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= threshold:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _rename_part_files(spark: SparkSession, folder: str, extension: str) -> None:
    """Replace the ``.txt`` suffix of the part files with ``extension`` so that other tools recognise them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename(part: object) -> None:
        stem, _, suffix = part.getName().rpartition(".")
        if suffix == "txt" and not fs.rename(
            part, hadoop_path(folder, stem + extension)
        ):
            raise OSError(f"{part} could not be renamed.")

    run_concurrently(
        spark,
        *[
            partial(rename, status.getPath())
            for status in fs.listStatus(hadoop_path(folder))
        ],
    )
