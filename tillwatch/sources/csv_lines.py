"""Read raw CSV deliveries that may contain malformed records.

Lines are parsed independently, so an unbalanced quote corrupts only its own line and large files remain splittable.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    regexp_replace,
    replace,
    substring_index,
    trim,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tillwatch import schemas
from tillwatch.operators.batches import map_batches
from tillwatch.operators.literals import create_literal_table
from tillwatch.sources.csv_folders import (
    COMPRESSED_PARTS_GLOB,
    CSV_DIALECT,
    finite_or_null,
    list_hidden_monthly_files,
    read_monthly_files,
)
from tillwatch.sources.folders import Directory

log = logging.getLogger(__name__)

# Regex equivalent of the monthly files glob, for paths relative to the delivery root.
MONTHLY_PATH_PATTERN = r"\A[^/]+/[^/]+\.csv\z"
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

_CORRUPT_RECORD_COLUMN = "_malformed"
_LINES_SCHEMA = schemas.select_fields(schemas.CSV_LINE, "file_path", "line_text")

# Spark's single-line CSV parser treats U+FFFF as end of line, so it is escaped as a two-character sequence
# during parsing. The escape character, U+FFFE, must be escaped too.
_NONCHARACTER_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


def read_lines_from_directories(spark: SparkSession, root: str) -> DataFrame:
    """Return ``file_path`` and ``line_text`` for each data line in the monthly directories under ``root``.

    The first line of a file is treated as its header, even if blank. A file may also be a Spark-style directory of
    part files, each with a header. A file that Spark skips because its name starts with ``_`` or ``.`` is reported as
    a single row with null ``line_text``, which counts as malformed.
    """
    if Directory(spark, root).holds(f"*/{COMPRESSED_PARTS_GLOB}"):
        log.warning(
            "The compressed files under %s are no part of a delivery. Read them as an export.",
            root,
        )
    path_suffix = substring_index("_metadata.file_path", "/", -3)
    relative_uri = substring_index(
        regexp_replace(path_suffix, r"\.csv/part-[^/]*\z", ".csv"), "/", -2
    )
    lines_df = read_monthly_files(spark.read.format("text"), root).select(
        url_decode(replace(relative_uri, lit("+"), lit("%2B"))).alias("file_path"),
        col("value").alias("line_text"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        (col("_metadata.file_block_start") == 0).alias("opens_file"),
    )
    data_lines_df = map_batches(lines_df, _drop_headers, _LINES_SCHEMA.toDDL()).filter(
        _is_not_blank()
    )
    if hidden := list_hidden_monthly_files(spark, root):
        log.warning(
            "These files are not read until their names begin otherwise: %s.",
            ", ".join(hidden),
        )
        return data_lines_df.union(
            create_literal_table(
                spark, [(path, None) for path in hidden], _LINES_SCHEMA
            )
        )
    return data_lines_df


def read_lines_from_table(lines_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``line_text`` for each data line of monthly files stored line by line in a table."""
    is_data = (
        col("file_path").rlike(MONTHLY_PATH_PATTERN)
        & (col("line_no") != 1)
        & _is_not_blank()
    )
    return lines_df.filter(is_data).select("file_path", "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and the parsed raw columns for each line with the expected number of fields.

    Empty fields become null, as do numeric fields that are invalid, non-finite or out of range.
    """
    return (
        _parse_csv_fields(lines_df)
        .filter(_is_well_formed())
        .select("file_path", *map(_cast_field, schemas.RAW))
    )


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``line_text`` for the lines that :func:`parse_lines` rejects."""
    return (
        _parse_csv_fields(lines_df)
        .filter(~_is_well_formed())
        .select("file_path", "line_text")
    )


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split. Relies on a task reading its splits sequentially."""
    previous_split_id = 0
    for batch in batches:
        split_ids = batch["split"].to_numpy()
        is_header = (np.diff(split_ids, prepend=previous_split_id) != 0) & batch[
            "opens_file"
        ].to_numpy(zero_copy_only=False)
        previous_split_id = split_ids[-1]
        yield batch.select(["file_path", "line_text"]).filter(~is_header)


def _is_well_formed() -> Column:
    return col("line_text").isNotNull() & col(_CORRUPT_RECORD_COLUMN).isNull()


def _is_not_blank() -> Column:
    return trim("line_text") != ""


def _parse_csv_fields(lines_df: DataFrame) -> DataFrame:
    string_schema = ", ".join(
        f"{name} string" for name in [*schemas.RAW.names, _CORRUPT_RECORD_COLUMN]
    )
    line = col("line_text")
    for character, escape_sequence in _NONCHARACTER_ESCAPES.items():
        line = replace(line, lit(character), lit(escape_sequence))
    parsed = from_csv(
        line,
        string_schema,
        {**CSV_DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    # Expand the struct with a generator to block predicate pushdown, which would parse each line twice.
    return lines_df.select("file_path", "line_text", inline(array(parsed)))


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    if field.dataType == schemas.STRING:
        for character, escape_sequence in reversed(_NONCHARACTER_ESCAPES.items()):
            text = replace(text, lit(escape_sequence), lit(character))
        return text.alias(field.name)
    number = text.try_cast(field.dataType)
    if field.dataType == schemas.LONG:
        return when(text.rlike(INTEGER_PATTERN), number).alias(field.name)
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(number)).alias(field.name)
