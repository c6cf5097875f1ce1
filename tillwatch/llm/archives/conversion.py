"""ARC-to-WARC conversion with payload deduplication."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    octet_length,
    replace,
    rpad,
    sha1,
    struct,
    to_timestamp_ntz,
    translate,
    try_to_timestamp,
    when,
)

from tillwatch.functions.columns import holds
from tillwatch.llm.archives.arc import FILE_DESCRIPTION_PREFIX, parse_arc_records
from tillwatch.llm.archives.warc import HEADER_FIELDS, labelled_digest
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint

# Standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_arc(
    files: DataFrame, min_revisit_bytes: int = 100, precedence: Column | None = None
) -> DataFrame:
    """Convert each record in the ARC ``files`` to a WARC record with the schema :func:`write_warc` expects.

    File descriptions become ``warcinfo`` records, HTTP and DNS responses become ``response`` records, and other
    blocks become ``resource`` records. Unreadable bytes are kept as ``metadata``, and incomplete records are marked
    as truncated. Record ids are name-based UUIDs of the file path and offset, so they are stable across reruns.
    Invalid dates fall back to the Unix epoch.

    Complete responses with payloads of at least ``min_revisit_bytes`` are deduplicated: the first by ``precedence``
    keeps its payload, and the duplicates become ``revisit`` records that refer to it and keep only their HTTP headers.
    ``precedence`` may reference the record's columns and defaults to the date; the lowest id breaks ties. The files
    are scanned twice so that the aggregation shuffles digests rather than payloads.
    """
    records = _to_warc_records(parse_arc_records(files))
    is_complete_response = (col("record_type") == "response") & col(
        "truncated"
    ).isNull()
    is_dedup_candidate = is_complete_response & (
        octet_length("payload") >= min_revisit_bytes
    )
    records = records.withColumn(
        "repeat_key", when(is_dedup_candidate, col("payload_digest"))
    )

    rank = (col("date") if precedence is None else precedence).alias("rank")
    original = F.min(struct(rank, "record_id", "target_uri", "date")).alias("original")
    digest_groups = (
        records.filter(is_dedup_candidate)
        .groupBy("repeat_key")
        .agg(original, count("*").alias("copies"))
    )
    joined = lookup_join(
        records,
        checkpoint(digest_groups.filter("copies > 1").drop("copies")),
        ["repeat_key"],
    )

    is_revisit = holds(col("original.record_id") != col("record_id"))
    deduplicated = joined.withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
            "profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "refers_to": when(is_revisit, col("original.record_id")),
            "refers_to_uri": when(is_revisit, col("original.target_uri")),
            "refers_to_date": when(is_revisit, col("original.date")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    with_digest = deduplicated.withColumn(
        "block_digest", labelled_digest(concat("http_headers", "payload"))
    )
    return with_digest.select(*HEADER_FIELDS, "http_headers", "payload")


def name_based_uuid(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` in the URL namespace."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    groups = (
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(14, 3),
        variant,
        digest.substr(18, 3),
    )
    return format_string("%s-%s-5%s-%s%s-%s", *groups, digest.substr(21, 12))


def _to_warc_records(arc_records: DataFrame) -> DataFrame:
    url = col("url")
    is_http = octet_length("http_headers") > 0
    is_capture = holds(~url.startswith(FILE_DESCRIPTION_PREFIX))
    record_type = (
        when(url.isNull(), "metadata")
        .when(~is_capture, "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = (
        when(is_http, "application/http; msgtype=response")
        .when(col("content_type").contains("/"), col("content_type"))
        .otherwise("application/octet-stream")
    )
    timestamp = to_timestamp_ntz(rpad("archive_date", 14, "0"), lit("yyyyMMddHHmmss"))
    is_valid_date = try_to_timestamp(
        rpad("archive_date", 14, "0"), lit("yyyyMMddHHmmss")
    ).isNotNull()
    date = when(
        is_valid_date,
        concat(replace(timestamp.cast("string"), lit(" "), lit("T")), lit("Z")),
    )
    return arc_records.select(
        record_type.alias("record_type"),
        format_string(
            "<urn:uuid:%s>", name_based_uuid(concat_ws("#", "path", "offset"))
        ).alias("record_id"),
        date.otherwise(UNKNOWN_DATE).alias("date"),
        when(is_capture, replace(url, lit(" "), lit("%20"))).alias("target_uri"),
        when(
            is_capture & ~col("ip_address").isin("-", "0", "0.0.0.0"), col("ip_address")
        ).alias("ip_address"),
        when(
            col("problem").isin("truncated", "broken compression"), "unspecified"
        ).alias("truncated"),
        when(is_capture, labelled_digest(col("payload"))).alias("payload_digest"),
        content_type.alias("content_type"),
        "http_headers",
        "payload",
    )
