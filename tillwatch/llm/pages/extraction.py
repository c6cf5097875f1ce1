"""Main-text extraction using per-host consensus.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Pages on a host share a few
templates, so each page votes for its top-scoring container path, and a second pass extracts the text at the host's
most-voted paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from tillwatch.llm.common.kernels import quoted_col, sanitise_text, with_kernel_columns
from tillwatch.llm.pages.containers import Page
from tillwatch.operators.joins import lookup_join
from tillwatch.session import checkpoint

_VOTE_SCHEMA = pa.schema({"path": pa.int64()})
_EXTRACTED_SCHEMA = pa.schema(
    {"text": pa.string(), "n_chars": pa.int64(), "by_consensus": pa.bool_()}
)


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(
        lower(regexp_extract(url, r"^\s*(?:[^/?#]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)),
        lit(""),
    )


def find_consensus_paths(
    pages: DataFrame, max_paths: int = 3, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return the most frequent top-scoring container ``paths`` per ``host``, in descending order of votes.

    Keeps up to ``max_paths`` paths per host, each with at least ``min_votes`` votes and ``min_share`` of the top path's
    votes. Ties go to the lower hash. Votes are aggregated map-side, so even large hosts shuffle few rows.
    """
    with_host = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        col("host").isNotNull()
    )
    votes = with_kernel_columns(
        with_host, _vote_batches, _VOTE_SCHEMA, sanitise_text("html")
    ).filter(col("path").isNotNull())
    vote_counts = (
        votes.groupBy("host", "path").count().filter(col("count") >= min_votes)
    )
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("count"), "path"))
    top_paths = vote_counts.withColumn("place", rank).filter(col("place") <= max_paths)
    ranked = top_paths.groupBy("host").agg(
        sort_array(collect_list(struct("place", "count", "path"))).alias("all")
    )
    consensus = F.filter(
        "all", lambda entry: entry["count"] >= min_share * col("all")[0]["count"]
    )
    return ranked.select("host", consensus["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame, consensus_paths: DataFrame | None = None
) -> DataFrame:
    """Add each page's article as ``text`` and its length in code points as ``n_chars``, preserving all rows.

    ``pages`` must have a ``url`` and the full ``html``. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles, hidden elements and comments are removed. Character references are decoded, whitespace within a
    block is collapsed, and blocks are joined with a newline; ``<br>`` ends a block.

    ``consensus_paths`` is the output of :func:`find_consensus_paths`, computed from ``pages`` by default. A page with
    no host or no matching path falls back to its own top-scoring container and has ``by_consensus`` set to false. Null
    HTML is treated as empty, and a page without an article gets empty text. Duplicate pages each cast a vote.
    Existing ``text``, ``n_chars`` and ``by_consensus`` columns are overwritten.
    """
    consensus_paths = (
        checkpoint(find_consensus_paths(pages))
        if consensus_paths is None
        else consensus_paths
    )
    passthrough_cols = [
        quoted_col(name)
        for name in pages.columns
        if name.lower() not in _EXTRACTED_SCHEMA.names
    ]
    with_host = pages.select(
        extract_host(col("url")).alias("host"),
        sanitise_text("html"),
        struct(*passthrough_cols).alias("row"),
    )
    extracted = with_kernel_columns(
        lookup_join(with_host, consensus_paths, ["host"]),
        _extract_batches,
        _EXTRACTED_SCHEMA,
        col("html"),
        col("paths"),
    )
    return extracted.select("row.*", *_EXTRACTED_SCHEMA.names)


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            [[Page(html).best_path() for html in batch["html"].to_pylist()]],
            _VOTE_SCHEMA,
        )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            Page(page["html"]).main_text(page["paths"] or ())
            for page in batch.to_pylist()
        ]
        rows = [(text, len(text), by_consensus) for text, by_consensus in results]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_EXTRACTED_SCHEMA))
        )
