"""Exact Jaccard similarity self-join of a corpus, using prefix trees over globally ordered shingle sets.

Two linked sets must share a symbol in their prefixes (prefix filtering), so they only need to be compared under the
join keys (``homes``) of their prefix symbols. Near-duplicates have mostly the same join keys, so a set is
replicated to few partitions regardless of its length.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    size,
    struct,
)

from tillwatch.llm.common.kernels import sanitise_text
from tillwatch.llm.common.links import (
    TILE_LINKS_SCHEMA,
    summarise_links,
    with_components,
)
from tillwatch.llm.common.rows import deduplicate_by_id
from tillwatch.llm.common.tiles import map_tiles
from tillwatch.llm.jaccard.bounds import JaccardThreshold
from tillwatch.llm.jaccard.ordering import build_ordered_sets
from tillwatch.llm.jaccard.prefix_tree import find_linked_pairs
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.session import checkpoint
from tillwatch.settings import IntegerSetting

# Maximum number of sets per prefix tree or probe block. A set with many symbols counts as several.
SETS_PER_TREE = IntegerSetting("spark.tillwatch.llm.treeSets", default=512, at_least=1)
SYMBOLS_PER_SET = 1000


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Returns one row per ``doc_id`` with ``n_shingles`` (its set size), ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of directly linked documents). No link is missed, but shingles
    are compared by hash, so collisions give each pair an error probability of about one in a billion.

    Texts are never truncated. A null or blank text has no shingles and no links. Rows with a null id are dropped,
    duplicate ids are resolved by :func:`deduplicate_by_id`, and other columns are ignored. Empty input produces an
    empty result.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    return _find_duplicate_groups(texts, shingle_words, JaccardThreshold(min_percent))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`jaccard_groups` group, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    groups = _find_duplicate_groups(docs, shingle_words, JaccardThreshold(min_percent))
    duplicate_ids = checkpoint(groups.filter("doc_id != component_id").select("doc_id"))
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"A shingle has at least one word, not {shingle_words}.")
    texts = docs.select(col("doc_id").cast("long").alias("id"), sanitise_text())
    sets = checkpoint(build_ordered_sets(texts, shingle_words, threshold))
    content = first(
        struct("size", "symbols", "weights", "homes", "stored_homes")
    ).alias("content")
    unique_sets = sets.filter(col("twin_key").isNotNull()).groupBy("twin_key")
    unique_sets = unique_sets.agg(
        F.min("id").alias("id"), count("*").alias("copies"), content
    )
    unique_sets = checkpoint(
        unique_sets.select("twin_key", "id", "copies", "content.*")
    )
    linked = with_components(
        sets.select("id", "size", "twin_key"),
        unique_sets,
        _compute_tile_links(unique_sets, threshold),
    )
    return linked.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def _compute_tile_links(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    def explode_join_keys(join_keys: Column) -> DataFrame:
        return sets.withColumn("key", explode(array_distinct(join_keys))).drop(
            "twin_key", "stored_homes"
        )

    def join_tile(
        stored: pa.RecordBatch, probes: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        yield summarise_links(
            stored, probes, find_linked_pairs(stored, probes, threshold)
        )

    row_weight = greatest(
        size("symbols") / SYMBOLS_PER_SET, lit(1.0)
    ) / SETS_PER_TREE.get(sets.sparkSession)
    stored = explode_join_keys(F.slice("homes", 1, col("stored_homes"))).drop("homes")
    return map_tiles(
        stored,
        explode_join_keys(col("homes")),
        row_weight,
        join_tile,
        TILE_LINKS_SCHEMA,
    )
