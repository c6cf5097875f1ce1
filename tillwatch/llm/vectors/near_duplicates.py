"""Near-duplicate embedding detection using a product-quantised inverted index and exact cosine verification."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.common.kernels import as_lists, as_matrix, with_kernel_columns
from tillwatch.llm.common.links import (
    TILE_LINKS_SCHEMA,
    summarise_links,
    with_components,
)
from tillwatch.llm.common.tiles import map_tiles
from tillwatch.llm.vectors.product_quantiser import InvertedIndex, as_points
from tillwatch.llm.vectors.usable import (
    Space,
    deduplicate_vectors_by_id,
    l2_normalise_rows,
)
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.session import checkpoint
from tillwatch.settings import IntegerSetting

# Maximum number of stored vectors, and of probes, that a task compares at once for one inverted list.
LIST_BLOCK_VECTORS = IntegerSetting(
    "spark.tillwatch.llm.listBlockVectors", default=1024, at_least=1
)

# Tolerance for float32 rounding error in squared distances between unit vectors.
ROUNDING_TOLERANCE = 1e-4

_ENCODED_SCHEMA = pa.schema(
    {"lists": pa.list_(pa.int64()), "codes": pa.list_(pa.int8()), "error": pa.float32()}
)


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    sample_size: int = 32_768,
) -> DataFrame:
    """Link and group ``embedding`` vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of linked vectors), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether the vector has that smallest id).

    The index is fitted on at most ``sample_size`` vectors and then applied to all of them. The number of probed
    lists is calibrated to reach ``recall`` on sample pairs generated at exactly ``min_cosine``; more similar pairs
    have higher recall. Pairs below ``min_cosine`` are never linked.

    A vector has no links if it is null, zero, has a null or non-finite component, or does not have the most common
    dimension. Identical valid vectors are always linked. Rows with a null id are dropped, duplicate ids are resolved
    by :func:`deduplicate_by_id`, and other columns are ignored. Empty input produces an empty result.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(
            f"The least cosine of near duplicates lies between 0 and 1, not at {min_cosine}."
        )
    vectors = deduplicate_vectors_by_id(embeddings)
    space = Space.of(vectors)
    embedding_hash = struct(
        *[xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low")]
    )
    distinct = vectors.filter(space.contains()).groupBy("embedding")
    distinct = checkpoint(
        distinct.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    n_distinct = distinct.count()
    index = InvertedIndex.fit(
        space.sample(distinct, sample_size, n_distinct), n_distinct, min_cosine, recall
    )
    encoded = checkpoint(
        with_kernel_columns(
            distinct, partial(_encode, index), _ENCODED_SCHEMA, col("embedding")
        )
    )
    tile_links = _find_similar_pairs(encoded, index, min_cosine)

    vertices = vectors.select(
        "id", when(space.contains(), embedding_hash).alias("twin_key")
    )
    components = with_components(
        vertices, distinct.withColumn("twin_key", embedding_hash), tile_links
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _encode(
    index: InvertedIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's lists to probe, its residual code in the nearest list, and the quantisation error."""
    for batch in batches:
        points = as_points(as_matrix(batch["embedding"]))
        list_ids = index.nearest_lists(points)
        residuals = index.residuals(points, list_ids[:, 0])
        codes = index.fine.encode(residuals)
        errors = np.linalg.norm(residuals - index.fine.decode(codes), axis=1)
        yield pa.record_batch(
            [as_lists(list_ids), as_lists(codes.astype(np.int8)), pa.array(errors)],
            _ENCODED_SCHEMA,
        )


def _find_similar_pairs(
    encoded: DataFrame, index: InvertedIndex, min_cosine: float
) -> DataFrame:
    """Find similar pairs in two passes, so full vectors are shuffled only to lists where they have a candidate.

    The first pass keeps each full vector in its assigned list and sends only its code to the lists it probes.
    """
    row_load = lit(1 / LIST_BLOCK_VECTORS.get(encoded.sparkSession))
    assigned_list = col("lists")[0]
    shortlist = map_tiles(
        encoded.select("id", "embedding", "lists", assigned_list.alias("key")),
        encoded.select(
            "id",
            "codes",
            "error",
            assigned_list.alias("own_list"),
            explode("lists").alias("key"),
        ),
        row_load,
        partial(_shortlist_tile, index, min_cosine),
        "id long, visit long",
    )
    routing = shortlist.groupBy("id").agg(
        bool_or(isnull("visit")).alias("is_visited"),
        collect_set("visit").alias("visits"),
    )
    candidates = encoded.join(broadcast_if_small(checkpoint(routing)), "id")
    return map_tiles(
        candidates.filter("is_visited").select(
            "id", "copies", "embedding", "lists", assigned_list.alias("key")
        ),
        candidates.select(
            "id",
            "copies",
            "embedding",
            assigned_list.alias("own_list"),
            explode("visits").alias("key"),
        ),
        row_load,
        partial(_rerank_tile, min_cosine),
        TILE_LINKS_SCHEMA,
    )


def _shortlist_tile(
    index: InvertedIndex,
    min_cosine: float,
    stored: pa.RecordBatch,
    probes: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Yield the ids with a candidate match in this tile. For probes, ``visit`` is the list to rerank against.

    By the triangle inequality, a matching vector's reconstruction lies within the match radius plus its
    quantisation error, so filtering on asymmetric distances adds no false negatives.
    """
    codes = as_matrix(probes["codes"]).view(np.uint8)
    points = as_points(as_matrix(stored["embedding"]))
    distances = index.asymmetric_distances(
        probes["own_list"].to_numpy(), codes, points
    ).T
    search_radius = math.sqrt(2 - 2 * min_cosine) + probes["error"].to_numpy()
    is_candidate = (
        distances <= np.square(search_radius) + ROUNDING_TOLERANCE
    ) & _canonical_pair_mask(stored, probes)
    matched_stored = stored.filter(is_candidate.any(axis=1))
    matched_probes = probes.filter(is_candidate.any(axis=0))
    yield pa.record_batch(
        {"id": matched_stored["id"], "visit": pa.nulls(len(matched_stored), pa.int64())}
    )
    yield pa.record_batch({"id": matched_probes["id"], "visit": matched_probes["key"]})


def _rerank_tile(
    min_cosine: float, stored: pa.RecordBatch, probes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Link a list's shortlisted vectors to its probes by exact cosine similarity."""
    cosines = (
        l2_normalise_rows(as_matrix(stored["embedding"]))
        @ l2_normalise_rows(as_matrix(probes["embedding"])).T
    )
    yield summarise_links(
        stored, probes, (cosines >= min_cosine) & _canonical_pair_mask(stored, probes)
    )


def _canonical_pair_mask(stored: pa.RecordBatch, probes: pa.RecordBatch) -> np.ndarray:
    """Return a mask that deduplicates mutually probing pairs, keeping the one whose probe has the larger id."""
    assigned_lists, probe_list_indices = np.unique(
        probes["own_list"].to_numpy(), return_inverse=True
    )
    probed_lists = as_matrix(stored["lists"])
    positions = np.searchsorted(assigned_lists, probed_lists).clip(
        max=len(assigned_lists) - 1
    )
    rows, ranks = np.nonzero(assigned_lists[positions] == probed_lists)
    has_reverse_pair = np.zeros((len(stored), len(assigned_lists)), bool)
    has_reverse_pair[rows, positions[rows, ranks]] = True
    return ~has_reverse_pair[:, probe_list_indices] | (
        stored["id"].to_numpy()[:, None] < probes["id"].to_numpy()
    )
