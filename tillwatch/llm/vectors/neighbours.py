"""Approximate nearest-neighbour search by inner product, using one-bit codes to shortlist for exact reranking."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tillwatch.llm.common.kernels import as_lists, as_matrix, with_kernel_columns
from tillwatch.llm.common.tiles import map_tiles
from tillwatch.llm.vectors.one_bit_codes import OneBitCodes, OneBitQuantiser
from tillwatch.llm.vectors.usable import Space, deduplicate_vectors_by_id
from tillwatch.session import checkpoint, get_shuffle_partitions
from tillwatch.settings import IntegerSetting

# Maximum vector components per candidate or query block. Larger blocks reduce shuffle but need more memory.
SEARCH_BLOCK_COMPONENTS = IntegerSetting(
    "spark.tillwatch.llm.searchBlockComponents", default=2**22, at_least=1
)
# If there would be fewer blocks than shuffle partitions, the block size is reduced, down to this many vectors.
MIN_BLOCK_VECTORS = 8192

_ENCODED_SCHEMA = pa.schema(
    {
        "bits": pa.list_(pa.int64()),
        "offset": pa.float64(),
        "scale": pa.float64(),
        "spread": pa.float64(),
    }
)


def find_nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 20,
    z_score: float = 3.0,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Find the top ``k`` candidates by inner product for each query, excluding the candidate with the same id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact
    double-precision ``score``. Ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Every query-candidate score is estimated, then computed exactly unless the estimate is more than ``z_score``
    standard errors below the k-th best score. At 3, the chance of missing a true neighbour is at most 1 in 700.
    Only the quantiser's centre is fitted, using at most ``sample_size`` candidates.

    A vector is excluded if it is null, zero, has a null or non-finite component, has a null id, or does not have the
    candidates' most common dimension. Duplicate ids are resolved by :func:`deduplicate_by_id`, and other columns
    are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"A search returns at least one neighbour, not {k}.")
    candidates = deduplicate_vectors_by_id(candidates)
    space = Space.of(candidates)
    candidates = candidates.filter(space.contains())
    queries = deduplicate_vectors_by_id(queries).filter(space.contains())
    centre = np.median(space.sample(candidates, sample_size, space.vectors), axis=0)
    search = _NeighbourSearch(OneBitQuantiser.around(centre, seed), k, z_score)

    encoded = checkpoint(
        with_kernel_columns(
            candidates, search.encode, _ENCODED_SCHEMA, col("embedding")
        )
    )
    spark = candidates.sparkSession
    max_block_size = max(SEARCH_BLOCK_COMPONENTS.get(spark) / space.dimension, 1)
    block_size = min(
        max(space.vectors / get_shuffle_partitions(spark), MIN_BLOCK_VECTORS),
        max_block_size,
    )
    tile_results = map_tiles(
        encoded.withColumn("key", lit(0)),
        queries.withColumn("key", lit(0)),
        lit(1 / block_size),
        search.search_tile,
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


@dataclass(frozen=True)
class _NeighbourSearch:
    quantiser: OneBitQuantiser
    k: int
    standard_errors: float

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = self.quantiser.encode(as_matrix(batch["embedding"]))
            corrections = map(pa.array, (codes.offset, codes.scale, codes.spread))
            yield pa.record_batch(
                [as_lists(codes.bits.T.view(np.int64)), *corrections], _ENCODED_SCHEMA
            )

    def search_tile(
        self, stored: pa.RecordBatch, queries: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` neighbours within one block of candidates."""
        ids = stored["id"].to_numpy()
        vectors = as_matrix(stored["embedding"]).astype(np.float64)
        bits = np.ascontiguousarray(as_matrix(stored["bits"]).view(np.uint64).T)
        codes = OneBitCodes(
            bits, *[stored[name].to_numpy() for name in ("offset", "scale", "spread")]
        )
        results = []
        for query_id, query in zip(
            queries["id"].to_numpy(), as_matrix(queries["embedding"]).astype(np.float64)
        ):
            shortlist = self._worth_scoring(query, codes, vectors)
            shortlist = shortlist[ids[shortlist] != query_id]
            scores = _inner_products(vectors[shortlist], query)
            top_k = np.lexsort((ids[shortlist], -scores))[: self.k]
            results.append(
                (np.full(len(top_k), query_id), ids[shortlist[top_k]], scores[top_k])
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    def _worth_scoring(
        self, query: np.ndarray, codes: OneBitCodes, vectors: np.ndarray
    ) -> np.ndarray:
        """Return the indices to rerank: the top estimates, plus any whose upper bound reaches their score cutoff."""
        # Keep one extra, since the query itself may be among the top results.
        n_required = self.k + 1
        if len(vectors) <= 2 * n_required:
            return np.arange(len(vectors))
        estimates, errors = self.quantiser.estimate(query, codes)
        is_top_estimate = (
            estimates >= np.partition(estimates, -2 * n_required)[-2 * n_required]
        )
        score_cutoff = np.partition(
            _inner_products(vectors[is_top_estimate], query), -n_required
        )[-n_required]
        return np.flatnonzero(
            is_top_estimate
            | (estimates + self.standard_errors * errors >= score_cutoff)
        )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products row by row, so identical vectors score identically at any position in a block."""
    return (vectors * query).sum(axis=1)
