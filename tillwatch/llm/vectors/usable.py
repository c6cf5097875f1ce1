"""Validation, deduplication, sampling and normalisation of embeddings."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    greatest,
    size,
)

from tillwatch.llm.common.rows import bounded_sample, deduplicate_by_id


def deduplicate_vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one ``id`` and ``embedding`` row per distinct, non-null ``vec_id``."""
    return deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long").alias("id"), "embedding"), "id"
    )


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is not null, empty or zero, and that all its components are finite numbers."""
    # Spark sorts NaN above infinity.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls


@dataclass(frozen=True)
class Space:
    """The most common dimension among valid embeddings, and the number of vectors with that dimension."""

    dimension: int
    vectors: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Space":
        """Infer the space from ``vectors``, breaking ties in favour of the larger dimension."""
        dimension_counts = (
            vectors.filter(is_valid_embedding())
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        return cls(
            *(dimension_counts.orderBy(desc("count"), desc("length")).first() or (1, 0))
        )

    def contains(self) -> Column:
        """Check that a row's ``embedding`` is valid and has this space's dimension."""
        return is_valid_embedding() & (size("embedding") == self.dimension)

    def sample(
        self, vectors: DataFrame, sample_size: int, n_vectors: int
    ) -> np.ndarray:
        """Collect up to ``sample_size`` of the ``n_vectors`` valid vectors, or a placeholder row if there are none."""
        sampled = (
            bounded_sample(vectors, sample_size, n_vectors, "id")
            .select("embedding")
            .toArrow()["embedding"]
        )
        matrix = (
            sampled.combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, self.dimension)
        )
        return matrix if len(matrix) else np.ones((1, self.dimension))


def l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
