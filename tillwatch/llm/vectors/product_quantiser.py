"""Inverted index with product-quantised residuals (Jégou, Douze and Schmid, 2011).

The coarse quantiser is itself a product of two codebooks (Babenko and Lempitsky, 2012), so a bounded training
sample can yield millions of inverted lists, which keeps each list short as the table grows.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from tillwatch.llm.vectors.usable import l2_normalise_rows

SUBSPACE_WIDTH = 8
CODEWORDS = 256
VECTORS_PER_LIST = 256
KMEANS_ITERATIONS = 6
# Minimum and maximum number of training vectors per centroid.
MIN_SAMPLES_PER_CENTROID = 8
MAX_SAMPLES_PER_CENTROID = 32
CALIBRATION_PAIRS = 5000


@dataclass(frozen=True)
class ProductQuantiser:
    """Quantiser with one codebook per equal-width subspace, stored with shape (subspaces, codewords, width)."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_subspaces: int, n_codewords: int
    ) -> "ProductQuantiser":
        """Run k-means on each subspace of ``sample``, which must already be shuffled."""
        n_codewords = min(
            n_codewords, math.ceil(len(sample) / MIN_SAMPLES_PER_CENTROID)
        )
        sample = sample[: max(n_codewords, CODEWORDS) * MAX_SAMPLES_PER_CENTROID]
        return cls(
            np.stack(
                [
                    _kmeans(subvectors, n_codewords)
                    for subvectors in np.hsplit(sample, n_subspaces)
                ]
            )
        )

    def distance_table(self, vectors: np.ndarray, subspace: int) -> np.ndarray:
        """Return the squared distance from each vector to each codeword within one subspace."""
        width = self.codebooks.shape[2]
        return _squared_distances(
            vectors[:, subspace * width : (subspace + 1) * width],
            self.codebooks[subspace],
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest codeword in every subspace."""
        subspaces = range(len(self.codebooks))
        return np.stack(
            [
                self.distance_table(vectors, subspace).argmin(axis=1)
                for subspace in subspaces
            ],
            axis=1,
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from ``codes``."""
        return self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(codes), -1
        )

    def asymmetric_distances(
        self, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from encoded vectors to unquantised queries, with one lookup per subspace."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subspace in range(len(self.codebooks)):
            distances += np.ascontiguousarray(self.distance_table(queries, subspace).T)[
                codes[:, subspace]
            ]
        return distances


@dataclass(frozen=True)
class InvertedIndex:
    """IVF-PQ index with a ``coarse`` quantiser for list assignment, a ``fine`` one for residuals and a probe count."""

    coarse: ProductQuantiser
    fine: ProductQuantiser
    probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_vectors: int, min_cosine: float, recall: float
    ) -> "InvertedIndex":
        """Fit an index sized for ``n_vectors``, with enough probes to reach ``recall`` on pairs at ``min_cosine``."""
        points = as_points(sample)
        coarse = ProductQuantiser.fit(
            points, 2, math.isqrt(n_vectors // VECTORS_PER_LIST) + 1
        )
        subsample = points[: CODEWORDS * MAX_SAMPLES_PER_CENTROID]
        residuals = subsample - coarse.decode(coarse.encode(subsample))
        index = cls(
            coarse,
            ProductQuantiser.fit(
                residuals, points.shape[1] // SUBSPACE_WIDTH, CODEWORDS
            ),
        )

        anchors, positives = map(
            as_points, _sample_pairs_at_cosine(min_cosine, l2_normalise_rows(sample))
        )
        while (
            index.probes < index.lists and index._share_met(anchors, positives) < recall
        ):
            index = replace(
                index, probes=min(math.ceil(index.probes * 1.25), index.lists)
            )
        return index

    @property
    def lists(self) -> int:
        """The number of inverted lists."""
        return self.coarse.codebooks.shape[1] ** 2

    def nearest_lists(self, points: np.ndarray) -> np.ndarray:
        """Return the list ids to probe for each point, nearest first. The first is the point's assigned list."""
        n_codewords = self.coarse.codebooks.shape[1]
        # The cell formed by the i-th and j-th nearest codewords ranks behind at least i * j - 1 other cells.
        positions = np.arange(1, min(n_codewords, self.probes) + 1)
        cells, distances = 0, 0
        for subspace, ranks in enumerate(
            np.nonzero(np.outer(positions, positions) <= self.probes)
        ):
            table = self.coarse.distance_table(points, subspace)
            codewords = np.argsort(table, axis=1)[:, ranks]
            cells = cells * n_codewords + codewords
            distances = distances + np.take_along_axis(table, codewords, axis=1)
        return np.take_along_axis(
            cells,
            np.argsort(distances, axis=1, kind="stable")[:, : self.probes],
            axis=1,
        )

    def residuals(self, points: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Subtract the corresponding list's centroid from each point."""
        return points - self.coarse.decode(self._cells(list_ids))

    def asymmetric_distances(
        self, list_ids: np.ndarray, codes: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from encoded vectors (list id and residual code) to unquantised points.

        For a centroid c, a residual r and a unit vector p, |c + r - p|² = |c - p|² + |r - p|² + 2 c·r - 1.
        """
        cells = self._cells(list_ids)
        distances = self.fine.asymmetric_distances(codes, points)
        distances += self.coarse.asymmetric_distances(cells, points)
        distances += (
            2
            * (self.coarse.decode(cells) * self.fine.decode(codes)).sum(
                axis=1, keepdims=True
            )
            - 1
        )
        return distances

    def _cells(self, list_ids: np.ndarray) -> np.ndarray:
        return np.stack(np.divmod(list_ids, self.coarse.codebooks.shape[1]), axis=1)

    def _share_met(self, anchors: np.ndarray, positives: np.ndarray) -> float:
        anchor_lists = self.nearest_lists(anchors)
        positive_lists = self.nearest_lists(positives)
        return (
            (
                (anchor_lists == positive_lists[:, :1])
                | (positive_lists == anchor_lists[:, :1])
            )
            .any(axis=1)
            .mean()
        )


def as_points(vectors: np.ndarray) -> np.ndarray:
    """Prepare vectors for quantisation: L2-normalise and zero-pad them to a multiple of the subspace width."""
    return np.pad(
        l2_normalise_rows(vectors).astype(np.float32),
        [(0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)],
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    distances += np.square(points).sum(axis=1, keepdims=True)
    return distances


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    batches = np.array_split(points, len(points) // 1024 + 1)
    for _ in range(KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        counts = np.bincount(labels, minlength=n_clusters)
        sums = np.stack(
            [np.bincount(labels, component, n_clusters) for component in points.T],
            axis=1,
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _sample_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with similarity exactly ``cosine`` by rotating each sampled vector towards another sample."""
    rng = np.random.default_rng(0)
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, CALIBRATION_PAIRS))
    ]
    if unit_vectors.shape[1] == 1:
        return anchors, anchors
    targets = targets + rng.normal(scale=1e-4, size=targets.shape)
    orthogonal = l2_normalise_rows(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
