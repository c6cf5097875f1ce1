"""Randomly rotated one-bit quantisation with an error bound on inner products (Gao and Long, 2024).

Each vector is centred, rotated and reduced to its sign bits. The inner product of a query with those signs,
corrected for their alignment with the vector, is an unbiased estimate of the true inner product. The random
rotation makes the error approximately normal with a known variance.
"""

import math
from dataclasses import dataclass

import numpy as np

WORD_BITS = 64
# Low-dimensional vectors are projected up to this many dimensions, since longer codes have lower error.
MIN_CODE_BITS = 256
QUERY_BITS = 4


@dataclass(frozen=True)
class OneBitCodes:
    """Packed sign bits with shape (words, vectors), and three correction factors per vector.

    ``offset`` is the residual's inner product with the centre, ``scale`` converts an inner product with the signs
    into one with the residual, and ``spread`` is the standard error for a unit-norm query.
    """

    bits: np.ndarray
    offset: np.ndarray
    scale: np.ndarray
    spread: np.ndarray


@dataclass(frozen=True)
class OneBitQuantiser:
    """One-bit quantiser defined by the data's ``centre`` and a ``rotation`` with one orthonormal row per dimension."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int) -> "OneBitQuantiser":
        """Create a quantiser with the given ``centre`` and a random rotation."""
        n_bits = max(MIN_CODE_BITS, math.ceil(len(centre) / WORD_BITS) * WORD_BITS)
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centre)))
        ).Q
        return cls(centre, np.ascontiguousarray(rotation.T))

    def encode(self, vectors: np.ndarray) -> OneBitCodes:
        """Encode each row of ``vectors`` as sign bits and correction factors."""
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        n_bits = rotated.shape[1]
        squared_norm = np.square(rotated).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros_like(l1_norm), where=l1_norm > 0
        )
        standard_error = np.sqrt(
            np.maximum(np.square(scale) * n_bits - squared_norm, 0) / (n_bits - 1)
        )
        return OneBitCodes(
            _pack_bits(rotated > 0).T, residuals @ self.centre, scale, standard_error
        )

    def estimate(
        self, query: np.ndarray, codes: OneBitCodes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product of ``query`` with each encoded vector, and its standard error.

        The rotated query is quantised into bit planes weighted by powers of two, so its inner product with a
        code reduces to a weighted sum of Hamming distances.
        """
        rotated = (query - self.centre) @ self.rotation
        max_level = 2**QUERY_BITS - 1
        step = np.abs(rotated).max() / max_level
        levels = np.rint((rotated / (step or 1) + max_level) / 2).astype(np.uint8)
        bit_planes = _pack_bits(
            (levels >> np.arange(QUERY_BITS, dtype=np.uint8)[:, None]) & 1
        )
        hamming = sum(
            np.bitwise_count(codes.bits ^ plane[:, None]).sum(axis=0, dtype=np.int32)
            << bit_index
            for bit_index, plane in enumerate(bit_planes)
        )
        estimates = (
            query @ self.centre
            + codes.offset
            + codes.scale * step * (max_level * len(rotated) - 2 * hamming)
        )
        variances = (
            np.square(codes.spread) * (rotated @ rotated)
            + np.square(codes.scale * step) / 3
        )
        return estimates, np.sqrt(variances)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
