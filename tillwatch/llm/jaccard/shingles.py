"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwatch.llm.common.kernels import list_offsets

# The odd integer nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    product = values * HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words has
    a single shingle covering all of them, and a text with no words has none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]
    shingle_hashes = _rolling_hashes(word_hashes, width)

    sets = []
    for (start, end), length in zip(
        pairwise(list_offsets(words).tolist()), pc.binary_length(trimmed).to_pylist()
    ):
        if not length:
            sets.append(word_hashes[:0])
        elif end - start < width:
            sets.append(_rolling_hashes(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingle_hashes = mix64(
            shingle_hashes + word_hashes[offset : offset + len(shingle_hashes)]
        )
    return shingle_hashes
