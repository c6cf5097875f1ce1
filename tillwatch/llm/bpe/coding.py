"""Row-wise encoding of text to token ids and decoding back to text, without a shuffle."""

import gc
import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.llm.bpe.vocabulary import Vocabulary
from tillwatch.llm.bpe.word_trie import MAX_CACHE_ENTRIES, TrieEncoder
from tillwatch.llm.bpe.words import WordSplitter
from tillwatch.llm.common.kernels import (
    list_offsets,
    sanitise_text,
    with_kernel_columns,
)

# Pre-tokenization and trie traversal use about 40 times the input size in memory.
CHUNK_BYTES = 1024 * 1024

_ENCODED_SCHEMA = pa.schema(
    {"ids": pa.list_(pa.int32()), "n_tokens": pa.int64(), "ids_sha256": pa.string()}
)
_DECODED_SCHEMA = pa.schema({"decoded": pa.string()})


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` without truncation, adding token ``ids``, the count ``n_tokens`` and checksum ``ids_sha256``.

    The checksum is computed over the ids as little-endian 32-bit integers. No special tokens are inserted, but any
    that appear in the text map to their ids. Null text is treated as empty and produces no ids. Runtime is linear in
    both text length and word length. Existing columns with these three names are replaced.
    """
    tokens = vocabulary.reachable_tokens()
    splitter = WordSplitter.around(vocabulary.special)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vars(vocabulary), tokens)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_fields, reachable = broadcast_vocab.value
        encoder, cache = TrieEncoder(Vocabulary(**vocab_fields), reachable), {}
        for batch in _split_batches(batches):
            if len(cache) > MAX_CACHE_ENTRIES:
                cache.clear()
            words, text_offsets = splitter.split(
                batch["text"].cast(pa.binary()).to_pylist()
            )
            dict_encoded = words.dictionary_encode()
            distinct_words = dict_encoded.dictionary.to_numpy(
                zero_copy_only=False
            ).tolist()
            cache.update(
                encoder.encode([word for word in distinct_words if word not in cache])
            )
            ids_per_word = _unpack_id_lists(
                [cache[word] for word in distinct_words]
            ).take(dict_encoded.indices)
            yield _build_encoded_batch(
                ids_per_word.flatten(), list_offsets(ids_per_word)[text_offsets]
            )
        # Force garbage collection: the worker outlives the task, and the encoder's tables form reference cycles.
        del encoder, cache
        gc.collect()

    return with_kernel_columns(docs, encode, _ENCODED_SCHEMA, sanitise_text())


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to text, including special tokens, and add or replace the ``decoded`` column.

    Null and unknown ids are skipped, and a null list is treated as empty. Invalid UTF-8 is replaced with U+FFFD.
    """
    unknown_id = len(vocabulary.spellings)
    token_bytes = pa.array([*vocabulary.spellings, b""], pa.binary())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            ids = batch["ids"].flatten().fill_null(unknown_id).to_numpy()
            tokens = token_bytes.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(list_offsets(batch["ids"]), tokens), b""
            )
            yield pa.record_batch(
                [[text.decode(errors="replace") for text in joined.to_pylist()]],
                _DECODED_SCHEMA,
            )

    return with_kernel_columns(df, decode, _DECODED_SCHEMA, col("ids"))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_chunk = math.ceil(
            len(batch) * CHUNK_BYTES / max(batch.nbytes, CHUNK_BYTES)
        )
        yield from (
            batch.slice(start, rows_per_chunk)
            for start in range(0, len(batch), rows_per_chunk)
        )
    pa.default_memory_pool().release_unused()


def _unpack_id_lists(packed: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, packed)]) // ids.itemsize, ids
    )


def _build_encoded_batch(ids: pa.Array, offsets: np.ndarray) -> pa.RecordBatch:
    little_endian = ids.to_numpy().astype("<u4")
    checksums = [
        hashlib.sha256(little_endian[start:end]).hexdigest()
        for start, end in pairwise(offsets.tolist())
    ]
    counts = np.diff(offsets).astype(np.int64)
    return pa.record_batch(
        [pa.ListArray.from_arrays(offsets, ids), counts, checksums], _ENCODED_SCHEMA
    )
