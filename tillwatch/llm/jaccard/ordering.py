"""Sort every document's shingles into one global order, by ascending document frequency.

Two optimisations shorten the ordered sets without changing any intersection size. A shingle that occurs in only one
document counts towards the set size but is dropped. Shingles that occur in exactly the same documents are merged
into one *symbol*, whose *weight* is the number of shingles merged. A symbol's high bits encode its document
frequency, so a numeric sort puts the rarest first. Its join key (``home``) is the id of one document containing it.

Shingles are bucketed by hash for counting, and the resulting symbols are then bucketed by document id.
Both shuffles use packed arrays instead of one row per shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from tillwatch.llm.common.kernels import map_groups, map_small_batches, find_run_starts
from tillwatch.llm.common.rows import deterministic_uniform
from tillwatch.llm.jaccard.bounds import JaccardThreshold
from tillwatch.llm.jaccard.shingles import build_shingle_sets, mix64
from tillwatch.session import checkpoint, get_shuffle_partitions
from tillwatch.settings import SALTED_KEY_ROWS

SHINGLES_PER_BUCKET = 1_500_000
SAMPLED_DOCS_PER_SALTED_SHINGLE = 20
# Any shingle outside the million most frequent makes up less than a millionth of all shingles.
MAX_SALTED_SHINGLES = 1_000_000

RARITY_SHIFT = 57
# Sentinel symbol that carries a document's set size through the shuffle. It sorts before all real symbols.
SIZE_SYMBOL = 0

ORDERED_SETS_SCHEMA = "id long, size long, twin_key binary, symbols array<long>, weights array<int>, homes array<long>, stored_homes int"
_LINKABLE_STRUCT = pa.struct(
    {
        "twin_key": pa.binary(),
        "symbols": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int32()),
        "homes": pa.list_(pa.int64()),
        "stored_homes": pa.int32(),
    }
)


def build_ordered_sets(
    texts: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return the shingle set ``size`` and ordered ``symbols`` and ``weights`` of each distinct ``id``'s ``text``.

    ``homes`` holds the join keys of the set's prefix, which contains the first symbol shared with any smaller linked
    set. For a larger linked set, that symbol is among the first ``stored_homes``. Linked sets that differ only in
    shingles unique to their document share a ``twin_key``. All columns except ``id`` and ``size`` are null for a set
    with too many such shingles to meet the threshold.
    """
    shuffle = _plan_shuffle(texts, width, threshold)
    shingles = map_small_batches(
        texts,
        shuffle.scatter,
        "bucket int, ids array<long>, shingles array<long>, are_sizes array<boolean>",
    )
    symbols = map_groups(
        shingles,
        ["bucket"],
        shuffle.name_symbols,
        "bucket int, ids array<long>, symbols array<long>, homes array<long>, weights array<int>",
    )
    return map_groups(symbols, ["bucket"], shuffle.gather, ORDERED_SETS_SCHEMA)


@dataclass(frozen=True)
class _ShingleShuffle:
    """The three stages around the two shuffles, and their shared configuration.

    A ``salted`` shingle is too frequent for one bucket, so it is bucketed by document id and gets its own symbol.
    These shingles are detected from a sample, which affects partitioning but never the result.
    """

    width: int
    threshold: JaccardThreshold
    buckets: int
    salted: np.ndarray
    salted_holders: np.ndarray
    salted_homes: np.ndarray

    def scatter(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition each text's shingles into buckets, adding one extra entry per document for its set size."""
        for batch in batches:
            sets = build_shingle_sets(batch["text"], self.width)
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            ids = np.concatenate(
                [batch["id"], np.repeat(batch["id"].to_numpy(), sizes)]
            )
            shingles = np.concatenate([sizes.astype(np.uint64), *sets]).view(np.int64)
            is_size_entry = np.arange(len(ids)) < len(batch)
            buckets = self._bucket_of(
                np.where(is_size_entry | self._are_salted(shingles), ids, shingles)
            )
            yield _pack_buckets(
                buckets, ids=ids, shingles=shingles, are_sizes=is_size_entry
            )

    def name_symbols(self, bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Assign a symbol to each shared shingle and emit it for every document that contains the shingle."""
        ids, shingles, is_size_entry = _unpack_bucket(bucket)
        sentinels = np.full(is_size_entry.sum(), SIZE_SYMBOL)
        yield self._to_documents(
            ids[is_size_entry], sentinels, sentinels, shingles[is_size_entry]
        )

        order = np.argsort(shingles)
        order = order[~is_size_entry[order]]
        ids, shingles = ids[order], shingles[order]
        is_shared = self._are_salted(shingles)
        is_repeat = shingles[1:] == shingles[:-1]
        is_shared[1:] |= is_repeat
        is_shared[:-1] |= is_repeat
        ids = ids[is_shared]
        shingles = shingles[is_shared]

        starts = find_run_starts(shingles)
        doc_counts = np.diff(starts, append=len(ids))
        symbols = _encode_symbol(doc_counts, np.add.reduceat(_fingerprint(ids), starts))
        join_keys = np.minimum.reduceat(ids, starts)
        is_salted = self._are_salted(shingles[starts])
        salted_indices = np.searchsorted(self.salted, shingles[starts][is_salted])
        symbols[is_salted] = _encode_symbol(
            self.salted_holders[salted_indices],
            self.salted[salted_indices].view(np.uint64),
        )
        join_keys[is_salted] = self.salted_homes[salted_indices]
        yield self._to_documents(
            ids,
            np.repeat(symbols, doc_counts),
            np.repeat(join_keys, doc_counts),
            np.ones_like(ids),
        )

    def gather(self, bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Assemble the ordered set of each document in the bucket."""
        ids, symbols, join_keys, weights = _merge_entries(*_unpack_bucket(bucket))
        starts = find_run_starts(ids)
        sizes = weights[starts].astype(np.int64)
        can_link = np.add.reduceat(weights, starts) - sizes >= np.maximum(
            self.threshold.overlap_with_any(sizes), 1
        )
        spans = [
            slice(start + 1, end)
            for start, end in pairwise([*starts.tolist(), len(ids)])
        ]
        linkable = [
            (
                self._describe(
                    doc_id, size, symbols[span], weights[span], join_keys[span]
                )
                if is_linkable
                else None
            )
            for doc_id, size, span, is_linkable in zip(
                ids[starts].tolist(), sizes.tolist(), spans, can_link
            )
        ]
        columns = dict(
            zip(_LINKABLE_STRUCT.names, pa.array(linkable, _LINKABLE_STRUCT).flatten())
        )
        yield pa.record_batch({"id": ids[starts], "size": sizes, **columns})

    def _describe(
        self,
        doc_id: int,
        size: int,
        symbols: np.ndarray,
        weights: np.ndarray,
        join_keys: np.ndarray,
    ) -> tuple:
        suffix_weights = np.cumsum(weights[::-1])[::-1]
        stored_prefix_len = np.count_nonzero(
            suffix_weights >= self.threshold.overlap(size, size)
        )
        # A set that cannot link to one of equal size needs a unique twin_key, so hash its document id instead.
        content = (
            symbols.tobytes() + weights.tobytes()
            if stored_prefix_len
            else np.int64(doc_id).tobytes()
        )
        in_prefix = suffix_weights >= self.threshold.overlap_with_any(size)
        return (
            xxhash.xxh3_128_digest(content, seed=size),
            symbols,
            weights,
            join_keys[in_prefix],
            stored_prefix_len,
        )

    def _to_documents(self, *entries: np.ndarray) -> pa.RecordBatch:
        ids, symbols, join_keys, weights = _merge_entries(*entries)
        return _pack_buckets(
            self._bucket_of(ids),
            ids=ids,
            symbols=symbols,
            homes=join_keys,
            weights=weights,
        )

    def _bucket_of(self, values: np.ndarray) -> np.ndarray:
        return (mix64(values.view(np.uint64)) % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )

    def _are_salted(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.salted):
            return np.zeros(len(shingles), bool)
        return (
            self.salted.take(np.searchsorted(self.salted, shingles), mode="clip")
            == shingles
        )


def _plan_shuffle(
    texts: DataFrame, width: int, threshold: JaccardThreshold
) -> _ShingleShuffle:
    """Estimate from a sample how many buckets are needed and which shingles to salt."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                shingle_set.view(np.int64)
                for shingle_set in build_shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch(
                {"id": batch["id"], "shingles": pa.array(sets, pa.list_(pa.int64()))}
            )

    salt_threshold = SALTED_KEY_ROWS.get(texts.sparkSession)
    fraction = min(1.0, SAMPLED_DOCS_PER_SALTED_SHINGLE / salt_threshold)
    sample = texts.filter(deterministic_uniform("id") < fraction).hint("rebalance")
    sample = checkpoint(
        map_small_batches(sample, extract_shingles, "id long, shingles array<long>")
    )
    estimated_shingles = (
        sample.agg(F.sum(F.size("shingles"))).first()[0] or 0
    ) / fraction
    doc_counts = (
        sample.select("id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg((count("*") / fraction).alias("holders"), F.min("id").alias("home"))
    )
    hot_shingles = doc_counts.filter(col("holders") >= salt_threshold).orderBy(
        desc("holders"), "shingle"
    )
    salted = hot_shingles.limit(MAX_SALTED_SHINGLES).toArrow().sort_by("shingle")
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        round(estimated_shingles / SHINGLES_PER_BUCKET),
    )
    return _ShingleShuffle(
        width, threshold, num_buckets, *[column.to_numpy() for column in salted.columns]
    )


def _fingerprint(ids: np.ndarray) -> np.ndarray:
    """Hash each document id so that a sum of the hashes identifies a set of documents."""
    return mix64(mix64(mix64(ids.view(np.uint64)) + np.uint64(1)))


def _encode_symbol(doc_counts: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    log_frequency = np.frexp(doc_counts)[1].astype(np.int64)
    return log_frequency << RARITY_SHIFT | (
        fingerprints >> np.uint64(64 - RARITY_SHIFT)
    ).view(np.int64)


def _merge_entries(
    ids: np.ndarray, symbols: np.ndarray, join_keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort entries by document id and symbol, and merge duplicates by summing their weights."""
    order = np.lexsort((symbols, ids))
    starts = find_run_starts(ids[order], symbols[order])
    first_idx = order[starts]
    return (
        ids[first_idx],
        symbols[first_idx],
        join_keys[first_idx],
        np.add.reduceat(weights[order], starts).astype(np.int32),
    )


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row per bucket, with each column packed as a list."""
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    offsets = np.append(starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **list_columns}
    )


def _unpack_bucket(bucket: pa.RecordBatch) -> list[np.ndarray]:
    return [
        column.flatten().to_numpy(zero_copy_only=False) for column in bucket.columns[1:]
    ]
