"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary of sample text. A document is compressed with each dictionary,
and the language with the smallest output is predicted. A small margin indicates a mixed, unknown or very short text.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    substring,
)

from tillwatch.llm.common.kernels import sanitise_text, with_kernel_columns
from tillwatch.llm.common.rows import deterministic_uniform

UNDETERMINED = "und"

# All dictionaries are serialised with every task, so their number is capped.
MAX_LANGUAGES = 256
EXCERPT_CHARACTERS = 256

# Compress in chunks, because a long text would otherwise match against itself instead of the dictionary.
CHUNK_BYTES = 2048
# Zstandard stores a chunk uncompressed unless compression saves several bytes. This padding guarantees that saving.
_TAIL_PADDING = bytes(64)
# The fastest level that compares several candidate matches. Lower levels miss much of the dictionary.
COMPRESSION_LEVEL = 5

_ASCII_NON_LETTERS = bytes(
    code for code in range(128) if not chr(code).isalpha() and not chr(code).isspace()
)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "margin": pa.float64(),
        "rejected": pa.bool_(),
    }
)


def fit_dictionaries(docs: DataFrame, excerpts: int = 512) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` from excerpts of at most ``excerpts`` of its documents.

    Documents and excerpts are sampled by a hash of ``text``, so duplicate texts contribute one excerpt and the result
    is independent of row order. Texts with no letters are ignored; if no texts remain, the result is empty.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("lang", sanitise_text())
    labelled = labelled.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", deterministic_uniform("text")
    )
    language_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages.")
    if not language_counts:
        return {}

    text_count = create_map(*[lit(value) for row in language_counts for value in row])[
        col("lang")
    ]
    start = (
        deterministic_uniform("draw")
        * greatest(length("text") - EXCERPT_CHARACTERS, lit(0))
        + 1
    )
    excerpt = substring("text", start.cast("int"), EXCERPT_CHARACTERS).alias("excerpt")
    candidates = (
        labelled.filter(col("draw") * text_count < 2 * excerpts)
        .select("lang", "draw", excerpt)
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        candidates.withColumn("place", row_number)
        .filter(col("place") <= excerpts)
        .toArrow()
    )
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])

    dictionaries = {}
    for language, text in zip(
        sample["lang"].to_pylist(), _normalise_texts(sample["excerpt"])
    ):
        dictionaries.setdefault(language, bytearray()).extend(text)
    return {language: bytes(content) for language, content in dictionaries.items()}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add a language prediction to each row of ``docs``, based on its full ``text``, without a shuffle.

    ``lang_pred`` is the language that compresses the text best, with ties broken by name. ``margin`` is the fraction
    of bytes saved over the second best, and the prediction is ``rejected`` if that is below ``min_margin``.
    ``score`` is the predicted language's probability under a softmax over the negated compressed sizes in bytes.

    A text that is null or has no letters is labelled ``und`` with score and margin 0, and is rejected. The same
    applies to every text if there are no dictionaries. With one dictionary, score and margin are 1. Existing columns
    with these four names are overwritten.
    """
    kernel = partial(_predict, dict(sorted(dictionaries.items())), min_margin)
    return with_kernel_columns(docs, kernel, _PREDICTION_SCHEMA, sanitise_text())


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Normalise texts to lowercase, space-delimited words.

    ASCII digits and punctuation are removed because they carry little information about the language.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" %b " % text.translate(_WHITESPACE_TO_SPACE, _ASCII_NON_LETTERS)
        for text in lowercased
    ]


def _predict(
    dictionaries: Mapping[str, bytes],
    min_margin: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    languages = list(dictionaries)
    zstd_dicts = [
        zstandard.ZstdCompressionDict(text, zstandard.DICT_TYPE_RAWCONTENT)
        for text in dictionaries.values()
    ]
    compressors = [
        zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict, write_content_size=False)
        for zstd_dict in zstd_dicts
    ]
    overhead = len(
        zstandard.ZstdCompressor(write_content_size=False).compress(_TAIL_PADDING)
    )

    def classify_text(text: bytes) -> tuple[str, float, float, bool]:
        chunks = [
            text[start : start + CHUNK_BYTES] + _TAIL_PADDING
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) - overhead for chunk in chunks)
            for compressor in compressors
        ]
        min_size, *other_sizes = sorted(sizes)
        margin = (
            min((other_sizes[0] - min_size) / max(other_sizes[0], 1), 1.0)
            if other_sizes
            else 1.0
        )
        return (
            languages[sizes.index(min_size)],
            1 / np.exp(min_size - np.array(sizes)).sum(),
            margin,
            margin < min_margin,
        )

    for batch in batches:
        letter_mask = pc.match_substring_regex(batch["text"], r"\p{L}").to_pylist()
        predictions = [
            (
                classify_text(text)
                if has_letter and languages
                else (UNDETERMINED, 0.0, 0.0, True)
            )
            for text, has_letter in zip(_normalise_texts(batch["text"]), letter_mask)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(predictions, pa.struct(_PREDICTION_SCHEMA))
        )
