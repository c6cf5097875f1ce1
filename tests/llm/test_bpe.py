"""Tests that trie-based BPE encoding matches the tokenizers library and that decoding restores the text."""

import hashlib
import json
import os
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    LARGE_SCALE_CONF,
    configured,
    prose,
    read_parquet_rows,
    table,
)
from tillwatch.llm import queries
from tillwatch.llm.bpe.coding import decode_ids, encode_texts
from tillwatch.llm.bpe.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary
from tillwatch.llm.bpe.word_trie import END, TrieEncoder, build_trie
from tillwatch.llm.bpe.words import WordSplitter

TOKENIZER_PATH = Path(os.environ[TOKENIZER_DIR_ENV_VAR], queries.TOKENIZER_FILE)
TEXT_FRAGMENTS = [
    *"'stdm '!a1é٣\n\t\0\x1c\x85 　😀中",
    "re",
    "ve",
    "ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "====",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_PATH))


def make_encoder(vocabulary):
    splitter = WordSplitter.around(vocabulary.special)
    encoder = TrieEncoder(vocabulary, vocabulary.reachable_tokens())

    def encode(texts):
        words, offsets = splitter.split([text.encode() for text in texts])
        words = words.to_pylist()
        ids_by_word = dict(encoder.encode(set(words)))
        id_buffers = [
            b"".join(map(ids_by_word.get, words[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ]
        return [np.frombuffer(buffer, np.int32).tolist() for buffer in id_buffers]

    return encode


@pytest.fixture(scope="module")
def encode(vocabulary):
    return make_encoder(vocabulary)


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encode, library, texts):
    assert encode(texts) == reference_token_ids(library, texts)


def test_encoding_matches_reference_across_unicode_planes(encode, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 29),
        *range(0xE000, sys.maxunicode, 97),
    ]
    texts = [f"{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]
    assert encode(texts) == reference_token_ids(library, texts)


def test_handles_overlapping_merges_and_unreachable_tokens(tmp_path):
    merges = [
        ["a", "a"],
        ["b", "a"],
        ["a", "b"],
        ["ab", "a"],
        ["a", "aa"],
        ["aa", "aa"],
        ["ba", "b"],
        ["aa", "ba"],
    ]
    config = json.loads(TOKENIZER_PATH.read_text(encoding="utf-8"))
    tokens = [
        *(token for token in config["model"]["vocab"] if len(token) == 1),
        *map("".join, merges),
    ]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    (tmp_path / "tiny.json").write_text(json.dumps(config | {"added_tokens": []}))

    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    expected = reference_token_ids(
        Tokenizer.from_file(str(tmp_path / "tiny.json")), words
    )
    assert make_encoder(Vocabulary.load("tiny.json", str(tmp_path)))(words) == expected


def test_trie_shares_nodes_for_common_prefixes():
    assert build_trie([b"abc", b"ab", b"abde", b"x"]) == {
        97: {98: {END: b"ab", 99: b"abc", 100: b"abde"}},
        120: b"x",
    }


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|> b",
        prose(1, 100_000, "cc"),
        "ab" * 50_000,
        " " * 9999,
        *[prose(2)] * 400,
    ]
    docs = table(
        spark,
        [(text, "old", "mine") for text in texts],
        "text string, ids string, `a.b` string",
    )
    with configured(spark, LARGE_SCALE_CONF):
        actual = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert [row.ids for row in actual] == reference_token_ids(library, texts)
    assert [(row.decoded, row["a.b"]) for row in actual] == [
        (text or "", "mine") for text in texts
    ]
    assert encode_texts(docs.limit(0), vocabulary).collect() == []


def test_decoding_matches_reference_for_invalid_sequences(spark, vocabulary, library):
    sequences = [
        *np.random.default_rng(0).integers(0, 400, (200, 6)).tolist(),
        [50256, 99_999, 64],
        [],
    ]
    ids_df = table(
        spark, [(ids,) for ids in [*sequences, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [row.decoded for row in decode_ids(ids_df, vocabulary).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_round_trip_query_checksums_match_reference(spark, sample_book, library):
    def checksum(data):
        return hashlib.sha256(data).hexdigest()

    docs = read_parquet_rows(sample_book, "documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            checksum(np.array(ids, "<u4")),
            checksum(doc["text"].encode()),
        )
        for doc, ids in zip(
            docs, reference_token_ids(library, [doc["text"] for doc in docs])
        )
    ]
    assert sorted(
        map(tuple, queries.token_round_trip(spark, sample_book).collect())
    ) == sorted(expected)
