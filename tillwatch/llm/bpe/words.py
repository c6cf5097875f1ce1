r"""Batch pre-tokenization: split text into the words within which BPE merges apply.

The boundaries match the byte-level regex below, but are computed with array operations instead of one match per word:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, pre_tokenizers

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", WHITE_SPACE: r"\s"}

# Contraction suffixes that are split off as separate words, listed without their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class WordSplitter:
    """Pre-tokenizer with a character class per code point and a regex that isolates special tokens as words."""

    classes: np.ndarray
    special: re.Pattern | None

    @classmethod
    def around(cls, special_tokens: Iterable[bytes]) -> "WordSplitter":
        """Build a splitter whose character classes follow the Unicode version of the ``tokenizers`` library."""
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
        for char_class, pattern in _CLASS_PATTERNS.items():
            candidates = "".join(regex.findall(f"{pattern}+", all_chars))
            for run, _ in pre_tokenizers.Split(
                Regex(f"[^{pattern}]+"), "removed"
            ).pre_tokenize_str(candidates):
                classes[_code_points(run)] = char_class
        longest_first = sorted(special_tokens, key=len, reverse=True)
        return cls(
            classes,
            (
                re.compile(b"|".join(map(re.escape, longest_first)))
                if longest_first
                else None
            ),
        )

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split UTF-8 ``texts`` and return all words in order, with the offsets that delimit each text's words."""
        text_offsets = np.cumsum([0, *map(len, texts)])
        # Pad with two bytes so that the contraction lookahead stays in bounds.
        data = np.frombuffer(b"".join([*texts, bytes(2)]), np.uint8)
        special_spans = [
            (text_start + match.start(), text_start + match.end())
            for text_start, text in zip(
                text_offsets.tolist(), texts if self.special else ()
            )
            for match in self.special.finditer(text)
        ]
        hard_boundaries = np.zeros(len(data), bool)
        hard_boundaries[text_offsets] = hard_boundaries[
            np.array(special_spans, int)
        ] = True

        word_starts = self._cuts(data, hard_boundaries)
        for start, end in special_spans:
            word_starts[start + 1 : end] = False
        offsets = np.flatnonzero(word_starts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ), np.searchsorted(offsets, text_offsets)

    def _cuts(self, data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word. Words and lookarounds never cross ``hard_boundaries``."""
        byte_classes = self._classes_of_bytes(data)
        word_starts = hard_boundaries.copy()
        word_starts[1:] |= byte_classes[1:] != byte_classes[:-1]

        # Split off the last whitespace character before a word, and attach it to that word if it is an ASCII space.
        is_whitespace = byte_classes == WHITE_SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:]
        )
        word_starts[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        word_starts[last_whitespace] = True

        apostrophes = np.flatnonzero(word_starts & (data == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, start=1):
                matches = matches[
                    (data[matches + offset] == byte)
                    & ~hard_boundaries[matches + offset]
                ]
            word_starts[matches + 1], word_starts[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return word_starts

    def _classes_of_bytes(self, data: np.ndarray) -> np.ndarray:
        byte_classes = self.classes.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = _code_points(data[non_ascii].tobytes().decode())
        byte_classes[non_ascii] = self.classes[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return byte_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
