"""Document-level text features, transformed to be approximately normal within each class.

Size features are log-transformed. Ratio features use the arcsine square root transform, which stabilises their
variance and stays finite at 0 and 1.
"""

import operator
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa

SIZE_FEATURES = ("words", "characters per word", "words per line")
RATIO_FEATURES = (
    "letters",
    "capitals among letters",
    "digits",
    "full stops and commas",
    "exclamation and question marks",
    "other symbols",
    "distinct words",
    "repeats of the commonest word",
    "words that repeat the one before",
    "words without a letter",
    "repeated lines",
)
FEATURE_NAMES = (*SIZE_FEATURES, *RATIO_FEATURES)

# Common sentence punctuation, in both Latin and East Asian forms.
_PUNCTUATION_CLASSES = {
    **dict.fromkeys(".,;:。，、", "stop"),
    **dict.fromkeys("!?！？", "shout"),
}


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order. Empty texts get zeros."""
    raw_features = np.array(
        [_compute_features(text) for text in texts.to_pylist()]
    ).reshape(len(texts), len(FEATURE_NAMES))
    sizes, ratios = np.hsplit(raw_features, [len(SIZE_FEATURES)])
    return np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


def _compute_features(text: str) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURE_NAMES)
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    class_counts = _count_character_classes(text)
    num_visible = class_counts.total() - class_counts["space"]
    num_letters = class_counts["letter"] + class_counts["capital"]
    non_alpha_words = [
        word
        for word in word_counts
        if not word[0].isalpha() and not any(map(str.isalpha, word))
    ]
    return (
        len(words),
        num_visible / len(words),
        len(words) / len(lines),
        num_letters / num_visible,
        class_counts["capital"] / max(num_letters, 1),
        class_counts["digit"] / num_visible,
        class_counts["stop"] / num_visible,
        class_counts["shout"] / num_visible,
        class_counts["symbol"] / num_visible,
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        sum(map(word_counts.get, non_alpha_words)) / len(words),
        1 - len(set(lines)) / len(lines),
    )


def _count_character_classes(text: str) -> Counter:
    counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    code_points = np.flatnonzero(counts)
    class_counts = Counter()
    for code_point, count in zip(code_points.tolist(), counts[code_points].tolist()):
        class_counts[_classify_character(chr(code_point))] += count
    return class_counts


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "capital" if character.isupper() else "letter"
    if character.isspace():
        return "space"
    if character.isnumeric():
        return "digit"
    return (
        "letter"
        if unicodedata.category(character).startswith("M")
        else _PUNCTUATION_CLASSES.get(character, "symbol")
    )
