"""Extract per-line surface features that work for any script with space-separated words."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    GOLDEN_RATIO_64,
    group_sums,
    hash_strings,
    join_to_bytes,
    sizes_to_offsets,
    group_indices,
    split_words,
)

FEATURES = (
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "is_repeated_line",
    "ends_sentence",
)

_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _PLAIN = range(5)
# Punctuation used in ordinary prose. Any other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。，、"
_SENTENCE_END_CODES = [ord(char) for char in '.?!"”»。']
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


class LineFeatures(NamedTuple):
    """Features of non-blank lines, with line counts in `per_text` and 0-based indices in `number`."""

    per_text: np.ndarray
    number: np.ndarray
    length: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute `FEATURES` for every non-blank line."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    text_offsets = split_texts.offsets.to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    lines_per_text = group_sums(lengths > 0, text_offsets)
    non_blank = np.flatnonzero(lengths)
    lines = lines.take(non_blank)
    lengths = lengths[non_blank]
    text_indices = group_indices(lines_per_text)

    code_points = np.frombuffer(
        join_to_bytes(lines)[0].decode().encode("utf-32-le"), "<u4"
    )
    class_bins = group_indices(lengths) * (_PLAIN + 1) + _classify_characters(
        code_points
    )
    class_counts = np.bincount(class_bins, minlength=len(lines) * (_PLAIN + 1)).reshape(
        -1, _PLAIN + 1
    )

    words, word_offsets = split_words(lines)
    word_counts = np.diff(word_offsets)
    # Salt each hash with its text index so that repetition is only counted within a text.
    salt = text_indices.view(np.uint64) * GOLDEN_RATIO_64
    word_hashes = hash_strings(words) ^ salt.repeat(word_counts)
    phrase_hashes = np.zeros_like(word_hashes)
    for lag in range(_PHRASE_WORDS):
        phrase_hashes = phrase_hashes * GOLDEN_RATIO_64 + _lag(word_hashes, lag)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return group_sums(mask, word_offsets) / word_counts

    features = [
        class_counts[:, :_PLAIN] / lengths[:, None],
        np.log(word_counts),
        np.log(lengths / word_counts),
        word_fraction(pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES),
        word_fraction(word_hashes == _lag(word_hashes, 1)),
        word_fraction(_is_repeated(phrase_hashes)),
        _is_repeated(hash_strings(lines) ^ salt),
        np.isin(code_points[sizes_to_offsets(lengths)[1:] - 1], _SENTENCE_END_CODES),
    ]
    return LineFeatures(
        lines_per_text,
        non_blank - text_offsets[text_indices],
        lengths,
        np.column_stack(features),
    )


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    lookup = np.bincount(code_points)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [_classify_character(chr(code)) for code in distinct_codes]
    return lookup[code_points]


def _classify_character(character: str) -> int:
    if character.isupper():
        return _UPPER
    if character.isspace() or unicodedata.category(character)[0] in "LM":
        return _PLAIN
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    return np.pad(values, (offset, 0))[: len(values)]


def _is_repeated(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
