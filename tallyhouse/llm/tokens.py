"""Count and encode tokens, with a fast path for single-token words.

Most pre-tokens in a corpus are vocabulary entries. The merge rules may still split such a string,
so each entry is first encoded on its own. Pre-tokens confirmed to be a single token are then looked
up directly, and only the rest go through the merges.
"""

from __future__ import annotations

import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    to_list_array,
    group_sums,
    join_to_bytes,
    split_words,
    make_text_udf,
)

# Token ids are serialized to bytes with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Batch size in bytes of text. Each distinct word is encoded once per batch.
ENCODING_BYTES = 16 << 20

# A plain word is a run of Latin-1 or Cyrillic letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)])))
_PUNCTUATION = string.punctuation.replace("'", "")
# The first space after a word, unless it ends the text. SentencePiece encodes a space as U+2581.
_PIECE_BOUNDARY = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, without a shuffle.

    No special tokens are added, and any that appear in a text are counted as the tokenizer library
    counts them. Null and empty texts have zero tokens. Rows are counted independently, regardless
    of id or length, and empty input produces empty output. An existing `n_tokens` column is
    overwritten, and other columns pass through.
    """
    count_udf = make_text_udf(
        load_encoder(tokenizer_path).count, "long", ENCODING_BYTES
    )
    return docs.withColumn("n_tokens", count_udf("text"))


def find_single_token_strings(tokenizer: Tokenizer) -> dict[str, int]:
    """Find the vocabulary strings that encode to a single token when they are a whole pre-token."""
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    entries = {entry.removesuffix(word_suffix) for entry in tokenizer.get_vocab(False)}
    encoded = zip(entries, map(tokenizer.model.tokenize, entries))
    return {entry: tokens[0].id for entry, tokens in encoded if len(tokens) == 1}


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a SentencePiece `.model` file or a `tokenizers` JSON file."""
    return SentencePieceEncoder(path) if path.endswith(".model") else JsonEncoder(path)


class Encoder(ABC):
    """A tokenizer that is initialized once and serialized with the tasks that use it."""

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text."""
        distinct_ids, word_indices, offsets = self._encode_distinct(texts)
        token_counts = (
            pc.binary_length(distinct_ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
        )
        return pa.array(group_sums(token_counts[word_indices.to_numpy()], offsets))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Yield the token ids of each text with `end_id` appended."""
        distinct_ids, word_indices, offsets = self._encode_distinct(texts)
        end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        for ids in pc.binary_join(
            to_list_array(distinct_ids.take(word_indices), offsets), b""
        ):
            yield np.frombuffer(ids.as_py() + end_bytes, TOKEN_ID_DTYPE)

    @abstractmethod
    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return token ids per distinct word, each word's index into them, and per-text offsets."""


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model. Words are pre-tokens if no piece spans a word boundary."""

    def __init__(self, path: str):
        # Imported lazily because the package is only required for SentencePiece models.
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = list(map(self._model.id_to_piece, range(len(self._model))))
        entries = [piece.removeprefix("▁") for piece in pieces]
        encoded = zip(entries, map(self._model.encode, entries))
        self._whole_tokens = {entry: ids for entry, ids in encoded if len(ids) == 1}
        # Words can be encoded separately if the model adds a prefix space and preserves all others.
        restores_space = self._model.normalize(" a  b ") == "▁▁a▁▁b▁"
        self._by_words = restores_space and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        words = pa.array(
            map(self._words, texts.fill_null("").to_pylist()), pa.list_(pa.string())
        )
        dict_array = words.flatten().dictionary_encode()
        distinct_ids = _to_binary_array(
            map(self._ids, dict_array.dictionary.to_pylist())
        )
        return distinct_ids, dict_array.indices, words.offsets.to_numpy()

    def _words(self, text: str) -> list[str]:
        return _PIECE_BOUNDARY.split(text) if self._by_words else [text]

    def _ids(self, word: str) -> list[int]:
        return self._whole_tokens.get(word) or self._model.encode(word)


class JsonEncoder(Encoder):
    """Encoder for a Hugging Face `tokenizers` JSON file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._whole_tokens = find_single_token_strings(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        added_variants = [*added_tokens, *map(self._normalize, added_tokens)]
        self._added_token = re.compile(
            "|".join(map(re.escape, added_variants)) or "(?!)"
        )
        self._by_words = self._drops_white_space() and not re.search(
            r"\s", "".join(added_tokens)
        )
        has_plain_added_token = any(
            not token.lstrip(_LETTERS).lstrip(_PUNCTUATION) for token in added_variants
        )
        self._spelling = {} if has_plain_added_token else self._plain_spelling()
        self._ignores_case = self._normalize(_LETTERS) == self._normalize(
            _LETTERS.lower()
        )

    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Encode each distinct word once. If whitespace is significant, each text is one word."""
        if self._by_words:
            words, offsets = split_words(texts)
        else:
            words = texts.fill_null("")
            offsets = np.arange(len(texts) + 1)
        dict_array = words.dictionary_encode()
        return self._encode_words(dict_array.dictionary), dict_array.indices, offsets

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Split plain words into their two pre-tokens in bulk; use the library for the rest."""
        stems, suffixes = pc.ascii_rtrim(words, _PUNCTUATION), pc.utf8_ltrim(
            words, _LETTERS
        )
        lengths = [
            pc.binary_length(part).to_numpy() for part in (words, stems, suffixes)
        ]
        is_plain = (lengths[0] == lengths[1] + lengths[2]) & bool(self._spelling)
        stems = pc.utf8_lower(stems) if self._ignores_case else stems
        fallback_words = pc.if_else(is_plain, "", words).dictionary_encode()
        return pc.binary_join_element_wise(
            self._encode_plain(pc.if_else(is_plain, stems, "")),
            self._encode_plain(pc.if_else(is_plain, suffixes, "")),
            _to_binary_array(
                map(self._ids, fallback_words.dictionary.to_pylist())
            ).take(fallback_words.indices),
            b"",
        )

    def _encode_plain(self, parts: pa.Array) -> pa.Array:
        dict_array = parts.dictionary_encode()
        translated = (
            join_to_bytes(dict_array.dictionary, b" ")[0]
            .decode()
            .translate(self._spelling)
        )
        return _to_binary_array(map(self._merge, translated.split(" "))).take(
            dict_array.indices
        )

    def _ids(self, text: str) -> list[int]:
        normalized = self._normalize(text)
        if self._added_token.search(text) or self._added_token.search(normalized):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return [
            token_id
            for pre_token in self._pre_tokens(normalized)
            for token_id in self._merge(pre_token)
        ]

    def _merge(self, pre_token: str) -> list[int]:
        if pre_token in self._whole_tokens:
            return [self._whole_tokens[pre_token]]
        return [token.id for token in self._tokenizer.model.tokenize(pre_token)]

    def _normalize(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _pre_tokens(self, text: str) -> list[str]:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _drops_white_space(self) -> bool:
        probe_text = " a b\tc\nd\ve\ff\r1  2 . , "
        return self._pre_tokens(self._normalize(probe_text)) == probe_text.split()

    def _plain_spelling(self) -> dict[int, str]:
        """Build a translation table from plain characters to their pre-tokenized form.

        The table is empty unless the pre-tokenizer splits plain words right after their letters.
        """
        translation_table = {
            ord(character): "".join(self._pre_tokens(self._normalize(character)))
            for character in _LETTERS + _PUNCTUATION
        }
        probe_words = [
            (_LETTERS, _PUNCTUATION),
            (_LETTERS[::-1], _PUNCTUATION[::-1]),
            *zip(_LETTERS, cycle(_PUNCTUATION)),
        ]
        actual = self._pre_tokens(self._normalize(" ".join(map("".join, probe_words))))
        expected = [
            part.translate(translation_table) for word in probe_words for part in word
        ]
        return translation_table if actual == expected else {}


def _to_binary_array(id_lists: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = [], [0]
    for ids in id_lists:
        flat_ids += ids
        offsets.append(len(flat_ids))
    buffers = np.array(offsets, np.int32) * TOKEN_ID_DTYPE.itemsize, np.array(
        flat_ids, TOKEN_ID_DTYPE
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
