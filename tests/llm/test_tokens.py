"""Tests that token counts and IDs match the reference tokenizer libraries."""

from __future__ import annotations

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.tokens import (
    count_tokens,
    load_encoder,
    find_single_token_strings,
    resolve_tokenizer_path,
)
from tests.llm import corpus
from tests.support import executed_plan, sort_rows, rows


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_library(draw, name):
    parts = [
        *"".join(filter(None, corpus.EDGE_CASE_TEXTS)),
        " the ",
        "<|endoftext|>",
        "'s",
    ]
    texts = corpus.EDGE_CASE_TEXTS + [
        "".join(draw.choices(parts, k=30)) for _ in range(500)
    ]
    chars = [chr(code) for code in [*range(0x180), *range(0x400, 0x460)]]
    texts += [f"{char}{draw.choice(chars)} b{char}, {char}!?" for char in chars * 5]
    expected = corpus.reference_token_ids(texts, name)
    encoder = load_encoder(resolve_tokenizer_path(name))

    assert [list(ids) for ids in encoder.encode(pa.array(texts), 1)] == [
        [*e, 1] for e in expected
    ]
    assert encoder.count(pa.array(texts)).to_pylist() == list(map(len, expected))
    assert encoder.count(pa.array([""])).to_pylist() == [0]


def test_sentencepiece_ids_match_reference_library(spark, draw):
    parts = [
        *"".join(filter(None, corpus.EDGE_CASE_TEXTS)),
        " the",
        " ",
        "  ",
        "▁",
        "<s>",
        "<0x41>",
    ]
    texts = [*corpus.EDGE_CASE_TEXTS, " ", "a ", "a  ", corpus.random_text(draw, 5_000)]
    texts += ["".join(draw.choices(parts, k=30)) for _ in range(1_000)]
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in texts]
    )

    encoded = load_encoder(path).encode(pa.array(texts), end_id=2)
    counts_df = count_tokens(corpus.make_documents_df(spark, enumerate(texts)), path)

    assert list(map(list, encoded)) == [[*ids, 2] for ids in expected]
    assert rows(counts_df, "doc_id", "n_tokens") == list(enumerate(map(len, expected)))


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    vocabulary = {
        token: token_id for token_id, token in enumerate("a b c bc ab abc".split())
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))

    assert find_single_token_strings(tokenizer).keys() == vocabulary.keys() - {"abc"}
    assert load_encoder(path).count(pa.array(["ab abc"])).to_pylist() == [3]


def test_added_token_is_matched_inside_a_word(tokenizer_path, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_tokens(["ousew"])
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    (token_ids,) = load_encoder(path).encode(pa.array(["Housework."]), end_id=1)
    assert list(token_ids) == [*tokenizer.encode("Housework.").ids, 1]


def test_counts_tokens_for_edge_case_long_and_duplicate_rows(
    spark, draw, tokenizer_path
):
    docs = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "twin"),
        (9, "twin"),
        (9, "twin"),
    ]
    docs += [(10, corpus.random_text(draw, 1_000) * 200), (11, "x" * 5_000)]
    df = corpus.with_clashing_columns(corpus.make_documents_df(spark, docs))

    result = count_tokens(df.withColumn("n_tokens", df.text), tokenizer_path).toArrow()

    doc_ids, texts = zip(*docs)
    counts = map(len, corpus.reference_token_ids(texts))
    assert corpus.to_sorted_tuples(result, "doc_id", "n_tokens") == sort_rows(
        zip(doc_ids, counts)
    )
    corpus.assert_columns_pass_through(result)


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert rows(count_tokens(corpus.make_documents_df(spark, []), tokenizer_path)) == []


def test_job_counts_tokens_without_a_shuffle(spark, sample):
    docs = corpus.read_sample_documents(sample)
    result = queries.token_counts(spark, sample)
    encoded = corpus.reference_token_ids(text for _, text in docs)
    assert rows(result) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in zip(docs, encoded)
    ]
    assert "Exchange" not in executed_plan(result)
