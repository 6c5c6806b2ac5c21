"""Tests for the line-level quality model: inference, gradients, and held-out accuracy."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import when

from tallyhouse.llm import chain_crf, queries
from tallyhouse.llm.line_features import FEATURES, extract_line_features
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tests.llm import corpus
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id long, quality int"


def sentence(draw):
    return f"{corpus.random_text(draw, 20).capitalize()}."


def junk(draw):
    """Give a line that is deliberately corrupted for the test."""
    return corpus.random_text(draw, 12).upper().replace(" ", "$$$ ")


def brute_force_marginals(emissions, coupling):
    labellings = np.array(list(itertools.product([0, 1], repeat=len(emissions))))
    weights = np.exp(
        labellings @ emissions + coupling * (np.diff(labellings) == 0).sum(axis=1)
    )
    return weights @ labellings / weights.sum()


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force(coupling):
    chains = [
        np.random.default_rng(size).normal(0, 2, size) for size in (3, 0, 1, 7, 2)
    ]
    sizes = np.array(list(map(len, chains)))
    actual = chain_crf.forward_backward(np.concatenate(chains), coupling, sizes)
    expected = [brute_force_marginals(chain, coupling) for chain in chains]
    assert actual == pytest.approx(np.concatenate(expected))


def test_gradients_match_finite_differences(draw):
    lines = extract_line_features(
        pa.array([f"{sentence(draw)}\n{junk(draw)}\nEnd.", junk(draw)])
    )
    parameters = np.random.default_rng(0).normal(0, 0.2, 4 + 3 * len(FEATURES))
    model = chain_crf.ChainCrfModel(0.0, 1.0, parameters)

    def compute_scores(delta):
        perturbed_model = model._replace(parameters=parameters + delta)
        return chain_crf.document_scores(perturbed_model.marginals(lines), lines)

    expected = [
        (compute_scores(step) - compute_scores(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    actual = chain_crf.score_gradients(model.inputs(lines), parameters, lines)
    assert actual.T == pytest.approx(np.array(expected), abs=1e-6)


def test_line_features_are_correct_and_independent_of_preceding_texts(draw):
    text = "Go go go go go 42#\n\n  Ünique end.  "
    lines = extract_line_features(pa.array([text]))
    first_line = dict(zip(FEATURES, lines.features[0]))
    assert (lines.number.tolist(), lines.length.tolist()) == ([0, 2], [18, 11])
    assert (first_line["digit_share"], first_line["symbol_share"]) == (2 / 18, 1 / 18)
    assert (first_line["stutter_share"], first_line["repeated_phrase_share"]) == (
        3 / 6,
        2 / 6,
    )
    assert (
        extract_line_features(pa.array([text, "", "Go", text])).features[-2:]
        == lines.features
    ).all()


def test_labels_lines_and_scores_edge_case_rows(spark, draw):
    train_docs = [
        (n, "\n".join((junk, sentence)[n % 2](draw) for _ in range(3)))
        for n in range(80)
    ]
    labels = [(n, n % 2) for n in [*range(80), 1, 1]] + [
        (None, 0),
        (3, None),
        (80, 1),
        (999, 0),
    ]
    train_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, [*train_docs, train_docs[0], (80, None)])
    )
    model = fit_quality_model(
        train_df, make_df(spark, LABELS_SCHEMA, labels), max_documents=60
    )
    mixed_text = "\n".join(
        [*(sentence(draw) for _ in range(4)), "", *(junk(draw) for _ in range(4))]
    )
    long_text = "\n".join(sentence(draw) for _ in range(12_000))
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, mixed_text),
        (5, mixed_text),
        (None, mixed_text),
    ]

    scored_df = score_quality(
        corpus.with_clashing_columns(corpus.make_documents_df(spark, docs)), model
    )

    actual = corpus.to_sorted_tuples(
        table := scored_df.toArrow(), "doc_id", "score", "bad_lines"
    )
    assert [row[1:] for row in actual] == [
        *[(0.0, [])] * 3,
        (pytest.approx(1, abs=0.1), []),
        *[
            (
                pytest.approx(mixed_text.index("\n\n") / len(mixed_text), abs=0.1),
                [5, 6, 7, 8],
            )
        ]
        * 3,
    ]
    corpus.assert_columns_pass_through(table)


def test_duplicate_rows_do_not_skew_training_sample(spark, draw):
    train_docs = [(n, (junk, sentence)[n % 2](draw)) for n in range(20)]
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(20)])
    baseline_model, model_with_duplicates = (
        fit_quality_model(
            corpus.make_documents_df(spark, docs), labels_df, max_documents=20
        )
        for docs in (train_docs, train_docs + [train_docs[4]] * 100)
    )
    assert model_with_duplicates.parameters == pytest.approx(baseline_model.parameters)


def test_model_fit_without_labels_accepts_every_text(spark, draw):
    docs_df = corpus.make_documents_df(spark, [(1, junk(draw))])
    model = fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert score_quality(docs_df, model).first().score > queries.MIN_QUALITY
    assert rows(score_quality(docs_df.limit(0), model)) == []


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, sample, tmp_path):
    labels_df = queries.read_table(spark, sample, "labels")
    flipped_quality = when(queries.is_held_out(), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")

    scores_df = queries.quality_scores(spark, sample)

    held_out_rows = rows(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in held_out_rows
                    if quality == label
                ]
            )
            > 0.95
        )
    assert rows(scores_df) == rows(queries.quality_scores(spark, str(tmp_path)))
