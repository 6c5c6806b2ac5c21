"""Tests for spectrum slicing and whitening against a dense eigensolver and exact integer math."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.spectrum import EigenvalueCounter, leading_eigenpairs
from tallyhouse.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm import corpus
from tests.support import make_df, rows

SPECTRA = {
    "spread": np.linspace(1, 2, 64),
    "graded": 10.0 ** -np.arange(10),
    "tied": [5, 5, 5, 3, 3, 1, 1, 1, 1, 1],
    "nearly tied": [1 + n * 1e-15 for n in range(6)]
    + [0.5 + n * 1e-13 for n in range(6)],
    "all equal": [7] * 12,
    "low rank": [4, 2, 0, 0, 0, 0],
    "single": [3],
}


def make_embeddings_df(spark, records):
    return make_df(spark, "vec_id long, embedding array<float>", records)


def make_symmetric_matrix(eigenvalues, seed):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )[0]
    matrix = basis * np.asarray(eigenvalues, float) @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_sorted_and_accurate_to_double_precision(name):
    expected = np.array(
        [value for value in sorted(SPECTRA[name], reverse=True)[:8] if value]
    )
    diagonal = np.diag(SPECTRA[name]).astype(float)
    for matrix in [
        diagonal,
        *(make_symmetric_matrix(SPECTRA[name], seed) for seed in range(20)),
    ]:
        values, vectors = leading_eigenpairs(matrix, 8)
        assert_allclose(values, expected, rtol=0, atol=1e-12)
        assert_allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-12)
        assert_allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-14)


def test_inertia_counts_handle_zero_pivot():
    counter = EigenvalueCounter(
        np.array([[0.5, 0.25, 0], [0.25, 0.5, 0], [0, 0, 0.125]])
    )
    assert [counter.count_above(shift) for shift in (0, 0.2, 0.5, 0.8)] == [3, 2, 1, 0]


def test_large_mean_does_not_reduce_precision(spark):
    points = np.random.default_rng(1).normal(size=(300, 5)) * [5, 4, 3, 2, 1] + 1e9
    input_df = make_df(
        spark, "embedding array<double>", zip(points.tolist())
    ).repartition(7)

    whitening = fit_whitening(input_df, 3)

    expected = np.linalg.eigvalsh(np.cov((points - 1e9).T, bias=True))[::-1]
    assert_allclose(whitening.variances, expected[:3], rtol=1e-11)
    assert identity_error(whiten(input_df, whitening)) < 1e-11


def test_drops_invalid_embeddings_and_handles_edge_cases(spark):
    invalid_rows = [(1, None), (2, [1, None]), (3, [math.nan, 0]), (4, [0, -math.inf])]
    valid_rows = [
        (5, [2, 0]),
        (5, [2, 0]),
        (None, [-4, 0]),
        (6, [0]),
        (7, []),
        (8, [0, 0]),
    ]
    input_df = corpus.with_clashing_columns(
        make_embeddings_df(spark, invalid_rows + valid_rows)
    )
    input_df = input_df.withColumns(
        dict.fromkeys(["whitened", "pos", "col"], lit("mine"))
    )

    whitening = fit_whitening(input_df, 8)
    result = whiten(input_df, whitening).toArrow()

    assert whitening.moments.count == 6 and whitening.explained.tolist() == [1]
    assert corpus.to_sorted_tuples(result, "vec_id", "whitened") == [
        (5, [1]),
        (5, [1]),
        (6, [0]),
        (7, [0]),
        (8, [0]),
        (None, [-2]),
    ]
    corpus.assert_columns_pass_through(result)


@pytest.mark.parametrize(
    "given", [[], [(1, None)], [(1, [])], [(1, [1, 2]), (2, [1, 2])]]
)
def test_zero_variance_returns_no_components(spark, tmp_path, given):
    make_embeddings_df(spark, given).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert rows(queries.whitened_embeddings(spark, str(tmp_path))) == []


def test_deviation_overflow_returns_null_and_keeps_row(spark, tmp_path):
    records = [(1, [-3e6]), (2, [0]), (3, [3e6])]
    make_embeddings_df(spark, records).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.whitened_embeddings(spark, str(tmp_path))
    assert rows(result, "vec_id", "deviation") == [(1, None), (2, 0), (3, None)]


def test_job_matches_dense_eigensolver(spark, sample):
    source = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(1024 * np.array(source["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    leading = values[:-9:-1]
    expected = (x - x.mean(axis=0)) @ vectors[:, :-9:-1] / np.sqrt(leading)

    result = (
        queries.whitened_embeddings(spark, sample)
        .orderBy("vec_id", "component")
        .toArrow()
    )

    actual = {
        name: result[name].to_numpy().reshape(-1, 8) for name in result.column_names
    }
    assert (actual["vec_id"].T == source["vec_id"].to_numpy()).all()
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert_allclose(actual["whitened"], expected * signs, rtol=0, atol=1e-10)
    assert_allclose(actual["explained"], [leading / values.sum()] * len(x), rtol=1e-12)
    assert actual["identity_error"].max() < 1e-12
