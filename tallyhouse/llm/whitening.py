"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Spark makes one pass for the mean and one for the covariance, centring the vectors before they are
multiplied. Each task emits one upper-triangular matrix of partial sums, regardless of its row
count. The driver holds only that matrix, whose size depends on the dimension, not the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, forall, lit, posexplode

from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.spectrum import leading_eigenpairs


@dataclass(frozen=True)
class Moments:
    """The count, sums, mean and population covariance (divisor `count`) of a set of vectors.

    Sums of integer vectors are exact.
    """

    count: int
    sums: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components (columns of `axes`) and their `variances` in descending order."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(
    df: DataFrame, components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to `components` principal components on all rows of a numeric array column.

    Vectors that are null or contain a null or non-finite element are ignored. Duplicate rows each
    count. Vectors shorter than the longest, including empty ones, are padded with the mean.
    Zero-variance directions cannot be scaled and are dropped, so empty or constant input yields no
    components. Components with equal variance form an arbitrary orthogonal basis.
    """
    moments = compute_moments(df, column)
    return WhiteningModel(moments, *leading_eigenpairs(moments.covariance, components))


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Keep rows with a valid vector and add `whitened`, its scaled projection on each component.

    An existing `whitened` column is overwritten, and other columns pass through, null or not.
    Dimensions not seen during fitting are ignored. Empty input produces empty output.
    """
    mean = model.moments.mean
    scaled_axes = model.axes / np.sqrt(model.variances)

    def project(batch: pa.Array) -> pa.Array:
        projected = _center_vectors(batch, mean) @ scaled_axes
        return to_list_array(
            projected.ravel(), np.arange(len(batch) + 1) * projected.shape[1]
        )

    truncated = F.slice(column, 1, len(mean))
    whitened = arrow_udf(project, "array<double>")(truncated)
    return df.filter(is_valid_vector(column)).withColumn("whitened", whitened)


def identity_error(whitened_df: DataFrame) -> float:
    """Return the max absolute deviation of the `whitened` covariance from identity; 0 if empty."""
    covariance = compute_moments(whitened_df, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def is_valid_vector(column: str) -> Column:
    """Return whether a vector is non-null and all its elements are finite numbers."""
    return forall(column, lambda x: F.abs(x.cast("double")) < math.inf)


def compute_moments(df: DataFrame, column: str) -> Moments:
    """Compute the count, sums, mean and covariance of the valid vectors in a column."""
    df = df.filter(is_valid_vector(column)).select(column)
    # Prepend a 1 so that position 0 counts all vectors, including empty ones.
    exploded_df = df.select(posexplode(array_prepend(column, lit(1))))
    totals = (
        exploded_df.groupBy("pos")
        .agg(F.count("*"), F.sum("col"))
        .toArrow()
        .sort_by("pos")
    )
    _, counts, sums = (values.to_numpy() for values in totals.columns)
    count = int(counts[:1].sum())
    mean = sums[1:] / counts[1:]
    return Moments(
        count, sums[1:], mean, _compute_scatter_matrix(df, mean) / max(count, 1)
    )


def _compute_scatter_matrix(df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors."""
    dim = len(mean)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in batches:
            centred = _center_vectors(batch[0], mean)
            scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.flat[flat_indices]}
        )

    partial_sums = df.mapInArrow(compute_partial_sums, "cell long, product double")
    flat_indices, products = (
        partial_sums.groupBy("cell").sum("product").toArrow().columns
    )
    upper_triangle = np.zeros((dim, dim))
    upper_triangle.flat[flat_indices.to_numpy()] = products.to_numpy()
    return upper_triangle + np.triu(upper_triangle, 1).T


def _center_vectors(vectors: pa.ListArray, mean: np.ndarray) -> np.ndarray:
    matrix = np.tile(mean, (len(vectors), 1))
    is_present = np.arange(len(mean)) < vectors.value_lengths().to_numpy()[:, None]
    matrix[is_present] = vectors.flatten().to_numpy()
    return matrix - mean
