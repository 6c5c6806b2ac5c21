"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorisation of a shifted
matrix equals the number of eigenvalues above the shift. Bisection on that count isolates an
eigenvalue, Rayleigh quotient iteration converges to it cubically, and two more counts verify its
index.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Enough iterations for bisection alone to reach full double precision.
_MAX_ITERATIONS = 200


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix whose entries are at most about 1.

    The matrix is first tridiagonalised with Householder reflections. This preserves its inertia at
    every shift and makes LDL^T without pivoting both stable and linear-time.
    """

    def __init__(self, matrix: np.ndarray):
        reduced = matrix.copy()
        for column in range(len(matrix) - 2):
            subcolumn = reduced[column + 1 :, column]
            submatrix = reduced[column + 1 :, column + 1 :]
            if (norm := np.linalg.norm(subcolumn)) > _EPSILON**2:
                reflector = subcolumn.copy()
                reflector[0] += np.copysign(norm, subcolumn[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= 2 * (
                    np.outer(reflector, update) + np.outer(update, reflector)
                )
                subcolumn[0] = norm
        self._diagonal = reduced.diagonal().tolist()
        self._couplings = [0.0, *(reduced.diagonal(-1) ** 2).tolist()]

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above `shift` by counting the positive entries of D."""
        num_positive, pivot = 0, 1.0
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._couplings):
            pivot = diagonal - shift - off_diagonal_sq / pivot
            if abs(pivot) < _EPSILON**2:
                pivot = -(_EPSILON**2)
            num_positive += pivot > 0
        return num_positive


def leading_eigenpairs(
    covariance: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_pairs` eigenvalues in descending order, and unit eigenvectors as columns.

    Numerically zero eigenvalues are omitted. Repeated eigenvalues get orthogonal eigenvectors.
    The largest-magnitude entry of each eigenvector is positive.
    """
    dim, trace = len(covariance), np.trace(covariance)
    eigenvalues, eigenvectors = [], np.empty((dim, 0))
    if trace > 0:
        matrix = covariance / trace
        tolerance = 8 * dim * _EPSILON
        counter = EigenvalueCounter(matrix)
        for index in range(1, min(max_pairs, counter.count_above(4 * tolerance)) + 1):
            value, vector = _next_eigenpair(matrix, counter, eigenvectors, tolerance)
            num_above, num_at_or_above = (
                counter.count_above(value + factor * tolerance) for factor in (2, -2)
            )
            if not num_above < index <= num_at_or_above:
                raise ArithmeticError(
                    f"Eigenvalue {index} turned out to be number {num_above + 1}."
                )
            eigenvalues.append(value * trace)
            eigenvectors = np.column_stack(
                [eigenvectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.array(eigenvalues), eigenvectors


def _next_eigenpair(
    matrix: np.ndarray,
    counter: EigenvalueCounter,
    eigenvectors: np.ndarray,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Find the next eigenpair by Rayleigh quotient iteration, bisecting its bracket each step."""
    index, low, high = eigenvectors.shape[1] + 1, 0.0, 2.0

    def bisect() -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (
            (midpoint, high)
            if counter.count_above(midpoint) >= index
            else (low, midpoint)
        )

    while (
        counter.count_above(low) - counter.count_above(high) > 1
        and high - low > tolerance / 8
    ):
        low, high = bisect()

    vector = np.random.default_rng(index).normal(size=len(matrix))
    value = np.inf
    was_converged = False
    for _ in range(_MAX_ITERATIONS):
        # A Rayleigh quotient outside the bracket is converging to a different eigenvalue.
        shift = (
            value if low - tolerance <= value <= high + tolerance else (low + high) / 2
        )
        vector = _solve_shifted(matrix, shift, vector)
        for _ in range(2):
            vector -= eigenvectors @ (eigenvectors.T @ vector)
            vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        residual = np.linalg.norm(matrix @ vector - value * vector)
        is_converged = (
            residual <= tolerance and low - tolerance <= value <= high + tolerance
        )
        if is_converged and was_converged:
            return value, vector
        (low, high), was_converged = bisect(), is_converged
    raise ArithmeticError(f"Eigenvalue {index} did not converge.")


def _solve_shifted(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    """Solve the shifted linear system, perturbing the shift if it is exactly an eigenvalue."""
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return _solve_shifted(matrix, shift + _EPSILON, vector)
