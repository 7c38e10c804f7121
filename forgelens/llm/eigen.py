"""Compute the leading eigenpairs of a symmetric matrix (Golub and Van Loan, "Matrix Computations", chapter 8).

Householder reflections reduce the matrix to tridiagonal form. Bisection on Sturm counts then isolates only the
requested eigenvalues, and inverse iteration computes their eigenvectors, each in time linear in the matrix size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# Eigenvalue gap, relative to the matrix norm, below which inverse iteration needs explicit reorthogonalization.
CLUSTER_GAP = 1e-3

_BISECTIONS = 110
_ITERATIONS = 5


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its diagonal and its off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift from the negative pivots of the shifted matrix (Sturm count)."""
        min_pivot = np.sqrt(np.finfo(np.float64).tiny)
        counts = np.zeros(len(shifts), np.int64)
        pivots = np.ones(len(shifts))
        for diag, off_diag_sq in zip(self.diagonal, np.append(0, self.beside) ** 2):
            pivots = diag - shifts - off_diag_sq / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots < 0
        return counts

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted, nearly singular system with partial pivoting, clamping pivot magnitudes to at least EPSILON."""
        diagonal = (self.diagonal - shift).tolist()
        off_diagonal = [*self.beside.tolist(), 0.0]
        rhs = rhs.tolist()
        pivot_rows = []
        row = (diagonal[0], off_diagonal[0], 0.0, rhs[0])
        for next_row in zip(off_diagonal, diagonal[1:], off_diagonal[1:], rhs[1:]):
            upper, lower = (
                (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
            )
            factor = lower[0] / upper[0] if upper[0] else 0.0
            pivot_rows.append(upper)
            row = (
                lower[1] - factor * upper[1],
                lower[2] - factor * upper[2],
                0.0,
                lower[3] - factor * upper[3],
            )
        solution = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, value in [row, *reversed(pivot_rows)]:
            pivot = pivot if abs(pivot) >= EPSILON else np.copysign(EPSILON, pivot)
            solution.append(
                (value - superdiag1 * solution[-1] - superdiag2 * solution[-2]) / pivot
            )
        return np.array(solution[:1:-1])


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis.
    """
    scale = np.abs(matrix).sum(axis=1).max(initial=0) or 1.0
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = _largest_eigenvalues(tridiagonal, min(count, len(matrix)))
    eigenvectors = _compute_eigenvectors(tridiagonal, eigenvalues)
    for reflector in reversed(reflectors):
        trailing_rows = eigenvectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    signs = [np.sign(max(vector, key=abs)) for vector in eigenvectors.T]
    return eigenvalues * scale, eigenvectors * signs


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors, of decreasing length, that produce it."""
    work = np.array(matrix, np.float64)
    reflectors = []
    for k in range(1, len(work) - 1):
        column, submatrix = work[k:, k - 1], work[k:, k:]
        if np.linalg.norm(column[1:]) <= EPSILON**2:
            continue
        alpha = -np.copysign(np.linalg.norm(column), column[0])
        reflector = np.append(column[0] - alpha, column[1:])
        reflector /= np.linalg.norm(reflector)
        product = 2 * submatrix @ reflector
        update = np.outer(reflector, product - (reflector @ product) * reflector)
        submatrix -= update + update.T
        column[0] = alpha
        reflectors.append(reflector)
    return Tridiagonal(np.diag(work), np.diag(work, -1)), reflectors


def _largest_eigenvalues(matrix: Tridiagonal, count: int) -> np.ndarray:
    """Find the ``count`` largest eigenvalues by vectorized bisection. The matrix must be scaled so they lie in [-1, 1]."""
    ranks = len(matrix.diagonal) - 1 - np.arange(count)
    low = np.full(count, -2.0)
    high = np.full(count, 2.0)
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        if np.all((middle == low) | (middle == high)):
            break
        is_above = matrix.count_below(middle) > ranks
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return (low + high) / 2


def _compute_eigenvectors(matrix: Tridiagonal, eigenvalues: np.ndarray) -> np.ndarray:
    """Run inverse iteration from seeded random vectors, orthogonalizing each step against the cluster's earlier vectors."""
    eigenvectors = np.random.default_rng(0).standard_normal(
        (len(matrix.diagonal), len(eigenvalues))
    )
    cluster_start = 0
    for i, eigenvalue in enumerate(eigenvalues):
        if i and eigenvalues[i - 1] - eigenvalue > CLUSTER_GAP:
            cluster_start = i
        vector = eigenvectors[:, i]
        cluster = eigenvectors[:, cluster_start:i]
        for _ in range(_ITERATIONS):
            # Perturb the shift so that all directions in a repeated eigenvalue's eigenspace are amplified equally.
            vector = matrix.solve(eigenvalue + 16 * EPSILON, vector)
            # Orthogonalize twice: the first pass leaves rounding errors proportional to the component it removed.
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        eigenvectors[:, i] = vector
    return eigenvectors
