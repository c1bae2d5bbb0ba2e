"""Compute the leading eigenpairs of a covariance matrix (Golub and Van Loan, Matrix Computations, 8.3 and 8.4).

Householder reflections tridiagonalize the matrix, Sturm sequence bisection finds only the requested eigenvalues,
and inverse iteration finds their eigenvectors. The matrix size depends on the dimension, not the number of vectors.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvalues this close, relative to the largest, need their eigenvectors reorthogonalized during inverse iteration.
_CLUSTER_GAP = 1e-3
_ITERATIONS = 4


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Tridiagonalize a symmetric matrix, returning the diagonal, the off-diagonal and the unit Householder vectors.

    Householder vector k acts on the coordinates after k. It is zero if the column had no entries to eliminate.
    """
    work, reflectors = matrix.astype(float), []
    for k in range(len(work) - 2):
        column = work[k + 1 :, k]
        submatrix = work[k + 1 :, k + 1 :]
        reflector = np.zeros(len(column))
        if column[1:].any():
            scale = np.abs(column).max()
            reflector = column / scale
            signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
            reflector[0] += signed_norm
            reflector /= np.linalg.norm(reflector)
            update = submatrix @ reflector
            update -= (reflector @ update) * reflector
            submatrix -= (
                2
                * np.column_stack([reflector, update])
                @ np.vstack([update, reflector])
            )
            column[0] = -signed_norm * scale
        reflectors.append(reflector)
    return work.diagonal().copy(), work.diagonal(-1).copy(), reflectors


def count_eigenvalues_below(
    diagonal: np.ndarray, off_diagonal: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each limit, as the number of negative terms in its Sturm sequence."""
    min_pivot = np.finfo(float).tiny * max(1.0, (off_diagonal**2).max(initial=0))
    pivots = np.ones(len(limits))
    counts = np.zeros(len(limits), int)
    for diag_entry, off_diag_squared in zip(diagonal, [0.0, *off_diagonal**2]):
        pivots = diag_entry - limits - off_diag_squared / pivots
        pivots[np.abs(pivots) < min_pivot] = min_pivot
        counts += pivots < 0
    return counts


def _spectral_radius_bound(diagonal: np.ndarray, off_diagonal: np.ndarray) -> float:
    """Return an upper bound on the absolute value of every eigenvalue."""
    return np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)


def bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, k: int
) -> np.ndarray:
    """Find the ``k`` largest eigenvalues of a tridiagonal matrix, in descending order, by vectorized bisection."""
    n_smaller = len(diagonal) - 1 - np.arange(k)
    bound = 2 * _spectral_radius_bound(diagonal, off_diagonal)
    low, high = np.full(k, -bound), np.full(k, bound)
    while (
        high - low > _EPSILON * (np.abs(low) + np.abs(high) + _EPSILON * bound)
    ).any():
        middle = (low + high) / 2
        too_high = count_eigenvalues_below(diagonal, off_diagonal, middle) > n_smaller
        low = np.where(too_high, low, middle)
        high = np.where(too_high, middle, high)
    return (low + high) / 2


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system using partial pivoting. Tiny pivots are clamped to ``min_pivot``."""

    def clamp_pivot(row: list[float]) -> list[float]:
        return row if abs(row[0]) >= min_pivot else [min_pivot, *row[1:]]

    # Each row holds three coefficients, starting at the column being eliminated, followed by its right-hand side.
    diag = diagonal.tolist()
    off_diag = [*off_diagonal.tolist(), 0.0]
    rhs_values = rhs.tolist()
    upper, row = [], [diag[0], off_diag[0], 0.0, rhs_values[0]]
    for next_row in map(list, zip(off_diag, diag[1:], off_diag[1:], rhs_values[1:])):
        row, next_row = (
            (next_row, row) if abs(next_row[0]) > abs(row[0]) else (row, next_row)
        )
        upper.append(pivot := clamp_pivot(row))
        factor = next_row[0] / pivot[0]
        row = [
            next_row[1] - factor * pivot[1],
            next_row[2] - factor * pivot[2],
            0.0,
            next_row[3] - factor * pivot[3],
        ]
    solution = [0.0, 0.0]
    for pivot, superdiag1, superdiag2, rhs_value in reversed(
        [*upper, clamp_pivot(row)]
    ):
        solution.append(
            (rhs_value - superdiag1 * solution[-1] - superdiag2 * solution[-2]) / pivot
        )
    return np.array(solution[:1:-1])


def inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Compute one unit eigenvector per row for the ``eigenvalues`` (in descending order) of a tridiagonal matrix.

    After each iteration the vector is reorthogonalized against the earlier vectors in its cluster, so close or
    repeated eigenvalues get an orthonormal basis of their invariant subspace.
    """
    norm = _spectral_radius_bound(diagonal, off_diagonal)
    rng = np.random.default_rng(0)
    vectors = np.zeros((len(eigenvalues), len(diagonal)))
    cluster_start = 0
    shift = np.inf
    for index, eigenvalue in enumerate(eigenvalues):
        if shift - eigenvalue > _CLUSTER_GAP * norm:
            cluster_start = index
        # Perturb repeated shifts: an identical shift would favour the eigenvector that was already found.
        shift = min(eigenvalue, shift - 10 * _EPSILON * norm)
        cluster = vectors[cluster_start:index]
        vector = rng.uniform(-1, 1, len(diagonal))
        for _ in range(_ITERATIONS):
            vector = _solve_tridiagonal(
                diagonal - shift, off_diagonal, vector, _EPSILON * norm
            )
            for _ in range(2):
                vector -= (cluster @ vector) @ cluster
                vector /= np.linalg.norm(vector)
        vectors[index] = vector
    return vectors


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a covariance matrix, descending, and their unit eigenvectors as rows.

    Numerically zero eigenvalues are dropped. Each vector is signed so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, off_diagonal, reflectors = tridiagonalize(matrix / scale)
    eigenvalues = bisect_eigenvalues(diagonal, off_diagonal, min(k, len(matrix)))
    eigenvalues = eigenvalues[
        eigenvalues > 16 * len(matrix) * _EPSILON * eigenvalues[0]
    ]
    vectors = inverse_iteration(diagonal, off_diagonal, eigenvalues)
    for reflector in reversed(reflectors):
        tail = vectors[:, -len(reflector) :]
        tail -= 2 * np.outer(tail @ reflector, reflector)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return eigenvalues * scale, vectors * np.sign(largest_entries)
