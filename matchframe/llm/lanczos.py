"""Top singular vectors of a tall matrix X, computed by Golub-Kahan-Lanczos bidiagonalisation.

Each iteration computes a left vector u from Xv and the next right vector v from X^T u, and
reorthogonalises both against all previous vectors (Golub and Kahan, "Calculating the Singular Values
and Pseudo-Inverse of a Matrix", 1965). The SVD of the small bidiagonal matrix of their norms gives the result.

Left vectors have one entry per row and are never materialised. Instead, X is augmented with the rows of
a scaled identity matrix. This preserves the right singular vectors, shifts every squared singular value
by a known amount, and keeps the matrix well conditioned. The trailing entries of a left vector then give
a coefficient vector w, and its other entries are Xw. Each task can therefore recompute its partition of
u and holds no state that could be lost.
"""

from collections.abc import Callable

import numpy as np

# Maps a right vector v and a coefficient vector w to (||u||^2, X^T u), where u = Xv - Xw.
MatVecProducts = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

_TOLERANCE = 1e-14


def leading_singular_pairs(
    matvec: MatVecProducts, num_cols: int, sum_of_squares: float, k: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` squared singular values in descending order, and their right vectors as rows.

    `sum_of_squares` is the squared Frobenius norm of X and must be positive. A single Lanczos run finds
    only one vector per repeated value, so the search restarts with deflation until no larger value can remain.
    """
    rng = np.random.default_rng(seed)
    eigenvalues = np.empty(0)
    vectors = np.empty((0, num_cols))
    while len(eigenvalues) < num_cols:
        num_missing = max(k - len(eigenvalues), 1)
        new_eigenvalues, new_vectors = _bidiagonalise(
            matvec,
            rng.normal(size=num_cols),
            vectors,
            sum_of_squares / num_cols,
            num_missing,
        )
        eigenvalues = np.concatenate([eigenvalues, new_eigenvalues])
        vectors = np.vstack([vectors, new_vectors])
        max_remaining = min(new_eigenvalues[0], sum_of_squares - eigenvalues.sum())
        if (
            np.count_nonzero(eigenvalues >= max_remaining - _TOLERANCE * sum_of_squares)
            >= k
            or max_remaining <= _TOLERANCE * sum_of_squares
        ):
            break
    top_indices = np.argsort(-eigenvalues, kind="stable")[:k]
    return eigenvalues[top_indices], vectors[top_indices]


def _bidiagonalise(
    matvec: MatVecProducts,
    start: np.ndarray,
    locked_vectors: np.ndarray,
    shift: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Bidiagonalise in the orthogonal complement of `locked_vectors` and return the converged pairs."""
    subspace_dim = len(start) - len(locked_vectors)
    start = _orthogonalise(start, locked_vectors)
    right_basis = start[None] / np.linalg.norm(start)
    # One row per left vector: its coefficients, and its image under the transposed matrix.
    left_coeffs = images = np.empty((0, len(start)))
    diagonal = []
    superdiagonal = []
    correction = np.zeros_like(start)
    while True:
        squared_norm, image = matvec(right_basis[-1], correction)
        coeffs = right_basis[-1] - correction
        squared_norm = squared_norm + shift * coeffs @ coeffs
        image = image + shift * coeffs
        projections = left_coeffs @ image
        diagonal.append(np.sqrt(squared_norm - projections @ projections))
        left_coeffs = np.vstack(
            [left_coeffs, (coeffs - projections @ left_coeffs) / diagonal[-1]]
        )
        images = np.vstack([images, (image - projections @ images) / diagonal[-1]])

        residual = _orthogonalise(
            images[-1] - diagonal[-1] * right_basis[-1],
            np.vstack([locked_vectors, right_basis]),
        )
        residual_norm = (
            np.linalg.norm(residual) if len(right_basis) < subspace_dim else 0.0
        )
        u, singular_values, vt = np.linalg.svd(
            np.diag(diagonal) + np.diag(superdiagonal, 1)
        )
        has_converged = residual_norm * np.abs(u[-1]) <= _TOLERANCE * singular_values[0]
        # Once the basis spans over half of the subspace, finishing takes fewer iterations than a restart.
        if has_converged.all() or (
            has_converged[:k].all() and 2 * len(right_basis) <= subspace_dim
        ):
            return (
                singular_values[has_converged] ** 2 - shift,
                vt[has_converged] @ right_basis,
            )
        superdiagonal.append(residual_norm)
        right_basis = np.vstack([right_basis, residual / residual_norm])
        correction = residual_norm * left_coeffs[-1]


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise `vector` against `basis`, applying Gram-Schmidt twice to correct for rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
