"""NumPy kernels that operate on an Arrow batch of dense vectors or a (width, width) aggregate matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Eigenvalues up to this fraction of the largest are rounding error. Equivalent to 1e-6 for singular values.
EIGENVALUE_TOLERANCE = 1e-12

# Squared norms outside this range may have overflowed or lost precision to underflow.
_SAFE_SQUARED_NORM_RANGE = (1e-280, 1e280)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """View a column of valid vectors as a matrix with one row per vector."""
    values = pc.list_flatten(vectors)
    if vectors.null_count or values.null_count or len(values) != len(vectors) * width:
        raise ValueError(
            f"Expected vectors of {width} numbers; filter the rows with is_valid() first"
        )
    return np.asarray(values.to_numpy(), dtype=np.float64).reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return split_into_lists(pa.array(matrix.ravel()), *matrix.shape)


def split_into_lists(values: pa.Array, n_lists: int, length: int) -> pa.ListArray:
    """Split a flat Arrow array into lists of equal length."""
    return pa.ListArray.from_arrays(
        np.arange(n_lists + 1, dtype=np.int32) * length, values
    )


def pad_with_zeros(values: np.ndarray, count: int) -> list[float]:
    """Truncate or zero-pad ``values`` to exactly ``count`` elements."""
    return values[:count].tolist() + [0.0] * (count - len(values))


def squared_lengths(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def unit_length(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, handling the full range of finite doubles. Zero rows are left unchanged."""
    squared_norms = squared_lengths(rows)
    needs_rescale = (squared_norms < _SAFE_SQUARED_NORM_RANGE[0]) | (
        squared_norms > _SAFE_SQUARED_NORM_RANGE[1]
    )
    if needs_rescale.any():
        rows = rows.copy()
        max_abs = np.abs(rows[needs_rescale]).max(axis=1, keepdims=True)
        rows[needs_rescale] /= np.where(max_abs > 0, max_abs, 1.0)
        squared_norms[needs_rescale] = np.maximum(
            squared_lengths(rows[needs_rescale]), 1.0
        )
    return rows / np.sqrt(squared_norms)[:, None]


def project_onto_basis(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute each row's dot products with the rows of ``basis``, either shared (k, m) or per row (n, k, m).

    Rows are multiplied individually. In a blocked matrix product, rounding depends on a row's position in
    the block, so identical vectors could get different scores.
    """
    return (basis @ rows[:, :, None])[:, :, 0]


def compute_residuals(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return each row minus its projection onto an orthonormal basis."""
    projections = (project_onto_basis(rows, basis)[:, None, :] @ basis)[:, 0, :]
    return np.subtract(rows, projections, out=projections)


def distances(unit_rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute each unit row's distance from the span of an orthonormal basis. Accurate even near zero."""
    return np.minimum(
        np.sqrt(squared_lengths(compute_residuals(unit_rows, basis))), 1.0
    )


def top_eigenpairs(
    symmetric_matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` nonzero eigenvalues, largest first, and their unit eigenvectors as rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return canonical(eigenvalues[::-1][:count], eigenvectors.T[::-1][:count])


def canonical(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop numerically zero eigenpairs and flip signs so each vector's largest-magnitude entry is positive."""
    nonzero = eigenvalues > EIGENVALUE_TOLERANCE * eigenvalues.max(initial=0.0)
    eigenvalues = eigenvalues[nonzero]
    eigenvectors = eigenvectors[nonzero]
    dominant_entries = eigenvectors[
        np.arange(len(eigenvectors)), np.abs(eigenvectors).argmax(axis=1)
    ]
    # Adding 0.0 normalizes any -0.0 produced by the sign flip.
    return (
        eigenvalues,
        np.ascontiguousarray(eigenvectors * np.sign(dominant_entries)[:, None]) + 0.0,
    )


def orthonormal_basis(rows: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the row space, or the input itself if it is already orthonormal."""
    if np.abs(rows @ rows.T - np.eye(len(rows))).max(initial=0.0) < 1e-13:
        return rows
    _, singular_values, right_vectors = np.linalg.svd(
        unit_length(rows), full_matrices=False
    )
    return right_vectors[singular_values > 1e-12 * singular_values[0]]
