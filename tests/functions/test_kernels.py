import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from offspan.functions import kernels
from offspan.functions.sparse import SparseRows

FINITE = st.floats(allow_nan=False, allow_infinity=False)
BASIS = np.ascontiguousarray(
    np.linalg.qr(np.random.default_rng(1).normal(size=(7, 3))).Q.T
)


def as_sparse(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        np.bincount(rows, minlength=len(matrix)),
        columns,
        matrix[rows, columns],
        matrix.shape[1],
    )


@settings(deadline=None)
@given(arrays(float, (4, 7), elements=FINITE))
def test_finite_vectors_are_normalized_and_score_between_0_and_1(rows):
    unit_rows = kernels.unit_length(rows)
    np.testing.assert_allclose(
        np.linalg.norm(unit_rows, axis=1), rows.any(axis=1), atol=1e-15
    )
    np.testing.assert_allclose(
        as_sparse(rows).unit_length() @ np.eye(7), unit_rows, atol=1e-15
    )
    scores = kernels.distances(unit_rows, BASIS)
    assert ((0 <= scores) & (scores <= 1)).all()


@pytest.mark.parametrize("scale", [-1.0, 1e-300, 1e300])
def test_score_is_invariant_to_scale_and_sign(scale):
    rows = np.random.default_rng(2).normal(size=(20, 7))
    unscaled, scaled = (
        kernels.distances(kernels.unit_length(matrix), BASIS)
        for matrix in (rows, rows * scale)
    )
    np.testing.assert_allclose(scaled, unscaled, atol=1e-15)


def test_batch_scores_exactly_match_single_row_scores():
    rows = np.random.default_rng(3).normal(size=(203, 7))
    single_row_scores = [
        kernels.distances(kernels.unit_length(row[None]), BASIS)[0] for row in rows
    ]
    assert (
        kernels.distances(kernels.unit_length(rows), BASIS).tolist()
        == single_row_scores
    )


def test_vector_in_span_scores_zero_without_cancellation_error():
    assert (
        kernels.distances(
            kernels.unit_length(np.array([[3.0, -1.0, 2.0]]) @ BASIS), BASIS
        )
        < 1e-15
    )


def test_top_eigenpairs_drops_zero_eigenvalues_and_normalizes_signs():
    values, vectors = kernels.top_eigenpairs(
        np.outer([3, -4, 0], [3, -4, 0]).astype(float), 3
    )
    np.testing.assert_allclose(values, [25])
    np.testing.assert_allclose(vectors, [[-0.6, 0.8, 0]])
    assert kernels.top_eigenpairs(np.zeros((3, 3)), 2)[1].shape == (0, 3)


def test_orthonormal_basis_handles_linearly_dependent_vectors():
    basis = kernels.orthonormal_basis(
        np.array([[2.0, 0, 0], [1e-9, 1e-9, 0], [0, 0, 0], [5, -3, 0]])
    )
    np.testing.assert_allclose(basis.T @ basis, np.diag([1.0, 1, 0]), atol=1e-15)


@pytest.mark.parametrize("vectors", [[[1.0, 2.0], None], [[1.0, None]], [[1.0]]])
def test_to_matrix_rejects_invalid_vectors(vectors):
    with pytest.raises(ValueError, match="is_valid"):
        kernels.to_matrix(pa.array(vectors), 2)


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(300, 400)) * (rng.random((300, 400)) < 0.03)
    matrix[0], matrix[-1], matrix[7], matrix[1:-1, 9] = 0, 0, 1, 2
    factor = rng.normal(size=(400, 900))
    sparse = as_sparse(matrix)
    np.testing.assert_allclose(
        sparse.T @ (sparse @ factor), matrix.T @ matrix @ factor, atol=1e-10
    )
