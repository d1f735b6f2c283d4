"""Columns that compare each row's vector with a small matrix.

These run as Arrow UDFs. Spark interprets its higher-order array functions, which makes the same arithmetic
about eight times slower; only the vector column crosses into Python and only the result comes back.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, floor
from pyspark.sql.types import ArrayType, DataType, DoubleType

from offspan.functions import kernels
from offspan.functions.vectors import Dense, Layout

# Scores are ordered at 9 decimals, so that rounding noise cannot reorder rows that score the same.
SCORE_SCALE = 1_000_000_000

_DOUBLE_ARRAY = ArrayType(DoubleType())


def apply_arrow_udf(
    kernel: Callable[..., pa.Array], result: DataType | str, *inputs: str | Column
) -> Column:
    """Apply ``kernel`` to Arrow batches of the input columns.

    The UDF is declared nondeterministic only to pin it in the plan. Otherwise Spark would push a filter on
    its result below the projection and run it twice.
    """

    def apply(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, result).asNondeterministic()(*inputs)


def residual_score(layout: Layout, basis: np.ndarray) -> Column:
    """The distance of the row's unit vector from the span of ``basis``: the sine of their angle."""

    def score(*vectors: pa.Array) -> pa.Array:
        return pa.array(layout.distances(layout.unit_rows(*vectors), basis))

    return apply_arrow_udf(score, DoubleType(), *layout.columns)


def residual_vector(layout: Dense, basis: np.ndarray) -> Column:
    """The part of the row's unit vector that lies outside the span of ``basis``."""

    def residual(vectors: pa.Array) -> pa.Array:
        return kernels.to_list_array(
            kernels.compute_residuals(layout.unit_rows(vectors), basis)
        )

    return apply_arrow_udf(residual, _DOUBLE_ARRAY, layout.column)


def scores_by_rank(layout: Dense, directions: np.ndarray, max_rank: int) -> Column:
    """The row's scores against the first 1, 2, ... ``max_rank`` of some orthonormal directions."""
    basis = np.zeros((max_rank, layout.width))
    basis[: len(directions)] = directions[:max_rank]

    def scores(vectors: pa.Array) -> pa.Array:
        rows = layout.unit_rows(vectors)
        # Each lower rank gives one more coordinate back to the residual of the highest.
        parts = np.roll(kernels.project_onto_basis(rows, basis) ** 2, -1, axis=1)
        parts[:, -1] = kernels.squared_lengths(kernels.compute_residuals(rows, basis))
        squares = np.cumsum(parts[:, ::-1], axis=1)[:, ::-1]
        return kernels.to_list_array(np.minimum(np.sqrt(squares), 1.0))

    return apply_arrow_udf(scores, _DOUBLE_ARRAY, layout.column)


def matrix_product(
    layout: Dense, matrix: np.ndarray, *, normalize: bool = False
) -> Column:
    """The row's vector, raw or at unit length, times a matrix with one row per feature."""
    if len(matrix) != layout.width:
        raise ValueError(
            f"The matrix has {len(matrix)} rows, but the vectors have {layout.width} features"
        )

    def product(vectors: pa.Array) -> pa.Array:
        rows = (
            layout.unit_rows(vectors)
            if normalize
            else kernels.to_matrix(vectors, layout.width)
        )
        return kernels.to_list_array(rows @ matrix + 0.0)

    return apply_arrow_udf(product, _DOUBLE_ARRAY, layout.column)


def quantize_score(score: Column) -> Column:
    """A score rounded to 9 decimals, as a whole number from 0 to ``SCORE_STEPS``."""
    return floor(score * float(SCORE_SCALE) + 0.5)


def quantize_score_array(scores: np.ndarray) -> np.ndarray:
    """``score_step`` inside a task."""
    return np.floor(scores * float(SCORE_SCALE) + 0.5).astype(np.int64)
