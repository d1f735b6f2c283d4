"""Randomized estimation of the leading eigenpairs, for vectors too wide for a second-moment matrix.

Given the matrix N of normalized rows, one Spark pass computes N.T @ (N @ V) for a thin V without forming N.T @ N.
The first pass multiplies by Gaussian probes (Halko, Martinsson and Tropp, *Finding Structure with Randomness*,
2011). Later passes use far fewer columns and refine the leading eigenvectors until their residuals are within
the tolerance, so the accuracy does not depend on how fast the spectrum decays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from offspan.errors import NotConvergedError
from offspan.functions import kernels
from offspan.functions.sparse import SparseRows
from offspan.functions.vectors import Layout
from offspan.operators.summation import Summand, sum_over_rows
from offspan.runtime import cached

PROBES_PER_DIRECTION = 100

# Extra directions to refine, which speed up convergence of the trailing requested ones.
OVERSAMPLING = 16

# Maximum residual norm, relative to its eigenvalue, for an estimate and for a fully converged result.
ESTIMATE_TOLERANCE = 5e-4
CONVERGENCE_TOLERANCE = 1e-10

MAX_PASSES = 300
MAX_SEARCH_BLOCKS = 12
MAX_SEARCH_CELLS = 1 << 24
MAX_PROBE_CELLS = 1 << 26

# Small partitions are coalesced until each task reads this many vector entries per value it outputs.
ENTRIES_PER_SUMMED_CELL = 4
# Regardless of output size, coalescing stops at about this many entries per task (100 MB).
MAX_MERGED_ENTRIES = 1 << 23
_MAX_TASKS = 1 << 30

Seed = int | Sequence[int]


class Spectrum(NamedTuple):
    """Leading nonzero eigenvalues and eigenvectors (as rows) of the second-moment matrix of ``n_rows`` rows."""

    n_rows: int
    values: np.ndarray
    vectors: np.ndarray


def resolve_probe_count(width: int, count: int, probes: int | None) -> int:
    """Return the validated probe count for ``count`` directions: 100 each by default, capped at ``width``."""
    if probes is None:
        probes = PROBES_PER_DIRECTION * count
    probes = min(probes, width)
    if probes < count:
        raise ValueError(
            f"{count} directions need at least as many probes and features, but got {probes}"
        )
    if probes * width > MAX_PROBE_CELLS:
        raise ValueError(
            f"{probes} probes of width {width} exceed {MAX_PROBE_CELLS} numbers; use fewer"
        )
    return probes


def draw_gaussian_probes(width: int, probes: int, seed: Seed) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (width, probes), dtype=np.float32
    )


def estimate_eigenpairs(
    gram: np.ndarray, count: int, probes: int | None, seed: Seed, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate eigenpairs like ``estimate_spectrum``, but from a local Gram matrix.

    Uses an exact decomposition when the probe count equals the width.
    """
    probes = resolve_probe_count(len(gram), count, probes)
    if probes == len(gram):
        return kernels.top_eigenpairs(gram, count)
    return _refine_eigenpairs(
        gram @ draw_gaussian_probes(len(gram), probes, seed), gram.dot, count, tolerance
    )


def estimate_spectrum(
    df: DataFrame,
    layout: Layout,
    count: int,
    *,
    appended: np.ndarray | None = None,
    probes: int | None = None,
    seed: Seed = 0,
    tolerance: float = ESTIMATE_TOLERANCE,
) -> Spectrum:
    """Estimate the top ``count`` eigenpairs of the second moments of the normalized rows plus the ``appended`` rows."""
    probes = resolve_probe_count(layout.width, count, probes)
    appended = np.zeros((0, layout.width)) if appended is None else appended

    with cached(df.select(*layout.columns)) as vectors_df:
        n_rows, n_entries = vectors_df.agg(
            F.count("*"), F.sum(size(layout.columns[0]))
        ).first()
        min_tasks = math.ceil((n_entries or 1) / MAX_MERGED_ENTRIES)

        def coalesce_vectors(n_columns: int) -> DataFrame:
            n_tasks = (n_entries or 0) // (
                ENTRIES_PER_SUMMED_CELL * layout.width * n_columns
            )
            return vectors_df.coalesce(min(max(n_tasks, min_tasks), _MAX_TASKS))

        def multiply(factor: np.ndarray) -> np.ndarray:
            return _multiply_gram(
                coalesce_vectors(factor.shape[1]), layout, factor
            ) + appended.T @ (appended @ factor)

        range_sketch = _compute_range_sketch(
            coalesce_vectors(probes), layout, appended, probes, seed
        )
        return Spectrum(
            n_rows, *_refine_eigenpairs(range_sketch, multiply, count, tolerance)
        )


def _refine_eigenpairs(
    range_sketch: np.ndarray,
    multiply: Callable[[np.ndarray], np.ndarray],
    count: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Initialize a search subspace from the range sketch and expand it with Ritz residuals until convergence."""
    width, probes = range_sketch.shape
    block_size = min(probes, count + OVERSAMPLING)
    max_basis_size = max(
        3 * block_size, min(MAX_SEARCH_BLOCKS * block_size, MAX_SEARCH_CELLS // width)
    )
    new_vectors = _compute_leading_directions(range_sketch, block_size)
    # Store one basis vector per row so that the active slice is contiguous.
    basis, products = np.empty((2, max_basis_size, width))
    projected = np.zeros((max_basis_size, max_basis_size))
    basis_size = 0
    for _ in range(MAX_PASSES):
        new_slice = slice(basis_size, basis_size + new_vectors.shape[1])
        basis_size = new_slice.stop
        basis[new_slice], products[new_slice] = new_vectors.T, multiply(new_vectors).T
        projected[new_slice, :basis_size] = products[new_slice] @ basis[:basis_size].T
        ritz_values, rotation = np.linalg.eigh(
            projected[:basis_size, :basis_size], UPLO="L"
        )
        ritz_values = ritz_values[::-1]
        rotation = rotation.T[::-1].copy()

        ritz_vectors = rotation[:block_size] @ basis[:basis_size]
        residuals = (
            rotation[:block_size] @ products[:basis_size]
            - ritz_values[:block_size, None] * ritz_vectors
        )
        max_residuals = tolerance * np.abs(
            ritz_values[:block_size]
        ) + 0.1 * kernels.EIGENVALUE_TOLERANCE * abs(ritz_values[0])
        unconverged = np.linalg.norm(residuals, axis=1) > max_residuals
        if (
            not unconverged[:count].any()
            or (
                new_vectors := _orthonormalize_residuals(
                    residuals[unconverged].T, basis[:basis_size].T
                )
            ).size
            == 0
        ):
            return kernels.canonical(ritz_values[:count], ritz_vectors[:count])
        if basis_size + new_vectors.shape[1] > max_basis_size:
            restart_size = max_basis_size // 2
            basis[:restart_size], products[:restart_size] = (
                rotation[:restart_size] @ basis[:basis_size],
                rotation[:restart_size] @ products[:basis_size],
            )
            projected[:restart_size, :restart_size], basis_size = (
                np.diag(ritz_values[:restart_size]),
                restart_size,
            )
    raise NotConvergedError(
        f"The leading directions did not reach {tolerance} in {MAX_PASSES} passes"
    )


def _compute_range_sketch(
    vectors_df: DataFrame, layout: Layout, appended: np.ndarray, probes: int, seed: Seed
) -> np.ndarray:
    """Compute N.T @ (N @ probe_matrix) in single precision, which is sufficient for the initial subspace.

    The probes are not broadcast: each task generates them from the seed on its first batch.
    """
    probe_matrix = None

    def compute_summands(*arrays: pa.Array) -> list[Summand]:
        nonlocal probe_matrix
        if probe_matrix is None:
            probe_matrix = draw_gaussian_probes(layout.width, probes, seed)
        return [_multiply_batch_gram(layout.unit_rows(*arrays), probe_matrix)]

    (range_sketch,) = sum_over_rows(
        vectors_df, compute_summands, [(layout.width, probes)], np.float32
    )
    if len(appended):
        appended_f32 = appended.astype(np.float32)
        range_sketch += appended_f32.T @ (
            appended_f32 @ draw_gaussian_probes(layout.width, probes, seed)
        )
    return range_sketch


def _multiply_gram(
    vectors_df: DataFrame, layout: Layout, factor: np.ndarray
) -> np.ndarray:
    """Compute N.T @ (N @ factor). The broadcast factor is no larger than the probe matrix, whose size is validated."""
    broadcast_factor = vectors_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(factor)
    )

    def compute_summands(*arrays: pa.Array) -> list[Summand]:
        return [_multiply_batch_gram(layout.unit_rows(*arrays), broadcast_factor.value)]

    try:
        return sum_over_rows(vectors_df, compute_summands, [factor.shape])[0]
    finally:
        broadcast_factor.destroy()


def _multiply_batch_gram(
    unit_rows: np.ndarray | SparseRows, factor: np.ndarray
) -> Summand:
    if isinstance(unit_rows, SparseRows):
        return partial(unit_rows.T.add_product, unit_rows @ factor)
    return unit_rows.T @ (unit_rows @ factor)


def _compute_leading_directions(range_sketch: np.ndarray, count: int) -> np.ndarray:
    range_sketch /= max(np.abs(range_sketch).max(), 1.0)
    _, eigenvectors = np.linalg.eigh(range_sketch.T @ range_sketch)
    return np.linalg.qr(
        (range_sketch @ eigenvectors[:, : -count - 1 : -1].copy()).astype(np.float64)
    ).Q


def _orthonormalize_residuals(residuals: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal columns spanning the component of the residuals orthogonal to ``basis``."""
    directions = residuals / np.linalg.norm(residuals, axis=0)
    # Reorthogonalize to remove the basis components that rounding error leaves after the first iteration.
    for _ in range(2):
        directions = directions - basis @ (basis.T @ directions)
        eigenvalues, eigenvectors = np.linalg.eigh(directions.T @ directions)
        is_independent = eigenvalues > 1e-12
        directions = directions @ (
            eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
        )
    return directions
