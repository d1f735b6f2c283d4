"""Decompose, transpose, assemble and compare tall matrices stored as one vector per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    first,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from offspan import storage
from offspan.functions import kernels
from offspan.functions.scores import apply_arrow_udf, matrix_product
from offspan.functions.vectors import Dense, Sparse, is_finite
from offspan.operators.moments import compute_moments_by_key, compute_second_moments
from offspan.operators.ordering import assign_blocks

# Skip a batch as rank-deficient if its smallest retained eigenvalue is at most this fraction of its largest.
MIN_SUBSPACE_STRENGTH = 1e-9


def truncated_svd(
    df: DataFrame, layout: Dense, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top nonzero singular values of the row-normalized matrix and their right singular vectors as rows."""
    eigenvalues, eigenvectors = kernels.top_eigenpairs(
        compute_second_moments(df, layout).gram, n_components
    )
    return np.sqrt(eigenvalues), eigenvectors


def build_component_table(
    spark: SparkSession, singular_values: np.ndarray, vectors: np.ndarray
) -> DataFrame:
    """Convert an SVD to ``(component, singular_value, direction)`` rows, numbering components from 1."""
    columns = {
        "component": np.arange(1, len(vectors) + 1, dtype=np.int32),
        "singular_value": singular_values,
        "direction": kernels.to_list_array(vectors),
    }
    return storage.create_local_dataframe(
        spark, columns, "component int, singular_value double, direction array<double>"
    )


def with_row_factors(df: DataFrame, layout: Dense, n_components: int) -> DataFrame:
    """Add ``factors`` (each row's entries of the left singular vectors) and ``leverage`` (their squared norm)."""
    singular_values, vectors = truncated_svd(df, layout, n_components)
    factors_df = df.withColumn(
        "factors", matrix_product(layout, vectors.T / singular_values, normalize=True)
    )
    return factors_df.withColumn(
        "leverage", aggregate("factors", lit(0.0), lambda acc, x: acc + x * x)
    )


def transpose(df: DataFrame, layout: Dense, row_id: str, block_size: int) -> DataFrame:
    """Transpose to ``(feature_no, block_no, entries)`` rows: blocks of each feature's values in ``row_id`` order."""

    def transpose_block(group_key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        matrix = kernels.to_matrix(block[layout.column], layout.width)[
            np.argsort(block["position"].to_numpy())
        ]
        return pa.table(
            {
                "feature_no": np.arange(layout.width, dtype=np.int32),
                "block_no": pa.repeat(group_key[1], layout.width),
                "entries": kernels.to_list_array(matrix.T),
            }
        )

    blocks = assign_blocks(
        df.select(row_id, layout.column), row_id, block_size
    ).groupBy("slab", "block_no")
    return blocks.applyInArrow(
        transpose_block, "feature_no int, block_no long, entries array<double>"
    )


def transpose_sparse(
    df: DataFrame, layout: Sparse, row_id: str, block_size: int
) -> DataFrame:
    """Transpose to ``(col_no, block_no, positions, entries)`` rows holding the nonzero values and their row numbers.

    Grouping by block bounds the group size, so a fully populated column does not cause skew.
    """
    blocks_df = assign_blocks(df.select(row_id, *layout.columns), row_id, block_size)
    cells_df = blocks_df.select(
        "slab", "block_no", "position", inline(arrays_zip(*layout.columns))
    )
    return (
        cells_df.filter(col(layout.entries) != 0)
        .groupBy("slab", "block_no", col(layout.indices).alias("col_no"))
        .agg(
            sort_array(
                collect_list(struct("position", col(layout.entries).alias("entry")))
            ).alias("cells")
        )
        .select(
            "col_no",
            "block_no",
            col("cells.position").alias("positions"),
            col("cells.entry").alias("entries"),
        )
    )


def assemble_rows(changelog_df: DataFrame, width: int) -> DataFrame:
    """Pivot a ``(row_id, col_no, cell_value, written_at)`` changelog into ``(row_id, cells, n_set)`` rows.

    Each cell takes its latest valid value (the largest on ties) and defaults to 0. Repeated writes are
    deduplicated map-side before the only shuffle, so frequently updated rows do not cause skew.
    """
    valid_df = changelog_df.filter(
        col("col_no").between(0, width - 1) & is_finite(col("cell_value"))
    )
    update = struct("written_at", "cell_value")
    latest_values = array(
        *(
            F.max(when(col("col_no") == col_no, update)).cell_value
            for col_no in range(width)
        )
    )
    return (
        valid_df.groupBy("row_id")
        .agg(latest_values.alias("winners"))
        .select(
            "row_id",
            transform("winners", lambda value: coalesce(value, lit(0.0))).alias(
                "cells"
            ),
            size(array_compact("winners")).alias("n_set"),
        )
    )


def collect_matrix(df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Collect (row index, column index, value) rows into a small matrix. Invalid and missing cells are 0."""
    df = df.toDF("i", "j", "value")
    is_valid = (
        df.i.between(0, shape[0] - 1)
        & df.j.between(0, shape[1] - 1)
        & is_finite(df.value)
    )
    matrix = np.zeros(shape)
    i, j, values = (
        column.to_numpy()
        for column in df.filter(is_valid).limit(matrix.size + 1).toArrow().columns
    )
    if len(set(zip(i, j))) < len(values):
        raise ValueError("The matrix lists a cell more than once")
    matrix[i, j] = values
    return matrix


def matrices_to_cells(spark: SparkSession, **matrices: np.ndarray) -> DataFrame:
    """Convert small matrices of equal shape to a DataFrame with one row per cell ``(i, j)`` and a column per matrix."""
    i, j = np.indices(next(iter(matrices.values())).shape, dtype=np.int32)
    columns = {
        name: matrix.ravel() for name, matrix in {"i": i, "j": j, **matrices}.items()
    }
    return storage.create_local_dataframe(
        spark,
        columns,
        ", ".join(["i int, j int", *(f"{name} double" for name in matrices)]),
    )


def compute_subspace_drift(
    df: DataFrame, batch: str, layout: Dense, rank: int
) -> DataFrame:
    """Compute each batch's drift from the previous and first batches as the sine of the largest principal angle.

    Batches with fewer than ``rank`` directions are excluded. Each batch is decomposed on an executor, and
    the unpartitioned window that pairs batches only processes one basis per batch.
    """
    width = layout.width

    def compute_bases(grams: pa.Array) -> pa.Array:
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernels.to_matrix(grams, width * width).reshape(-1, width, width)
        )
        bases = kernels.to_list_array(
            eigenvectors[:, :, -rank:].reshape(len(grams), -1)
        )
        return pc.if_else(
            eigenvalues[:, -rank] > MIN_SUBSPACE_STRENGTH * eigenvalues[:, -1],
            bases,
            None,
        )

    def compute_max_angle_sine(current: pa.Array, reference: pa.Array) -> pa.Array:
        a, b = (
            kernels.to_matrix(bases, width * rank).reshape(-1, width, rank)
            for bases in (current, reference)
        )
        return pa.array(
            np.minimum(np.linalg.norm(a - b @ (b.mT @ a), ord=2, axis=(1, 2)), 1.0)
        )

    def compute_drift(reference: Column) -> Column:
        return apply_arrow_udf(
            compute_max_angle_sine, DoubleType(), "basis", coalesce(reference, "basis")
        )

    batch_window = Window.orderBy(batch)
    bases_df = compute_moments_by_key(df, batch, layout).withColumn(
        "basis", apply_arrow_udf(compute_bases, "array<double>", "gram")
    )
    paired_df = bases_df.filter(col("basis").isNotNull()).select(
        batch,
        "n_rows",
        "basis",
        lag(batch).over(batch_window).alias("previous"),
        lag("basis").over(batch_window).alias("previous_basis"),
        first("basis").over(batch_window).alias("first_basis"),
    )
    has_previous = col("previous").isNotNull()
    return paired_df.select(
        batch,
        "n_rows",
        col("previous").alias(f"previous_{batch}"),
        when(has_previous, compute_drift(col("previous_basis"))).alias("step_drift"),
        when(has_previous, compute_drift(col("first_basis"))).alias("total_drift"),
    )
