"""Dense and sparse vector layouts, validation and column expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, UserDefinedType

from offspan.functions import kernels
from offspan.functions.sparse import SparseRows

INFINITY = float("inf")


def is_finite(number: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < INFINITY


def all_finite(array_col: Column) -> Column:
    """Check that an array contains only finite values. Never true if it contains a null.

    Uses array functions that support Spark codegen, since ``forall`` would be interpreted.
    """
    return (size(array_col) == 0) | (
        (array_max(array_col) < INFINITY) & ~array_contains(array_col, -INFINITY)
    )


def _has_null(array_col: Column) -> Column:
    return exists(array_col, lambda number: number.isNull())


@dataclass(frozen=True)
class Dense:
    """Layout for vectors of dimension ``width`` stored in one ``array<double>`` column."""

    width: int
    column: str = "features"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def is_valid(self) -> Column:
        """Check that the vector has exactly ``width`` elements, all finite. Never null, so it is safe to negate."""
        vector = col(self.column)
        return coalesce((size(vector) == self.width) & all_finite(vector), lit(False))

    def defect(self) -> Column:
        """Return the vector's first validation error, or null if it is valid."""
        vector = col(self.column)
        return (
            when(self.is_valid(), None)
            .when(vector.isNull(), "missing")
            .when(size(vector) != self.width, "wrong_width")
            .when(_has_null(vector), "null_element")
            .otherwise("non_finite")
        )

    def unit_rows(self, vectors: pa.Array) -> np.ndarray:
        """Convert a batch of valid vectors to a matrix of L2-normalized rows. Runs on executors."""
        return kernels.unit_length(kernels.to_matrix(vectors, self.width))

    @staticmethod
    def distances(unit_rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
        return kernels.distances(unit_rows, basis)


@dataclass(frozen=True)
class Sparse:
    """Layout for vectors of dimension ``width`` stored as ascending indices, their values and a declared width."""

    width: int
    indices: str = "indices"
    entries: str = "entries"
    declared_width: str = "width"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.indices, self.entries)

    def is_valid(self) -> Column:
        return self.defect().isNull()

    def defect(self) -> Column:
        """Return the vector's first validation error, or null if it is valid."""
        indices = col(self.indices)
        entries = col(self.entries)
        out_of_order = F.filter(
            indices, lambda index, position: index <= get(indices, position - 1)
        )
        return (
            when(indices.isNull() | entries.isNull(), "missing")
            .when(~col(self.declared_width).eqNullSafe(self.width), "wrong_width")
            .when(size(indices) != size(entries), "uneven_lists")
            .when(_has_null(indices) | _has_null(entries), "null_element")
            .when(
                (array_min(indices) < 0) | (array_max(indices) >= self.width),
                "index_out_of_range",
            )
            .when(size(out_of_order) > 0, "indices_not_ascending")
            .when(~all_finite(entries), "non_finite")
        )

    def unit_rows(self, indices: pa.Array, entries: pa.Array) -> SparseRows:
        """Convert a batch of valid vectors to a sparse matrix of L2-normalized rows. Runs on executors."""
        lengths = pc.list_value_length(indices).to_numpy()
        flat_indices = pc.list_flatten(indices).to_numpy()
        flat_entries = pc.list_flatten(entries).to_numpy()
        return SparseRows(lengths, flat_indices, flat_entries, self.width).unit_length()

    @staticmethod
    def distances(unit_rows: SparseRows, basis: np.ndarray) -> np.ndarray:
        """Compute distances by the Pythagorean theorem to avoid a dense residual. Accurate to about 1e-8 near zero."""
        squared_distances = unit_rows.squared_lengths() - kernels.squared_lengths(
            unit_rows @ basis.T
        )
        return np.sqrt(np.clip(squared_distances, 0.0, 1.0))


Layout = Dense | Sparse


def with_features(df: DataFrame, *columns: str, output: str = "features") -> DataFrame:
    """Concatenate numeric columns, numeric arrays and ML vectors into one ``array<double>`` column."""

    def to_double_array(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, UserDefinedType):
            from pyspark.ml.functions import vector_to_array

            return vector_to_array(col(name))
        return (col(name) if isinstance(data_type, ArrayType) else array(name)).cast(
            "array<double>"
        )

    return df.withColumn(output, concat(*map(to_double_array, columns)))


def with_unit_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """Add each vector's Euclidean ``norm`` and its ``unit_vector``. Zero vectors are left unchanged.

    Entries are scaled by the maximum absolute value before squaring to avoid overflow and underflow.
    """
    vector = col(column)
    max_abs = col("_peak")
    scaled_norm = col("_length")
    sum_of_squares = aggregate(
        vector, lit(0.0), lambda acc, x: acc + F.pow(x / max_abs, 2.0)
    )
    unit_vector = transform(vector, lambda x: x / max_abs / scaled_norm)
    return (
        df.withColumn("_peak", greatest(array_max(vector), -array_min(vector)))
        .withColumn("_length", when(max_abs > 0, sqrt(sum_of_squares)).otherwise(0.0))
        .withColumn("norm", F.abs(max_abs) * scaled_norm)
        .withColumn("unit_vector", when(scaled_norm > 0, unit_vector).otherwise(vector))
        .drop("_peak", "_length")
    )
