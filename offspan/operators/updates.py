"""Rules for updating a model with a batch of rows.

The three sketch rules implement Frequent Directions (Liberty, *Simple and Deterministic Matrix Sketching*, 2013):
keep the top eigenpairs of the combined sketch and batch, and subtract the smallest retained eigenvalue from each.
Shrinkage is applied exactly once per batch, so the result does not depend on how the batch is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sqrt, transform

from offspan import storage
from offspan.functions import kernels
from offspan.functions.vectors import Dense, Layout
from offspan.model import Model, Moments, Shape
from offspan.operators import probing
from offspan.operators.moments import (
    supports_gram_matrix,
    require_gram_support,
    compute_second_moments,
)

SKETCH_SCHEMA = (
    "component int, eigenvalue double, weight double, direction array<double>"
)


@dataclass(frozen=True, kw_only=True)
class UpdateRule:
    """Base class for update rules.

    Directions with an eigenvalue of at most ``basis_floor`` times the largest are excluded from the basis.
    """

    name: ClassVar[str]
    min_rows: ClassVar[int] = 1

    basis_floor: float = 0.0

    def check(self, layout: Layout) -> None:
        """Raise if the rule does not support this vector layout."""

    def folds(self, layout: Layout) -> bool:
        """Return whether calling ``fold`` with precomputed moments is equivalent to calling ``update``."""
        return supports_gram_matrix(layout)

    def update(self, model: Model, df: DataFrame, layout: Layout) -> Model:
        """Update the model from valid vectors, using an iterative solver if the Gram matrix is too large to form."""
        self.check(layout)
        if supports_gram_matrix(layout):
            return self.fold(model, compute_second_moments(df, layout))
        sketch_size = model.shape.sketch_size
        spectrum = probing.estimate_spectrum(
            df, layout, sketch_size, appended=model.weighted_rows, **self._search(model)
        )
        return (
            self._advance(model, *spectrum)
            if spectrum.n_rows >= self.min_rows
            else model
        )

    def fold(self, model: Model, batch_moments: Moments) -> Model:
        """Update the model from a pre-aggregated batch by adding the moments of the sketch's weighted rows."""
        if batch_moments.n_rows < self.min_rows:
            return model
        combined_moments = Moments.of(model.weighted_rows) + batch_moments
        return self._advance(
            model, batch_moments.n_rows, *self._decompose(model, combined_moments.gram)
        )

    def _search(self, model: Model) -> dict[str, Any]:
        return {
            "probes": model.shape.sketch_size + probing.OVERSAMPLING,
            "tolerance": probing.CONVERGENCE_TOLERANCE,
        }

    def _decompose(self, model: Model, gram: np.ndarray) -> tuple[np.ndarray, ...]:
        return kernels.top_eigenpairs(gram, model.shape.sketch_size)

    def _remember(self, shape: Shape, eigenvalues: np.ndarray) -> np.ndarray:
        return (
            eigenvalues - eigenvalues[-1]
            if len(eigenvalues) == shape.sketch_size
            else eigenvalues
        )

    def _advance(
        self, model: Model, n_rows: int, eigenvalues: np.ndarray, directions: np.ndarray
    ) -> Model:
        n_above_floor = np.count_nonzero(
            eigenvalues > self.basis_floor * eigenvalues.max(initial=0.0)
        )
        return Model(
            model.shape,
            directions,
            eigenvalues,
            weights=self._remember(model.shape, eigenvalues),
            basis_size=min(model.shape.rank, int(n_above_floor)),
            n_rows=model.n_rows + n_rows,
            n_updates=model.n_updates + 1,
        )


@dataclass(frozen=True, kw_only=True)
class Deterministic(UpdateRule):
    """Frequent Directions with an exact decomposition."""

    name = "deterministic"


@dataclass(frozen=True, kw_only=True)
class Randomized(UpdateRule):
    """Frequent Directions with a randomized decomposition based on Gaussian probes.

    This rule needs the fewest passes on sparse and very wide vectors. The probes are determined by ``seed`` and
    the model's update count, so they are reproducible after a restart.
    """

    name = "randomized"

    seed: int = 0
    probes: int | None = None
    tolerance: float = probing.ESTIMATE_TOLERANCE

    def __post_init__(self) -> None:
        if (
            self.seed < 0
            or (self.probes is not None and self.probes < 1)
            or not self.tolerance > 0
        ):
            raise ValueError(
                f"Need a seed from 0, and a positive probe count and tolerance, but got {self}"
            )

    def _search(self, model: Model) -> dict[str, Any]:
        return {
            "probes": self.probes,
            "seed": (self.seed, model.n_updates),
            "tolerance": self.tolerance,
        }

    def _decompose(self, model: Model, gram: np.ndarray) -> tuple[np.ndarray, ...]:
        return probing.estimate_eigenpairs(
            gram, model.shape.sketch_size, **self._search(model)
        )


@dataclass(frozen=True, kw_only=True)
class Distributed(UpdateRule):
    """Frequent Directions with the sketch as a DataFrame unioned with the batch. Skips single-row batches."""

    name = "distributed"
    min_rows = 2

    def folds(self, layout: Layout) -> bool:
        return False

    def update(self, model: Model, df: DataFrame, layout: Layout) -> Model:
        if not supports_gram_matrix(layout):
            return super().update(model, df, layout)
        combined_df = append_sketch(
            df.select(layout.column),
            sketch_to_dataframe(df.sparkSession, model),
            layout,
        )
        combined_moments = compute_second_moments(
            combined_df, layout, keep_scale="is_sketch"
        )
        n_rows = combined_moments.n_rows - len(model.weights)
        if n_rows < self.min_rows:
            return model
        return self._advance(
            model, n_rows, *self._decompose(model, combined_moments.gram)
        )


@dataclass(frozen=True, kw_only=True)
class Global(UpdateRule):
    """Exact decomposition of all rows seen so far, with no truncation or shrinkage."""

    name = "global"

    def check(self, layout: Layout) -> None:
        require_gram_support(layout)

    def _decompose(self, model: Model, gram: np.ndarray) -> tuple[np.ndarray, ...]:
        return kernels.top_eigenpairs(gram, model.shape.width)

    def _remember(self, shape: Shape, eigenvalues: np.ndarray) -> np.ndarray:
        return eigenvalues


@dataclass(frozen=True, kw_only=True)
class Frozen(UpdateRule):
    """Trains on the first batch only, as a baseline for evaluating the adaptive rules."""

    name = "frozen"

    def update(self, model: Model, df: DataFrame, layout: Layout) -> Model:
        return model if model.is_trained else super().update(model, df, layout)

    def fold(self, model: Model, batch_moments: Moments) -> Model:
        return model if model.is_trained else super().fold(model, batch_moments)


RULES: dict[str, type[UpdateRule]] = {
    rule.name: rule for rule in (Deterministic, Randomized, Distributed, Global, Frozen)
}


def fit(
    df: DataFrame,
    layout: Layout,
    rank: int | None = None,
    sketch_size: int | None = None,
    rule: UpdateRule = Global(),
) -> Model:
    """Fit a model on all rows as a single batch.

    By default the model shape is derived from the vector width and all directions are retained. The default rule
    rejects sparse and very wide vectors; pass one of the sketch rules for those.
    """
    return rule.update(
        Model.untrained(Shape.for_width(layout.width, rank, sketch_size)), df, layout
    )


def fold_batches(
    model: Model, batches: Iterable[tuple[int, Moments]], rule: UpdateRule
) -> Iterator[tuple[int, Model]]:
    """Yield the batch number and updated model for each batch that the rule does not skip."""
    for batch_no, moments in batches:
        updated_model = rule.fold(model, moments)
        if updated_model is not model:
            model = updated_model
            yield batch_no, model


def sketch_to_columns(model: Model) -> dict:
    """Return the model's sketch as columns matching ``SKETCH_SCHEMA``."""
    return {
        "component": np.arange(1, len(model.weights) + 1, dtype=np.int32),
        "eigenvalue": model.eigenvalues,
        "weight": model.weights,
        "direction": kernels.to_list_array(model.directions),
    }


def sketch_to_dataframe(spark: SparkSession, model: Model) -> DataFrame:
    """Return the model's sketch as a DataFrame with one row per direction."""
    return storage.create_local_dataframe(
        spark, sketch_to_columns(model), SKETCH_SCHEMA
    ).coalesce(1)


def append_sketch(df: DataFrame, sketch_df: DataFrame, layout: Dense) -> DataFrame:
    """Append one pseudo-row, ``sqrt(weight) * direction``, for each row of ``sketch_df``.

    These rows are flagged with ``is_sketch`` because their norm encodes their weight, so they must not be normalized.
    """
    weighted_direction = transform("direction", lambda x: x * sqrt("weight"))
    pseudo_rows_df = sketch_df.select(
        weighted_direction.alias(layout.column), lit(True).alias("is_sketch")
    )
    return df.withColumn("is_sketch", lit(False)).unionByName(
        pseudo_rows_df, allowMissingColumns=True
    )
