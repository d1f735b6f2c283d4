"""Score rows and flag outliers against a model, and fit a model when no clean training data is available."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offspan.functions.scores import residual_score
from offspan.functions.vectors import Dense, Layout
from offspan.model import Model, Moments
from offspan.operators.split import Split, Threshold, flag_outliers
from offspan.operators.summation import sum_over_rows
from offspan.operators.updates import Global, fit


def with_score(df: DataFrame, model: Model, layout: Layout) -> DataFrame:
    """Add a ``score`` for each valid vector, from 0 (in the model's subspace) to 1 (orthogonal to it)."""
    if model.shape.width != layout.width:
        raise ValueError(
            f"The model is for vectors of width {model.shape.width}, not {layout.width}"
        )
    return df.withColumn("score", residual_score(layout, model.basis))


def detect(
    df: DataFrame,
    model: Model,
    layout: Layout,
    split: Split,
    tie_break: Sequence[str] = (),
    batch: str | None = None,
) -> DataFrame:
    """Add ``score`` and ``is_outlier`` without updating the model. Raises if the model is untrained.

    For a fraction-based split, ties are broken by the ``tie_break`` columns, defaulting to the vector columns.
    """
    return flag_outliers(
        with_score(df, model.require_trained(), layout),
        split,
        tie_break or layout.columns,
        batch,
    )


def fit_trimmed(
    df: DataFrame, layout: Dense, threshold: Threshold, max_fits: int
) -> tuple[Model, int]:
    """Fit on all rows, then refit on the inliers until the inlier set converges or ``max_fits`` is reached.

    Returns the final model and the number of fits. The inlier set is derived from the basis and never
    materialized, so a single pass both compares consecutive sets and aggregates the moments for the next fit.
    """
    if max_fits < 1:
        raise ValueError(f"Need at least one fit, but got {max_fits}")
    previous_basis = None
    model = fit(df, layout)
    for n_fits in range(1, max_fits):
        n_changed, inlier_moments = _run_trim_pass(
            df, layout, threshold, model.basis, previous_basis
        )
        if n_changed == 0:
            return model, n_fits
        previous_basis = model.basis
        model = Global().fold(Model.untrained(model.shape), inlier_moments)
    return model, max_fits


def _run_trim_pass(
    df: DataFrame,
    layout: Dense,
    threshold: Threshold,
    basis: np.ndarray,
    previous_basis: np.ndarray | None,
) -> tuple[int, Moments]:
    def compute_partial_sums(vectors: pa.Array) -> tuple[int, int, np.ndarray]:
        unit_rows = layout.unit_rows(vectors)
        is_outlier = threshold.flags(layout.distances(unit_rows, basis))
        was_outlier = previous_basis is not None and threshold.flags(
            layout.distances(unit_rows, previous_basis)
        )
        inlier_moments = Moments.of(unit_rows[~is_outlier])
        return (
            np.count_nonzero(is_outlier != was_outlier),
            inlier_moments.n_rows,
            inlier_moments.gram,
        )

    shapes = [(), (), (layout.width, layout.width)]
    n_changed, n_inliers, gram = sum_over_rows(
        df.select(layout.column), compute_partial_sums, shapes
    )
    return int(n_changed), Moments(int(n_inliers), gram)
