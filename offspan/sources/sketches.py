"""Load a model from a sketch table ``(component, weight, direction)`` saved by another deployment."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, size

from offspan.functions.vectors import Dense, is_finite
from offspan.model import Model, Shape

MAX_SKETCH_CELLS = 1 << 22


def load_sketch(sketch_df: DataFrame, shape: Shape) -> Model:
    """Load a model for further training, using components 1 to ``shape.rank`` as its basis.

    Rows with an invalid direction or with a negative or non-finite weight are skipped.
    """
    rows = [
        row
        for row in _collect_valid_directions(sketch_df, shape.width)
        if row.has_weight
    ]
    basis_size = sum(1 <= row.component <= shape.rank for row in rows)
    return _build_model(shape, rows, [row.weight for row in rows], basis_size)


def load_subspace(sketch_df: DataFrame, shape: Shape) -> Model:
    """Load a scoring-only model that spans all valid directions, regardless of weight."""
    rows = _collect_valid_directions(sketch_df, shape.width)
    return _build_model(shape, rows, [0.0] * len(rows), basis_size=len(rows))


def _collect_valid_directions(sketch_df: DataFrame, width: int) -> list[Row]:
    """Collect rows whose direction has ``width`` finite values, sorted by component with those below 1 last."""
    max_rows = MAX_SKETCH_CELLS // width
    validation_cols = {
        "is_sound": Dense(width, "direction").is_valid(),
        "has_weight": is_finite(col("weight")) & (col("weight") >= 0),
    }
    rows = (
        sketch_df.filter(size("direction") == width)
        .withColumns(validation_cols)
        .limit(max_rows + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"The saved model has no direction of width {width}")
    if len(rows) > max_rows:
        raise ValueError(
            f"The saved model has more than {max_rows} directions, so it is not a sketch"
        )
    return sorted(
        (row for row in rows if row.is_sound),
        key=lambda row: (row.component < 1, row.component),
    )


def _build_model(
    shape: Shape, rows: list[Row], weights: list[float], basis_size: int
) -> Model:
    directions = np.reshape([row.direction for row in rows], (-1, shape.width))
    return Model(
        shape, directions, np.array(weights), np.array(weights), basis_size, n_updates=1
    )
