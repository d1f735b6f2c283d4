"""Per-key models (e.g. one per device), stored in a table with one fixed-size row per key.

Key cardinality grows with the data and keys may be heavily skewed, so models are fitted on the executors
from pre-aggregated moments and matched to rows with a join that salts hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, flatten, last, lit, struct, when
from pyspark.sql.types import DoubleType, StructType

from offspan import storage
from offspan.functions import kernels
from offspan.functions.scores import apply_arrow_udf
from offspan.functions.vectors import Dense
from offspan.model import Model, Moments, Shape
from offspan.operators.grouping import apply_per_key
from offspan.operators.lookup import LookupTable
from offspan.operators.moments import (
    build_key_schema,
    merge_blocks,
    compute_partial_moments,
)
from offspan.operators.split import Threshold
from offspan.operators.summation import sum_over_rows
from offspan.operators.updates import Deterministic, UpdateRule

MODEL_SCHEMA = (
    "n_rows long, n_updates long, basis_size int, "
    "eigenvalues array<double>, weights array<double>, directions array<array<double>>"
)

# Noise floors: for a key with few rows, the weak directions and the scores of rows in its span are mostly noise.
BASIS_FLOOR = 1e-9
SCORE_FLOOR = 1e-7


def serialize_model(model: Model) -> dict[str, pa.Array]:
    """Serialize a model to a single ``MODEL_SCHEMA`` row."""
    return {
        "n_rows": pa.array([model.n_rows], pa.int64()),
        "n_updates": pa.array([model.n_updates], pa.int64()),
        "basis_size": pa.array([model.basis_size], pa.int32()),
        "eigenvalues": kernels.to_list_array(model.eigenvalues[None]),
        "weights": kernels.to_list_array(model.weights[None]),
        "directions": kernels.split_into_lists(
            kernels.to_list_array(model.directions), 1, len(model.directions)
        ),
    }


def deserialize_model(rows: pa.RecordBatch | pa.Table, shape: Shape) -> Model:
    """Deserialize a model from a single ``MODEL_SCHEMA`` row, or return an untrained model for empty input."""
    if len(rows) == 0:
        return Model.untrained(shape)
    (row,) = rows.to_pylist()
    return Model(
        shape,
        np.reshape(row["directions"], (-1, shape.width)),
        np.array(row["eigenvalues"]),
        np.array(row["weights"]),
        row["basis_size"],
        row["n_rows"],
        row["n_updates"],
    )


def build_version_table(
    spark: SparkSession, versions: Iterable[tuple[int, Model]]
) -> DataFrame:
    """Build a model table with one row per ``model_batch_no``, the last batch that version was trained on."""
    rows = [
        (batch_no, *(column[0].as_py() for column in serialize_model(model).values()))
        for batch_no, model in versions
    ]
    return storage.create_local_dataframe(
        spark, rows, f"model_batch_no long, {MODEL_SCHEMA}"
    ).coalesce(1)


def get_versions_as_of(versions_df: DataFrame, df: DataFrame, batch: str) -> DataFrame:
    """Return the latest model version at or before each batch in ``df``, or nulls if there is none.

    The as-of join runs on a timeline with one entry per batch and per version rather than on the full data.
    """
    timeline_df = versions_df.select(
        col("model_batch_no").alias(batch), struct("*").alias("version")
    )
    timeline_df = timeline_df.unionByName(
        df.select(batch).distinct(), allowMissingColumns=True
    )
    latest_version = last("version", ignorenulls=True).over(Window.orderBy(batch))
    return (
        timeline_df.withColumn("newest", latest_version)
        .filter(col("version").isNull())
        .select(batch, "newest.*")
    )


def score_by_key(
    df: DataFrame,
    stored_models_df: DataFrame,
    key: str,
    row_id: str,
    shape: Shape,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a ``score`` from each key's model, plus the model columns in ``carry``; null for keys without a model.

    If the model table is small, the bases are shipped in the UDF closure. Otherwise they are joined to the rows.
    """
    layout = Dense(shape.width)
    basis = flatten(F.slice("directions", 1, col("basis_size"))).alias("_basis")
    lookup = LookupTable.of_stored(
        stored_models_df.select(key, *carry, basis),
        row_bytes=8 * shape.rank * shape.width,
    )

    def score_with_row_basis(vectors: pa.Array, bases: pa.Array) -> pa.Array:
        scores = layout.distances(layout.unit_rows(vectors), _stack_bases(bases, shape))
        return pa.array(scores, mask=bases.is_null().to_numpy(False))

    if not lookup.is_small:
        score = apply_arrow_udf(
            score_with_row_basis, DoubleType(), layout.column, "_basis"
        )
        return (
            lookup.attach(df, [key], spread_by=[row_id])
            .withColumn("score", score)
            .drop("_basis")
        )

    basis_table = lookup.table.select(key, "_basis").toArrow()
    model_keys, model_bases = (
        column.combine_chunks() for column in basis_table.columns
    )

    def score_with_basis_lookup(vectors: pa.Array, keys: pa.Array) -> pa.Array:
        return score_with_row_basis(
            vectors, model_bases.take(pc.index_in(keys, model_keys, skip_nulls=True))
        )

    scored_df = df.withColumn(
        "score",
        apply_arrow_udf(score_with_basis_lookup, DoubleType(), layout.column, key),
    )
    return lookup.attach(scored_df, [key], spread_by=[row_id]).drop("_basis")


def _stack_bases(bases: pa.Array, shape: Shape) -> np.ndarray:
    """Reshape flattened bases to a (rows, rank, width) array, zero-padding missing directions."""
    values = bases.flatten().to_numpy()
    n_cells = shape.rank * shape.width
    if len(values) < len(bases) * n_cells:
        mask = (
            np.arange(n_cells)
            < pc.list_value_length(bases).fill_null(0).to_numpy()[:, None]
        )
        padded = np.zeros(mask.shape)
        padded[mask] = values
        values = padded
    return values.reshape(-1, shape.rank, shape.width)


@dataclass(frozen=True)
class KeyedModels:
    """Shape and update rule for one model per value of the ``key`` column. ``row_id`` names the row ID column."""

    key: str
    row_id: str
    shape: Shape
    rule: UpdateRule = Deterministic(basis_floor=BASIS_FLOOR)

    @property
    def layout(self) -> Dense:
        return Dense(self.shape.width)

    def schema(self, df: DataFrame) -> StructType:
        """Return the model table schema, taking the key type from ``df``."""
        return StructType(
            build_key_schema(df, self.key).fields
            + StructType.fromDDL(MODEL_SCHEMA).fields
        )

    def update(self, df: DataFrame, models_df: DataFrame | None = None) -> DataFrame:
        """Update each key's model with its rows as a single batch. Null is treated as a regular key."""
        key = self.key
        shape = self.shape
        rule = self.rule

        def update_model(
            key_value: pa.Scalar, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            model = Model.untrained(shape)
            moments = Moments.zero(shape.width)
            for batch in batches:
                if batch["block"].null_count:
                    model = deserialize_model(
                        batch.filter(batch["block"].is_null()), shape
                    )
                    batch = batch.filter(batch["block"].is_valid())
                moments += merge_blocks(batch, shape.width)
            yield pa.record_batch(
                {
                    key: pa.repeat(key_value, 1),
                    **serialize_model(rule.fold(model, moments)),
                }
            )

        blocks_df = compute_partial_moments(df, key, self.layout)
        if models_df is not None:
            blocks_df = blocks_df.unionByName(models_df, allowMissingColumns=True)
        return apply_per_key(blocks_df, key, update_model, self.schema(df))

    def detect(
        self, df: DataFrame, models_df: DataFrame, threshold: Threshold
    ) -> DataFrame:
        """Add ``basis_size``, ``score`` and ``is_outlier``. The last two are null for a key without a basis."""
        scored_df = score_by_key(
            df, models_df, self.key, self.row_id, self.shape, carry=["basis_size"]
        )
        score = when(
            col("basis_size") > 0,
            when(col("score") >= SCORE_FLOOR, col("score")).otherwise(0.0),
        )
        scored_df = scored_df.withColumns(
            {"basis_size": coalesce("basis_size", lit(0)), "score": score}
        )
        return scored_df.withColumn("is_outlier", threshold.is_outlier())

    def merge(self, models_df: DataFrame) -> tuple[Model, int]:
        """Merge all per-key sketches into one of the same size, and return it with the number of models merged.

        Sketches sum exactly, so merging any number of them takes only one extra shrink step, and the error bound
        of a single sketch over all rows still holds.
        """
        width = self.shape.width

        def sum_sketches(
            n_rows: pa.Array, weights: pa.Array, directions: pa.Array
        ) -> tuple[int, int, np.ndarray]:
            stacked = np.sqrt(weights.flatten().to_numpy())[
                :, None
            ] * kernels.to_matrix(directions.flatten(), width)
            return len(n_rows), n_rows.to_numpy().sum(), stacked.T @ stacked

        sketches_df = models_df.select("n_rows", "weights", "directions")
        n_models, n_rows, gram = sum_over_rows(
            sketches_df, sum_sketches, [(), (), (width, width)]
        )
        return self.rule.fold(
            Model.untrained(self.shape), Moments(int(n_rows), gram)
        ), int(n_models)
