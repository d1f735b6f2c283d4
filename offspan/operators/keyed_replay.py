"""Run one adaptive detector per key over a table containing multiple batches.

Each key's batches must be processed in order, but keys are independent. A small key's full history is therefore
replayed in one task, at the cost of a single shuffle. A hot key would overload that task, so hot keys stay
distributed across the cluster and are processed together, one batch at a time. Both paths give the same results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from offspan import storage
from offspan.functions import kernels
from offspan.model import Model, Moments
from offspan.operators.batches import MONITOR, TRAIN, iter_batches, stage_partitioned
from offspan.operators.keyed import (
    MODEL_SCHEMA,
    SCORE_FLOOR,
    KeyedModels,
    serialize_model,
    deserialize_model,
)
from offspan.operators.lookup import LookupTable
from offspan.operators.split import Threshold
from offspan.operators.updates import UpdateRule
from offspan.runtime import cached, run_concurrently

# Keys with at most this many vector elements (100 MB) are replayed in a single task.
MAX_CELLS_PER_KEY = 12_500_000


class KeyedRun(NamedTuple):
    """Replay output: the ID, key, batch, score and flag of each monitored row, and the final model for each key."""

    results: DataFrame
    models: DataFrame


@dataclass(frozen=True)
class KeyedReplay:
    """For each key and ``batch``, train on the training rows, score the monitored rows and update on the inliers.

    Until a key has a basis, its monitored rows get a null score and flag and do not update the model.
    """

    keyed: KeyedModels
    batch: str
    threshold: Threshold

    @property
    def columns(self) -> tuple[str, ...]:
        """The required input columns."""
        return (*self._identity, "feed", self.keyed.layout.column)

    @property
    def _identity(self) -> tuple[str, ...]:
        return self.keyed.row_id, self.keyed.key, self.batch

    def run(self, df: DataFrame, models_df: DataFrame, folder: str) -> KeyedRun:
        """Replay valid rows with non-null keys against ``models_df``. Outputs are backed by tables in ``folder``."""
        key = self.keyed.key
        with cached(df.select(*self.columns)) as df:
            counts_df = df.groupBy(key).agg(count("*").alias("_hot_rows"))
            hot_keys = LookupTable.of(
                counts_df.where(
                    col("_hot_rows") > MAX_CELLS_PER_KEY // self.keyed.shape.width
                )
            )
            if hot_keys.table.isEmpty():
                return self._key_by_key(df, models_df, folder)

            def filter_inputs(is_hot: bool) -> list[DataFrame]:
                joined = hot_keys.attach(
                    df, [key], [self.keyed.row_id]
                ), hot_keys.attach(models_df, [key], [key])
                return [
                    table.where(col("_hot_rows").isNotNull() == is_hot).drop(
                        "_hot_rows"
                    )
                    for table in joined
                ]

            jobs = [
                partial(
                    self._key_by_key, *filter_inputs(is_hot=False), f"{folder}/small"
                ),
                partial(
                    self._batch_by_batch, *filter_inputs(is_hot=True), f"{folder}/hot"
                ),
            ]
            small, hot = run_concurrently(df.sparkSession, jobs)
            return KeyedRun(
                small.results.unionByName(hot.results),
                small.models.unionByName(hot.models),
            )

    def _key_by_key(self, df: DataFrame, models_df: DataFrame, folder: str) -> KeyedRun:
        row_id, key, batch = self._identity
        shape = self.keyed.shape
        rule = self.keyed.rule
        layout = self.keyed.layout
        threshold = self.threshold

        def replay_key(
            group_key: tuple[pa.Scalar, ...], rows: pa.Table, state: pa.Table
        ) -> pa.Table:
            rows = rows.sort_by([(batch, "ascending"), (row_id, "ascending")])
            is_training, is_monitored = (
                pc.equal(rows["feed"], feed).to_numpy() for feed in (TRAIN, MONITOR)
            )
            batch_indices = np.split(
                np.arange(len(rows)),
                np.flatnonzero(np.diff(rows[batch].to_numpy())) + 1,
            )
            feed_indices = [
                (idx[is_training[idx]], idx[is_monitored[idx]]) for idx in batch_indices
            ]
            unit_rows = layout.unit_rows(rows[layout.column])
            model, scores = _replay_key_batches(
                deserialize_model(state, shape),
                unit_rows,
                feed_indices,
                rule,
                threshold,
            )

            results = rows.select([row_id, key, batch]).append_column(
                "score", pa.array(scores, from_pandas=True)
            )
            model_row = pa.table(
                {key: pa.repeat(group_key[0], 1), **serialize_model(model)}
            )
            return pa.concat_tables(
                [results.filter(is_monitored), model_row], promote_options="default"
            )

        # Write both outputs to a single table: one result row per monitored row and one model row per key.
        cogrouped = df.groupBy(key).cogroup(models_df.groupBy(key))
        output_df = cogrouped.applyInArrow(
            replay_key, self._schema(df, f"score double, {MODEL_SCHEMA}")
        )
        output_df = storage.write_table(output_df, folder)
        is_model = col("n_updates").isNotNull()
        return KeyedRun(
            output_df.where(~is_model).select(
                *self._identity, "score", threshold.is_outlier().alias("is_outlier")
            ),
            output_df.where(is_model).select(*models_df.columns),
        )

    def _batch_by_batch(
        self, df: DataFrame, models_df: DataFrame, folder: str
    ) -> KeyedRun:
        schema = self._schema(df, "score double, is_outlier boolean")
        with stage_partitioned(df, [self.batch, "feed"]) as df:
            for step, batch in enumerate(iter_batches(df, col(self.batch))):
                if batch.n_training:
                    models_df = storage.write_table(
                        self.keyed.update(batch.training, models_df),
                        f"{folder}/trained/{step}",
                    )
                if batch.n_monitored:
                    with cached(
                        self.keyed.detect(batch.monitored, models_df, self.threshold)
                    ) as scored_df:
                        scored_df.select(*schema.names).write.parquet(
                            f"{folder}/results/step={step}"
                        )
                        updated_models_df = self.keyed.update(
                            scored_df.where(~col("is_outlier")), models_df
                        )
                        models_df = storage.write_table(
                            updated_models_df, f"{folder}/adapted/{step}"
                        )
        results_df = storage.read_table(df.sparkSession, f"{folder}/results", schema)
        return KeyedRun(results_df.select(*schema.names), models_df)

    def _schema(self, df: DataFrame, extra_columns_ddl: str) -> StructType:
        id_schema = df.select(*self._identity).schema.toNullable()
        return StructType(
            id_schema.fields + StructType.fromDDL(extra_columns_ddl).fields
        )


def _replay_key_batches(
    model: Model,
    unit_rows: np.ndarray,
    feed_indices: list[tuple[np.ndarray, np.ndarray]],
    rule: UpdateRule,
    threshold: Threshold,
) -> tuple[Model, np.ndarray]:
    """Replay one key's batches, each given as a pair of (training, monitored) row indices. Runs on executors."""
    scores = np.full(len(unit_rows), np.nan)
    for training_idx, monitored_idx in feed_indices:
        model = rule.fold(model, Moments.of(unit_rows[training_idx]))
        if model.basis_size and len(monitored_idx):
            distances = kernels.distances(unit_rows[monitored_idx], model.basis)
            scores[monitored_idx] = np.where(distances >= SCORE_FLOOR, distances, 0.0)
            inlier_idx = monitored_idx[~threshold.flags(scores[monitored_idx])]
            model = rule.fold(model, Moments.of(unit_rows[inlier_idx]))
    return model, scores
