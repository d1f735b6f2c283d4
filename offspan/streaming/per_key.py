"""Run one adaptive detector per key on a single stream.

Spark's keyed state would send all rows of a key to one task, regardless of skew. State is therefore stored in
a model table, which ``KeyedReplay`` updates while keeping hot keys distributed across tasks. Each trigger appends
models only for the keys it processed, and the table is compacted periodically.

The latest batch stays open until a newer one arrives, so a trigger boundary or a stop never splits it. Rows for a
closed batch are reassigned to the open batch and counted as late. A flush scores the open batch's current rows
without updating the stored models.
"""

from __future__ import annotations

import json
import logging
from contextlib import suppress
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, max_by, struct

from offspan import storage
from offspan.operators.keyed_replay import KeyedReplay, KeyedRun
from offspan.operators.lookup import LookupTable
from offspan.runtime import cached, run_concurrently
from offspan.streaming.running import RunningStream

MAX_MODEL_PARTS = 32

_log = logging.getLogger(__name__)


class TableParts(NamedTuple):
    """A table's part directories. Generations alternate paths, so a retried trigger can still read the old parts."""

    generation: int = 0
    count: int = 0

    def paths(self, table_path: str) -> list[str]:
        return [
            f"{table_path}/{self.generation % 2}/{part_no}"
            for part_no in range(self.count)
        ]

    def appended(self) -> TableParts:
        return TableParts(self.generation, self.count + 1)

    def replaced(self) -> TableParts:
        return TableParts(self.generation + 1, 1)


class TriggerState(NamedTuple):
    """State persisted after each trigger."""

    trigger: int = -1
    open_batch: int | None = None
    n_late: int = 0
    held: TableParts = TableParts()
    models: TableParts = TableParts()


class PerKeyDetector:
    """Appends to ``folder/results``, storing models in ``folder/models`` and the open batch in ``folder/held``."""

    def __init__(self, spark: SparkSession, folder: str, replay: KeyedReplay) -> None:
        self.spark = spark
        self.folder = folder
        self.replay = replay

    def start(self, rows: DataFrame, every_seconds: int | None = None) -> RunningStream:
        """Start the query on a stream with a ``feed`` column, dropping rows with an invalid vector or a null key."""
        keyed = self.replay.keyed
        valid_df = rows.filter(
            col(keyed.key).isNotNull() & keyed.layout.is_valid()
        ).select(*self.replay.columns)
        return RunningStream(
            valid_df,
            self.process,
            f"{self.folder}/checkpoint",
            every_seconds,
            self.flush,
        )

    def results(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/results").drop("trigger")

    def state(self, before: float = float("inf")) -> TriggerState:
        """Return the latest fully written state with a trigger ID below ``before``. Only the last two are retained."""
        states = [TriggerState()]
        for path in filter(
            partial(storage.exists, self.spark), map(self._state_path, (0, 1))
        ):
            with suppress(json.JSONDecodeError):
                *counters, buffer_parts, model_parts = json.loads(
                    storage.read_bytes(self.spark, path)
                )
                states.append(
                    TriggerState(
                        *counters, TableParts(*buffer_parts), TableParts(*model_parts)
                    )
                )
        return max(state for state in states if state.trigger < before)

    def process(self, rows: DataFrame, trigger: int) -> None:
        """Process one micro-batch. Retries are safe because the previous trigger's state is not modified."""
        state = self.state(before=trigger)
        batch_col = col(self.replay.batch)
        open_batch = lit(state.open_batch).cast("long")
        with cached(rows.select(*self.replay.columns)) as rows:
            assigned_batch = greatest(batch_col, open_batch)
            min_batch, max_batch, n_late = rows.agg(
                F.min(assigned_batch),
                F.max(assigned_batch),
                count_if(batch_col < open_batch),
            ).first()
            if n_late:
                _log.warning(
                    "%d rows came after their batch was closed, and join batch %d",
                    n_late,
                    state.open_batch,
                )
            rows = rows.withColumn(self.replay.batch, assigned_batch)
            buffer_parts, model_parts = state.held.appended(), state.models
            if max_batch is None:
                max_batch = state.open_batch
            elif max_batch > (
                min_batch if state.open_batch is None else state.open_batch
            ):
                model_parts = self._close(
                    state, rows.filter(batch_col < max_batch), trigger
                )
                buffer_parts = buffer_parts.replaced()
            _overwrite_table(
                rows.filter(batch_col == max_batch),
                buffer_parts.paths(f"{self.folder}/held")[-1],
            )
        state = TriggerState(
            trigger, max_batch, state.n_late + n_late, buffer_parts, model_parts
        )
        storage.write_bytes(
            self.spark, self._state_path(trigger), json.dumps(state).encode()
        )

    def flush(self) -> None:
        """Write provisional results for the open batch."""
        state = self.state()
        if state.held.count:
            with storage.temporary_folder(self.spark, "per-key") as work_dir:
                _overwrite_table(
                    self._run(state, work_dir).results,
                    f"{self.folder}/results/trigger=open",
                )

    def _close(
        self, state: TriggerState, incoming_df: DataFrame, trigger: int
    ) -> TableParts:
        """Score and train on the buffered rows and ``incoming_df``, then write the results and updated models."""
        with storage.temporary_folder(self.spark, "per-key") as work_dir:
            results_df, models_df = self._run(state, work_dir, incoming_df)
            models_df = models_df.withColumn("_trigger", lit(trigger).cast("long"))
            parts = state.models.appended()
            if parts.count > MAX_MODEL_PARTS:
                parts, models_df = parts.replaced(), self._newest(
                    self._stored_models(state).unionByName(models_df)
                )
            writes = {
                f"{self.folder}/results/trigger=open": results_df.limit(0),
                f"{self.folder}/results/trigger={trigger}": results_df,
                parts.paths(f"{self.folder}/models")[-1]: models_df,
            }
            run_concurrently(
                self.spark,
                [partial(_overwrite_table, df, path) for path, df in writes.items()],
            )
        return parts

    def _run(
        self, state: TriggerState, work_dir: str, *input_dfs: DataFrame
    ) -> KeyedRun:
        if state.held.count:
            input_dfs += (
                self.spark.read.parquet(*state.held.paths(f"{self.folder}/held")),
            )
        df = reduce(DataFrame.unionByName, input_dfs)
        if not state.models.count:
            return self.replay.run(
                df,
                storage.create_local_dataframe(
                    self.spark, [], self.replay.keyed.schema(df)
                ),
                work_dir,
            )
        key = self.replay.keyed.key
        active_keys = LookupTable.of(
            df.select(key, lit(True).alias("_active")).distinct()
        )
        versions_df = (
            active_keys.attach(self._stored_models(state), [key], ["_trigger"])
            .filter("_active")
            .drop("_active")
        )
        return self.replay.run(df, self._newest(versions_df).drop("_trigger"), work_dir)

    def _stored_models(self, state: TriggerState) -> DataFrame:
        return self.spark.read.parquet(*state.models.paths(f"{self.folder}/models"))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_model = max_by(struct(*versions_df.columns), "_trigger").alias("model")
        return (
            versions_df.groupBy(self.replay.keyed.key)
            .agg(latest_model)
            .select("model.*")
        )

    def _state_path(self, trigger: int) -> str:
        return f"{self.folder}/state-{trigger % 2}.json"


def _overwrite_table(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)
