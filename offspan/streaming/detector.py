"""Adaptive outlier detection on Structured Streaming.

All rows share one model, so it cannot be keyed state: that would send every row through one task.
Instead, both feeds run in a single ``foreachBatch`` query, where each pass over a batch is an ordinary parallel
job. Spark delivers each trigger at least once. Output is still exactly-once, because a replayed batch
overwrites its own output, and the model is committed last, together with the detector's progress.

When batching by time or by a column, batch boundaries are independent of triggers and restarts. The latest interval
stays open, with its rows buffered on shared storage, until a later one arrives. Rows for a closed interval are added
to the open one and marked ``is_late``. A flush, such as at the end of a run, processes the rows buffered so far. If
more rows then arrive for that batch, it is reprocessed from the pre-flush model and its output is overwritten.

State folder layout::

    checkpoint/              Spark's streaming checkpoint, which tracks delivered input
    models/step=<n>/         a snapshot of the model, options and counters after each step
    held/part=<n>/           buffered rows of the open batch
    metrics/                 one row per monitored batch
    ledger/                  one row per interval, with counts that reconcile all rows received
    quarantine/trigger=<n>/  invalid rows, each with a reason
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from offspan import storage
from offspan.errors import InvalidInputError, MissingModelError, UntrainedModelError
from offspan.functions.vectors import Dense, Layout
from offspan.model import Model
from offspan.operators.batches import TRAIN, Batch, in_feed
from offspan.operators.validation import get_most_common_width, raise_on_invalid_rows
from offspan.runtime import run_concurrently
from offspan.sinks.models import ModelVersions, SavedModel
from offspan.sinks.records import RecordTable
from offspan.sinks.results import Sink
from offspan.streaming import intake
from offspan.streaming.intake import BATCH_KEY, BatchCounts
from offspan.streaming.monitoring import monitor_batch
from offspan.streaming.options import DetectorOptions
from offspan.streaming.running import RunningStream

METRICS_SCHEMA = (
    "batch_no long, batch_key long, n_rows long, n_outliers long, score_sum double, "
    "seconds double, mean_seconds double"
)
LEDGER_SCHEMA = (
    "batch_key long, n_rows long, n_late long, n_invalid long, n_training long, n_normal long, n_outliers long, "
    "score_sum double"
)

_METRICS_LINE_FORMAT = "Batch {batch_no}: {n_outliers} of {n_rows} flagged in {seconds:.3f} s, mean {mean_seconds:.3f} s"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """A detector's processing position, saved with each snapshot.

    ``step`` counts snapshots and ``batch_no`` counts batches with monitored rows. ``batch_key`` is the latest
    interval. While it is open, ``held`` has its row counts, ``held_parts`` is the number of buffer folders, and
    ``flushed`` indicates that the rows buffered so far have been processed.
    """

    step: int = 0
    trigger: int = -1
    batch_key: int = 0
    batch_no: int = 0
    total_seconds: float = 0.0
    held: BatchCounts = BatchCounts()
    held_parts: int = 0
    flushed: bool = False

    @classmethod
    def of(cls, snapshot: SavedModel) -> Progress:
        progress = cls(**snapshot.notes["progress"])
        return replace(progress, held=BatchCounts(*progress.held))

    def closed(self) -> Progress:
        return replace(self, held=BatchCounts(), held_parts=0, flushed=False)


def _get_snapshot_store(spark: SparkSession, folder: str) -> ModelVersions:
    return ModelVersions(spark, f"{folder}/models", counter="step")


def load_latest_snapshot(spark: SparkSession, folder: str) -> SavedModel | None:
    """Load the latest complete snapshot from a detector's state folder, or return None if there is none."""
    return next(
        (snapshot for _, snapshot in _get_snapshot_store(spark, folder).newest_first()),
        None,
    )


class StreamingDetector:
    """Trains on a trusted feed, scores a monitored feed and updates the model with the rows classified as normal.

    If ``folder`` contains state from an earlier run, the detector resumes from it. Only ``split`` and ``strict`` may
    differ from the stored options, though an explicit layout may replace an inferred one. ``start`` is the
    warm-start model, used unless the detector already has a trained model of its own.

    ``report`` is called with a message for each monitored batch and each trigger with invalid or late rows.
    ``keep_snapshots`` limits how many snapshots written by this instance are retained; the oldest are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: DetectorOptions,
        sinks: Sequence[Sink] = (),
        start: Model | None = None,
        report: Callable[[str], None] = _log.info,
        keep_snapshots: int | None = None,
    ) -> None:
        if keep_snapshots is not None and keep_snapshots < 2:
            raise ValueError(
                "A flushed batch is judged anew from the snapshot before it, so keep at least two"
            )
        self.spark = spark
        self.folder = folder
        self.options = options
        self.sinks = sinks
        self.report = report
        self.keep_snapshots = keep_snapshots
        self.model = self._start = start
        self.progress = Progress()
        self._own_steps: deque[int] = deque()
        self._metrics = RecordTable(
            spark, f"{folder}/metrics", "batch-", METRICS_SCHEMA
        )
        self._ledger = RecordTable(spark, f"{folder}/ledger", "key", LEDGER_SCHEMA)
        if snapshot := load_latest_snapshot(spark, folder):
            stored_options = DetectorOptions.from_json(snapshot.notes["options"])
            layout = stored_options.layout or options.layout
            if (
                replace(
                    stored_options,
                    split=options.split,
                    strict=options.strict,
                    layout=layout,
                )
                != options
            ):
                raise ValueError(
                    f"{folder} belongs to a detector with other options: {stored_options}"
                )
            self.progress = Progress.of(snapshot)
            if (
                layout
                and layout.width != snapshot.model.shape.width
                and not self.progress.batch_no
            ):
                # The inferred width was wrong, but no batch has been scored with it yet.
                self.progress = self.progress.closed()
            elif snapshot.model.is_trained or start is None:
                self.model = snapshot.model
        if options.layout is not None:
            self.model = self.model or Model.untrained(
                options.shape(options.layout.width)
            )
            if self.model.shape.width != options.layout.width:
                raise ValueError(
                    f"The model has width {self.model.shape.width}, not {options.layout.width}"
                )

    @classmethod
    def resume(
        cls, spark: SparkSession, folder: str, sinks: Sequence[Sink] = ()
    ) -> StreamingDetector:
        """Resume an earlier run with its stored options."""
        snapshot = load_latest_snapshot(spark, folder)
        if snapshot is None:
            raise MissingModelError(f"There is no detector to resume in {folder}")
        return cls(
            spark, folder, DetectorOptions.from_json(snapshot.notes["options"]), sinks
        )

    @property
    def layout(self) -> Layout | None:
        """The vector layout, or None until the width is known."""
        return self.options.layout or (self.model and Dense(self.model.shape.width))

    def start(
        self,
        training_df: DataFrame | None,
        monitored_df: DataFrame | None,
        every_seconds: int | None = None,
    ) -> RunningStream:
        """Start the query on streams of ``line_text`` or vectors. Without a trigger interval, stop once caught up.

        While awaited, a long-running query flushes after its feeds are idle for one batch interval plus two triggers.
        """
        checkpoint_path = f"{self.folder}/checkpoint"
        if self.progress.step and not storage.exists(self.spark, checkpoint_path):
            # Spark would restart trigger IDs at 0, and new batches would be skipped as already processed.
            raise FileNotFoundError(
                f"{checkpoint_path} is gone; start a new detector from the last model instead"
            )
        feeds_df = intake.union_feeds(training_df, monitored_df)
        idle_seconds = (
            math.inf
            if every_seconds is None
            else (self.options.batch_seconds or 0) + 2 * every_seconds
        )
        return RunningStream(
            feeds_df,
            self.process,
            checkpoint_path,
            every_seconds,
            self.flush,
            idle_seconds,
        )

    def run(
        self, training_df: DataFrame | None, monitored_df: DataFrame | None
    ) -> StreamingDetector:
        """Process all currently available data, then stop."""
        self.start(training_df, monitored_df).wait()
        return self

    def metrics(self) -> DataFrame:
        return self._metrics.read()

    def ledger(self) -> DataFrame:
        """Return the total, late, invalid, training, normal and outlier row counts for each interval."""
        return self._ledger.read()

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def process(self, df: DataFrame, trigger: int) -> None:
        """Process one micro-batch of rows from both feeds."""
        if self.model is None:
            width = get_most_common_width(
                intake.with_invalid_reason(df.filter(in_feed(TRAIN)), None)
            )
            self.model = (
                None if width is None else Model.untrained(self.options.shape(width))
            )

        raw_key = self.options.batch_key()
        interval = None if raw_key is None else self._interval(df, raw_key)
        is_replay = trigger == self.progress.trigger
        if is_replay:
            # An earlier attempt handled the invalid rows and the first batches, so resume with the remaining backlog.
            if raw_key is None:
                return
            df = df.filter(interval > self.progress.batch_key)
        df = df.withColumn(
            "is_late", lit(False) if raw_key is None else raw_key < interval
        )

        def handle_invalid(invalid_df: DataFrame) -> None:
            if self.options.strict:
                raise_on_invalid_rows(invalid_df)
            elif not is_replay:
                invalid_df.write.mode("overwrite").parquet(
                    f"{self.folder}/quarantine/trigger={trigger}"
                )

        with intake.checked(df, self.layout, interval) as checked_df:
            jobs = [
                lambda: handle_invalid(intake.filter_invalid_rows(checked_df)),
                lambda: intake.count_by_interval(checked_df),
            ]
            _, counts_by_key = run_concurrently(self.spark, jobs)
            self._review(
                trigger, reduce(BatchCounts.plus, counts_by_key.values(), BatchCounts())
            )
            if self.model is None:
                return
            keys = sorted(counts_by_key.keys() - {None})
            for key in keys:
                batch_df = intake.filter_valid_rows(checked_df).filter(
                    col(BATCH_KEY) == key
                )
                self._take(
                    trigger,
                    key,
                    batch_df,
                    counts_by_key[key],
                    stays_open=raw_key is not None and key == keys[-1],
                )

    def advance(self, batches: Iterable[Batch], trigger: int = 0) -> None:
        """Process complete batches of valid rows in order, skipping those committed by an earlier attempt."""
        for batch in batches:
            if (trigger, batch.key) > (self.progress.trigger, self.progress.batch_key):
                self._take(
                    trigger,
                    batch.key,
                    batch.rows,
                    BatchCounts(batch.n_training, batch.n_monitored),
                    stays_open=False,
                )

    def flush(self) -> None:
        """Process the rows buffered so far for the open batch, without closing it."""
        if any(self.progress.held) and not self.progress.flushed:
            model, progress = self._judge(self.model, self.progress)
            self._save(model, replace(progress, flushed=True))

    def _interval(self, df: DataFrame, raw_key: Column) -> Column:
        """Return each row's effective interval: ``raw_key``, or for a late row the interval open when it arrived."""
        order_col = self.options.arrival_order
        interval = (
            raw_key if order_col is None else intake.running_max(df, raw_key, order_col)
        )
        if self.progress.step:
            interval = greatest(interval, lit(self.progress.batch_key))
        return when(raw_key.isNotNull(), interval)

    def _review(self, trigger: int, totals: BatchCounts) -> None:
        if totals.n_invalid or totals.n_late:
            self.report(
                f"Trigger {trigger}: {totals.n_invalid} rows quarantined, {totals.n_late} late"
            )
        if self.model is None and totals.n_monitored:
            raise UntrainedModelError
        if self.options.layout is None and totals.n_wrong_width:
            # Earlier rows count as evidence for the inferred width only once both feeds have matched it.
            n_matching = (
                totals.n_training
                + totals.n_monitored
                + (self.model.n_rows if self.progress.batch_no else 0)
            )
            if totals.n_wrong_width > n_matching:
                raise InvalidInputError(
                    f"Most new rows, {totals.n_wrong_width} of them, do not have the inferred width "
                    f"{self.layout.width}. State the width and start again."
                )

    def _take(
        self,
        trigger: int,
        key: int,
        df: DataFrame,
        counts: BatchCounts,
        stays_open: bool,
    ) -> None:
        """Add rows to an interval's batch, closing the previous interval first."""
        if any(self.progress.held) and key != self.progress.batch_key:
            self.flush()
        model, progress = self.model, self.progress
        if key != progress.batch_key:
            progress = progress.closed()
        elif progress.flushed:
            pre_flush_snapshot = _get_snapshot_store(self.spark, self.folder).load(
                progress.step - 1
            )
            model = pre_flush_snapshot.model
            progress = Progress.of(pre_flush_snapshot)
            model = model if model.is_trained else self._start or model
        progress = replace(
            progress, trigger=trigger, batch_key=key, held=progress.held.plus(counts)
        )
        if stays_open:
            df.write.mode("overwrite").parquet(self._held_part(progress.held_parts))
            self._save(model, replace(progress, held_parts=progress.held_parts + 1))
        else:
            model, progress = self._judge(model, progress, df)
            self._save(model, progress.closed())

    def _judge(
        self, model: Model, progress: Progress, *dfs: DataFrame
    ) -> tuple[Model, Progress]:
        """Train on and score the open batch, which consists of its buffered rows and the new rows in ``dfs``."""
        if progress.held_parts:
            dfs += (
                self.spark.read.parquet(
                    *map(self._held_part, range(progress.held_parts))
                ),
            )
        counts = progress.held
        batch = Batch(
            progress.batch_key,
            reduce(DataFrame.unionByName, dfs),
            counts.n_training,
            counts.n_monitored,
        )
        n_outliers, score_sum = 0, 0.0
        if batch.n_training:
            model = self.options.rule.update(model, batch.training, self.layout)
        if batch.n_monitored:
            batch_no = progress.batch_no + 1
            model, report = monitor_batch(
                batch,
                batch_no,
                model,
                replace(self.options, layout=self.layout),
                self.sinks,
            )
            progress = replace(
                progress,
                batch_no=batch_no,
                total_seconds=progress.total_seconds + report.seconds,
            )
            n_outliers = report.n_outliers
            score_sum = report.score_sum
            metrics = {
                **report._asdict(),
                "mean_seconds": progress.total_seconds / batch_no,
            }
            self._metrics.put(batch_no, **metrics)
            self.report(_METRICS_LINE_FORMAT.format(**metrics))
        if self.options.batch_key() is not None:
            self._ledger.put(
                batch.key,
                batch_key=batch.key,
                n_rows=counts.n_training + counts.n_monitored + counts.n_invalid,
                n_normal=counts.n_monitored - n_outliers,
                n_outliers=n_outliers,
                score_sum=score_sum,
                **counts._asdict(),
            )
        return model, progress

    def _held_part(self, part_no: int) -> str:
        return f"{self.folder}/held/part={part_no}"

    def _save(self, model: Model, progress: Progress) -> None:
        progress = replace(progress, step=self.progress.step + 1)
        snapshot_store = _get_snapshot_store(self.spark, self.folder)
        snapshot_store.save(
            progress.step,
            model,
            options=self.options.to_json(),
            progress=asdict(progress),
        )
        self.model, self.progress = model, progress
        if self.keep_snapshots is not None:
            self._own_steps.append(progress.step)
            if len(self._own_steps) > self.keep_snapshots:
                storage.remove_own(
                    self.spark, snapshot_store.folder(self._own_steps.popleft())
                )
