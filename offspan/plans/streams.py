"""Streaming detection jobs over the two raw line tables, in one-minute batches.

Each job processes the currently available data and then stops. Given the ``out_dir`` of an earlier run, it
resumes with that run's model and batch counter, and reads only the files added since.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    lit,
    median,
    timestamp_seconds,
)

from offspan import storage
from offspan.functions.times import MINUTE, floor_to, interval_start
from offspan.model import Model
from offspan.operators.batches import TRAIN, iter_batches, in_feed
from offspan.operators.lookup import iter_rows_by_key
from offspan.operators.matrix import matrices_to_cells
from offspan.operators.moments import iter_batch_moments
from offspan.operators.split import Fraction, Split, Threshold
from offspan.operators.updates import (
    Deterministic,
    Distributed,
    Global,
    Randomized,
    UpdateRule,
)
from offspan.plans.fleet import (
    FRACTION,
    LINE_SHAPE,
    LINE_LAYOUT,
    THRESHOLD,
    read_all_lines,
    resolve_output_folder,
    saved_sketch,
)
from offspan.runtime import run_concurrently
from offspan.sinks.results import OutlierTable, PrintedOutliers, ResultFolders
from offspan.sources.sketches import load_sketch
from offspan.sources.tables import read_table, stream_table
from offspan.streaming.detector import StreamingDetector
from offspan.streaming.intake import BATCH_KEY, admitted
from offspan.streaming.launch import LaunchConfig, LaunchError
from offspan.streaming.monitoring import monitor_batch
from offspan.streaming.options import DetectorOptions

# Number of launches that share one parsing pass over the input lines.
LAUNCHES_PER_PARSE = 64


def build_line_options(
    split: Split, rule: UpdateRule = Deterministic(), seconds: int = MINUTE
) -> DetectorOptions:
    """Build detector options for the raw line tables."""
    return DetectorOptions(
        split, rule, LINE_LAYOUT, batch_seconds=seconds, row_id="line_id"
    )


def _read_line_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "train_lines"), stream_table(
        spark, data_dir, "monitor_lines"
    )


def _build_detector_with_sink(
    spark: SparkSession, out_dir: str | None, options: DetectorOptions, **settings: Any
) -> StreamingDetector:
    output_path = resolve_output_folder(spark, out_dir, "detector")
    return StreamingDetector(
        spark,
        output_path,
        options,
        [ResultFolders.under(f"{output_path}/sets")],
        **settings,
    )


def _read_saved_flags(detector: StreamingDetector) -> DataFrame:
    (sink,) = detector.sinks
    return sink.read(detector.spark, "line_id long, score double").select(
        "line_id", "batch_no", "score", "is_outlier"
    )


def stream_train_and_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Fit on the training lines, flag monitored lines by threshold, save all results and keep updating the model."""
    detector = _build_detector_with_sink(
        spark, out_dir, build_line_options(Threshold(threshold))
    )
    return _read_saved_flags(detector.run(*_read_line_streams(spark, data_dir)))


def stream_detect_fraction_distributed(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    fraction: float = FRACTION,
) -> DataFrame:
    """Flag a fixed fraction of each batch, save all results, and update the model with the distributed rule."""
    detector = _build_detector_with_sink(
        spark, out_dir, build_line_options(Fraction(fraction), Distributed())
    )
    return _read_saved_flags(detector.run(*_read_line_streams(spark, data_dir)))


def stream_detect_global(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Flag outliers by threshold using the exact, full-history rule, the baseline for the sketch-based rules."""
    detector = _build_detector_with_sink(
        spark, out_dir, build_line_options(Threshold(threshold), Global())
    )
    return _read_saved_flags(detector.run(*_read_line_streams(spark, data_dir)))


def stream_detect_update(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Warm-start from the saved sketch and monitor without a training stream. The saved sketch is not modified."""
    options = build_line_options(Threshold(threshold))
    initial_model = load_sketch(saved_sketch(spark, data_dir, "lines"), LINE_SHAPE)
    detector = _build_detector_with_sink(spark, out_dir, options, start=initial_model)
    return _read_saved_flags(
        detector.run(None, stream_table(spark, data_dir, "monitor_lines"))
    )


def stream_print_outliers_randomized(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    seed: int = 0,
    probes: int | None = None,
    to_console: bool = False,
) -> DataFrame:
    """Run the detector with the randomized rule, printing each batch's outliers and writing them to a table."""
    options = build_line_options(
        Threshold(threshold), Randomized(seed=seed, probes=probes)
    )
    output_path = resolve_output_folder(spark, out_dir, "detector")
    outlier_table = OutlierTable(f"{output_path}/outliers")
    detector = StreamingDetector(
        spark, output_path, options, [PrintedOutliers(to_console), outlier_table]
    )
    detector.run(*_read_line_streams(spark, data_dir))
    outliers_df = outlier_table.read(
        spark, "line_id long, features array<double>, score double"
    )
    return outliers_df.select("line_id", "batch_no", "features", "score")


def stream_train(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit on the training lines only, save every model version, and return the final sketch and projector."""
    detector = StreamingDetector(
        spark,
        resolve_output_folder(spark, out_dir, "training"),
        build_line_options(Threshold(THRESHOLD)),
    )
    model = detector.run(stream_table(spark, data_dir, "train_lines"), None).model
    cells_df = matrices_to_cells(spark, sketch=model.sketch, projector=model.projector)
    return cells_df.withColumn("n_rows", lit(model.n_rows).cast("long"))


def _print_to_stderr(line: str) -> None:
    print(line, file=sys.stderr, flush=True)


def batch_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    report: Callable[[str], None] = _print_to_stderr,
) -> DataFrame:
    """Run the detector, and report and return each monitored batch's row count, outlier count and duration."""
    detector = _build_detector_with_sink(
        spark, out_dir, build_line_options(Threshold(threshold)), report=report
    )
    metrics_df = detector.run(*_read_line_streams(spark, data_dir)).metrics()
    minute_start = timestamp_seconds(BATCH_KEY).alias("minute_start")
    return metrics_df.select(
        "batch_no", minute_start, "n_rows", "n_outliers", "seconds", "mean_seconds"
    )


def compare_detection_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    save_sets: bool = False,
) -> DataFrame:
    """Benchmark every update rule with both splits on the same batches, and report which keep up with the stream.

    The configurations run sequentially on each batch to avoid contention, in rotating order to spread the
    cold-start cost. Writing results costs about the same for all of them, and is timed only with ``save_sets``.
    """
    output_path = resolve_output_folder(spark, out_dir, "latency")
    reports = []
    rules = (Deterministic(), Randomized(), Distributed(), Global())
    splits = (Threshold(THRESHOLD), Fraction(FRACTION))
    models = {
        build_line_options(split, rule): Model.untrained(LINE_SHAPE)
        for rule in rules
        for split in splits
    }
    run_order = deque(models)
    batch_no = 0
    with admitted(
        read_all_lines(spark, data_dir),
        LINE_LAYOUT,
        interval_start("arrived_at", MINUTE),
    ) as valid_df:
        train_moments = dict(
            iter_batch_moments(valid_df.filter(in_feed(TRAIN)), BATCH_KEY, LINE_LAYOUT)
        )
        for batch in iter_batches(valid_df, col(BATCH_KEY)):
            if batch.n_training:
                models = {
                    config: config.rule.fold(model, train_moments[batch.key])
                    for config, model in models.items()
                }
            if not batch.n_monitored:
                continue
            batch_no += 1
            run_order.rotate()
            for config in run_order:
                names = config.rule.name, config.split.name
                sinks = (
                    [ResultFolders.under(f"{output_path}/{'-'.join(names)}")]
                    if save_sets
                    else []
                )
                models[config], report = monitor_batch(
                    batch, batch_no, models[config], config, sinks
                )
                reports.append(
                    (*names, report.n_rows, report.n_outliers, report.seconds)
                )

    schema = "rule_name string, split_name string, n_rows long, n_outliers long, seconds double"
    return (
        storage.create_local_dataframe(spark, reports, schema)
        .groupBy("rule_name", "split_name")
        .agg(
            count("*").alias("n_batches"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_outliers").alias("n_outliers"),
            avg("seconds").alias("mean_seconds"),
            median("seconds").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
            (F.sum("n_rows") / F.sum("seconds")).alias("rows_per_second"),
            (F.max("seconds") <= MINUTE).alias("keeps_up"),
        )
    )


def launch_detector_runs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate every recorded command line, and run the valid ones over the raw lines.

    Each run's paths are overridden with per-run folders under ``out_dir``, so the file systems named in its
    arguments are never accessed.
    """
    output_path = resolve_output_folder(spark, out_dir, "launches")
    results = []
    launches = []
    for run_id, args in iter_rows_by_key(
        read_table(spark, data_dir, "launches"), "run_id", row_bytes=1024
    ):
        try:
            launches.append((run_id, LaunchConfig.parse(args)))
        except LaunchError as error:
            results.append((run_id, error.check, None, None, None))

    def run_detector(valid_df: DataFrame, run_id: int, config: LaunchConfig) -> tuple:
        run_dir = f"{output_path}/run_id={run_id}"
        sink = replace(
            config, normal_dir=f"{run_dir}/normal", outlier_dir=f"{run_dir}/outliers"
        ).sink()
        detector = StreamingDetector(
            spark,
            run_dir,
            build_line_options(config.split, config.rule, config.seconds),
            [sink],
        )
        detector.advance(
            iter_batches(valid_df, floor_to(col(BATCH_KEY), config.seconds))
        )
        totals_df = detector.metrics().agg(
            count("*"), F.sum("n_outliers"), F.sum("score_sum")
        )
        n_batches, n_outliers, score_sum = totals_df.first()
        return run_id, "ok", n_batches, n_outliers or 0, score_sum or 0.0

    def quarantine(invalid_df: DataFrame) -> None:
        invalid_df.write.mode("ignore").parquet(f"{output_path}/quarantine")

    for group in batched(launches, LAUNCHES_PER_PARSE):
        # Stage lines by the latest interval start in the group, so no partition spans any launch's batch boundary.
        interval_starts = array(
            *(interval_start("arrived_at", config.seconds) for _, config in group)
        )
        with admitted(
            read_all_lines(spark, data_dir),
            LINE_LAYOUT,
            array_max(interval_starts),
            quarantine,
        ) as valid_df:
            results += run_concurrently(
                spark, [partial(run_detector, valid_df, *launch) for launch in group]
            )
    schema = (
        "run_id long, status string, n_batches long, n_outliers long, score_sum double"
    )
    return storage.create_local_dataframe(spark, results, schema)
