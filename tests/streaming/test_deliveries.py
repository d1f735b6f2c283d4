"""Incremental runs must produce the same result as a single run over the full input."""

import os
import shutil
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit, pmod

from offspan import Threshold
from offspan.operators.keyed_replay import KeyedReplay
from offspan.plans import devices, fleet, streams, wide
from offspan.streaming.per_key import PerKeyDetector
from offspan.streaming.rates import HourlyRates
from tests.support.brute_force import EPOCH, group_by
from tests.support.compare import assert_rows_equal, collect_rows

EARLY_MINUTES = pc.year(pc.field("arrived_at")) < 1970
EARLY_BATCHES = pc.field("batch_no") < 3
HALF_OF_EVERY_HOUR = pc.field("point_id") < 0
MINUTE = timedelta(minutes=1)
LINES = ["train_lines", "monitor_lines"]

update_with_few_probes = partial(wide.update_randomized, probes=24)


def append_delivery(tables, folder, table_names, condition, delivery_no):
    """Append a file to each table, with a modification time one year earlier than the previous delivery's."""
    shutil.copytree(
        Path(tables.path, "saved_sketches.parquet"),
        folder / "saved_sketches.parquet",
        dirs_exist_ok=True,
    )
    for name in table_names:
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            pq.read_table(Path(tables.path, table_dir.name)).filter(condition),
            table_dir / f"{delivery_no}.parquet",
        )
        os.utime(
            table_dir / f"{delivery_no}.parquet",
            (0, time.time() - delivery_no * 365 * 86400),
        )


def build_mid_batch_conditions(rows, key_fn, key_expr, id_column):
    """Build filters for three deliveries, two of which end inside the largest batch (excluding the first batch)."""
    batch_key, batch = max(
        list(group_by(rows, key_fn).items())[1:], key=lambda item: len(item[1])
    )
    ids = sorted(row.id for row in batch)
    first, second = (
        (key_expr < batch_key)
        | (key_expr == batch_key) & (pc.field(id_column) < ids[len(ids) * n // 3])
        for n in (1, 2)
    )
    return [first, second & ~first, ~second]


def assert_matches_single_run(spark, tables, folder, job, table_names, conditions):
    for delivery_no, condition in enumerate(conditions):
        append_delivery(tables, folder, table_names, condition, delivery_no)
        incremental_rows = collect_rows(
            job(spark, str(folder), out_dir=str(folder / "out"))
        )
    assert_rows_equal(incremental_rows, collect_rows(job(spark, tables.path)))


def test_resumes_mid_minute(spark, awkward, tmp_path):
    minute = pc.floor_temporal(pc.field("arrived_at"), unit="minute")
    conditions = build_mid_batch_conditions(
        awkward.lines("monitor"),
        lambda row: EPOCH + row.second // 60 * MINUTE,
        minute,
        "line_id",
    )
    assert_matches_single_run(
        spark, awkward, tmp_path, streams.stream_train_and_detect, LINES, conditions
    )


@pytest.mark.parametrize(
    "job",
    [
        devices.stream_per_source_detect,
    ],
)
def test_resumes_mid_batch_of_points(spark, awkward, tmp_path, job):
    conditions = build_mid_batch_conditions(
        awkward.training, lambda row: row.batch_no, pc.field("batch_no"), "point_id"
    )
    assert_matches_single_run(spark, awkward, tmp_path, job, ["points"], conditions)


def test_resumes_mid_batch_of_counters(spark, awkward, tmp_path):
    training_rows = [row for row in awkward.counters if row.feed == "train"]
    conditions = build_mid_batch_conditions(
        training_rows, lambda row: row.batch_no, pc.field("batch_no"), "row_id"
    )
    assert_matches_single_run(
        spark, awkward, tmp_path, update_with_few_probes, ["sparse_points"], conditions
    )


def test_update_rejects_changed_seed(spark, awkward, out):
    update_with_few_probes(spark, awkward.path, out_dir=out)
    with pytest.raises(ValueError, match="other options"):
        update_with_few_probes(spark, awkward.path, out_dir=out, seed=1)


def test_metrics_are_reported_without_any_logging_setup(spark, awkward, capsys):
    n_batches = streams.batch_metrics(spark, awkward.path).count()
    assert capsys.readouterr().err.count(" s, mean ") == n_batches > 0


def test_hourly_rates_are_idempotent_on_trigger_replay(
    spark, awkward, out, monkeypatch
):
    monkeypatch.setattr("offspan.streaming.rates.TRIGGERS_PER_MERGE", 2)
    readings_df = fleet.read_valid_points(spark, awkward.path, "monitor").dropna(
        subset=["source_id", "measured_at"]
    )
    rates = HourlyRates(
        spark, out, fleet.load_saved_model(spark, awkward.path), Threshold(0.333)
    )
    for trigger, bucket in (0, 0), (1, 1), (1, 1), (2, None), (3, 2), (4, 3), (4, 3):
        rates.process(
            readings_df.filter(pmod(F.hash("point_id"), lit(4)) == bucket), trigger
        )
    assert_rows_equal(
        collect_rows(rates.hours()),
        collect_rows(devices.stream_outlier_rate_windows(spark, awkward.path)),
    )


def test_per_key_detector_is_idempotent_on_trigger_replay(
    spark, awkward, out, monkeypatch
):
    monkeypatch.setattr("offspan.streaming.per_key.MAX_MODEL_PARTS", 1)
    points_df = fleet.read_valid_points(spark, awkward.path).dropna(subset="source_id")
    detector = PerKeyDetector(
        spark, out, KeyedReplay(devices.DEVICE_MODELS, "batch_no", Threshold(0.333))
    )
    for trigger, condition in (
        (0, "batch_no < 3"),
        (1, "false"),
        (2, "batch_no >= 3"),
        (2, "batch_no >= 3"),
    ):
        detector.process(points_df.filter(condition), trigger)
    detector.flush()
    results_df = detector.results().select(
        "point_id", "source_id", "score", "is_outlier"
    )
    assert_rows_equal(
        collect_rows(results_df),
        collect_rows(devices.stream_per_source_detect(spark, awkward.path)),
    )


def test_per_key_trigger_writes_only_updated_models_and_keeps_late_rows(spark, out):
    def create_points_df(*rows):
        df = spark.createDataFrame(
            rows, "point_id long, source_id long, batch_no long, feed string"
        )
        return df.withColumn("features", array_repeat(lit(1.0), 25)).coalesce(1)

    detector = PerKeyDetector(
        spark, out, KeyedReplay(devices.DEVICE_MODELS, "batch_no", Threshold(0.333))
    )
    detector.process(
        create_points_df(
            *((n, n, 0, "train") for n in range(20)), (20, 7, 1, "monitor")
        ),
        0,
    )
    detector.process(create_points_df((21, 7, 0, "monitor"), (22, 8, 2, "monitor")), 1)
    state = detector.state()
    assert [
        spark.read.parquet(path).count() for path in state.models.paths(f"{out}/models")
    ] == [20, 1]
    assert (
        state.n_late == 1
        and collect_rows(detector.results().select("batch_no", "is_outlier"))
        == [(1, False)] * 2
    )
