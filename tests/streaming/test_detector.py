import logging
import queue
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from offspan import (
    Dense,
    DetectorOptions,
    Fraction,
    Global,
    InvalidInputError,
    Randomized,
    ResultFolders,
    Shape,
    Sparse,
    StreamingDetector,
    Threshold,
    UntrainedModelError,
    fit,
    storage,
    with_features,
)
from offspan.streaming.folders import watch_folders
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.worked_example import (
    MONITORED_VECTORS,
    PROBE_VECTOR,
    PROBE_SCORE_AFTER_FEEDBACK,
    EXPECTED_SCORES,
    TRAINING_VECTORS,
    create_features_df,
)

OPTIONS = DetectorOptions(Threshold(0.333))
BY_MINUTE = replace(OPTIONS, batch_seconds=60)

FIRST_BATCH = [
    (vector, score, 1, score >= 0.333)
    for vector, score in zip(MONITORED_VECTORS, EXPECTED_SCORES)
]
TWO_BATCHES = [*FIRST_BATCH, (PROBE_VECTOR, PROBE_SCORE_AFTER_FEEDBACK, 2, False)]


@pytest.fixture
def run(spark, folders, tmp_path):
    """Return a function that resumes from stored state, processes available input and returns all saved results."""

    def run_detector(options=OPTIONS, name="detector", initial_model=None):
        sink = ResultFolders.under(f"{tmp_path}/{name}/sets", "text")
        detector = StreamingDetector(
            spark, f"{tmp_path}/{name}", options, [sink], initial_model
        )
        watch_folders(detector, folders.train, folders.monitor).wait()
        return collect_rows(sink.read(spark))

    return run_detector


@pytest.fixture
def stored(spark, tmp_path):
    return lambda: StreamingDetector.resume(spark, f"{tmp_path}/detector")


def test_trigger_trains_before_scoring_and_infers_width_from_training_rows(
    folders, run, stored
):
    # The malformed lines are synthetic test data.
    folders.land("monitor", [*MONITORED_VECTORS, "1 2 3"])
    folders.land("train", ["1 2 3", "header", *TRAINING_VECTORS])
    assert_rows_equal(run(), FIRST_BATCH)
    assert stored().model.shape == Shape(5, 1, 2)
    quarantined = [
        ("monitor", "1 2 3", "wrong_width"),
        ("train", "1 2 3", "wrong_width"),
        ("train", "header", "not_a_number"),
    ]
    assert_rows_equal(
        collect_rows(stored().quarantine().select("feed", "line_text", "reason")),
        quarantined,
    )


def test_scoring_before_training_requires_initial_model(spark, folders, run):
    folders.land("monitor", MONITORED_VECTORS)
    with pytest.raises(UntrainedModelError):
        run()
    assert_rows_equal(
        run(initial_model=fit(create_features_df(spark, TRAINING_VECTORS), Dense(5))),
        FIRST_BATCH,
    )


def test_batch_numbers_and_mean_duration_survive_restarts_and_skip_empty_triggers(
    folders, run, stored, caplog
):
    caplog.set_level(logging.INFO, logger="offspan")
    for vectors in [""], TRAINING_VECTORS, MONITORED_VECTORS, ["?"], [PROBE_VECTOR]:
        folders.land("train" if vectors is TRAINING_VECTORS else "monitor", vectors)
        results = run()
    assert_rows_equal(results, TWO_BATCHES, tolerance=1e-6)

    metrics = stored().metrics().orderBy("batch_no").collect()
    assert [(row.batch_no, row.n_rows, row.n_outliers) for row in metrics] == [
        (1, 6, 3),
        (2, 1, 0),
    ]
    assert metrics[1].mean_seconds == pytest.approx(
        fmean(row.seconds for row in metrics)
    )
    assert "Batch 1: 3 of 6 flagged" in caplog.text


def test_outlier_only_batch_is_saved_without_updating_model(folders, run, stored):
    folders.land("train", TRAINING_VECTORS, second=0)
    folders.land("monitor", [[0, 0, 0, 0, 1]] * 9, second=60)
    folders.land("monitor", [PROBE_VECTOR], second=120)
    assert_rows_equal(
        run(BY_MINUTE),
        [([0, 0, 0, 0, 1], 1, 1, True)] * 9 + [(PROBE_VECTOR, 0, 2, False)],
    )
    assert stored().model.n_rows == len(TRAINING_VECTORS) + 1


def test_later_training_rows_update_model_without_being_scored(folders, run):
    folders.land("train", TRAINING_VECTORS, second=59)
    folders.land("monitor", [[0, 0, 0, 1, 0]], second=0)
    folders.land("train", [[0, 0, 0, 1, 0]] * 2, second=60)
    folders.land("monitor", [PROBE_VECTOR], second=119)
    assert_rows_equal(
        run(BY_MINUTE), [([0, 0, 0, 1, 0], 1, 1, True), (PROBE_VECTOR, 1, 2, True)]
    )


@pytest.mark.parametrize(
    "fails_at", ["step=2/_model.json", "step=3/sketch.parquet", "batch-2.parquet"]
)
def test_crash_after_sink_write_preserves_exactly_once_semantics(
    folders, run, stored, monkeypatch, fails_at
):
    def write_or_crash(spark, path, content, original_write=storage.write_bytes):
        if path.endswith(fails_at):
            raise OSError("a crash made up for the test")
        original_write(spark, path, content)

    for minute, (feed, vectors) in enumerate(
        [
            ("train", TRAINING_VECTORS),
            ("monitor", MONITORED_VECTORS),
            ("monitor", [PROBE_VECTOR]),
        ]
    ):
        folders.land(feed, [*vectors, "header"], second=60 * minute)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(storage, "write_bytes", write_or_crash)
        run(BY_MINUTE)
    assert_rows_equal(run(BY_MINUTE), TWO_BATCHES, tolerance=1e-6)
    assert (
        stored().model.n_updates,
        stored().metrics().count(),
        stored().quarantine().count(),
    ) == (3, 2, 3)


def test_incremental_runs_match_backfill_with_same_seed(folders, run):
    rng = np.random.default_rng(10)
    # A tight tolerance would converge to the same result regardless of the seed.
    options = replace(
        BY_MINUTE, split=Fraction(0.2), rule=Randomized(seed=4, probes=4, tolerance=0.3)
    )
    for minute in range(3):
        for feed in "train", "monitor":
            folders.land(feed, rng.normal(size=(20, 16)).tolist(), second=60 * minute)
        incremental_rows = run(options, name="live")
    assert_rows_equal(incremental_rows, run(options, name="backlog"))
    with pytest.raises(AssertionError):
        assert_rows_equal(
            incremental_rows,
            run(
                replace(options, rule=replace(options.rule, seed=5)), name="other seed"
            ),
        )


def test_fraction_split_breaks_ties_between_duplicate_lines_without_ids(folders, run):
    folders.land("train", TRAINING_VECTORS)
    for _ in range(3):
        folders.land("monitor", [PROBE_VECTOR] * 4)
    assert (
        sorted(row[3] for row in run(DetectorOptions(Fraction(0.25))))
        == [False] * 9 + [True] * 3
    )


def test_malformed_line_fails_until_strict_mode_is_disabled(folders, run):
    folders.land("train", TRAINING_VECTORS)
    folders.land("monitor", [*MONITORED_VECTORS, "1,2"])
    with pytest.raises(InvalidInputError, match="not_a_number"):
        run(replace(OPTIONS, strict=True))
    assert_rows_equal(run(), FIRST_BATCH)


def test_restart_allows_changed_split_but_rejects_changed_rule(folders, run):
    folders.land("train", TRAINING_VECTORS)
    run()
    run(replace(OPTIONS, split=Fraction(0.1)))
    with pytest.raises(ValueError, match="other options"):
        run(replace(OPTIONS, rule=Global()))


def test_resume_fails_when_checkpoint_is_missing(folders, run, tmp_path):
    folders.land("train", TRAINING_VECTORS)
    run()
    shutil.copytree(tmp_path / "detector" / "models", tmp_path / "copy" / "models")
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        run(name="copy")


def test_typed_rows_are_validated_and_scored_batch_is_cached_for_sinks(
    spark, out, capsys
):
    class ExplainSink:
        def write(self, batch_no, flagged_df):
            flagged_df.explain()

    rows = [("train", 1, vector) for vector in TRAINING_VECTORS] + [
        ("monitor", 2, PROBE_VECTOR),
        ("monitor", None, PROBE_VECTOR),
        ("monitor", 2, [1]),
    ]
    df = with_features(
        spark.createDataFrame(rows, "feed string, day int, counts array<int>"), "counts"
    )
    detector = StreamingDetector(
        spark, out, replace(OPTIONS, batch_column="day"), [ExplainSink()]
    )
    detector.process(df, trigger=0)
    detector.flush()
    assert sorted(row.reason for row in detector.quarantine().collect()) == [
        "no_batch",
        "wrong_width",
    ]
    assert "InMemoryTableScan" in capsys.readouterr().out


def test_late_rows_are_added_to_open_batch_and_counted_in_ledger(folders, run, stored):
    folders.land("train", TRAINING_VECTORS, second=0)
    folders.land("monitor", MONITORED_VECTORS[:2], second=120)
    run(BY_MINUTE)
    folders.land("monitor", [*MONITORED_VECTORS[2:], "header"], second=60)
    folders.land("monitor", [PROBE_VECTOR], second=180)
    assert_rows_equal(run(BY_MINUTE), TWO_BATCHES, tolerance=1e-6)
    expected = [
        (0, len(TRAINING_VECTORS), 0, 0, len(TRAINING_VECTORS), 0, 0),
        (120, 7, 5, 1, 0, 3, 3),
        (180, 1, 0, 0, 0, 1, 0),
    ]
    assert_rows_equal(collect_rows(stored().ledger().drop("score_sum")), expected)


def test_snapshot_retention_deletes_old_snapshots(spark, folders, out):
    for minute in range(4):
        folders.land("train", TRAINING_VECTORS, second=60 * minute)
    watch_folders(
        StreamingDetector(spark, out, BY_MINUTE, keep_snapshots=2),
        folders.train,
        folders.monitor,
    ).wait()
    assert len(list(Path(out).glob("models/step=*"))) == 2
    assert StreamingDetector.resume(spark, out).model.n_updates == 4


def test_backdated_file_is_read_once_after_restart(folders, run):
    folders.land("train", TRAINING_VECTORS)
    folders.land("monitor", MONITORED_VECTORS)
    run()
    folders.land("monitor", [PROBE_VECTOR], second=1)
    for _ in range(2):
        assert_rows_equal(run(), TWO_BATCHES, tolerance=1e-6)


def test_long_running_service_processes_new_files_and_cleans_up_staging(
    spark, folders, out
):
    sink = ResultFolders.under(f"{out}/sets")
    service = watch_folders(
        StreamingDetector(spark, out, BY_MINUTE, [sink]),
        folders.train,
        folders.monitor,
        every_seconds=1,
    )
    try:
        for minute, (feed, vectors) in enumerate(
            [
                ("train", TRAINING_VECTORS),
                ("monitor", MONITORED_VECTORS),
                ("monitor", [PROBE_VECTOR]),
            ]
        ):
            folders.land(feed, vectors, second=60 * minute)
            # The first call may return after a directory listing that started just before the file landed.
            service.catch_up()
            service.catch_up()
    finally:
        service.stop()
    assert_rows_equal(collect_rows(sink.read(spark)), TWO_BATCHES, tolerance=1e-6)
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("offspan/staged-*")
    )


def test_idle_service_flushes_open_batch_and_rescores_it_on_new_rows(
    spark, folders, out
):
    sink = ResultFolders.under(f"{out}/sets")
    reports = queue.Queue()
    detector = StreamingDetector(
        spark, out, replace(OPTIONS, batch_seconds=1), [sink], report=reports.put
    )
    folders.land("train", TRAINING_VECTORS, second=0)
    folders.land("monitor", MONITORED_VECTORS[:2], second=1)
    service = watch_folders(detector, folders.train, folders.monitor, every_seconds=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(service.wait)
        try:
            assert "of 2 flagged" in reports.get(timeout=60)
            folders.land("monitor", MONITORED_VECTORS[2:], second=1)
            assert "Batch 1: 3 of 6 flagged" in reports.get(timeout=60)
        finally:
            service.stop()
        future.result()
    assert_rows_equal(collect_rows(sink.read(spark)), FIRST_BATCH)


@pytest.mark.parametrize(
    "faulty",
    [
        {"batch_seconds": 0},
        {"batch_seconds": 1, "batch_column": "b"},
        {"arrival_order": "line_id"},
        {"layout": Dense(4)},
        {"layout": Sparse(100), "rule": Global()},
    ],
    ids=str,
)
def test_invalid_options_are_rejected_at_construction(faulty):
    with pytest.raises(ValueError):
        replace(OPTIONS, **faulty)
