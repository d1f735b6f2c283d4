from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from offspan import ResultFolders
from offspan.plans import streams
from tests.support.brute_force import Sketch, run_adaptive_detector, group_by, parse
from tests.support.compare import (
    assert_dataframe_matches,
    assert_rows_equal,
    collect_rows,
)

FLAGS_SCHEMA = "line_id long, batch_no long, score double, is_outlier boolean"


def flags(rows):
    return [(row.line_id, row.number, row.score, row.is_outlier) for row in rows]


def minute_of(row):
    return row.second // 60


def test_stream_train_and_detect(spark, tables, out):
    expected = tables.streamed()
    assert_dataframe_matches(
        streams.stream_train_and_detect(spark, tables.path, out_dir=out),
        FLAGS_SCHEMA,
        flags(expected),
    )

    saved_df = ResultFolders.under(f"{out}/sets").read(
        spark, "line_id long, features array<double>"
    )
    assert_rows_equal(
        collect_rows(saved_df),
        [(row.id, row.features, row.number, row.is_outlier) for row in expected],
        tolerance=0,
    )
    quarantine_df = spark.read.parquet(f"{out}/quarantine").select(
        "feed", "line_id", "line_text", "reason"
    )
    assert_rows_equal(
        collect_rows(quarantine_df),
        [
            (row.feed, row.id, row.line_text, row.reason)
            for row in tables.raw_lines
            if row.reason
        ],
    )

    files_before_rerun = set(Path(out).rglob("*"))
    assert_dataframe_matches(
        streams.stream_train_and_detect(spark, tables.path, out_dir=out),
        FLAGS_SCHEMA,
        flags(expected),
    )
    assert set(Path(out).rglob("*")) == files_before_rerun


def test_stream_detect_fraction_distributed(spark, tables):
    expected = flags(tables.streamed("distributed", fraction=0.333))
    assert_dataframe_matches(
        streams.stream_detect_fraction_distributed(spark, tables.path),
        FLAGS_SCHEMA,
        expected,
    )


def test_stream_detect_global(spark, tables):
    assert_dataframe_matches(
        streams.stream_detect_global(spark, tables.path),
        FLAGS_SCHEMA,
        flags(tables.streamed("global")),
    )


def test_stream_detect_update(spark, tables):
    expected = run_adaptive_detector(
        tables.lines("monitor"),
        minute_of,
        tables.saved_sketch("lines", Sketch(16, 3, 4)),
    )
    assert_dataframe_matches(
        streams.stream_detect_update(spark, tables.path), FLAGS_SCHEMA, flags(expected)
    )


def test_stream_print_outliers_randomized(spark, tables, capsys):
    expected = [
        (row.line_id, row.number, row.features, row.score)
        for row in tables.streamed()
        if row.is_outlier
    ]
    result_df = streams.stream_print_outliers_randomized(
        spark, tables.path, seed=5, probes=16, to_console=True
    )
    assert_dataframe_matches(
        result_df,
        "line_id long, batch_no long, features array<double>, score double",
        expected,
    )
    printed = [
        line.removeprefix("([").removesuffix(")").split("],")
        for line in capsys.readouterr().out.splitlines()
    ]
    assert_rows_equal(
        [
            ([float(x) for x in vector.split(",")], float(score))
            for vector, score in printed
        ],
        [row[2:] for row in expected],
    )


def test_stream_train(spark, tables):
    lines = tables.lines("train")
    model = Sketch(16, 3, 4)
    run_adaptive_detector(lines, minute_of, model)
    sketch_gram = model.rows.T @ model.rows
    projector = np.eye(16) - model.basis.T @ model.basis
    expected = [
        (i, j, sketch_gram[i, j], projector[i, j], len(lines))
        for i, j in np.ndindex(16, 16)
    ]
    schema = "i int, j int, sketch double, projector double, n_rows long"
    assert_dataframe_matches(streams.stream_train(spark, tables.path), schema, expected)


def test_batch_metrics(spark, tables):
    schema = "batch_no long, minute_start timestamp, n_rows long, n_outliers long, seconds double, mean_seconds double"
    rows = sorted(collect_rows(streams.batch_metrics(spark, tables.path), schema))
    assert [row[:4] for row in rows] == [
        (
            batch_no,
            batch[0].arrived_at.replace(second=0, microsecond=0),
            len(batch),
            sum(row.is_outlier for row in batch),
        )
        for batch_no, batch in group_by(
            tables.streamed(), lambda row: row.number
        ).items()
    ]
    durations = [row[4] for row in rows]
    assert min(durations) > 0
    assert [row[5] for row in rows] == pytest.approx(
        [fmean(durations[: row[0]]) for row in rows], rel=1e-12
    )


def test_compare_detection_latency_reports_counts_and_timings(spark, awkward):
    benchmarks = streams.compare_detection_latency(spark, awkward.path).collect()
    assert (
        len({(benchmark.rule_name, benchmark.split_name) for benchmark in benchmarks})
        == len(benchmarks)
        == 8
    )
    for benchmark in benchmarks:
        rows = awkward.streamed(benchmark.rule_name, **{benchmark.split_name: 0.333})
        assert (benchmark.n_batches, benchmark.n_rows) == (rows[-1].number, len(rows))
        assert benchmark.n_outliers == sum(row.is_outlier for row in rows)
        assert 0 < benchmark.mean_seconds <= benchmark.max_seconds


def first_failed_check(args):
    if len(args) != 10 or None in args:
        return "count"
    if not (args[4].isascii() and args[4].isdigit() and 0 < int(args[4]) < 2**63):
        return "interval"
    parsed, _ = parse(f"0 {args[5]} 0", width=3)
    if parsed is None or parsed[1] < 0 or (args[6] == "P" and parsed[1] > 1):
        return "threshold"
    checks = {
        "method": args[6] in ("T", "P"),
        "rule": args[7] in ("R", "G", "D", "Dist"),
        "sink": args[9] in ("P", "S"),
    }
    return next((name for name, passed in checks.items() if not passed), None)


def test_launch_detector_runs(spark, tables, out):
    expected, expected_line_counts = [], {}
    for launch in tables.read("launches"):
        if failed_check := first_failed_check(launch.args):
            expected.append((launch.run_id, failed_check, None, None, None))
            continue
        interval_seconds, split_value, method, rule, _, sink = launch.args[4:]
        split_kwargs = {
            "threshold" if method == "T" else "fraction": float(split_value)
        }
        rows = tables.streamed(
            {"G": "global", "Dist": "distributed"}.get(rule, "deterministic"),
            int(interval_seconds),
            **split_kwargs,
        )
        totals = (
            rows[-1].number,
            sum(row.is_outlier for row in rows),
            sum(row.score for row in rows),
        )
        expected.append((launch.run_id, "ok", *totals))
        expected_line_counts[launch.run_id] = len(rows) if sink == "S" else 0
    schema = (
        "run_id long, status string, n_batches long, n_outliers long, score_sum double"
    )
    assert_dataframe_matches(
        streams.launch_detector_runs(spark, tables.path, out_dir=out), schema, expected
    )
    for run_id, n_lines in expected_line_counts.items():
        files = Path(out, f"run_id={run_id}").rglob("part-*.txt")
        assert sum(file.read_text().count("\n") for file in files) == n_lines
