import subprocess
import sys
from pathlib import Path

import pytest

import offspan
from offspan import Dense, Distributed, Fraction, InvalidInputError, fit, save_model
from offspan.streaming.launch import (
    KEEP_SETTING,
    START_SETTING,
    STATE_SETTING,
    WIDTH_SETTING,
    LaunchConfig,
    LaunchError,
    main,
)
from tests.support.worked_example import TRAINING_VECTORS, create_features_df


def build_args(
    file_system="file:///data",
    seconds="1",
    value="0.333",
    method="T",
    rule="D",
    sink="S",
):
    return [
        "/train",
        "/monitor",
        "/normal/",
        "/flagged/",
        seconds,
        value,
        method,
        rule,
        file_system,
        sink,
    ]


def run_until_idle(spark, args):
    service = LaunchConfig.parse(args).start(spark)
    try:
        service.catch_up()
    finally:
        service.stop()


def test_parses_valid_arguments():
    config = LaunchConfig.parse(
        build_args(seconds="120", value="5e-2", method="P", rule="Dist")
    )
    assert (config.train_dir, config.outlier_dir) == (
        "file:///data/train",
        "file:///data/flagged/",
    )
    assert (config.seconds, config.split, config.rule, config.saves) == (
        120,
        Fraction(0.05),
        Distributed(),
        True,
    )


@pytest.mark.parametrize(
    ("args", "check"),
    [
        (build_args()[:9], "count"),
        (build_args(seconds="1.5", value="x"), "interval"),
        (build_args(value="33.3", method="P"), "threshold"),
        (build_args(value="NaN"), "threshold"),
        (build_args(method="t", sink="x"), "method"),
        (build_args(rule="Distr"), "rule"),
        (build_args(sink="Save"), "sink"),
    ],
)
def test_launch_error_reports_first_failed_check(args, check):
    with pytest.raises(LaunchError) as exc_info:
        LaunchConfig.parse(args)
    assert exc_info.value.check == check


def test_wrong_argument_count_prints_usage_and_exits_nonzero():
    command = [sys.executable, "-m", "offspan", "only", "two"]
    result = subprocess.run(
        command,
        cwd=Path(offspan.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == 2 and "usage: offspan TRAIN_DIR" in result.stderr


def test_scoring_before_training_exits_nonzero(spark, folders, capsys, monkeypatch):
    monkeypatch.setattr("offspan.streaming.launch.build_session", lambda: spark)
    folders.land("monitor", TRAINING_VECTORS)
    assert main(build_args(folders.root.as_uri())) == 1
    assert "no training rows" in capsys.readouterr().err


def test_service_with_file_sink_resumes_from_state_folder(
    spark, folders, out, settings
):
    settings({STATE_SETTING: out, KEEP_SETTING: "2"})
    folders.land("train", TRAINING_VECTORS)
    for _ in range(2):
        folders.land("monitor", [[4, 3, 0, 0, 0]])
        run_until_idle(spark, build_args(folders.root.as_uri()))
    for batch_no in 1, 2:
        saved_text = "".join(
            file.read_text()
            for file in folders.root.glob(f"flagged/batch_no={batch_no}/part-*")
        )
        assert saved_text == "  4.0 3.0 0.0 0.0 0.0  0.6 \n"


def read_saved_lines(folders):
    return [
        line
        for file in folders.root.glob("*/batch_no=*/part-*")
        for line in file.read_text().splitlines()
    ]


def test_resumes_automatically_with_same_arguments_and_rejects_mismatched_state(
    spark, folders, out, settings
):
    folders.land("train", TRAINING_VECTORS)
    for _ in range(2):
        folders.land("monitor", [[4, 3, 0, 0, 0], [1, 0, 0, 0, 0]])
        run_until_idle(spark, build_args(folders.root.as_uri()))
    assert (
        len(read_saved_lines(folders))
        == LaunchConfig.parse(build_args(folders.root.as_uri()))
        .sink()
        .read(spark)
        .count()
        == 4
    )
    settings({STATE_SETTING: out})
    with pytest.raises(LaunchError, match="do not come from"):
        run_until_idle(spark, build_args(folders.root.as_uri()))


def test_wrong_inferred_width_fails_and_explicit_width_recovers_without_data_loss(
    spark, folders, settings
):
    folders.land("train", [[1] * 6])
    run_until_idle(spark, build_args(folders.root.as_uri()))
    folders.land("train", TRAINING_VECTORS)
    folders.land("monitor", [[4, 3, 0, 0, 0]])
    with pytest.raises(InvalidInputError, match="inferred width 6"):
        run_until_idle(spark, build_args(folders.root.as_uri()))
    settings({WIDTH_SETTING: "5"})
    run_until_idle(spark, build_args(folders.root.as_uri()))
    assert read_saved_lines(folders) == ["  4.0 3.0 0.0 0.0 0.0  0.6 "]


def test_service_with_console_sink_starts_from_saved_model(
    spark, folders, out, settings, capsys
):
    save_model(spark, fit(create_features_df(spark, TRAINING_VECTORS), Dense(5)), out)
    settings({START_SETTING: out})
    folders.land("monitor", [[4, 3, 0, 0, 0], [1, 0, 0, 0, 0]])
    run_until_idle(spark, build_args(folders.root.as_uri(), sink="P"))
    assert capsys.readouterr().out == "([4.0,3.0,0.0,0.0,0.0],0.6)\n"
