"""Test job behavior on empty tables and on tables with no training data."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from offspan import UntrainedModelError
from offspan.plans.cli import jobs

JOBS = jobs()
SETTINGS_TABLES = {"saved_sketches.parquet", "factor_cells.parquet", "launches.parquet"}

JOBS_REQUIRING_TRAINING = {
    "detect_batch",
    "fraction_split",
    "residual_projector",
    "sparse_detect",
    "training_quantile_threshold",
}


def copy_tables(source_dir: str, target_dir: Path, transform) -> str:
    for table_path in Path(source_dir).iterdir():
        if table_path.name in SETTINGS_TABLES:
            shutil.copytree(table_path, target_dir / table_path.name)
        else:
            pq.write_table(
                transform(table_path.stem, pq.read_table(table_path)),
                target_dir / table_path.name,
            )
    return str(target_dir)


@pytest.fixture(scope="module")
def empty(awkward, tmp_path_factory):
    return copy_tables(
        awkward.path,
        tmp_path_factory.mktemp("empty"),
        lambda name, table: table.slice(0, 0),
    )


@pytest.fixture(scope="module")
def only_monitored(awkward, tmp_path_factory):
    def filter_monitored_rows(name, table):
        if "feed" in table.column_names:
            return table.filter(pc.field("feed") == "monitor")
        return table if name == "monitor_lines" else table.slice(0, 0)

    return copy_tables(
        awkward.path, tmp_path_factory.mktemp("only-monitored"), filter_monitored_rows
    )


@pytest.mark.parametrize(
    "name", ["replay_detect_update", "stream_train_and_detect", "launch_detector_runs"]
)
def test_adaptive_jobs_fail_on_monitored_rows_before_training(
    spark, only_monitored, name
):
    with pytest.raises(UntrainedModelError):
        JOBS[name](spark, only_monitored)


@pytest.mark.parametrize("name", ["per_source_detect", "stream_per_source_detect"])
def test_rows_without_model_are_retained_with_null_score(spark, only_monitored, name):
    assert {
        (row.score, row.is_outlier)
        for row in JOBS[name](spark, only_monitored).collect()
    } == {(None, None)}


def test_probability_defaults_to_half_without_labels(spark, only_monitored):
    assert {
        row.probability
        for row in JOBS["calibrate_score_probability"](spark, only_monitored).collect()
    } == {0.5}
