from pathlib import Path

from offspan import ResultFolders, Threshold
from offspan.plans import archive, fleet
from tests.support.brute_force import group_by_batch, number_text, score_and_flag
from tests.support.compare import (
    assert_dataframe_matches,
    assert_rows_equal,
    collect_rows,
)


def test_format_scored_lines(spark, tables, out):
    expected = [
        (
            row.id,
            row.is_outlier,
            f"  {' '.join(map(number_text, row.features))}  {number_text(round(row.score, 6))} ",
        )
        for row in tables.detected()
    ]
    result = archive.format_scored_lines(spark, tables.path, out_dir=out)
    assert_dataframe_matches(
        result, "point_id long, is_outlier boolean, saved_line string", expected
    )
    written_lines = [
        line
        for file in Path(out, "text").rglob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(line for *_, line in expected)


def test_rerun_overwrite_batches(spark, tables):
    batches = group_by_batch(tables.detected())
    rerun_batch_no = max(
        batches, key=lambda batch_no: sum(row.is_outlier for row in batches[batch_no])
    )
    expected = []
    for batch_no, rows in batches.items():
        n_outliers = sum(
            row.score >= (0.5 if batch_no == rerun_batch_no else 0.333) for row in rows
        )
        expected.append(
            (batch_no, len(rows) - n_outliers, n_outliers, batch_no == rerun_batch_no)
        )
    schema = "batch_no long, n_normal long, n_outliers long, was_rerun boolean"
    assert_dataframe_matches(
        archive.rerun_overwrite_batches(spark, tables.path), schema, expected
    )


def test_rerun_can_clear_partition_without_modifying_other_batches(spark, awkward, out):
    def get_other_batch_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(out).rglob("part-*")
            if file.parent.name != "batch_no=5"
        }

    model = fleet.fit_trusted_model(spark, awkward.path)
    points_df = fleet.read_valid_points(spark, awkward.path, "monitor")
    result_folders = ResultFolders.create(
        fleet.flag_monitored_points(spark, awkward.path, 0.333, model), out
    )
    original_mtimes = get_other_batch_mtimes()
    for _ in range(2):
        archive.rerun_batch(points_df, model, 5, Threshold(2.0), result_folders)
        expected = [
            (row.id, row.batch_no, row.is_outlier and row.batch_no != 5)
            for row in awkward.detected()
        ]
        assert_rows_equal(
            collect_rows(result_folders.read(spark, "point_id long")), expected
        )
        assert get_other_batch_mtimes() == original_mtimes


def test_rescore_outliers_upsert(spark, tables):
    latest_batch_no = max(row.batch_no for row in tables.monitored)
    expected = []
    for old, new in zip(
        score_and_flag(tables.monitored, tables.saved_basis), tables.detected()
    ):
        model_name, row = (
            ("refit", new)
            if old.is_outlier or old.batch_no == latest_batch_no
            else ("saved", old)
        )
        expected.append(
            (row.point_id, row.batch_no, model_name, row.score, row.is_outlier)
        )
    schema = "point_id long, batch_no long, model_name string, score double, is_outlier boolean"
    assert_dataframe_matches(
        archive.rescore_outliers_upsert(spark, tables.path), schema, expected
    )
