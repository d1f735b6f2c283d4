import numpy as np
import pytest

from offspan import ResultFolders, load_model
from offspan.plans import detection
from tests.support import brute_force
from tests.support.brute_force import group_by_batch, score_and_flag
from tests.support.compare import (
    assert_dataframe_matches,
    assert_rows_equal,
    collect_rows,
)

FLAGS_SCHEMA = "point_id long, batch_no long, score double, is_outlier boolean"


def flags(rows):
    return [(row.point_id, row.batch_no, row.score, row.is_outlier) for row in rows]


def test_detect_batch(spark, tables, out):
    expected = tables.detected()
    assert_dataframe_matches(
        detection.detect_batch(spark, tables.path, out_dir=out),
        FLAGS_SCHEMA,
        flags(expected),
    )

    stored_df = ResultFolders.under(f"{out}/sets").read(
        spark, "point_id long, features array<double>"
    )
    assert_rows_equal(
        collect_rows(stored_df),
        [(row.id, row.features, row.batch_no, row.is_outlier) for row in expected],
        tolerance=0,
    )
    model, metadata = load_model(spark, f"{out}/model")
    np.testing.assert_allclose(model.basis, tables.trusted_basis(), atol=1e-9)
    assert metadata == {"threshold": 0.333}


def test_fraction_split(spark, tables):
    expected = [
        row
        for batch in group_by_batch(tables.detected()).values()
        for row in brute_force.flag_fraction(batch, 0.333)
    ]
    assert_dataframe_matches(
        detection.fraction_split(spark, tables.path), FLAGS_SCHEMA, flags(expected)
    )


@pytest.mark.parametrize(
    ("job", "setting"),
    [
        (detection.detect_batch, {"threshold": -0.1}),
        (detection.fraction_split, {"fraction": 1.1}),
    ],
)
def test_rejects_invalid_settings_before_reading_tables(spark, job, setting):
    with pytest.raises(ValueError, match="must"):
        job(spark, "/no/such/folder", **setting)


def test_fraction_split_approx(spark, tables):
    schema = (
        "point_id long, batch_no long, score double, cutoff double, is_outlier boolean"
    )
    rows = collect_rows(detection.fraction_split_approx(spark, tables.path), schema)
    assert_rows_equal(
        [row[:3] for row in rows], [row[:3] for row in flags(tables.detected())]
    )
    for batch in brute_force.group_by(rows, lambda row: row[1]).values():
        scores, (cutoff,) = sorted(row[2] for row in batch), {row[3] for row in batch}
        errors = [
            abs(rank - int(len(scores) * (1 - 0.333)))
            for rank, score in enumerate(scores)
            if score == cutoff
        ]
        assert min(errors) <= 0.001 * len(scores) + 1
        assert all(
            is_outlier == (score >= cutoff) for _, _, score, _, is_outlier in batch
        )


def test_rank_by_score(spark, tables):
    expected = [
        (row.point_id, batch_no, row.score, rank)
        for batch_no, batch in group_by_batch(tables.detected()).items()
        for rank, row in enumerate(brute_force.sort_by_score(batch))
    ]
    schema = "point_id long, batch_no long, score double, score_rank long"
    assert_dataframe_matches(
        detection.rank_by_score(spark, tables.path), schema, expected
    )


def test_batch_quota(spark, tables):
    expected = [
        (
            batch_no,
            permille,
            len(batch),
            n_normal := int(len(batch) * (1 - permille / 1000)),
            len(batch) - n_normal,
        )
        for batch_no, batch in group_by_batch(tables.monitored).items()
        for permille in (0, 50, 333, 900, 1000)
    ]
    schema = "batch_no long, fraction_permille int, n_rows long, n_normal long, n_outliers long"
    assert_dataframe_matches(
        detection.batch_quota(spark, tables.path), schema, expected
    )


def test_residual_score(spark, tables):
    expected = [
        row[:3] for row in flags(score_and_flag(tables.points, tables.saved_basis))
    ]
    assert_dataframe_matches(
        detection.residual_score(spark, tables.path),
        "point_id long, batch_no long, score double",
        expected,
    )


def test_threshold_split(spark, tables):
    expected = flags(score_and_flag(tables.monitored, tables.saved_basis))
    assert_dataframe_matches(
        detection.threshold_split(spark, tables.path), FLAGS_SCHEMA, expected
    )


def test_normal_feedback(spark, tables):
    expected = [
        (row.id, row.batch_no, row.y)
        for row in score_and_flag(tables.monitored, tables.saved_basis)
        if not row.is_outlier
    ]
    schema = "point_id long, batch_no long, unit_vector array<double>"
    assert_dataframe_matches(
        detection.normal_feedback(spark, tables.path), schema, expected
    )


def test_replay_detect_update(spark, tables, out):
    sketch = brute_force.Sketch(25, 5, 5)
    expected = brute_force.run_adaptive_detector(
        tables.points, lambda row: row.batch_no, sketch
    )
    assert_dataframe_matches(
        detection.replay_detect_update(spark, tables.path, out_dir=out),
        FLAGS_SCHEMA,
        flags(expected),
    )
    np.testing.assert_allclose(
        load_model(spark, f"{out}/model").model.sketch,
        sketch.rows.T @ sketch.rows,
        atol=1e-8,
    )


@pytest.mark.parametrize("max_fits", [1, 10])
def test_trimmed_refit(spark, tables, max_fits):
    fit_rows, n_fits, converged = tables.monitored, 0, False
    while not converged and n_fits < max_fits:
        rows = score_and_flag(
            tables.monitored,
            brute_force.decompose(brute_force.stack_unit_vectors(fit_rows), 5)[1],
        )
        inliers = [row for row in rows if not row.is_outlier]
        fit_rows, n_fits, converged = (
            inliers,
            n_fits + 1,
            [row.id for row in inliers] == [row.id for row in fit_rows],
        )
    expected = [(row.point_id, row.score, row.is_outlier, n_fits) for row in rows]
    result = detection.trimmed_refit(spark, tables.path, max_fits=max_fits)
    assert_dataframe_matches(
        result,
        "point_id long, score double, is_outlier boolean, n_rounds int",
        expected,
    )
