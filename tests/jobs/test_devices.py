import numpy as np
import pytest

from offspan.operators import keyed_replay, lookup
from offspan.plans import devices
from tests.support.brute_force import (
    Sketch,
    group_by_batch,
    group_by,
    score_and_flag,
    stack_unit_vectors,
)
from tests.support.compare import assert_dataframe_matches, collect_rows


def group_by_source(points):
    return group_by(points, lambda row: row.source_id)


def expected_scores_and_flags(rows, basis):
    """Return the expected ``(row, score, is_outlier)`` for each row under a per-device model."""
    if basis is None or len(basis) == 0:
        return [(row, None, None) for row in rows]
    return [
        (row, row.score if row.score >= 1e-7 else 0.0, row.is_outlier)
        for row in score_and_flag(rows, basis)
    ]


@pytest.fixture(params=["few devices", "a hot device among too many to broadcast"])
def fleet_size(request, monkeypatch, tables):
    """Simulate a large fleet by lowering the limits so the test tables hit the hot-key and non-broadcast paths."""
    if request.param != "few devices":
        n_hot_rows = max(
            len(rows)
            for source_id, rows in group_by_source(tables.points).items()
            if source_id is not None
        )
        monkeypatch.setattr(keyed_replay, "MAX_CELLS_PER_KEY", 25 * (n_hot_rows - 1))
        monkeypatch.setattr(lookup, "MAX_SMALL_BYTES", 0)
        monkeypatch.setattr(lookup, "ROWS_PER_SALT", n_hot_rows // 8)


def test_per_source_detect(spark, tables, out, fleet_size):
    training_by_source = group_by_source(tables.training)
    expected = []
    for source_id, rows in group_by_source(tables.monitored).items():
        sketch = Sketch(25, 5, 5, floor=1e-9)
        sketch.learn([] if source_id is None else training_by_source.get(source_id, []))
        basis_size = 0 if sketch.basis is None else len(sketch.basis)
        expected += [
            (row.point_id, source_id, basis_size, *prediction)
            for row, *prediction in expected_scores_and_flags(rows, sketch.basis)
        ]
    schema = "point_id long, source_id long, basis_size int, score double, is_outlier boolean"
    assert_dataframe_matches(
        devices.per_source_detect(spark, tables.path, out_dir=out), schema, expected
    )
    assert spark.read.parquet(out).count() == len(training_by_source.keys() - {None})


def test_stream_per_source_detect(spark, tables, fleet_size):
    expected = []
    for source_id, rows in group_by_source(
        row for row in tables.points if row.source_id is not None
    ).items():
        sketch = Sketch(25, 5, 5, floor=1e-9)
        for batch in group_by_batch(rows).values():
            sketch.learn([row for row in batch if row.feed == "train"])
            predictions = expected_scores_and_flags(
                [row for row in batch if row.feed == "monitor"], sketch.basis
            )
            sketch.learn(
                [row for row, _, is_outlier in predictions if is_outlier is False]
            )
            expected += [
                (row.point_id, source_id, *prediction)
                for row, *prediction in predictions
            ]
    schema = "point_id long, source_id long, score double, is_outlier boolean"
    assert_dataframe_matches(
        devices.stream_per_source_detect(spark, tables.path), schema, expected
    )


def test_merge_source_sketches_satisfies_error_bound(spark, tables, out):
    result = devices.merge_source_sketches(spark, tables.path, out_dir=out)
    rows = sorted(collect_rows(result, "i int, j int, sketch double, n_sources long"))
    sketch = np.reshape([row[2] for row in rows], (25, 25))
    gram = stack_unit_vectors(tables.training).T @ stack_unit_vectors(tables.training)
    errors = np.linalg.eigvalsh(gram - sketch)
    tolerance = 1e-9 * np.trace(gram)
    assert (
        -tolerance <= errors.min()
        and errors.max() <= np.linalg.eigvalsh(gram)[:-5].sum() / 5 + tolerance
    )
    assert (sketch == sketch.T).all() and np.linalg.eigvalsh(sketch).min() >= -tolerance
    assert np.linalg.matrix_rank(sketch) <= 10
    assert (
        {row[3] for row in rows}
        == {len(group_by_source(tables.training))}
        == {spark.read.parquet(out).count()}
    )


def test_stream_outlier_rate_windows(spark, tables):
    valid_rows = [
        row
        for row in tables.monitored
        if row.source_id is not None and row.measured_at is not None
    ]
    hourly_groups = group_by(
        score_and_flag(valid_rows, tables.saved_basis),
        lambda row: (
            row.source_id,
            row.measured_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    expected = [
        (
            *key,
            len(rows),
            sum(row.is_outlier for row in rows),
            max(row.score for row in rows),
        )
        for key, rows in hourly_groups.items()
    ]
    schema = "source_id long, hour_start timestamp, n_rows long, n_outliers long, max_score double"
    assert_dataframe_matches(
        devices.stream_outlier_rate_windows(spark, tables.path), schema, expected
    )
