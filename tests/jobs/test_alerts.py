from datetime import timedelta

from offspan.plans import alerts
from tests.support import brute_force
from tests.support.brute_force import group_by, number_text
from tests.support.compare import assert_dataframe_matches


def expected_outliers(tables):
    return [row for row in tables.detected() if row.is_outlier]


def test_print_outliers(spark, tables, capsys):
    expected = [
        (
            row.point_id,
            f"([{','.join(map(number_text, row.features))}],{number_text(round(row.score, 6))})",
        )
        for row in expected_outliers(tables)
    ]
    result = alerts.print_outliers(spark, tables.path, to_console=True)
    assert_dataframe_matches(result, "point_id long, printed_line string", expected)
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(
        line for _, line in expected
    )


def test_top_outliers(spark, tables):
    expected = [
        (batch_no, rank, row.point_id, row.source_id, row.features, row.score)
        for batch_no, batch in brute_force.group_by_batch(
            expected_outliers(tables)
        ).items()
        for rank, row in enumerate(
            sorted(batch, key=lambda row: (-round(row.score, 9), row.id))[:20], start=1
        )
    ]
    schema = "batch_no long, place int, point_id long, source_id long, features array<double>, score double"
    assert_dataframe_matches(alerts.top_outliers(spark, tables.path), schema, expected)


def test_outlier_feature_attribution(spark, tables):
    basis, expected = tables.trusted_basis(), []
    for row in expected_outliers(tables):
        attributions = [
            (feature_no, residual, residual**2 / row.score**2)
            for feature_no, residual in enumerate(brute_force.residual(row.y, basis))
        ]
        attributions.sort(
            key=lambda attribution: (-round(attribution[2], 9), attribution[0])
        )
        expected += [
            (row.point_id, rank, *attribution)
            for rank, attribution in enumerate(attributions[:3], start=1)
        ]
    schema = "point_id long, place int, feature_no int, residual double, share double"
    assert_dataframe_matches(
        alerts.outlier_feature_attribution(spark, tables.path), schema, expected
    )


def test_outlier_episodes(spark, tables):
    valid_rows = [
        row
        for row in expected_outliers(tables)
        if row.source_id is not None and row.measured_at is not None
    ]
    episodes = []
    for rows in group_by(valid_rows, lambda row: row.source_id).values():
        previous_ts = None
        for row in sorted(rows, key=lambda row: row.measured_at):
            if previous_ts is None or row.measured_at - previous_ts > timedelta(
                minutes=30
            ):
                episodes.append([])
            episodes[-1].append(row)
            previous_ts = row.measured_at
    expected = [
        (
            rows[0].source_id,
            rows[0].measured_at,
            rows[-1].measured_at,
            len(rows),
            max(row.score for row in rows),
        )
        for rows in episodes
    ]
    schema = "source_id long, started_at timestamp, ended_at timestamp, n_outliers long, max_score double"
    assert_dataframe_matches(
        alerts.outlier_episodes(spark, tables.path), schema, expected
    )
