import math

import pytest

from offspan import InvalidInputError
from offspan.plans import intake
from tests.support import brute_force
from tests.support.compare import (
    assert_dataframe_matches,
    assert_rows_equal,
    collect_rows,
)


def test_parse_vectors(spark, tables, out):
    expected = [
        (row.feed, row.line_id, row.features, row.reason) for row in tables.raw_lines
    ]
    result = intake.parse_vectors(spark, tables.path, out_dir=out)
    assert_dataframe_matches(
        result,
        "feed string, line_id long, features array<double>, reason string",
        expected,
        tolerance=0,
    )

    quarantined_df = spark.read.parquet(f"{out}/status=quarantined").select(
        "file_name", "line_text", "reason"
    )
    assert_rows_equal(
        collect_rows(quarantined_df),
        [
            (row.file_name, row.line_text, row.reason)
            for row in tables.raw_lines
            if row.reason
        ],
    )


def test_strict_parsing_fails_before_writing_output(spark, awkward, tmp_path):
    with pytest.raises(InvalidInputError, match="reason="):
        intake.parse_vectors(
            spark, awkward.path, out_dir=str(tmp_path / "vectors"), strict=True
        )
    assert not (tmp_path / "vectors").exists()


def test_validate_vector_files(spark, tables, out):
    expected, expected_lines = [], []
    for (feed, name), lines in brute_force.group_by(
        tables.raw_lines, lambda row: (row.feed, row.file_name)
    ).items():
        invalid_lines = sorted(
            (row.line_no, row.line_id, row.reason) for row in lines if row.reason
        )
        line_no, _, reason = invalid_lines[0] if invalid_lines else (None, None, None)
        expected.append(
            (
                feed,
                name,
                len(lines),
                len(invalid_lines),
                line_no,
                reason,
                not invalid_lines,
            )
        )
        expected_lines += [
            (feed, row.line_id, row.line_text, str(not invalid_lines).lower())
            for row in lines
        ]
    schema = (
        "feed string, file_name string, n_lines long, n_invalid long, first_bad_line int, first_reason string, "
        "accepted boolean"
    )
    assert_dataframe_matches(
        intake.validate_vector_files(spark, tables.path, out_dir=out), schema, expected
    )
    assert_rows_equal(
        collect_rows(
            spark.read.parquet(f"{out}/lines").select(
                "feed", "line_id", "line_text", "accepted"
            )
        ),
        expected_lines,
    )


def test_quarantine_invalid_points(spark, tables, out):
    def get_rejection_reason(vector):
        if vector is None:
            return "missing"
        return (
            "wrong_width"
            if len(vector) != 25
            else "null_element" if None in vector else "non_finite"
        )

    expected = [
        (
            row.point_id,
            row.batch_no,
            None if row.features is None else len(row.features),
            get_rejection_reason(row.features),
        )
        for row in tables.read("points")
        if not brute_force.is_sound(row.features, 25)
    ]
    result = intake.quarantine_invalid_points(spark, tables.path, out_dir=out)
    assert_dataframe_matches(
        result, "point_id long, batch_no long, width int, reason string", expected
    )
    clean_df = spark.read.parquet(f"{out}/status=clean").select("point_id", "features")
    assert_rows_equal(
        collect_rows(clean_df),
        [(row.point_id, row.features) for row in tables.points],
        tolerance=0,
    )


def test_infer_dimensions(spark, tables):
    rows = [
        row
        for row in tables.read("points")
        if row.feed == "train" and row.features is not None
    ]
    expected = []
    for batch_no, batch in brute_force.group_by_batch(rows).items():
        first_row = min(batch, key=lambda row: row.point_id)
        for width, group in brute_force.group_by(
            batch, lambda row: len(row.features)
        ).items():
            rank = min(width // 5, math.isqrt(width))
            expected.append(
                (
                    batch_no,
                    width,
                    len(group),
                    math.isqrt(width),
                    rank,
                    rank >= 1,
                    width == len(first_row.features),
                )
            )
    schema = "batch_no long, width int, n_rows long, sketch_size int, subspace_rank int, usable boolean, is_inferred boolean"
    assert_dataframe_matches(
        intake.infer_dimensions(spark, tables.path), schema, expected
    )


def test_l2_normalize(spark, tables):
    expected = [
        (row.point_id, math.hypot(*row.features), row.y) for row in tables.points
    ]
    result = intake.l2_normalize(spark, tables.path)
    assert_dataframe_matches(
        result,
        "point_id long, norm double, unit_vector array<double>",
        expected,
        tolerance=1e-14,
    )
