import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from offspan.functions.text import (
    format_doubles,
    parse_lines,
    parse_saved_lines,
    format_console_line,
    format_saved_line,
)
from tests.support.brute_force import number_text

# Synthetic input lines, most of them intentionally malformed.
LINES = {
    "1 2 3 4 5": [1, 2, 3, 4, 5],
    "\t -1.5 1e-3 0 0 2 ": [-1.5, 0.001, 0, 0, 2],
    "+12.50 1.250E+01 12. .5 1e-999": [12.5, 12.5, 12, 0.5, 0],
    "": "empty_token",
    "1  2 3 4 x": "empty_token",
    "1\t2 3 4 5": "not_a_number",
    "1,2,3,4,5": "not_a_number",
    "1 2 NaN 4 5f": "not_a_number",
    "1 2 NaN 4": "non_finite",
    "1 2 3 4 -1e999": "non_finite",
    "1 2 3": "wrong_width",
    "1 " * 200_000: "wrong_width",
}


def test_parse_lines_returns_vector_or_first_rejection_reason(spark):
    parsed = parse_lines(
        spark.createDataFrame([(line,) for line in LINES], "line_text string"), width=5
    ).collect()
    assert {row.line_text: row.features or row.reason for row in parsed} == LINES
    assert all((row.features is None) != (row.reason is None) for row in parsed)


def test_console_and_saved_line_formats(spark):
    df = spark.createDataFrame(
        [([4.0, 3.0, 0.0, -0.0, -0.0001], 0.6)], "features array<double>, score double"
    )
    assert tuple(df.select(format_console_line(), format_saved_line()).first()) == (
        "([4.0,3.0,0.0,-0.0,-1.0E-4],0.6)",
        "  4.0 3.0 0.0 -0.0 -1.0E-4  0.6 ",
    )


@settings(deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False)))
def test_format_doubles_uses_shortest_representation(numbers):
    assert format_doubles(pa.array(numbers, pa.float64())).to_pylist() == list(
        map(number_text, numbers)
    )


def test_format_doubles_at_power_of_ten_boundaries():
    powers = np.array([float(f"1e{exponent}") for exponent in range(-323, 309)])
    numbers = np.concatenate(
        [powers, np.nextafter(powers, 0), -np.nextafter(powers, np.inf), [2e23]]
    ).tolist()
    assert format_doubles(pa.array(numbers)).to_pylist() == list(
        map(number_text, numbers)
    )


def test_saved_lines_round_trip_exactly(spark):
    numbers = np.frombuffer(np.random.default_rng(5).bytes(8 * 6000)).reshape(-1, 6)
    rows = [
        (row[:5], row[5]) for row in numbers[np.isfinite(numbers).all(axis=1)].tolist()
    ]
    lines_df = spark.createDataFrame(
        rows, "features array<double>, score double"
    ).select(format_saved_line().alias("value"))
    assert list(map(tuple, parse_saved_lines(lines_df).collect())) == rows


def test_parse_saved_lines_raises_on_missing_score(spark):
    with pytest.raises(SparkRuntimeException, match="Not a saved line"):
        parse_saved_lines(
            spark.createDataFrame([("  1.0 2.0 ",)], "value string")
        ).collect()
