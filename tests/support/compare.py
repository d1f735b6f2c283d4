"""Row-level comparison helpers that ignore row order and tolerate floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def plain(value):
    """Convert NumPy values to native Python types and timezone-aware datetimes to naive UTC."""
    if isinstance(value, np.ndarray | np.generic):
        return value.tolist()
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame, schema_ddl: str | None = None) -> list[tuple]:
    """Collect rows as tuples, first checking column names, order and types against ``schema_ddl`` if provided."""
    if schema_ddl is not None:
        assert df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    return [tuple(map(plain, row.values())) for row in df.toArrow().to_pylist()]


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, list | tuple) and actual is not None:
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual, expected = (
        sorted((tuple(map(plain, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_dataframe_matches(
    df: DataFrame,
    schema_ddl: str,
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    assert_rows_equal(collect_rows(df, schema_ddl), expected, tolerance)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_rows_equal(collect_rows(df), expected.fetchall())
