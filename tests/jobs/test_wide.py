import math
from functools import cache

import numpy as np
import pytest

from offspan import load_model
from offspan.plans import wide
from tests.support.brute_force import (
    Sketch,
    run_adaptive_detector,
    group_by_batch,
    decompose,
    group_by,
    score_and_flag,
    stack_unit_vectors,
)
from tests.support.compare import (
    assert_dataframe_matches,
    assert_rows_equal,
    collect_rows,
)

WIDTH = 16384


@cache
def exact_decomposition(tables):
    return decompose(stack_unit_vectors(tables.counters, WIDTH), 8)


@pytest.mark.parametrize("block_size", [4096, 7])
def test_matrix_transpose_sparse(spark, tables, block_size):
    cells = [
        (col_no, position // block_size, position, entry)
        for position, row in enumerate(sorted(tables.counters, key=lambda row: row.id))
        for col_no, entry in zip(row.indices, row.entries)
        if entry != 0
    ]
    expected = [
        (*key, [cell[2] for cell in block], [cell[3] for cell in block])
        for key, block in group_by(cells, lambda cell: cell[:2]).items()
    ]
    result_df = wide.matrix_transpose_sparse(spark, tables.path, block_size=block_size)
    assert_dataframe_matches(
        result_df,
        "col_no int, block_no long, positions array<long>, entries array<double>",
        expected,
        tolerance=0,
    )


def test_randomized_svd(spark, tables):
    schema = "component int, singular_value double, direction array<double>"
    components, singular_values, directions = zip(
        *sorted(collect_rows(wide.randomized_svd(spark, tables.path), schema))
    )
    exact_values = np.sqrt(exact_decomposition(tables)[0])
    directions = np.array(directions)
    assert components == tuple(range(1, len(exact_values) + 1))
    np.testing.assert_allclose(singular_values, exact_values, rtol=1e-3)
    np.testing.assert_allclose(
        np.linalg.norm(
            stack_unit_vectors(tables.counters, WIDTH) @ directions.T, axis=0
        ),
        exact_values,
        rtol=1e-3,
    )
    np.testing.assert_allclose(
        directions @ directions.T, np.eye(len(exact_values)), atol=1e-9
    )


def test_sparse_truncated_svd(spark, tables):
    eigenvalues, eigenvectors = exact_decomposition(tables)
    expected = [
        (i + 1, j, math.sqrt(eigenvalues[i]), eigenvectors[i, j])
        for i, j in np.argwhere(np.abs(eigenvectors) >= 0.01)
    ]
    schema = "component int, col_no int, singular_value double, loading double"
    assert_dataframe_matches(
        wide.sparse_truncated_svd(spark, tables.path), schema, expected
    )


def test_update_randomized(spark, tables, out):
    schema = "batch_no long, component int, n_rows long, weight double"
    results_by_batch = group_by(
        sorted(
            collect_rows(
                wide.update_randomized(spark, tables.path, out_dir=out), schema
            )
        ),
        lambda row: row[0],
    )
    batches = group_by_batch(row for row in tables.counters if row.feed == "train")
    sketch = Sketch(WIDTH, 8, 8)
    assert list(results_by_batch) == list(batches)
    for batch_no, batch in batches.items():
        sketch.learn(batch)
        weights = [row[3] for row in results_by_batch[batch_no]]
        assert [row[1:3] for row in results_by_batch[batch_no]] == [
            (component, len(batch)) for component in range(1, 9)
        ]
        assert weights == sorted(weights, reverse=True) and weights[-1] == 0
        exact_weights = np.pad(sketch.weights, (0, 8 - len(sketch.weights)))
        np.testing.assert_allclose(weights, exact_weights, atol=1e-3 * sketch.values[0])
        assert (
            load_model(spark, f"{out}/batch_no={batch_no}").model.weights.tolist()
            == weights
        )


def test_sparse_detect(spark, tables, out):
    rows_by_feed = group_by(tables.counters, lambda row: row.feed)
    result_df = wide.sparse_detect(spark, tables.path, out_dir=out)
    training_matrix = stack_unit_vectors(rows_by_feed["train"], WIDTH)
    basis = load_model(spark, out).model.basis
    assert (
        np.sum((training_matrix @ basis.T) ** 2)
        >= 0.9999 * decompose(training_matrix, 8)[0].sum()
    )
    expected = [
        (row.row_id, row.score, row.is_outlier)
        for row in score_and_flag(rows_by_feed["monitor"], basis)
    ]
    assert_dataframe_matches(
        result_df,
        "row_id long, score double, is_outlier boolean",
        expected,
        tolerance=1e-7,
    )


def test_stream_sparse_randomized_detect_approximates_exact_sketch(spark, tables, out):
    reference_rows = run_adaptive_detector(
        tables.counters, lambda row: row.batch_no, Sketch(WIDTH, 8, 8)
    )
    schema = "row_id long, arrival_batch long, batch_no long, score double, is_outlier boolean"
    rows = collect_rows(
        wide.stream_sparse_randomized_detect(spark, tables.path, out_dir=out), schema
    )
    assert_rows_equal(
        [row[:4] for row in rows],
        [(row.id, row.batch_no, row.number, row.score) for row in reference_rows],
        tolerance=0.01,
    )
    assert all(is_outlier == (score >= 0.333) for *_, score, is_outlier in rows)
    assert spark.read.parquet(f"{out}/quarantine").count() == len(
        tables.read("sparse_points")
    ) - len(tables.counters)


def test_wide_detect_deterministic(spark, tables):
    reference_rows = run_adaptive_detector(
        tables.counters, lambda row: row.batch_no, Sketch(WIDTH, 128, 128, floor=1e-9)
    )
    expected = [
        (row.id, row.batch_no, row.score, row.is_outlier) for row in reference_rows
    ]
    schema = "row_id long, batch_no long, score double, is_outlier boolean"
    assert_dataframe_matches(
        wide.wide_detect_deterministic(spark, tables.path),
        schema,
        expected,
        tolerance=1e-7,
    )
