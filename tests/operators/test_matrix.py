import numpy as np
import pytest

from offspan import Dense, Sparse
from offspan.functions.scores import matrix_product
from offspan.operators import matrix
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.worked_example import create_features_df

WIDE = [[1, 2, 3], [4, 5, 6]]


def test_transpose_of_wide_matrix_preserves_all_entries(spark):
    transposed = matrix.transpose(
        create_features_df(spark, WIDE).repartition(5), Dense(3), "id", block_size=1024
    )
    assert_rows_equal(
        collect_rows(transposed), [(0, 0, [1, 4]), (1, 0, [2, 5]), (2, 0, [3, 6])]
    )


def test_sparse_transpose_preserves_value_positions(spark):
    rows = [(10, [0], [1.0]), (20, [], []), (30, [1, 2], [0.0, 6.0])]
    df = spark.createDataFrame(
        rows, "id long, indices array<int>, entries array<double>"
    )
    assert_rows_equal(
        collect_rows(matrix.transpose_sparse(df, Sparse(3), "id", block_size=2)),
        [(0, 0, [0], [1]), (2, 1, [2], [6])],
    )


def test_diagonal_matrix_product_scales_columns(spark):
    scaled = create_features_df(spark, WIDE).select(
        matrix_product(Dense(3), np.diag([2.0, 1.0, 0.0]))
    )
    assert_rows_equal(collect_rows(scaled), [([2, 2, 0],), ([8, 5, 0],)])
    with pytest.raises(ValueError, match="3 features"):
        matrix_product(Dense(3), np.eye(2))


def test_collect_matrix_rejects_duplicate_coordinates(spark):
    with pytest.raises(ValueError, match="more than once"):
        matrix.collect_matrix(spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0)]), (2, 2))
