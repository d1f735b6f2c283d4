import math

from pyspark.ml.linalg import Vectors

from offspan import Dense, Sparse, with_features, with_unit_vector
from tests.support.compare import assert_rows_equal, collect_rows


def test_with_features_assembles_scalars_arrays_and_ml_vectors(spark):
    df = spark.createDataFrame(
        [(1, [2, 3], Vectors.sparse(3, {1: 5.0}))], ["count", "pair", "vector"]
    )
    assert with_features(df, "count", "pair", "vector").first().features == [
        1.0,
        2.0,
        3.0,
        0.0,
        5.0,
        0.0,
    ]


def test_with_unit_vector_handles_extreme_magnitudes(spark):
    vectors = [
        ([3.0 * scale, -4.0 * scale],) for scale in (1.0, 2.0**-1070, 2.0**1020, 0.0)
    ]
    result = with_unit_vector(
        spark.createDataFrame(vectors, "features array<double>")
    ).select("norm", "unit_vector")
    expected = [
        (5.0 * scale, [0.6, -0.8]) for scale in (1.0, 2.0**-1070, 2.0**1020)
    ] + [(0.0, [0.0, 0.0])]
    assert_rows_equal(collect_rows(result), expected, tolerance=0)


def test_dense_vector_validation(spark):
    cases = [
        ([0.0, -0.0], None),
        (None, "missing"),
        ([], "wrong_width"),
        ([None], "wrong_width"),
        ([1.0, None], "null_element"),
        ([math.nan, None], "null_element"),
        ([1.0, -math.inf], "non_finite"),
    ]
    df = spark.createDataFrame(cases, "features array<double>, expected string")
    result = df.select(Dense(2).defect(), ~Dense(2).is_valid())
    assert collect_rows(result.toDF("defect", "is_invalid")) == [
        (reason, reason is not None) for _, reason in cases
    ]


def test_sparse_vector_validation(spark):
    cases = [
        (9, [0, 8], [0.0, 1.0], None),
        (9, [], [], None),
        (9, None, [], "missing"),
        (None, [1], [1.0], "wrong_width"),
        (9, [1], [], "uneven_lists"),
        (9, [1], [None], "null_element"),
        (9, [9], [1.0], "index_out_of_range"),
        (9, [2, 2], [1.0, 1.0], "indices_not_ascending"),
        (9, [1], [math.nan], "non_finite"),
    ]
    df = spark.createDataFrame(
        cases, "width int, indices array<int>, entries array<double>, expected string"
    )
    assert [row[0] for row in df.select(Sparse(9).defect()).collect()] == [
        case[-1] for case in cases
    ]
