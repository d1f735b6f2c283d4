import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from offspan import NotConvergedError, Sparse
from offspan.operators import probing
from tests.support.brute_force import decompose, l2_normalize


def create_sparse_df(spark, matrix):
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix]
    return spark.createDataFrame(
        rows, "indices array<int>, entries array<double>"
    ).coalesce(2)


def generate_noise(n_rows, width):
    """Generate sparse random rows, whose nearly flat spectrum is the hard case for random probes."""
    rng = np.random.default_rng(9)
    return rng.normal(size=(n_rows, width)) * (rng.random((n_rows, width)) < 10 / width)


def exact_eigenpairs(matrix, count):
    return decompose(np.array([l2_normalize(row) for row in matrix]), count)


@pytest.mark.parametrize("width", [30, 1500])
def test_converges_on_flat_spectrum(spark, width):
    matrix = generate_noise(1200, width)
    spectrum = probing.estimate_spectrum(
        create_sparse_df(spark, matrix),
        Sparse(width),
        6,
        tolerance=probing.CONVERGENCE_TOLERANCE,
    )
    values, vectors = exact_eigenpairs(matrix, 6)
    assert spectrum.n_rows == 1200
    np.testing.assert_allclose(spectrum.values, values, rtol=1e-12)
    np.testing.assert_allclose(spectrum.vectors, vectors, atol=1e-7)


def test_estimates_are_within_tolerance_and_determined_by_seed(spark):
    matrix = generate_noise(300, 1500)
    baseline, same_seed, different_seed = (
        probing.estimate_spectrum(
            create_sparse_df(spark, matrix), Sparse(1500), 4, probes=20, seed=seed
        )
        for seed in (1, 1, 2)
    )
    np.testing.assert_allclose(
        baseline.values, exact_eigenpairs(matrix, 4)[0], rtol=probing.ESTIMATE_TOLERANCE
    )
    np.testing.assert_allclose(baseline.vectors, same_seed.vectors, atol=1e-12)
    assert np.abs(baseline.vectors - different_seed.vectors).max() > 1e-9


def test_recovers_small_eigenvalue_and_omits_zero_eigenvalues(spark):
    matrix = np.zeros((40, 500))
    matrix[:, 400], matrix[0, 450] = 1.0, 1e-4
    spectrum = probing.estimate_spectrum(
        create_sparse_df(spark, matrix), Sparse(500), 8
    )
    np.testing.assert_allclose(
        spectrum.values, exact_eigenpairs(matrix, 8)[0], rtol=1e-3
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_empty_or_all_zero_input_returns_no_eigenvectors(spark, n_rows):
    spectrum = probing.estimate_spectrum(
        create_sparse_df(spark, np.zeros((n_rows, 500))), Sparse(500), 8
    )
    assert (spectrum.n_rows, spectrum.vectors.shape) == (n_rows, (0, 500))


def test_raises_if_not_converged_within_max_passes(spark, monkeypatch):
    monkeypatch.setattr(probing, "MAX_PASSES", 1)
    with pytest.raises(NotConvergedError):
        probing.estimate_spectrum(
            create_sparse_df(spark, generate_noise(300, 1500)), Sparse(1500), 4
        )


def test_small_partitions_are_coalesced_before_summing(spark, monkeypatch):
    partition_counts = set()

    def record_partition_count(df, *args, original_sum=probing.sum_over_rows):
        partition_counts.add(df.rdd.getNumPartitions())
        return original_sum(df, *args)

    monkeypatch.setattr(probing, "sum_over_rows", record_partition_count)
    probing.estimate_spectrum(
        create_sparse_df(spark, generate_noise(40, 1500)).repartition(16),
        Sparse(1500),
        8,
    )
    assert partition_counts == {1}


@pytest.mark.parametrize("n_rows", [200, 800])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, n_rows):
    partition_sizes = set()

    def record_partition_sizes(df, *args, original_sum=probing.sum_over_rows):
        partition_sizes.update(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_sum(df, *args)

    monkeypatch.setattr(probing, "sum_over_rows", record_partition_sizes)
    monkeypatch.setattr(probing, "MAX_MERGED_ENTRIES", 100, raising=False)
    df = spark.range(0, n_rows, 1, n_rows // 50)
    df = df.selectExpr("array(int(id % 4 = 0)) AS indices", "array(2D) AS entries")
    spectrum = probing.estimate_spectrum(df, Sparse(500), 2)
    np.testing.assert_allclose(spectrum.values, [0.75 * n_rows, 0.25 * n_rows])
    assert max(partition_sizes) <= 150


def test_probe_counts():
    assert probing.resolve_probe_count(16384, 8, None) == 800
    assert probing.resolve_probe_count(16, 4, None) == 16
    for width, probes in (16384, 7), (2**20, 800), (2**20, None):
        with pytest.raises(ValueError, match="probes"):
            probing.resolve_probe_count(width, 8, probes)
