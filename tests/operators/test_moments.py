import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.mllib.linalg.distributed import RowMatrix

from offspan import Dense
from offspan.operators import matrix, moments, summation
from tests.support.brute_force import group_by, l2_normalize
from tests.support.compare import assert_rows_equal, collect_rows

LAYOUT = Dense(30)


@pytest.fixture(scope="module")
def keyed_vectors():
    """Return skewed rows: a hot key with a third of the rows, a null key, a few mid-sized keys and a long tail."""
    rng = np.random.default_rng(8)
    keys = ["hot"] * 1000 + [None] * 500 + [f"middling {n % 3}" for n in range(1000)]
    keys += [f"rare {n % 300}" for n in range(500)]
    return [
        (keys[index], rng.normal(size=30).tolist()) for index in rng.permutation(3000)
    ]


@pytest.fixture(scope="module")
def table(spark, keyed_vectors):
    return spark.createDataFrame(
        keyed_vectors, "key string, features array<double>"
    ).coalesce(3)


def expected_gram(keyed_vectors):
    return sum(
        np.outer(l2_normalize(vector), l2_normalize(vector))
        for _, vector in keyed_vectors
    )


@pytest.mark.parametrize(
    "budget",
    [summation.MAX_COLLECTED_BYTES, 30_000, 0],
    ids=["collected", "lanes", "one lane"],
)
@pytest.mark.parametrize("n_tasks", [1, 13])
def test_moments_are_independent_of_partitioning_and_aggregation_strategy(
    table, keyed_vectors, n_tasks, budget, monkeypatch
):
    monkeypatch.setattr(summation, "MAX_COLLECTED_BYTES", budget)
    actual = moments.compute_second_moments(table.repartition(n_tasks), LAYOUT)
    assert actual.n_rows == 3000
    np.testing.assert_allclose(actual.gram, expected_gram(keyed_vectors), atol=1e-10)


def test_task_retry_does_not_double_count(table, keyed_vectors):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    actual = moments.compute_second_moments(
        table.mapInArrow(fail_first_attempt, table.schema), LAYOUT
    )
    assert actual.n_rows == 3000
    np.testing.assert_allclose(actual.gram, expected_gram(keyed_vectors), atol=1e-10)


@pytest.mark.parametrize(
    "chunk_bytes",
    [moments.CHUNK_BYTES, 2 * 8 * 30 * 30],
    ids=["roomy", "room for two sums"],
)
def test_moments_by_key(table, keyed_vectors, chunk_bytes, monkeypatch, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    monkeypatch.setattr(moments, "CHUNK_BYTES", chunk_bytes)
    expected = [
        (key, len(group), expected_gram(group).ravel())
        for key, group in group_by(keyed_vectors, lambda row: row[0]).items()
    ]
    assert_rows_equal(
        collect_rows(moments.compute_moments_by_key(table, "key", LAYOUT)), expected
    )


def test_each_task_emits_the_smaller_of_rows_or_gram_matrix_per_key(table):
    blocks = moments.compute_partial_moments(table, "key", LAYOUT).collect()
    assert all(len(row.block) == 8 * 30 * min(row.block_rows, 30) for row in blocks)
    assert sum(row.key == "hot" for row in blocks) == 3


def test_truncated_svd_matches_mllib(spark, table, keyed_vectors):
    values, vectors = matrix.truncated_svd(table, LAYOUT, 4)
    mllib_svd = RowMatrix(
        spark.sparkContext.parallelize(
            [l2_normalize(vector) for _, vector in keyed_vectors], 2
        )
    ).computeSVD(4)
    np.testing.assert_allclose(values, mllib_svd.s)
    np.testing.assert_allclose(
        np.abs(vectors @ mllib_svd.V.toArray()), np.eye(4), atol=1e-6
    )
