"""Tests for ranking and selection, with thresholds lowered so small inputs exercise the large-input code paths."""

import numpy as np
import pytest
from pyspark.sql.functions import floor

from offspan.operators import lookup, ordering
from tests.support.brute_force import group_by
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture(params=["broadcast", "salted"])
def join_route(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(lookup, "MAX_SMALL_BYTES", 0)
        monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)


@pytest.fixture(scope="module")
def keys():
    """Return ``(batch, step, id)`` rows covering uniform scores, heavy ties, duplicate keys and a single-row batch."""
    rng = np.random.default_rng(6)
    ids = [*rng.integers(-(2**63), 2**63, size=1500).tolist(), *range(-750, 750)]
    uniform = [(1, int(rng.integers(10**9 + 1)), row_id) for row_id in ids[::4]]
    tied = [
        (2, 500_000 + int(rng.choice([-1, 0, 0, 0, 0, 7000])), row_id) for row_id in ids
    ]
    return uniform + tied + [(3, 10**9, 1)] * 40 + [(4, 0, 0)]


@pytest.fixture(scope="module")
def key_table(spark, keys):
    return spark.createDataFrame(keys, "batch long, step long, id long")


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_selection_returns_exact_key_at_position(
    keys, key_table, share, join_route, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_SORTED_KEYS", 5)
    actual = ordering.select_keys_at_position(
        key_table, "batch", ["step", "id"], lambda n: floor(n * share)
    )
    batches = group_by(keys, lambda key: key[0]).values()
    assert_rows_equal(
        collect_rows(actual.table),
        [sorted(batch)[int(len(batch) * share)] for batch in batches if share < 1],
    )


def test_row_numbers_are_consecutive_across_partitions(
    spark, keys, key_table, join_route, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = ordering.add_row_numbers(key_table, ["step", "id"], within=["batch"])
    batches = group_by(keys, lambda key: key[0]).values()
    assert_rows_equal(
        collect_rows(numbered),
        [
            (*key, position)
            for batch in batches
            for position, key in enumerate(sorted(batch))
        ],
    )


@pytest.mark.parametrize("max_slabs", [3, 1000])
def test_block_assignment_is_independent_of_max_slabs(spark, max_slabs, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SLABS", max_slabs)
    blocks = ordering.assign_blocks(spark.range(900, -100, -7), "id", block_size=10)
    expected = [
        (key, position, position // 10)
        for position, key in enumerate(sorted(range(900, -100, -7)))
    ]
    assert_rows_equal(
        collect_rows(blocks.select("id", "position", "block_no")), expected
    )
    assert blocks.select("slab").distinct().count() <= max_slabs
