from pathlib import Path

import pytest

from offspan.sinks.merge import MergeTable
from tests.support.compare import assert_rows_equal, collect_rows

SCHEMA = "id long, value string, day int"
MERGED = [(1, "old", 1), (2, "new", 2), (3, "old", 2), (4, "new", 3)]


@pytest.fixture
def table(spark, out):
    table = MergeTable(out, SCHEMA, partition="day")
    table.create(
        spark.createDataFrame([(1, "old", 1), (2, "old", 2), (3, "old", 2)], SCHEMA)
    )
    return table


@pytest.fixture
def changes(spark):
    return spark.createDataFrame([(2, "new", 2), (4, "new", 3)], SCHEMA)


def test_upsert_is_idempotent_and_skips_unaffected_partitions(spark, table, changes):
    original_files = set(Path(table.path, "day=1").iterdir())
    for _ in range(2):
        table.upsert(changes, keys=["id"])
        assert_rows_equal(collect_rows(table.read(spark)), MERGED)
    assert set(Path(table.path, "day=1").iterdir()) == original_files
    assert not any(Path(f"{table.path}-journal").iterdir())


def test_partition_lost_in_crash_is_recovered_exactly_once(
    spark, table, changes, monkeypatch
):
    def truncate_partition_and_fail(self, df):
        spark.createDataFrame([], "id long, value string").write.mode(
            "overwrite"
        ).parquet(f"{self.path}/day=2")
        raise OSError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(MergeTable, "_replace_partitions", truncate_partition_and_fail)
        table.upsert(changes, keys=["id"])
    table.upsert(changes, keys=["id"])
    assert_rows_equal(collect_rows(table.read(spark)), MERGED)

    table.upsert(spark.createDataFrame([(4, "newer", 3)], SCHEMA), keys=["id"])
    table.recover(spark)
    assert_rows_equal(collect_rows(table.read(spark)), [*MERGED[:3], (4, "newer", 3)])
