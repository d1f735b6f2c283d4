from pathlib import Path

import pytest

from offspan import storage
from offspan.sinks import records
from offspan.sinks.records import RecordTable


@pytest.fixture
def new_writer(spark, out, monkeypatch):
    monkeypatch.setattr(records, "ROWS_PER_FILE", 4)
    return lambda: RecordTable(spark, out, "batch-", "batch_no long, n_rows long")


def test_compaction_keeps_latest_version_of_each_row(new_writer, out):
    table = new_writer()
    for batch_no in range(10):
        for n_rows in 1, 2:
            table.put(batch_no, batch_no=batch_no, n_rows=n_rows)
    assert sorted(table.read().collect()) == [(batch_no, 2) for batch_no in range(10)]
    assert sorted(file.stem for file in Path(out).glob("*.parquet")) == [
        "batch-8",
        "batch-9",
        "merged-3",
        "merged-7",
    ]


def test_restart_after_compaction_crash_keeps_earlier_files_without_duplicates(
    new_writer, out, monkeypatch
):
    def failing_remove(spark, path):
        raise OSError("a crash made up for the test")

    def write_batches(batch_nos):
        table = new_writer()
        for batch_no in batch_nos:
            table.put(batch_no, batch_no=batch_no, n_rows=1)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(storage, "remove_own", failing_remove)
        write_batches(range(5))
    write_batches(range(4, 10))
    assert sorted(new_writer().read().collect()) == [
        (batch_no, 1) for batch_no in range(10)
    ]
    assert (
        Path(out, "batch-0.parquet").exists()
        and not Path(out, "batch-4.parquet").exists()
    )


def test_empty_table_is_readable(new_writer):
    assert new_writer().read().collect() == []
