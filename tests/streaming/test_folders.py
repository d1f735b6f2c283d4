from datetime import datetime
from pathlib import Path

from offspan import read_lines
from offspan.streaming.folders import (
    compute_file_sizes,
    ingest_folders,
    read_ingested_lines,
)
from tests.support.compare import assert_rows_equal, collect_rows


def test_each_file_is_ingested_once_under_its_exact_name(spark, folders, out):
    def ingest():
        ingest_folders(spark, folders.train, folders.monitor, out).awaitTermination()
        return collect_rows(compute_file_sizes(read_ingested_lines(spark, out)))

    folders.land("train", ["1 2", "", " 3 "], name="a [1] (copy).txt")
    assert ingest() == [("train", "a [1] (copy).txt", 3, 1, 6)]

    folders.land("monitor", ["x", "x"], name="50%20+ {b}.txt")
    expected = [
        ("train", "a [1] (copy).txt", 3, 1, 6),
        ("monitor", "50%20+ {b}.txt", 2, 0, 2),
    ]
    assert_rows_equal(ingest(), expected)
    assert_rows_equal(ingest(), expected)


def test_reads_file_name_and_arrival_time_from_partition_directories(spark, folders):
    partition_dir = Path(
        folders.train, "arrived_at=86400", "file_name=big %5B1%5D+.txt"
    )
    partition_dir.mkdir(parents=True)
    for part in "0", "1":
        (partition_dir / f"part-{part}").write_text(part)
    assert_rows_equal(
        collect_rows(read_lines(spark, folders.train)),
        [("big [1]+.txt", datetime(1970, 1, 2), part) for part in "01"],
    )
