import subprocess
import sys
from pathlib import Path

import pytest

from offspan import ResultFolders
from offspan.plans.archive import (
    compute_batch_totals,
    import_archive,
    compute_set_totals,
)
from tests.support.compare import assert_rows_equal, collect_rows

SCHEMA = "features array<double>, score double, is_outlier boolean"


@pytest.mark.parametrize("format", ["parquet", "text"])
def test_batch_overwrites_previous_output_even_with_empty_result_set(
    spark, out, format
):
    sink = ResultFolders(f"{out}/normal", f"{out}/flagged", format)
    for batch_no in 1, 2:
        sink.write(
            batch_no,
            spark.createDataFrame(
                [([1.0, -2.0], 0.25, False), ([3.0, 4.0], 0.5, True)], SCHEMA
            ),
        )
    sink.write(2, spark.createDataFrame([([5.0, 6.0], 0.125, False)] * 2, SCHEMA))

    assert Path(out, "flagged", "batch_no=2", "_SUCCESS").exists()
    expected = [
        (1, "normal", 1, 0.25, 3),
        (1, "outlier", 1, 0.5, 7),
        (2, "normal", 2, 0.25, 22),
        (2, "outlier", 0, 0, 0),
    ]
    assert_rows_equal(collect_rows(compute_set_totals(sink.read(spark))), expected)
    assert_rows_equal(
        collect_rows(compute_set_totals(import_archive(spark, sink, f"{out}/table"))),
        expected,
    )


def test_reads_archive_with_one_numbered_file_per_batch(spark, tmp_path):
    files = {
        "normal/1.txt": "  1.0 2.0  0.1 \n  1.0 2.0  0.1 ",
        "flagged/1.txt": "",
        "flagged/12.txt": "  -1.0E-4 3.0  0.9 ",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    df = ResultFolders(
        f"{tmp_path}/normal", f"{tmp_path}/flagged", "text"
    ).read_numbered_files(spark)
    assert_rows_equal(
        collect_rows(df),
        [([1.0, 2.0], 0.1, 1, False)] * 2 + [([-0.0001, 3.0], 0.9, 12, True)],
    )


def test_batch_totals_detect_duplicate_rows(spark):
    rows = [(1, 7, 0.25, False), (1, 7, 0.25, False), (1, 8, 0.5, True)]
    results_df = spark.createDataFrame(
        rows, "batch_no long, line_id long, score double, is_outlier boolean"
    )
    assert collect_rows(compute_batch_totals(results_df, "line_id")) == [
        (1, 3, 2, 1, 1.0)
    ]


def test_rejects_same_folder_for_normal_rows_and_outliers():
    with pytest.raises(ValueError, match="different folders"):
        ResultFolders("/results", "/results/")


def test_executors_print_only_outliers():
    script = f"""
from offspan import PrintedOutliers
from offspan.runtime import build_session

spark = build_session(settings={{"spark.master": "local[2]"}})
PrintedOutliers().write(1, spark.createDataFrame([([1.0, -2.0], 0.25, False), ([3.0, 4.0], 0.5, True)], "{SCHEMA}"))
"""
    root = Path(__file__).parents[2]
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=root,
        capture_output=True,
        text=True,
        timeout=300,
    )
    executor_log = result.stderr.splitlines()
    assert [line for line in executor_log if line.startswith("([")] == [
        "([3.0,4.0],0.5)"
    ]
