"""Ingestion jobs that convert raw data into clean vectors and report or quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from offspan import storage
from offspan.functions.text import parse_lines
from offspan.functions.vectors import with_unit_vector
from offspan.operators import validation
from offspan.operators.batches import TRAIN, in_feed
from offspan.plans.fleet import (
    LINE_LAYOUT,
    POINT_LAYOUT,
    read_all_lines,
    resolve_output_folder,
    read_valid_points,
)
from offspan.sources.tables import read_table
from offspan.streaming.intake import with_invalid_reason


def _write_clean_and_quarantine(validated: DataFrame, folder: str) -> DataFrame:
    """Write ``status=clean`` and ``status=quarantined`` in one pass, and return both as stored."""
    status = when(col("reason").isNull(), "clean").otherwise("quarantined")
    return storage.write_table(
        validated.withColumn("status", status), folder, ["status"]
    )


def parse_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse both feeds into a typed table, and quarantine invalid lines with their raw text and a reason.

    With ``strict``, an invalid line fails the job before anything is written.
    """
    lines = read_all_lines(spark, data_dir)
    if strict:
        validation.raise_on_invalid_rows(parse_lines(lines, LINE_LAYOUT.width))
    stored = _write_clean_and_quarantine(
        with_invalid_reason(lines, LINE_LAYOUT),
        resolve_output_folder(spark, out_dir, "vectors"),
    )
    return stored.select("feed", "line_id", "features", "reason")


def validate_vector_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a per-file validation report and partition lines by file status. Any invalid line rejects its file."""
    folder = resolve_output_folder(spark, out_dir, "files")
    lines = read_all_lines(spark, data_dir)
    report = storage.write_table(
        validation.build_file_report(parse_lines(lines, LINE_LAYOUT.width)),
        f"{folder}/report",
    )
    validation.with_file_status(lines, report).write.partitionBy("accepted").parquet(
        f"{folder}/lines"
    )
    return report


def quarantine_invalid_points(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write points to clean and quarantined partitions, and return the quarantined points with their reason."""
    validated = with_invalid_reason(read_table(spark, data_dir, "points"), POINT_LAYOUT)
    stored = _write_clean_and_quarantine(
        validated, resolve_output_folder(spark, out_dir, "points")
    )
    quarantined = stored.filter(col("status") == "quarantined")
    return quarantined.select(
        "point_id", "batch_no", array_size("features").alias("width"), "reason"
    )


def infer_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vector widths in each training batch, with the rank and sketch size derived from each width."""
    return validation.build_width_report(
        read_table(spark, data_dir, "points").filter(in_feed(TRAIN)),
        "batch_no",
        "point_id",
    )


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm and unit vector of each valid point. The detector only uses the unit vector."""
    return with_unit_vector(read_valid_points(spark, data_dir)).select(
        "point_id", "norm", "unit_vector"
    )
