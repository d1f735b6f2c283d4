"""Readers for the input Parquet tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``.

Schemas are explicit because streaming reads require them and batch reads avoid a schema inference job. Stored
timestamps are naive UTC; declaring them ``timestamp`` yields the same instants in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from offspan import storage

_LINES_SCHEMA = "line_id long, file_name string, line_no int, arrived_at timestamp, line_text string"

SCHEMAS = {
    "train_lines": _LINES_SCHEMA,
    "monitor_lines": _LINES_SCHEMA,
    "points": (
        "point_id long, batch_no long, feed string, source_id long, measured_at timestamp, features array<double>"
    ),
    "point_labels": "point_id long, is_anomaly boolean",
    "sparse_points": (
        "row_id long, batch_no long, feed string, width int, indices array<int>, entries array<double>"
    ),
    "matrix_cells": "row_id long, col_no int, cell_value double, written_at timestamp",
    "factor_cells": "feature_no int, output_no int, factor double",
    "saved_sketches": "sketch_name string, component int, weight double, direction array<double>",
    "launches": "run_id long, args array<string>",
    "embeddings": "vec_id long, embedding array<float>",
    "events": "user_id long, ts timestamp, event_type string",
    "lineitem": (
        "l_orderkey long, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double, "
        "l_tax double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def is_partitioned_by(
    spark: SparkSession, data_dir: str, table_name: str, column: str
) -> bool:
    """Return whether the table is partitioned by ``column``, which allows partition pruning."""
    return storage.glob_exists(spark, f"{data_dir}/{table_name}.parquet/{column}=*")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes every file once, regardless of age.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "3650000d")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a file stream: existing files first, then newly added ones."""
    path = f"{data_dir}/{table_name}.parquet"
    if storage.exists(spark, path) and not storage.is_folder(spark, path):
        # The file stream source rejects a single-file path unless it is given as a glob.
        path = f"{data_dir}/{{{table_name}}}.parquet"
    return create_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(path)
