"""Streaming services that read text files from a training folder and a monitored folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, length
from pyspark.sql.streaming import StreamingQuery

from offspan import storage
from offspan.sources.text_files import LINE_SCHEMA, watch_lines
from offspan.streaming.detector import StreamingDetector
from offspan.streaming.intake import union_feeds
from offspan.streaming.running import RunningStream, create_stream_writer


def watch_folders(
    detector: StreamingDetector,
    train_dir: str,
    monitor_dir: str,
    every_seconds: int | None = None,
) -> RunningStream:
    """Run a detector on the files that land in both folders, either on a trigger interval or until caught up."""
    training_df, monitored_df = (
        watch_lines(detector.spark, folder) for folder in (train_dir, monitor_dir)
    )
    return detector.start(training_df, monitored_df, every_seconds)


def ingest_folders(
    spark: SparkSession,
    train_dir: str,
    monitor_dir: str,
    output_dir: str,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Append unparsed lines from both folders to a raw table under ``output_dir``, ingesting each file exactly once."""
    lines_df = union_feeds(
        watch_lines(spark, train_dir), watch_lines(spark, monitor_dir)
    )
    return (
        create_stream_writer(lines_df, f"{output_dir}/checkpoint", every_seconds)
        .format("parquet")
        .start(f"{output_dir}/lines")
    )


def read_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw table written by ``ingest_folders``."""
    return storage.read_table(spark, f"{folder}/lines", f"{LINE_SCHEMA}, feed string")


def compute_file_sizes(lines_df: DataFrame) -> DataFrame:
    """Count lines, empty lines and characters per feed and file, for reconciliation with the source."""
    line_length = length("line_text")
    return lines_df.groupBy("feed", "file_name").agg(
        count("*").alias("n_lines"),
        count_if(line_length == 0).alias("n_empty"),
        F.sum(line_length).alias("n_chars"),
    )
