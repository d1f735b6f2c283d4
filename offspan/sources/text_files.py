"""Streaming and batch readers for folders of text files with one vector per line.

Each line has ``file_name`` and ``arrived_at`` columns, which default to the source file's name and
modification time. Two optional partition directories override them:

* ``file_name=<name>``, as written by Spark's ``partitionBy``, contains the parts of a file too large to deliver whole;
* ``arrived_at=<epoch seconds>`` sets the arrival time, for archives that lost their modification times when copied.

A file named ``file_name=<name>,part=<n>`` overrides its name in the same way, without a partition directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    timestamp_seconds,
    url_decode,
    when,
)

from offspan.sources.tables import create_file_stream_reader

LINE_SCHEMA = "file_name string, arrived_at timestamp, line_text string"

# Spark's placeholder for a null or empty value in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def watch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of all existing and new files in a folder, reading each file once."""
    return _with_file_metadata(
        create_file_stream_reader(spark)
        .option("recursiveFileLookup", True)
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the files currently in a folder as a batch DataFrame."""
    return _with_file_metadata(
        spark.read.option("recursiveFileLookup", True).text(folder)
    )


def _with_file_metadata(lines_df: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    source_name = col("_metadata.file_name")
    name_override = col("_stated_name")

    def extract_partition_value(name: str) -> Column:
        marker = f"/{name}="
        return when(
            path.contains(marker),
            substring_index(substring_index(path, marker, -1), "/", 1),
        )

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    # A name override is percent-encoded by the partition writer, and every name is encoded again in the path URI.
    # Decoding costs more than reading the line, so skip it for names without escapes.
    file_name = (
        when(
            name_override.isNull(),
            when(source_name.contains("%"), percent_decode(source_name)).otherwise(
                source_name
            ),
        )
        .when(
            name_override.contains("%"), percent_decode(percent_decode(name_override))
        )
        .when(name_override == _NULL_PARTITION_VALUE, "")
        .otherwise(name_override)
    )
    time_override = timestamp_seconds(
        extract_partition_value("arrived_at").cast("long")
    )
    return lines_df.withColumn(
        "_stated_name",
        substring_index(extract_partition_value("file_name"), ",part=", 1),
    ).select(
        file_name.alias("file_name"),
        coalesce(time_override, "_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("line_text"),
    )
