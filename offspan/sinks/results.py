"""Sinks that write scored and flagged batches to result folders, or print their outliers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when

from offspan import storage
from offspan.functions.text import (
    parse_saved_lines,
    format_console_line,
    format_saved_line,
)
from offspan.runtime import run_concurrently

NORMAL = "normal"
OUTLIER = "outlier"

# Pipe writes up to this size are atomic, so lines from concurrent tasks do not interleave.
_ATOMIC_WRITE_BYTES = 4096


def set_name() -> Column:
    return when(col("is_outlier"), OUTLIER).otherwise(NORMAL).alias("set_name")


class Sink(Protocol):
    def write(self, batch_no: int, flagged_df: DataFrame) -> None:
        """Write rows that have ``score`` and ``is_outlier``. The same batch may be redelivered after a failure."""


@dataclass(frozen=True)
class ResultFolders:
    """A sink that writes normal rows and outliers to separate folders, each partitioned by ``batch_no``.

    Parquet output keeps all columns. Text output keeps the raw vector and the score, in the saved line format.
    """

    normal: str
    outlier: str
    format: Literal["parquet", "text"] = "parquet"

    def __post_init__(self) -> None:
        if self.normal.rstrip("/") == self.outlier.rstrip("/"):
            raise ValueError(
                f"Normal rows and outliers need different folders, but both are {self.normal}"
            )

    @classmethod
    def under(
        cls, root: str, format: Literal["parquet", "text"] = "parquet"
    ) -> ResultFolders:
        return cls(f"{root}/set_name={NORMAL}", f"{root}/set_name={OUTLIER}", format)

    @classmethod
    def create(
        cls,
        flagged_df: DataFrame,
        root: str,
        format: Literal["parquet", "text"] = "parquet",
    ) -> ResultFolders:
        """Write all batches' normal rows and outliers to a new ``root`` in one pass. Requires a ``batch_no`` column."""
        sink = cls.under(root, format)
        partition_cols = ["set_name", "batch_no"]
        output_df = sink._encode(
            flagged_df.select("*", set_name()), keep=partition_cols
        )
        output_df.write.format(format).partitionBy(*partition_cols).save(root)
        return sink

    def write(self, batch_no: int, flagged_df: DataFrame) -> None:
        """Overwrite only this batch's normal and outlier partitions, even if either has no rows to write."""

        def overwrite_partition(folder: str, is_outlier: bool) -> None:
            output_df = self._encode(
                flagged_df.filter(col("is_outlier") == is_outlier).drop("batch_no")
            )
            output_df.write.format(self.format).mode("overwrite").save(
                f"{folder}/batch_no={batch_no}"
            )

        run_concurrently(
            flagged_df.sparkSession,
            [partial(overwrite_partition, *item) for item in self._sets.items()],
        )

    def read(
        self,
        spark: SparkSession,
        data_schema: str = "features array<double>, score double",
    ) -> DataFrame:
        """Read both folders, deriving ``batch_no`` and ``is_outlier`` from paths. ``data_schema`` is Parquet-only."""
        schema = (
            f"{'value string' if self.format == 'text' else data_schema}, batch_no long"
        )
        df = self._read_both(
            lambda folder: storage.read_table(spark, folder, schema, self.format)
        )
        return parse_saved_lines(df) if self.format == "text" else df

    def read_numbered_files(self, spark: SparkSession) -> DataFrame:
        """Like ``read``, but for a text archive with one ``<n>.txt`` file per batch in each folder."""
        reader = spark.read.option("pathGlobFilter", "*[0-9].txt")
        batch_no = regexp_extract("_metadata.file_name", r"([0-9]+)\.txt$", 1).cast(
            "long"
        )
        return parse_saved_lines(
            self._read_both(
                lambda folder: reader.text(folder).withColumn("batch_no", batch_no)
            )
        )

    @property
    def _sets(self) -> dict[str, bool]:
        return {self.normal: False, self.outlier: True}

    def _read_both(self, read_fn: Callable[[str], DataFrame]) -> DataFrame:
        normal_df, outliers_df = (
            read_fn(folder).withColumn("is_outlier", lit(flag))
            for folder, flag in self._sets.items()
        )
        return normal_df.unionByName(outliers_df)

    def _encode(self, flagged_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        if self.format == "text":
            return flagged_df.select(format_saved_line().alias("value"), *keep)
        return flagged_df.drop("is_outlier")


@dataclass(frozen=True)
class PrintedOutliers:
    """Print each batch's outliers as ``([x1,...,xm],score)``. See ``print_lines`` for the output destination."""

    to_console: bool = False

    def write(self, batch_no: int, flagged_df: DataFrame) -> None:
        print_lines(
            flagged_df.filter("is_outlier").select(format_console_line()),
            self.to_console,
        )


@dataclass(frozen=True)
class OutlierTable:
    """A sink that writes only the outliers to a Parquet table partitioned by batch."""

    path: str

    def write(self, batch_no: int, flagged_df: DataFrame) -> None:
        outliers_df = flagged_df.filter("is_outlier").drop("is_outlier", "batch_no")
        outliers_df.write.mode("overwrite").parquet(f"{self.path}/batch_no={batch_no}")

    def read(self, spark: SparkSession, data_schema: str) -> DataFrame:
        return storage.read_table(spark, self.path, f"{data_schema}, batch_no long")


def print_lines(lines_df: DataFrame, to_console: bool = False) -> None:
    """Print the rows of a DataFrame with a single string column.

    By default, each task prints its rows to the executor log, which scales to any row count. With
    ``to_console``, rows are fetched one partition at a time and printed by the calling process.
    """

    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _print_partition(line for batch in batches for line in batch[0].to_pylist())
        return iter(())

    if to_console:
        _print_partition(line for (line,) in lines_df.toLocalIterator())
    else:
        lines_df.mapInArrow(print_batches, lines_df.schema).write.format("noop").mode(
            "append"
        ).save()


def _print_partition(lines: Iterable[str]) -> None:
    buffer = ""
    for line in lines:
        if len(buffer) + len(line) >= _ATOMIC_WRITE_BYTES:
            print(buffer, end="", flush=True)
            buffer = ""
        buffer += f"{line}\n"
    print(buffer, end="", flush=True)
