"""A Parquet table for services that append one small row at a time."""

from __future__ import annotations

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from offspan import storage

ROWS_PER_FILE = 1024


class RecordTable:
    """A table with one row per key, each written immediately and without a Spark job.

    Keys must be ascending, and only the latest row may be overwritten. Each row is first written to its own file.
    Once this writer has ``ROWS_PER_FILE`` finalized rows, it compacts them into a single file, so one batch per
    second leaves about 85 files per day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, prefix: str, schema: str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.prefix = prefix
        self.schema = schema
        self._unmerged: dict[int, dict[str, Any]] = {}

    def put(self, key: int, **row: Any) -> None:
        if key not in self._unmerged and len(self._unmerged) >= ROWS_PER_FILE:
            self._merge()
        self._write(self._path(key), [row])
        self._unmerged[key] = row

    def read(self) -> DataFrame:
        """Read all stored rows, removing any duplicates left by a crash during compaction."""
        df = storage.read_table(self.spark, self.folder, self.schema)
        return (
            df.distinct()
            if storage.glob_exists(self.spark, f"{self.folder}/merged-*")
            else df
        )

    def _merge(self) -> None:
        self._write(
            f"{self.folder}/merged-{max(self._unmerged)}.parquet",
            list(self._unmerged.values()),
        )
        for key in self._unmerged:
            storage.remove_own(self.spark, self._path(key))
        self._unmerged.clear()

    def _path(self, key: int) -> str:
        return f"{self.folder}/{self.prefix}{key}.parquet"

    def _write(self, path: str, rows: list[dict[str, Any]]) -> None:
        storage.write_bytes(
            self.spark, path, storage.to_parquet_bytes(pa.Table.from_pylist(rows))
        )
