"""Merge changed rows into a plain partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offspan import storage

# Above this many affected partitions, filter with a semi join instead of an IN list.
MAX_LISTED_PARTITIONS = 10_000

_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class MergeTable:
    """A single-writer table in which a row's value in the ``partition`` column never changes.

    A merge reads and rewrites only the affected partitions. Their new contents go to a write-ahead journal next
    to the table before any is overwritten. If a merge is interrupted after that, the next merge completes it.
    """

    path: str
    schema: str
    partition: str

    @property
    def _journal(self) -> str:
        return f"{self.path}-journal"

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_table(spark, self.path, self.schema)

    def create(self, df: DataFrame) -> None:
        df.write.partitionBy(self.partition).parquet(self.path)

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Replace existing rows that match ``changes_df`` on ``keys``, and insert the unmatched changes."""
        self.merge(
            changes_df,
            lambda target, source: target.join(
                source, list(keys), "left_anti"
            ).unionByName(source),
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``changes_df`` with ``merge_fn(their existing rows, changes_df)``."""
        spark = changes_df.sparkSession
        self.recover(spark)
        with storage.temporary_table(changes_df) as changes_df, storage.journal_folder(
            spark, self._journal
        ) as entry_path:
            self._replace_partitions(
                storage.write_table(
                    merge_fn(self._touched_by(changes_df), changes_df), entry_path
                )
            )

    def recover(self, spark: SparkSession) -> None:
        """Complete any merge that failed after its journal entry was fully written."""
        for name in storage.list_names(spark, self._journal):
            entry_path = f"{self._journal}/{name}"
            if storage.is_write_complete(spark, entry_path) and not storage.exists(
                spark, f"{entry_path}/{_APPLIED_MARKER}"
            ):
                self._replace_partitions(
                    storage.read_table(spark, entry_path, self.schema)
                )
                storage.write_bytes(spark, f"{entry_path}/{_APPLIED_MARKER}", b"")

    def _touched_by(self, changes_df: DataFrame) -> DataFrame:
        target_df = self.read(changes_df.sparkSession)
        affected_partitions_df = changes_df.select(self.partition).distinct()
        partition_rows = affected_partitions_df.limit(
            MAX_LISTED_PARTITIONS + 1
        ).collect()
        if len(partition_rows) > MAX_LISTED_PARTITIONS:
            return target_df.join(affected_partitions_df, self.partition, "left_semi")
        return target_df.filter(
            col(self.partition).isin([value for (value,) in partition_rows])
        )

    def _replace_partitions(self, df: DataFrame) -> None:
        # Rebalancing coalesces small partitions and splits large ones across multiple tasks.
        writer = df.hint("rebalance", self.partition).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(self.partition).parquet(self.path)
