"""Utilities for processing a DataFrame sequentially, one batch at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from offspan import storage
from offspan.operators.lookup import iter_rows_by_key

TRAIN = "train"
MONITOR = "monitor"

# Each batch has only a few files, so use small row groups to parallelize reads across all cores.
_STAGING_OPTIONS = {"parquet.block.size": 8 << 20, "parquet.enable.dictionary": False}


def in_feed(feed: str) -> Column:
    return col("feed") == feed


class Batch(NamedTuple):
    """The rows of a single batch, with row counts per feed."""

    key: int
    rows: DataFrame
    n_training: int
    n_monitored: int

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(in_feed(TRAIN)).drop("feed")

    @property
    def monitored(self) -> DataFrame:
        return self.rows.filter(in_feed(MONITOR)).drop("feed")


def stage_partitioned(
    df: DataFrame, partition_by: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Stage ``df`` in a temporary table for the duration of the context, enabling per-batch partition pruning."""
    return storage.temporary_table(df, partition_by, **_STAGING_OPTIONS)


def iter_batches(df: DataFrame, batch_key: Column) -> Iterator[Batch]:
    """Iterate over the batches of a DataFrame with a ``feed`` column, in ascending ``batch_key`` order.

    For staged data, the key should depend only on partition columns so that counts come from file footers.
    """
    counts_df = df.groupBy(batch_key.alias("key")).agg(
        count_if(in_feed(TRAIN)), count_if(in_feed(MONITOR))
    )
    return (
        Batch(key_value, df.filter(batch_key == key_value), n_training, n_monitored)
        for key_value, n_training, n_monitored in iter_rows_by_key(counts_df, "key")
    )
