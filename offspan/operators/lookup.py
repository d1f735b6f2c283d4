"""Join or iterate over derived tables of unknown size, choosing a strategy from their size at runtime."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from offspan import storage

MAX_SMALL_BYTES = 16 << 20

# The top HOT_KEYS keys get one salt per ROWS_PER_SALT rows. Any other key has at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
ROWS_PER_SALT = 250_000


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key, to be joined to a much larger DataFrame."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, row_bytes: int = 128) -> LookupTable:
        """Materialize ``df`` in memory if it fits in ``MAX_SMALL_BYTES``, otherwise in a scratch table."""
        max_rows = MAX_SMALL_BYTES // row_bytes
        head = df.limit(max_rows + 1).toArrow()
        if head.num_rows <= max_rows:
            return cls(df.sparkSession.createDataFrame(head, df.schema), is_small=True)
        return cls(storage.materialize(df, "lookup"), is_small=False)

    @classmethod
    def of_stored(cls, df: DataFrame, row_bytes: int = 128) -> LookupTable:
        """Wrap a DataFrame that is already materialized and therefore cheap to count."""
        return cls(df, is_small=df.count() * row_bytes <= MAX_SMALL_BYTES)

    def attach(
        self, df: DataFrame, join_keys: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Left-join the table to ``df``, using a broadcast join if it is small and a salted shuffle join otherwise.

        The salt is a hash of the ``spread_by`` columns, so partitioning is deterministic across task retries.
        """
        join_keys = list(join_keys)
        if self.is_small:
            return df.join(broadcast(self.table), join_keys, "left")
        counts_df = (
            df.dropna(subset=join_keys)
            .groupBy(join_keys)
            .count()
            .filter(col("count") > ROWS_PER_SALT)
        )
        hot_keys_df = counts_df.orderBy(desc("count")).limit(HOT_KEYS)
        hot_keys_df = hot_keys_df.select(
            *join_keys, ceil(col("count") / ROWS_PER_SALT).alias("_salts")
        )
        hot_keys_df = broadcast(
            df.sparkSession.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema)
        )
        n_salts = coalesce("_salts", lit(1))
        row_hash = xxhash64(*spread_by)
        # Null join keys never match, so those rows can go to any partition.
        has_null_key = greatest(lit(False), *(col(key).isNull() for key in join_keys))
        salted_df = df.join(hot_keys_df, join_keys, "left").withColumn(
            "_salt", when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
        )
        replicated_df = self.table.join(hot_keys_df, join_keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            salted_df.drop("_salts")
            .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], "left")
            .drop("_salt")
        )


def iter_rows_by_key(df: DataFrame, key: str, row_bytes: int = 128) -> Iterator[Row]:
    """Iterate over rows in ascending key order, collecting small inputs and streaming large ones by partition."""
    max_rows = MAX_SMALL_BYTES // row_bytes
    head = df.limit(max_rows + 1).collect()
    if len(head) <= max_rows:
        return iter(sorted(head, key=lambda row: row[key]))
    return storage.materialize(df, "summaries").orderBy(key).toLocalIterator()
