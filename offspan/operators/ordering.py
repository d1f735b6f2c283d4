"""Exact row numbering and rank selection for groups too large to sort in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.types import LongType

from offspan import storage
from offspan.functions.scores import SCORE_SCALE, apply_arrow_udf
from offspan.functions.times import quotient
from offspan.operators.lookup import LookupTable
from offspan.runtime import cached

# Maximum keys per group to sort in one task. Larger groups are first narrowed down with histograms.
MAX_SORTED_KEYS = 250_000
HISTOGRAM_BUCKETS = 4096

# Maximum number of slabs (ranges of consecutive blocks). Bounds the boundary keys collected to the driver.
MAX_SLABS = 1 << 20


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    output: str = "position",
) -> DataFrame:
    """Add zero-based row numbers in ascending ``order_by`` order, restarting for each ``within`` group.

    Range partitioning spreads each group, and each run of ties, across as many tasks as needed. The sorted rows
    are materialized with a per-partition index, which partition row counts then convert to final positions.
    """
    sort_cols = [*within, *order_by]
    with cached(df):
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        indexed_df = sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        indexed_df = storage.materialize(indexed_df, "sorted")
    counts_df = indexed_df.groupBy("_range", *within).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    # Each group has at most one row per range partition here, so this window is small.
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - col("_rows")
    offsets = LookupTable.of(
        counts_df.select(
            "_range", *within, (preceding_rows - col("_first")).alias("_shift")
        )
    )
    joined_df = offsets.attach(indexed_df, ["_range", *within], spread_by=["_place"])
    return joined_df.select(*df.columns, (col("_place") + col("_shift")).alias(output))


def assign_blocks(df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Add ``position``, ``block_no`` and ``slab`` (a range of blocks), ordering rows by a unique integer key.

    Only the keys are sorted globally, to find the slab boundaries. The full rows are shuffled once, by
    slab, and a downstream aggregation grouped by ``slab`` and ``block_no`` reuses that shuffle.
    """
    numbered_df = add_row_numbers(df.select(key), [key])
    slab_size = block_size * max(
        1, math.ceil(numbered_df.count() / (block_size * MAX_SLABS))
    )
    boundaries = np.sort(
        numbered_df.filter(col("position") % slab_size == 0)
        .select(key)
        .toArrow()[0]
        .to_numpy()
    )

    def get_slab_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, keys.to_numpy(), side="right") - 1, pa.int64()
        )

    index_in_slab = row_number().over(Window.partitionBy("slab").orderBy(key)) - 1
    return (
        df.withColumn("slab", apply_arrow_udf(get_slab_ids, LongType(), key))
        .withColumn("position", col("slab") * slab_size + index_in_slab)
        .withColumn("block_no", quotient(col("position"), block_size))
    )


def select_keys_at_position(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    position_fn: Callable[[Column], Column],
    group_size: int | None = None,
) -> LookupTable:
    """Return the sort key at zero-based ``position_fn(n)`` for each group of n rows, or no row if out of range.

    The key is a quantized score followed by any integer columns. To avoid a full sort, histograms with map-side
    aggregation repeatedly narrow each group to the key range containing the position, until few rows remain.
    The histograms are skipped if all groups are known to have the same small ``group_size``.
    """
    keys_df = df.select(group_col, *order_by)
    group_window = Window.partitionBy(group_col)
    if group_size is not None and group_size <= MAX_SORTED_KEYS:
        keys_df = keys_df.withColumn("_skip", position_fn(lit(group_size)))
        return LookupTable.of(_select_at_offset(keys_df, group_col, order_by))

    bucket_aggs = [count("*").alias("_rows")]
    for name in order_by:
        bucket_aggs += [
            F.min(name).alias(f"_low_{name}"),
            F.max(name).alias(f"_high_{name}"),
        ]
    bounds = [
        (col(name), col(f"_low_{name}"), col(f"_high_{name}")) for name in order_by
    ]
    in_range = reduce(and_, (key.between(low, high) for key, low, high in bounds))
    has_multiple_keys = reduce(or_, (low < high for _, low, high in bounds))
    initial_bucket = _bucket(col(order_by[0]), lit(0), lit(SCORE_SCALE))
    refined_bucket = coalesce(
        *(when(low < high, _bucket(key, low, high)) for key, low, high in bounds)
    )
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_bucket")) - col("_rows")

    with cached(keys_df):
        histogram_df = keys_df.groupBy(group_col, initial_bucket.alias("_bucket")).agg(
            *bucket_aggs
        )
        histogram_df = histogram_df.withColumn(
            "_skip", position_fn(F.sum("_rows").over(group_window))
        )
        while True:
            histogram_df = histogram_df.withColumn(
                "_skip", col("_skip") - preceding_rows
            ).drop("_bucket")
            key_ranges = LookupTable.of(
                histogram_df.filter("_skip >= 0 AND _skip < _rows")
            )
            candidates_df = key_ranges.attach(
                keys_df, [group_col], spread_by=order_by
            ).filter(in_range)
            if key_ranges.table.filter(
                has_multiple_keys & (col("_rows") > MAX_SORTED_KEYS)
            ).isEmpty():
                break
            histogram_df = candidates_df.groupBy(
                group_col, "_skip", refined_bucket.alias("_bucket")
            ).agg(*bucket_aggs)
        single_key_df = key_ranges.table.filter(~has_multiple_keys).select(
            group_col, *(low for _, low, _ in bounds)
        )
        return LookupTable.of(
            _select_at_offset(
                candidates_df.filter(has_multiple_keys), group_col, order_by
            ).union(single_key_df)
        )


def _bucket(key: Column, low: Column, high: Column) -> Column:
    """Return an order-preserving bucket number. The bounds are divided before subtracting to avoid overflow."""
    return quotient(
        key, quotient(high, HISTOGRAM_BUCKETS) - quotient(low, HISTOGRAM_BUCKETS) + 1
    )


def _select_at_offset(
    candidates_df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    row_index = row_number().over(Window.partitionBy(group_col).orderBy(*order_by)) - 1
    return (
        candidates_df.withColumn("_place", row_index)
        .filter("_place = _skip")
        .select(group_col, *order_by)
    )
