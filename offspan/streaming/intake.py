"""Ingest new rows: parse and validate them once, separate the invalid rows and stage the rest by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from offspan.functions.text import parse_lines
from offspan.functions.vectors import Layout
from offspan.operators.batches import MONITOR, TRAIN, in_feed, stage_partitioned
from offspan.operators.lookup import iter_rows_by_key
from offspan.runtime import cached

BATCH_KEY = "batch_key"
INTERVAL = "_interval"


def union_feeds(
    training_df: DataFrame | None, monitored_df: DataFrame | None
) -> DataFrame:
    """Union the feeds, tagged with a ``feed`` column, so that they run in one query and can share a model."""
    feeds = {TRAIN: training_df, MONITOR: monitored_df}
    tagged_dfs = [
        df.withColumn("feed", lit(feed)) for feed, df in feeds.items() if df is not None
    ]
    if not tagged_dfs:
        raise ValueError("Need a training feed, a monitored feed or both")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def with_invalid_reason(rows: DataFrame, layout: Layout | None) -> DataFrame:
    """Add a ``reason`` column for invalid rows. If present, ``line_text`` is parsed and kept only on failure."""
    if "line_text" not in rows.columns:
        return rows.withColumn(
            "reason", layout.defect() if layout else lit(None).cast("string")
        )
    parsed_df = parse_lines(rows, layout and layout.width)
    return parsed_df.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


class BatchCounts(NamedTuple):
    """Row counts for a batch. ``n_late`` overlaps the other counts, and ``n_invalid`` includes ``n_wrong_width``."""

    n_training: int = 0
    n_monitored: int = 0
    n_invalid: int = 0
    n_wrong_width: int = 0
    n_late: int = 0

    def plus(self, other: BatchCounts) -> BatchCounts:
        return BatchCounts(*map(add, self, other))


@contextmanager
def checked(
    rows: DataFrame, layout: Layout | None, batch_key: Column | None
) -> Iterator[DataFrame]:
    """Validate the rows and yield them with a ``reason`` and an interval, which is also a valid row's ``batch_key``.

    Without a key, the rows form a single batch with key 0 and are cached instead of staged.
    """
    checked_df = (
        with_invalid_reason(
            rows.withColumn(
                INTERVAL, lit(0).cast("long") if batch_key is None else batch_key
            ),
            layout,
        )
        .withColumn(
            "reason", coalesce("reason", when(col(INTERVAL).isNull(), "no_batch"))
        )
        .withColumn(BATCH_KEY, when(col("reason").isNull(), col(INTERVAL)))
    )
    with (
        cached(checked_df)
        if batch_key is None
        else stage_partitioned(checked_df, [BATCH_KEY, "feed"])
    ) as persisted_df:
        yield persisted_df


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col(BATCH_KEY).isNotNull()).drop("reason", "line_text", INTERVAL)


def filter_invalid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col(BATCH_KEY).isNull()).drop(BATCH_KEY, INTERVAL)


def count_by_interval(rows: DataFrame) -> dict[int | None, BatchCounts]:
    """Return row counts per interval. ``rows`` must come from ``checked`` and have an ``is_late`` column."""
    is_valid = col(BATCH_KEY).isNotNull()
    reason = col("reason")
    conditions = (
        is_valid & in_feed(TRAIN),
        is_valid & in_feed(MONITOR),
        ~is_valid,
        reason == "wrong_width",
        col("is_late"),
    )
    return {
        key: BatchCounts(*counts)
        for key, *counts in rows.groupBy(INTERVAL)
        .agg(*map(count_if, conditions))
        .collect()
    }


@contextmanager
def admitted(
    rows: DataFrame,
    layout: Layout | None,
    batch_key: Column | None,
    on_invalid: Callable[[DataFrame], None] | None = None,
) -> Iterator[DataFrame]:
    """Pass invalid rows, with their ``reason``, to ``on_invalid`` and yield valid rows with their ``batch_key``."""
    with checked(rows, layout, batch_key) as checked_df:
        if on_invalid is not None:
            on_invalid(filter_invalid_rows(checked_df))
        yield filter_valid_rows(checked_df)


def running_max(rows: DataFrame, key: Column, order_col: str) -> Column:
    """Return the running maximum of ``key``, ordered by ``order_col``.

    It can only increase at a key's first row, so an aggregation and a binary search over its result avoid a full sort.
    """
    breakpoints = []
    for value, first_seen in iter_rows_by_key(
        rows.groupBy(key).agg(F.min(order_col).alias("first")).dropna(), "first"
    ):
        if not breakpoints or value > breakpoints[-1][1]:
            breakpoints.append((first_seen, value))

    def build_search(points: list[tuple[int, int]]) -> Column:
        mid = len(points) // 2
        if not mid:
            return lit(points[0][1]).cast("long")
        return when(
            col(order_col) < points[mid][0], build_search(points[:mid])
        ).otherwise(build_search(points[mid:]))

    return build_search(breakpoints) if breakpoints else key
