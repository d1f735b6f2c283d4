"""Sum fixed-size arrays over all rows of a DataFrame. Every model fit is built on this aggregation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# To spread the merge across reducers, large arrays are chunked (slabs) and small ones are salted by partition (lanes).
SLAB_CELLS = 512
MAX_LANES = 1024

# Partial sums are collected without a shuffle only if they are guaranteed to fit within this limit.
MAX_COLLECTED_BYTES = 64 << 20

_SLABS = "slab long, cells binary"

# A value to add, or a function that adds it to the running sum in place.
Summand = np.ndarray | float | Callable[[np.ndarray], None]


def sum_over_rows(
    rows: DataFrame,
    summands: Callable[..., Sequence[Summand]],
    shapes: Sequence[tuple[int, ...]],
    dtype: type = np.float64,
) -> list[np.ndarray]:
    """Call ``summands`` on the columns of each Arrow batch and sum each of its outputs across batches.

    Each task emits one partial sum. These are collected directly if they fit in ``MAX_COLLECTED_BYTES``. Otherwise
    a shuffle first merges them by slab, with as many salt values as the limit allows. The input partitioning is
    unchanged in both cases.
    """
    n_slabs = max(1, math.ceil(sum(map(math.prod, shapes)) / SLAB_CELLS))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slabs = np.zeros((n_slabs, SLAB_CELLS), dtype)
        totals = _unpack_slabs(slabs, shapes)
        for batch in batches:
            for total, summand in zip(totals, summands(*batch.columns), strict=True):
                if callable(summand):
                    summand(total)
                else:
                    total += summand
        yield _encode(
            {
                slab_id: slabs[slab_id]
                for slab_id in np.flatnonzero(slabs.any(axis=1)).tolist()
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _encode(_merge(batches, dtype))

    max_partials = MAX_COLLECTED_BYTES // (
        n_slabs * SLAB_CELLS * np.dtype(dtype).itemsize
    )
    if max_partials >= rows.rdd.getNumPartitions():
        partials_df = rows.mapInArrow(sum_partition, _SLABS)
    else:
        salt = spark_partition_id() % min(max(max_partials, 1), MAX_LANES)
        partials_df = rows.mapInArrow(sum_partition, _SLABS).withColumn("lane", salt)
        partials_df = partials_df.repartition("slab", "lane").mapInArrow(
            merge_partial_sums, _SLABS
        )

    slabs = np.zeros((n_slabs, SLAB_CELLS), dtype)
    for slab_id, cells in _merge(partials_df.toArrow().to_batches(), dtype).items():
        slabs[slab_id] = cells
    return _unpack_slabs(slabs, shapes)


def _unpack_slabs(
    slabs: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    flat_views = np.split(
        slabs.ravel(), np.cumsum([math.prod(shape) for shape in shapes])
    )
    return [view.reshape(shape) for view, shape in zip(flat_views, shapes)]


def _encode(slabs: dict[int, np.ndarray]) -> pa.RecordBatch:
    cells = pa.array([slab.tobytes() for slab in slabs.values()], pa.binary())
    return pa.record_batch({"slab": pa.array(list(slabs), pa.int64()), "cells": cells})


def _merge(batches: Iterable[pa.RecordBatch], dtype: type) -> dict[int, np.ndarray]:
    slabs: dict[int, np.ndarray] = {}
    for batch in batches:
        for slab_id, cells in zip(
            batch["slab"].to_pylist(), batch["cells"].to_pylist()
        ):
            slab = np.frombuffer(cells, dtype)
            slabs[slab_id] = slabs[slab_id] + slab if slab_id in slabs else slab
    return slabs
