"""Compute uncentred second moments of unit vectors, globally or per key.

The principal directions of a set of rows are the eigenvectors of their Gram matrix, the sum of their outer
products. That sum is a regular aggregate, so training does not need to shuffle or collect the full dataset.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from offspan.functions import kernels
from offspan.functions.vectors import Dense, Layout
from offspan.model import Moments
from offspan.operators.grouping import apply_per_key, coalesce_batches
from offspan.operators.lookup import iter_rows_by_key
from offspan.operators.summation import sum_over_rows

# A Gram matrix of this width takes 32 MB. Models for wider vectors are fitted using random projections.
MAX_GRAM_WIDTH = 2048

# Per-task memory budget, applied separately to the pre-aggregation input buffer and to the running sums.
CHUNK_BYTES = 32 << 20


def supports_gram_matrix(layout: Layout) -> bool:
    return isinstance(layout, Dense) and layout.width <= MAX_GRAM_WIDTH


def require_gram_support(layout: Layout) -> None:
    if not supports_gram_matrix(layout):
        raise ValueError(
            f"Sparse vectors and widths over {MAX_GRAM_WIDTH} need a sketch rule, such as the randomized"
        )


def compute_second_moments(
    df: DataFrame, layout: Dense, keep_scale: str | None = None
) -> Moments:
    """Compute the moments of all rows, L2-normalizing each unless the boolean column ``keep_scale`` is true."""
    require_gram_support(layout)

    def compute_partial_sums(
        vectors: pa.Array, keep_scale_mask: pa.Array | None = None
    ) -> tuple[int, np.ndarray]:
        matrix = layout.unit_rows(vectors)
        if keep_scale_mask is not None:
            matrix[keep_scale_mask.to_numpy(False)] = kernels.to_matrix(
                vectors.filter(keep_scale_mask), layout.width
            )
        return len(matrix), matrix.T @ matrix

    columns = [layout.column] if keep_scale is None else [layout.column, keep_scale]
    n_rows, gram = sum_over_rows(
        df.select(columns), compute_partial_sums, [(), (layout.width, layout.width)]
    )
    return Moments(int(n_rows), gram)


def compute_partial_moments(df: DataFrame, key: str, layout: Dense) -> DataFrame:
    """Pre-aggregate by key within each partition, producing ``(key, block_rows, block)`` rows for ``merge_blocks``.

    A block stores a key's unit vectors if there are fewer of them than the width, and their Gram matrix otherwise.
    Infrequent keys therefore never inflate the shuffle, and a hot key emits one small matrix per task.
    """
    require_gram_support(layout)
    width = layout.width
    max_running_sums = CHUNK_BYTES // (8 * width * width)

    def serialize_blocks(
        blocks: list[tuple[Any, int, np.ndarray]], key_type: pa.DataType
    ) -> pa.RecordBatch:
        keys, counts, matrices = zip(*blocks)
        arrays = [
            pa.array(keys, key_type),
            pa.array(counts),
            pa.array([block.tobytes() for block in matrices]),
        ]
        return pa.record_batch(arrays, [key, "block_rows", "block"])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_sums: dict[Any, Moments] = {}
        for chunk in coalesce_batches(batches, CHUNK_BYTES):
            key_type = chunk[0].type
            blocks = []
            for key_value, group in _group_rows_by_key(
                chunk[0], layout.unit_rows(chunk[1])
            ):
                if key_value in running_sums:
                    running_sums[key_value] += Moments.of(group)
                elif len(group) < width:
                    blocks.append((key_value, len(group), group))
                elif len(running_sums) < max_running_sums:
                    running_sums[key_value] = Moments.of(group)
                else:
                    blocks.append((key_value, len(group), group.T @ group))
            if blocks:
                yield serialize_blocks(blocks, key_type)
        if running_sums:
            yield serialize_blocks(
                [(k, total.n_rows, total.gram) for k, total in running_sums.items()],
                key_type,
            )

    schema = (
        build_key_schema(df, key)
        .add("block_rows", LongType())
        .add("block", BinaryType())
    )
    return df.select(key, layout.column).mapInArrow(aggregate_partition, schema)


def merge_blocks(blocks: pa.RecordBatch, width: int) -> Moments:
    """Sum a record batch of ``compute_partial_moments`` output for a single key. Runs on executors."""
    counts = blocks["block_rows"].to_pylist()
    vectors = []
    gram = np.zeros((width, width))
    for count, block in zip(counts, blocks["block"].to_pylist()):
        if count < width:
            vectors.append(block)
        else:
            gram += np.frombuffer(block).reshape(width, width)
    return Moments(
        sum(counts),
        gram + Moments.of(np.frombuffer(b"".join(vectors)).reshape(-1, width)).gram,
    )


def compute_moments_by_key(
    df: DataFrame, key: str, layout: Dense, appended: np.ndarray | None = None
) -> DataFrame:
    """Return one ``(key, n_rows, gram)`` row per key, with the Gram matrix flattened in row-major order.

    Any ``appended`` rows (e.g. from a sketch) are included in every key's moments without normalization.
    """
    initial_moments = (
        Moments.zero(layout.width) if appended is None else Moments.of(appended)
    )

    def merge_partials(
        key_value: pa.Scalar, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (merge_blocks(blocks, layout.width) for blocks in batches), initial_moments
        )
        arrays = [
            pa.repeat(key_value, 1),
            pa.array([total.n_rows]),
            kernels.to_list_array(total.gram.reshape(1, -1)),
        ]
        yield pa.record_batch(arrays, [key, "n_rows", "gram"])

    schema = (
        build_key_schema(df, key)
        .add("n_rows", LongType())
        .add("gram", ArrayType(DoubleType()))
    )
    return apply_per_key(
        compute_partial_moments(df, key, layout), key, merge_partials, schema
    )


def iter_batch_moments(
    df: DataFrame, batch: str, layout: Dense
) -> Iterator[tuple[int, Moments]]:
    """Iterate over per-batch moments in ascending batch order, computed in a single pass over the data."""
    width = layout.width
    summaries = iter_rows_by_key(
        compute_moments_by_key(df, batch, layout), batch, row_bytes=8 * width * width
    )
    return (
        (row[batch], Moments(row.n_rows, np.reshape(row.gram, (width, width))))
        for row in summaries
    )


def build_key_schema(df: DataFrame, key: str) -> StructType:
    return StructType().add(key, df.schema[key].dataType)


def _group_rows_by_key(
    keys: pa.Array, matrix: np.ndarray
) -> Iterator[tuple[Any, np.ndarray]]:
    encoded = pc.dictionary_encode(keys, null_encoding="encode")
    codes = encoded.indices.to_numpy()
    end_offsets = np.cumsum(np.bincount(codes))
    return zip(
        encoded.dictionary.to_pylist(),
        np.split(matrix[np.argsort(codes, kind="stable")], end_offsets[:-1]),
    )
