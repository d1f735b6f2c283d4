"""Grouped map for high-cardinality keys with few rows per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

OUTPUT_BYTES = 4 << 20


def apply_per_key(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Scalar, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Call ``func`` with each key value and an iterator over that key's record batches.

    ``applyInArrow`` opens a stream to Python for every key, an overhead comparable to fitting a small key's
    model. To avoid it, adjacent keys share Arrow batches on both input and output.
    """

    def slice_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            for key_value, (start, end) in zip(
                runs.values, pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield key_value, batch[start:end]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(slice_by_key(batches), key=itemgetter(0))
        outputs = (
            output
            for key_value, group in groups
            for output in func(key_value, map(itemgetter(1), group))
        )
        return coalesce_batches(outputs, OUTPUT_BYTES)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive record batches until they reach ``min_bytes``. Runs on executors."""
    buffer = []
    n_bytes = 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
    if buffer:
        yield pa.concat_batches(buffer)
