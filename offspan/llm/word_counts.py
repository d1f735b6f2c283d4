"""Exact corpus word counts for any vocabulary size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from offspan.llm import ragged
from offspan.llm.corpus import sanitize_text

# A task flushes its partial counts to Spark once it has buffered this many.
MAX_BUFFERED_COUNTS = 1 << 20


def count_words(docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Return each ``word`` and its ``count``, using ``tokenize`` to split an array of texts into words.

    Counts are pre-aggregated map-side, so frequent words do not skew the shuffle.
    """

    def merge_counts(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(count_batches)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return (
            totals.select(["values", "counts_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in ragged.split_batches(batches, "text"):
            buffer.append(
                pa.RecordBatch.from_struct_array(tokenize(chunk["text"]).value_counts())
            )
            if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def collect_most_frequent(counts: DataFrame, limit: int, max_bytes: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent words no longer than ``max_bytes`` from materialized counts.

    Ties are broken by word, ascending. A word needs a relative frequency of at least 1 / (32 * ``limit``), which
    bounds the input to the top-k merge regardless of the number of tasks.
    """
    min_count = (counts.agg(F.sum("count")).first()[0] or 0) / (32 * max(limit, 1))
    eligible = counts.filter(
        (col("count") >= min_count) & (octet_length("word") <= max_bytes)
    )
    return eligible.orderBy(desc("count"), "word").limit(limit).toArrow()
