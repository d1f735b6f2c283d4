"""Deduplicate lines shared by many documents, keeping each line in only one document.

Only line hashes are sorted. They are range-partitioned by hash and then by document, so a hot key, such as a line in a
third of all documents, is spread over many tasks. Each task streams through its partition, keeping the first occurrence
of each hash. The result is a run-length encoded bitmap per document, and no text is shuffled until it is applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    desc,
    flatten,
    length,
    lit,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from offspan import storage
from offspan.llm.corpus import (
    WHITESPACE_CHARS,
    ascii_lower,
    row_key,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from offspan.llm.expressions import indices, let

_HASH_COLUMNS = ("hash_high", "hash_low")
_DROP_CANDIDATE_SCHEMA = "hash_high long, hash_low long, doc_id long, text_hash long, positions array<int>, settled boolean"


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return the ``key`` and keep bitmap, encoded as ``flips``, of each document that has lines to drop.

    Lines are split on line feeds and compared ignoring ASCII case and leading or trailing ASCII whitespace. If a
    line has at least ``min_length`` code points and occurs under at least ``min_documents`` distinct ids, all its
    occurrences under the largest id are kept and the rest are dropped. Rows with a null id are ignored.
    ``flips`` lists the 0-based line numbers at which the bitmap toggles between keep and drop, starting from keep.
    """
    with storage.temporary_table(_hash_lines(docs, min_length)) as hashes:
        sort_keys = [*_HASH_COLUMNS, desc("doc_id"), "text_hash"]
        occurrences = (
            hashes.repartitionByRange(*sort_keys)
            .groupBy(*_HASH_COLUMNS, "doc_id", "text_hash")
            .agg(sort_array(collect_set("position")).alias("positions"))
            .sortWithinPartitions(*sort_keys)
        )
        scan_partition = partial(_stream_occurrences, min_documents=min_documents)
        with storage.temporary_table(
            occurrences.mapInArrow(scan_partition, _DROP_CANDIDATE_SCHEMA)
        ) as candidates:
            dropped = candidates.filter("settled").unionByName(
                _resolve_boundary_hashes(
                    candidates.filter("NOT settled"), min_documents
                )
            )
            by_key = dropped.groupBy(struct("doc_id", "text_hash").alias("key"))
            bitmaps = by_key.agg(
                let(flatten(collect_list("positions")), _encode_bitmap_flips).alias(
                    "flips"
                )
            )
            return storage.materialize(bitmaps, "line-bitmaps")


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Replace ``text`` with its kept lines, and add ``n_lines`` (the original line count) and ``n_dropped``.

    A null or empty text counts as one empty line. A text becomes empty if all its lines are dropped.
    """
    return _apply_bitmaps(docs, bitmaps, ["text", "n_lines", "n_dropped"])


def drop_shared_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Apply the bitmaps from ``build_keep_bitmaps`` to ``text``, preserving all rows and all other columns."""
    return _apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length, min_documents), ["text"]
    )


def _apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, output_cols: list[str]
) -> DataFrame:
    key_col = temp_column_name()
    flips_col = temp_column_name()
    joined = docs.withColumn(key_col, row_key()).join(
        bitmaps.select("key", "flips").toDF(key_col, flips_col), key_col, "left"
    )

    def filter_lines(lines: Column) -> Column:
        def slice_kept_runs(bounds: Column) -> Column:
            runs = indices(shiftright(size(bounds), 1))
            return transform(
                runs,
                lambda i: F.slice(
                    lines, bounds[2 * i] + 1, bounds[2 * i + 1] - bounds[2 * i]
                ),
            )

        def build_result(kept_lines: Column) -> Column:
            return struct(
                array_join(kept_lines, "\n").alias("text"),
                size(lines).cast("long").alias("n_lines"),
                (size(lines) - size(kept_lines)).cast("long").alias("n_dropped"),
            )

        bounds = concat(lit([0]), coalesce(flips_col, array()), array(size(lines)))
        return let(flatten(let(bounds, slice_kept_runs)), build_result)

    return with_struct_fields(
        joined, let(split(sanitize_text(), "\n"), filter_lines), output_cols
    ).drop(key_col, flips_col)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least ``min_length`` to 128 bits, making a collision unlikely among 10 ** 15 lines."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        let(row_key(), lambda key: key).alias("key"),
        split(ascii_lower(sanitize_text()), "\n").alias("lines"),
    )
    lines = texts.select("key", posexplode_outer("lines").alias("position", "line"))
    line = btrim("line", lit(WHITESPACE_CHARS))
    return lines.filter(length(line) >= min_length).select(
        xxhash64(line).alias("hash_high"),
        xxhash64(lit(1), line).alias("hash_low"),
        "key.*",
        "position",
    )


def _stream_occurrences(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop from one sorted range partition.

    The partition's first and last hashes may span other partitions, so their first ``min_documents`` documents are
    emitted with ``settled`` false. Any later document is dropped regardless of what other partitions contain.
    """
    carryover = None
    at_first_hash = True
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        is_new_hash = _run_start_mask(batch["hash_high"]) | _run_start_mask(
            batch["hash_low"]
        )
        group_ids = np.cumsum(is_new_hash) - 1
        running_doc_count = np.cumsum(is_new_hash | _run_start_mask(batch["doc_id"]))
        rank = running_doc_count - running_doc_count[is_new_hash][group_ids]
        n_documents = (
            np.maximum.reduceat(rank, np.flatnonzero(is_new_hash))[group_ids] + 1
        )

        pending = (group_ids == group_ids[-1]) & (rank < min_documents)
        unresolved = (
            (group_ids == 0) & (rank < min_documents) & at_first_hash & ~pending
        )
        dropped = (rank > 0) & (n_documents >= min_documents) & ~pending & ~unresolved
        yield batch.append_column("settled", pa.array(dropped)).filter(
            dropped | unresolved
        )
        carryover = batch.filter(pending)
        at_first_hash &= group_ids[-1] == 0
    if carryover is not None:
        yield carryover.append_column("settled", pa.repeat(False, len(carryover)))


def _run_start_mask(column: pa.Array) -> np.ndarray:
    values = column.to_numpy()
    return np.concatenate([[True], values[1:] != values[:-1]])


def _resolve_boundary_hashes(candidates: DataFrame, min_documents: int) -> DataFrame:
    """Resolve the hashes at partition boundaries. Each has at most ``min_documents`` documents per partition."""
    by_hash = Window.partitionBy(*_HASH_COLUMNS)
    ranked = candidates.withColumn(
        "rank", dense_rank().over(by_hash.orderBy(desc("doc_id")))
    )
    counted = ranked.withColumn("n_documents", F.max("rank").over(by_hash))
    return counted.filter(
        (col("rank") > 1) & (col("n_documents") >= min_documents)
    ).select(candidates.columns)


def _encode_bitmap_flips(dropped: Column) -> Column:
    shifted = transform(dropped, lambda position: position + 1)
    return sort_array(
        concat(array_except(dropped, shifted), array_except(shifted, dropped))
    )
