"""Score texts by how well a context-mixing model trained on the corpus would compress them.

Counts for all distinct windows are materialized in a table whose bucket count scales with the corpus. Each bucket has
complete statistics for its long contexts, and short contexts are broadcast, so a single task can score its windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from offspan import storage
from offspan.llm import ragged
from offspan.llm.bit_mixer import (
    LONG_ORDER,
    ContextConfig,
    CostTable,
    Mixer,
    Predictor,
    WindowCounts,
    partition_by_context,
    partition_by_hash,
    aggregate_window_counts,
    merge_window_counts,
    truncate_contexts,
)
from offspan.llm.corpus import KEY_FIELD, row_key, sanitize_text

# Target number of windows per bucket, measured on the tasks' partial counts.
BUCKET_WINDOWS = 1 << 19
# Exclusive limit on the number of frequent windows whose costs are broadcast. The rest are joined to their buckets.
MAX_HEAD_WINDOWS = 1 << 21
# Target number of joined windows per salt value (``lane``). Salting spreads a skewed bucket across tasks.
LANE_WINDOWS = 1 << 23

_CHUNK_BYTES = 2 << 20
_SCORING_CHUNK_BYTES = 1 << 18
_MAX_BUFFERED_RARE_WINDOWS = 1 << 20
_PRICED_WINDOWS = 1 << 18
_HELD_SUMS = 1 << 19
# Costs are summed as fixed-point integers, so totals do not depend on summation order or on the scoring path.
_FIXED_POINT_SCALE = 1 << 20
# Sorted, delta-encoded windows (``gaps``) with one value each (``numbers``): a count or a source row id.
# Costs are shuffled in the same format, as sorted row ids with one sum each.
_BLOCK_SCHEMA = "bucket int, size long, gaps binary, numbers binary"
# Each block is a single row of up to a few megabytes that is already compressed.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 8 << 20,
}


@dataclass(frozen=True)
class MixingModel:
    """A fitted model: materialized window counts per bucket, short-context predictors and mixer parameters."""

    contexts: ContextConfig
    counts: DataFrame
    n_buckets: int
    short_predictors: Broadcast[list[Predictor]]
    parameters: np.ndarray


def fit_mixing_model(
    docs: DataFrame, contexts: ContextConfig = ContextConfig()
) -> MixingModel:
    """Fit a model on every byte of the corpus, scanning the documents once to count their windows.

    Partial counts are summed by bucket. Each task then trains a mixer online on its buckets, and the mixers are
    averaged, weighted by byte count (McDonald et al., 2010). The counts are exact, but the mixer, and therefore the
    scores, vary slightly with partitioning. A model fitted on an empty corpus assigns 8 bits to every byte.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    with storage.temporary_table(
        _count_windows(docs, contexts), **_BLOCK_WRITE_OPTIONS
    ) as partial_counts:
        n_buckets = (
            partial_counts.agg(F.sum("size")).first()[0] or 0
        ) // BUCKET_WINDOWS + 1
        counts = _materialize_blocks(
            _sum_counts_by_bucket(partial_counts, n_buckets), "context-counts"
        )
    short_counts = _collect_short_context_counts(counts)
    training_predictors = broadcast(
        contexts.short_predictors(short_counts, leave_one_out=True)
    )
    parameters = _train_mixer(counts, contexts, training_predictors)
    training_predictors.destroy()
    return MixingModel(
        contexts,
        counts,
        n_buckets,
        broadcast(contexts.short_predictors(short_counts)),
        parameters,
    )


def code_lengths(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return each row's ``key`` and the code length of its text, as ``bits`` and ``bits_per_byte``.

    The model scores the text's UTF-8 bytes, with A to Z lowercased, plus a terminator byte. Null or empty text is
    scored as the terminator alone. Scoring does not update the model, so identical texts get identical scores.
    Frequent windows are scored map-side and rare ones are shuffled to their buckets; both paths give the same result.
    """
    scanned = _materialize_blocks(
        _score_frequent_windows(docs, model), "scanned-windows"
    )
    rare_costs = _score_rare_windows(
        scanned.filter("bucket IS NOT NULL").select("row", *model.counts.columns), model
    )
    doc_costs = (
        scanned.filter("bucket IS NULL")
        .join(rare_costs, "row", "left")
        .fillna({"rare_cost": 0})
    )
    bits = (col("cost") + col("rare_cost")) / _FIXED_POINT_SCALE
    return doc_costs.select(
        "key", bits.alias("bits"), (bits / col("size")).alias("bits_per_byte")
    )


def _count_windows(docs: DataFrame, contexts: ContextConfig) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_arrays = (
            contexts.windows(chunk["text"])
            for chunk in ragged.split_batches(batches, "text", _CHUNK_BYTES)
        )
        for windows, frequencies in aggregate_window_counts(window_arrays):
            yield _encode_block(0, windows, frequencies)

    return docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, _BLOCK_SCHEMA
    )


def _sum_counts_by_bucket(counts: DataFrame, n_buckets: int) -> DataFrame:
    """Merge partial counts into one block per bucket, including empty buckets."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, frequencies in _decode_batches(batches):
            yield _encode_blocks_by_bucket(
                windows, frequencies, partition_by_context(windows, n_buckets)
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _encode_block(
            TaskContext.get().partitionId(),
            *merge_window_counts(_decode_batches(batches)),
        )

    # Add an empty block so that Spark does not skip the merge when the input is empty.
    empty_block = counts.sparkSession.createDataFrame(
        pa.table(_encode_block(0, *merge_window_counts([]))), _BLOCK_SCHEMA
    )
    return (
        counts.mapInArrow(split, _BLOCK_SCHEMA)
        .union(empty_block)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(merge, _BLOCK_SCHEMA)
    )


def _collect_short_context_counts(counts: DataFrame) -> WindowCounts:
    def count_short_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        windows, frequencies = merge_window_counts(
            truncate_contexts(block, LONG_ORDER - 1)
            for block in _decode_batches(batches)
        )
        yield pa.record_batch(
            {"window": windows.view(np.int64), "repeats": frequencies}
        )

    sums = (
        counts.mapInArrow(count_short_contexts, "window long, repeats long")
        .groupBy("window")
        .sum("repeats")
        .toArrow()
    )
    return merge_window_counts(
        [(sums[0].to_numpy().view(np.uint64), sums[1].to_numpy())]
    )


def _train_mixer(
    counts: DataFrame,
    contexts: ContextConfig,
    short_predictors: Broadcast[list[Predictor]],
) -> np.ndarray:
    initial_predictors = short_predictors.value + contexts.long_predictors(
        merge_window_counts([])
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(
            short_predictors.value + contexts.long_predictors(merge_window_counts([]))
        )
        n_bytes = 0
        for bucket_counts in _decode_batches(batches):
            mixer.predictors = short_predictors.value + contexts.long_predictors(
                bucket_counts, leave_one_out=True
            )
            mixer.learn(*bucket_counts)
            n_bytes += bucket_counts[1].sum()
        weighted_parameters = n_bytes * np.append(
            mixer.parameters.astype(np.float64), 1
        )
        yield pa.record_batch(
            {"place": np.arange(len(weighted_parameters)), "value": weighted_parameters}
        )

    sums = (
        counts.mapInArrow(train_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    sums = sums.toArrow().sort_by("place")[1].to_numpy()
    return (
        sums[:-1] / sums[-1]
        if len(sums) and sums[-1]
        else Mixer(initial_predictors).parameters
    )


def _build_frequent_cost_table(model: MixingModel) -> CostTable:
    """Build a cost lookup table for the most frequent windows, using a frequency histogram to choose the cutoff."""
    contexts = model.contexts
    short_predictors = model.short_predictors
    parameters = model.parameters

    def to_log_bins(frequencies: np.ndarray) -> np.ndarray:
        return (8 * np.log2(frequencies)).astype(np.int16)

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, frequencies in _decode_batches(batches):
            yield pa.record_batch(
                [*np.unique(to_log_bins(frequencies), return_counts=True)],
                ["level", "size"],
            )

    histogram = (
        model.counts.mapInArrow(count_bins, "level short, size long")
        .groupBy("level")
        .sum("size")
        .toArrow()
    )
    bins, sizes = (
        column.to_numpy()
        for column in histogram.sort_by([("level", "descending")]).columns
    )
    cutoff_bin = bins[sizes.cumsum() >= MAX_HEAD_WINDOWS].max(initial=-1)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_counts in _decode_batches(batches):
            bins = to_log_bins(bucket_counts[1])
            windows = bucket_counts[0][bins > cutoff_bin]
            bins = bins[bins > cutoff_bin]
            costs = _fixed_point_costs(
                Mixer(
                    short_predictors.value + contexts.long_predictors(bucket_counts),
                    parameters,
                ),
                windows,
            )
            yield pa.record_batch(
                {"window": windows.view(np.int64), "cost": costs, "level": bins}
            )

    frequent_costs = model.counts.mapInArrow(
        score_partition, "window long, cost long, level short"
    ).toArrow()
    frequent_costs = frequent_costs.sort_by([("level", "descending")])
    return CostTable(
        frequent_costs["window"].to_numpy().view(np.uint64),
        frequent_costs["cost"].to_numpy(),
    )


def _score_frequent_windows(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Score frequent windows with a broadcast lookup table and emit the rare windows for later scoring.

    The output has two kinds of rows, both with a ``row`` id: documents with the total cost of their frequent windows
    (null ``bucket``), and blocks of rare windows.
    """
    contexts = model.contexts
    n_buckets = model.n_buckets
    cost_table = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_cost_table(model)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row_id = TaskContext.get().partitionId() << 36
        doc_buffer, rare_buffer, n_buffered = [], [], 0
        for chunk in ragged.split_batches(batches, "text", _SCORING_CHUNK_BYTES):
            row_ids = next_row_id + np.arange(len(chunk))
            next_row_id += len(chunk)
            windows = contexts.windows(chunk["text"])
            sizes = ragged.lengths(chunk["text"]) + 1
            costs, misses = cost_table.value.look_up(windows)
            # Copy the keys, because a view would keep the whole text batch in memory.
            keys = chunk["key"].take(np.arange(len(chunk)))
            doc_buffer.append(
                pa.table(
                    {
                        "row": row_ids,
                        "key": keys,
                        "cost": ragged.row_sums(costs, sizes),
                        "size": sizes,
                    }
                )
            )
            rare_buffer.append(
                (
                    windows[misses],
                    row_ids.repeat(np.diff(misses.searchsorted(ragged.offsets(sizes)))),
                )
            )
            n_buffered += len(misses) + len(chunk)
            if n_buffered >= _MAX_BUFFERED_RARE_WINDOWS:
                yield from flush(doc_buffer, rare_buffer)
                doc_buffer, rare_buffer, n_buffered = [], [], 0
        if doc_buffer:
            yield from flush(doc_buffer, rare_buffer)

    def flush(
        doc_buffer: list[pa.Table], rare_buffer: list[tuple[np.ndarray, np.ndarray]]
    ) -> list[pa.RecordBatch]:
        windows, row_ids = map(np.concatenate, zip(*rare_buffer))
        sort_order = windows.argsort()
        windows = windows[sort_order]
        row_ids = row_ids[sort_order]
        blocks = pa.table(
            _encode_blocks_by_bucket(
                windows, row_ids, partition_by_context(windows, n_buckets)
            )
        )
        blocks = blocks.append_column(
            "row", pa.repeat(doc_buffer[0]["row"][0], len(blocks))
        )
        return (
            pa.concat_tables([blocks, *doc_buffer], promote_options="default")
            .combine_chunks()
            .to_batches()
        )

    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        score_partition, f"{_BLOCK_SCHEMA}, row long, {KEY_FIELD}, cost long"
    )


def _score_rare_windows(blocks: DataFrame, model: MixingModel) -> DataFrame:
    """Return the ``rare_cost`` of each ``row``.

    Each bucket's blocks are salted with a ``lane`` column. The bucket's counts are replicated for every salt value
    and sorted ahead of its blocks.

    A document spans more buckets as the model grows, so each task scores many salted buckets, pre-aggregates the
    costs by row, and shuffles them in blocks for the final aggregation. Each rare window adds at most one block entry.
    """
    contexts = model.contexts
    short_predictors = model.short_predictors
    parameters = model.parameters
    bucket_sizes = blocks.groupBy("bucket").agg(F.sum("size").alias("n_rare"))
    bucket_sizes = bucket_sizes.withColumn(
        "n_lanes", ceil(col("n_rare") / LANE_WINDOWS)
    )
    n_rare, n_salted_buckets = (
        total or 1
        for total in bucket_sizes.agg(F.sum("n_rare"), F.sum("n_lanes")).first()
    )
    n_score_tasks = math.ceil(
        (n_rare + n_salted_buckets * BUCKET_WINDOWS) / LANE_WINDOWS
    )
    n_score_tasks = min(
        max(n_score_tasks, blocks.sparkSession.sparkContext.defaultParallelism),
        n_salted_buckets,
    )
    n_sum_tasks = math.ceil(n_rare / LANE_WINDOWS)

    def score_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunks = ragged.split_batches(batches, "gaps")
        tagged_blocks = (
            pair
            for chunk in chunks
            for pair in zip(chunk["is_tally"].to_pylist(), _decode_blocks(chunk))
        )
        for is_count_block, group in groupby(tagged_blocks, itemgetter(0)):
            if is_count_block:
                for _, bucket_counts in group:
                    mixer = Mixer(
                        short_predictors.value
                        + contexts.long_predictors(bucket_counts),
                        parameters,
                    )
            else:
                for windows, row_ids in _coalesce_blocks(block for _, block in group):
                    unique_windows, inverse_indices = np.unique(
                        windows, return_inverse=True
                    )
                    yield row_ids.view(np.uint64), _fixed_point_costs(
                        mixer, unique_windows
                    )[inverse_indices]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, sums in _sum_costs_by_row(score_windows(batches)):
            yield _encode_blocks_by_bucket(
                row_ids, sums, partition_by_hash(row_ids, n_sum_tasks)
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_ids, sums = merge_window_counts(_decode_batches(batches))
        yield pa.record_batch({"row": row_ids.view(np.int64), "rare_cost": sums})

    salt_factors = F.broadcast(bucket_sizes.select("bucket", "n_lanes"))
    count_blocks = model.counts.join(salt_factors, "bucket").withColumn(
        "is_tally", lit(True)
    )
    count_blocks = count_blocks.withColumn(
        "lane", explode(sequence(lit(0), col("n_lanes") - 1))
    )
    rare_blocks = blocks.join(salt_factors, "bucket").withColumn("is_tally", lit(False))
    rare_blocks = rare_blocks.withColumn("lane", pmod(xxhash64("row"), "n_lanes")).drop(
        "row"
    )
    partitioned = count_blocks.unionByName(rare_blocks).repartition(
        n_score_tasks, "bucket", "lane"
    )
    costs = partitioned.sortWithinPartitions(
        "bucket", "lane", desc("is_tally")
    ).mapInArrow(score_partition, _BLOCK_SCHEMA)
    return costs.repartitionById(n_sum_tasks, "bucket").mapInArrow(
        merge_partial_sums, "row long, rare_cost long"
    )


def _coalesce_blocks(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate blocks into batches of about ``_PRICED_WINDOWS`` windows.

    Individual blocks are small when there are many buckets.
    """
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        n_buffered += len(block[0])
        if n_buffered >= _PRICED_WINDOWS:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _sum_costs_by_row(
    costs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[WindowCounts]:
    """Yield sorted, distinct row ids with their partial cost sums, in batches of about ``_HELD_SUMS`` rows."""
    partial_sums = empty = merge_window_counts([])
    for row_costs in costs:
        partial_sums = merge_window_counts([row_costs, partial_sums])
        if len(partial_sums[0]) >= _HELD_SUMS:
            yield partial_sums
            partial_sums = empty
    yield partial_sums


def _fixed_point_costs(mixer: Mixer, windows: np.ndarray) -> np.ndarray:
    return np.rint(mixer.costs(windows) * _FIXED_POINT_SCALE).astype(np.int64)


def _materialize_blocks(blocks: DataFrame, label: str) -> DataFrame:
    return storage.write_table(
        blocks,
        storage.new_scratch_path(blocks.sparkSession, label),
        **_BLOCK_WRITE_OPTIONS,
    )


def _encode_block(bucket: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    deltas = np.diff(keys, prepend=np.uint64(0))
    compressed = (
        [pa.compress(array, "zstd", asbytes=True)] for array in (deltas, values)
    )
    return pa.record_batch(
        [np.int32([bucket]), [len(keys)], *compressed],
        ["bucket", "size", "gaps", "numbers"],
    )


def _encode_blocks_by_bucket(
    keys: np.ndarray, values: np.ndarray, buckets: Iterable[tuple[int, np.ndarray]]
) -> pa.RecordBatch:
    blocks = [
        _encode_block(bucket, keys[indices], values[indices])
        for bucket, indices in buckets
    ]
    return pa.concat_batches(blocks) if blocks else _encode_block(0, keys, values)[:0]


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[WindowCounts]:
    for chunk in ragged.split_batches(batches, "gaps"):
        yield from _decode_blocks(chunk)


def _decode_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for size, *compressed in zip(batch["size"], batch["gaps"], batch["numbers"]):
        deltas, values = (
            pa.decompress(blob.as_buffer(), 8 * size.as_py(), "zstd")
            for blob in compressed
        )
        yield np.frombuffer(deltas, np.uint64).cumsum(), np.frombuffer(values, np.int64)
