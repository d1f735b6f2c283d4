"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard samples a block
count per source, a per-source permutation selects the blocks, and a join on block index fetches them.
Planning uses only word counts; text is shuffled only when the mixed blocks or documents are requested.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offspan import storage
from offspan.llm.corpus import (
    KEY_TYPE,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    row_key,
    temp_column_name,
    sanitize_text,
    extract_words,
)
from offspan.llm.expressions import let
from offspan.llm.mixing_plan import SLOT_SCHEMA, SlotPlan, allocate_capped_targets
from offspan.llm.mixing_tables import build_slot_table, build_source_table

# Maximum number of sources to plan on the driver and broadcast. Above this, they are planned as a table and joined.
MAX_HELD_SOURCES = 100_000
# Duplicate rows (same source, id and text) are distributed across tasks in chunks of this size.
COPIES_PER_RUN = 1 << 14

_SOURCE_SCHEMA = "source_no int, source string, source_size long, target double"


@dataclass(frozen=True)
class Mixture:
    """A planned mixture of ``docs``.

    Attributes:
        sources: One row per source, with ``source_no``, ``source_size`` and ``target``.
        layout: One row per input row, with ``key``, ``copy`` (its index among rows with that key), ``source_no``,
            ``size`` and ``start`` (its word offset within the source).
        pieces: One row per contiguous document segment in a slot: shard, slot, source_no, epoch, key, copy,
            start (the document's offset), first_word and n_words.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's doc_id, size, source_size, target, ``taken`` (words sampled, with repeats) and source."""
        join_keys = ["key", "copy"]
        word_counts = self.pieces.groupBy(join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        joined = (
            self.layout.join(word_counts, join_keys, "left")
            .fillna({"taken": 0})
            .join(self.sources, "source_no")
        )
        return joined.select(
            "key.row.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as training blocks: shard, slot, source, ``doc_ids`` and ``words``."""
        texts = self.docs.select(
            _source_row_key().alias("key"), sanitize_text().alias("text")
        )
        segment_struct = struct("shard", "slot", "first_word", "n_words")
        samples = self.pieces.groupBy("key", "copy", "start").agg(
            collect_list(segment_struct).alias("pieces")
        )
        joined = _join_source_rows(samples, texts, "key", "copy")

        def attach_words(words: Column) -> Column:
            return transform(
                "pieces",
                lambda segment: segment.withField(
                    "words", _slice_words(words, segment)
                ),
            )

        segments = joined.select(
            "key", "start", inline(let(extract_words(col("text")), attach_words))
        )
        sorted_segments = sort_array(
            collect_list(struct("start", "key.row.doc_id", "words"))
        )
        return segments.groupBy("shard", "slot", "key.source").agg(
            sorted_segments["doc_id"].alias("doc_ids"),
            flatten(sorted_segments["words"]).alias("words"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the columns of ``docs``, one row per document per epoch that samples it.

        A document sampled in full is unchanged. Otherwise its text is reduced to the sampled words, each
        with its trailing whitespace.
        """
        key_col = temp_column_name()
        copy_col = temp_column_name()
        segments_col = temp_column_name()
        segments = sort_array(collect_list(struct("first_word", "n_words")))
        samples = (
            self.pieces.groupBy("key", "copy", "epoch")
            .agg(segments)
            .drop("epoch")
            .toDF(key_col, copy_col, segments_col)
        )
        joined = _join_source_rows(
            samples, self.docs.withColumn(key_col, _source_row_key()), key_col, copy_col
        )

        def build_text(words: Column) -> Column:
            is_complete = aggregate(
                segments_col, lit(0), lambda acc, segment: acc + segment["n_words"]
            ) == F.size(words)
            partial_text = array_join(
                flatten(
                    transform(
                        segments_col, lambda segment: _slice_words(words, segment)
                    )
                ),
                "",
            )
            return when(is_complete, col("text")).otherwise(partial_text)

        return joined.withColumn(
            "text",
            let(
                extract_words(sanitize_text(), f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
                build_text,
            ),
        ).drop(key_col, segments_col)


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 3,
    block_length: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the corpus word count, weighted by the ``source`` column.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is cycled over the sources in code point order.
    Null counts as a source and sorts last. Each source contributes its target word count, rounded down, and no word
    is sampled more than ``ceil(max_epochs)`` times. Null and empty texts have no words, and duplicate rows count
    separately. The plan depends on the rows and the seed, not on the input partitioning.
    """
    spark = docs.sparkSession
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    with storage.temporary_table(
        docs.select(_source_row_key().alias("key"), size.alias("size"))
    ) as doc_sizes:
        totals = doc_sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
        local_totals = totals.limit(MAX_HELD_SOURCES + 1).collect()
        if len(local_totals) > MAX_HELD_SOURCES:
            sources = build_source_table(totals, weights, budget, max_epochs)
            slots = build_slot_table(sources, block_length, shard_blocks, seed)
        else:
            local_totals.sort(key=lambda row: (row.source is None, row.source))
            names, sizes = (
                [row[column] for row in local_totals] for column in range(2)
            )
            targets = allocate_capped_targets(
                sizes, _resolve_weights(names, weights), budget * sum(sizes), max_epochs
            )
            rows = list(zip(range(len(names)), names, sizes, targets.tolist()))
            sources = broadcast(
                storage.create_local_dataframe(spark, rows, _SOURCE_SCHEMA)
            )
            plan = SlotPlan(
                np.array(sizes, np.int64),
                targets.astype(np.int64),
                block_length,
                shard_blocks,
                seed,
            )
            slots = _slots(spark, plan)
        numbered = _number_duplicates(doc_sizes).join(
            sources, col("key.source").eqNullSafe(col("source"))
        )
        layout = storage.materialize(
            _with_word_offsets(numbered, doc_sizes.count(), seed), "mixture-layout"
        )
    return Mixture(
        docs, sources, layout, _assign_segments_to_slots(layout, slots, block_length)
    )


def _resolve_weights(
    names: list[str | None], weights: Mapping[str | None, float] | Sequence[float]
) -> list[float]:
    if isinstance(weights, Mapping):
        return [weights.get(name, 0) for name in names]
    return [weight for _, weight in zip(names, cycle(weights))]


def _slots(spark: SparkSession, plan: SlotPlan) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["id"].to_pylist():
                yield from plan.shards(group)

    return spark.range(0, plan.n_groups, 1, max(plan.n_groups, 1)).mapInArrow(
        generate_slots, SLOT_SCHEMA
    )


def _source_row_key() -> Column:
    return struct("source", row_key()).cast(f"struct<source string, row {KEY_TYPE}>")


def _slice_words(words: Column, segment: Column) -> Column:
    return F.slice(words, segment["first_word"] + 1, segment["n_words"])


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy``, a 0-based index among duplicate rows. Duplicates are counted and regenerated to avoid skew."""
    counts = df.groupBy(df.columns).agg(count("*").alias("n_copies"))
    chunks = counts.withColumn(
        "first", explode(sequence(lit(0), col("n_copies") - 1, lit(COPIES_PER_RUN)))
    )
    copy_indices = sequence(
        "first", least(col("first") + COPIES_PER_RUN, "n_copies") - 1
    )
    return chunks.repartition(*df.columns, "first").select(
        *df.columns, explode(copy_indices).alias("copy")
    )


def _join_source_rows(
    samples: DataFrame, source_rows: DataFrame, key: str, copy: str
) -> DataFrame:
    """Join each sample to one source row by key. Copies beyond the first chunk use a salted join to avoid skew."""
    deduplicated = source_rows.dropDuplicates([key])
    first_chunk = samples.filter(col(copy) < COPIES_PER_RUN)
    salted = samples.filter(col(copy) >= COPIES_PER_RUN).withColumn(
        copy, floor(col(copy) / COPIES_PER_RUN)
    )
    replicas = deduplicated.join(salted.select(key, copy).distinct(), key)
    return (
        deduplicated.join(first_chunk, key)
        .unionByName(replicas.join(salted, [key, copy]))
        .drop(copy)
    )


def _with_word_offsets(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Add each row's word offset within its source, with rows ordered by hash.

    The hash's leading bits define about sqrt(``n_rows``) buckets. One running sum covers a bucket's rows and another
    a source's buckets, which bounds window partitions to that size even if all rows belong to one source.
    """
    sort_hash = xxhash64("key", "copy", lit(seed))
    bucket = shiftright(sort_hash, 63 - n_rows.bit_length() // 2)
    bucketed = df.select(
        "key",
        "copy",
        "source_no",
        "size",
        sort_hash.alias("rank"),
        bucket.alias("band"),
    )

    def count_preceding_words(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window_spec = (
            Window.partitionBy(partition_cols)
            .orderBy(order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window_spec) - col("size")

    buckets = bucketed.groupBy("source_no", "band").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "source_no",
        "band",
        count_preceding_words(["source_no"], ["band"]).alias("band_start"),
    )
    start = col("band_start") + count_preceding_words(
        ["source_no", "band"], ["rank", "key", "copy"]
    )
    return bucketed.join(buckets, ["source_no", "band"]).select(
        "key", "copy", "source_no", "size", start.alias("start")
    )


def _assign_segments_to_slots(
    layout: DataFrame, slots: DataFrame, block_length: int
) -> DataFrame:
    block_indices = expr(
        f"sequence(start DIV {block_length}, (start + size - 1) DIV {block_length})"
    )
    doc_blocks = layout.filter("size > 0").withColumn("block", explode(block_indices))
    block_start = col("block") * block_length
    segment_start = greatest("start", block_start)
    segment_end = least(col("start") + col("size"), block_start + col("n_tokens"))
    # Force a sort-merge join: Spark would underestimate the slot count as the group count and broadcast the slots.
    segments = (
        slots.hint("merge")
        .join(doc_blocks, ["source_no", "block"])
        .filter(segment_end > segment_start)
    )
    span_cols = {
        "first_word": (segment_start - col("start")).cast("int"),
        "n_words": (segment_end - segment_start).cast("int"),
    }
    return segments.withColumns(span_cols).select(
        "shard", "slot", "source_no", "epoch", "key", "copy", "start", *span_cols
    )
