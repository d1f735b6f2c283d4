"""An exact unigram model with add-one (Laplace) smoothing, used as a baseline for stronger language models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log10, rint

from offspan import storage
from offspan.llm import ragged
from offspan.llm.corpus import KEY_FIELD, row_key, sanitize_text
from offspan.llm.word_counts import count_words, collect_most_frequent

# Limits on the number and byte length of the frequent words whose counts are broadcast. Other words use a join.
MAX_HEAD_WORDS = 1 << 19
MAX_FREQUENT_WORD_BYTES = 32

# Log counts are summed across a shuffle as fixed-point integers, so the result does not depend on row order.
_FIXED_POINT_SCALE = 1 << 32
# Arrow rehashes the frequent words for every chunk, so a chunk should contain several times that many words.
_CHUNK_BYTES = 16 << 20
_PARTIAL_SCORE_SCHEMA = f"row long, {KEY_FIELD}, n_words long, n_known long, log_counts double, word string, rows array<long>"


@dataclass(frozen=True)
class UnigramModel:
    """A materialized table of ``word`` and ``count``, with corpus totals. Each text adds one end-of-text token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_unigram_model(docs: DataFrame) -> UnigramModel:
    """Fit a unigram model by counting ASCII-lowercased words, split on ASCII whitespace."""
    counts = storage.materialize(
        count_words(docs, lambda texts: _split_lowercase_words(texts)[0]), "unigrams"
    )
    n_words, n_distinct = counts.agg(F.sum("count"), count("*")).first()
    n_texts = docs.count()
    return UnigramModel(
        counts, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
    )


def compute_unigram_scores(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each row's ``key``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``log10_probability``.

    A token seen c times has probability (c + 1) / (N + V + 1), given N total tokens and vocabulary size V. Frequent
    words are scored map-side from a broadcast lookup. Other words are joined to the counts once per chunk of texts
    rather than once per occurrence, which supports any vocabulary size and avoids hot join keys.
    """
    partial_scores = storage.materialize(
        _score_frequent_words(docs, model), "unigram-tallies"
    )
    rare_df = partial_scores.filter("word IS NOT NULL").join(model.counts, "word")
    log_count = rint(log10(col("count") + 1) * _FIXED_POINT_SCALE).cast("long")
    rare_df = rare_df.select(explode("rows").alias("row"), log_count.alias("log_count"))
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum("log_count").alias("rare_logs")
    )
    doc_scores = (
        partial_scores.filter("word IS NULL")
        .join(rare_df, "row", "left")
        .fillna({"n_rare": 0, "rare_logs": 0})
    )

    n_tokens = col("n_words") + 1
    log_counts = (
        col("log_counts")
        + col("rare_logs") / _FIXED_POINT_SCALE
        + math.log10(model.n_texts + 1)
    )
    return doc_scores.select(
        "key",
        n_tokens.alias("n_tokens"),
        (col("n_known") + col("n_rare") + int(model.n_texts > 0)).alias("n_known"),
        (
            log_counts - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("log10_probability"),
    )


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return ragged.split_words(pc.ascii_lower(texts))


def _score_frequent_words(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return two row types: a text's row id with its frequent-word totals, or a rare word with its texts' row ids."""
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        collect_most_frequent(model.counts, MAX_HEAD_WORDS, MAX_FREQUENT_WORD_BYTES)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words = broadcast_counts.value["word"].combine_chunks()
        frequent_log_counts = np.append(
            np.log10(broadcast_counts.value["count"].to_numpy() + 1), 0
        )
        next_row_id = TaskContext.get().partitionId() << 36
        for chunk in ragged.split_batches(batches, "text", _CHUNK_BYTES):
            row_ids = next_row_id + np.arange(len(chunk))
            next_row_id += len(chunk)
            words, n_words = _split_lowercase_words(chunk["text"])
            lookup_indices = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
            by_text = {
                "row": row_ids,
                "key": chunk["key"],
                "n_words": n_words,
                "n_known": ragged.row_sums(lookup_indices >= 0, n_words),
                "log_counts": ragged.row_sums(
                    frequent_log_counts[lookup_indices], n_words, np.float64
                ),
            }
            rare_words = pa.table(
                {"word": words, "row": row_ids.repeat(n_words)}
            ).filter(lookup_indices < 0)
            by_word = rare_words.group_by("word", use_threads=False).aggregate(
                [("row", "list")]
            )
            by_word = by_word.select(["word", "row_list"]).rename_columns(
                ["word", "rows"]
            )
            yield from pa.concat_tables(
                [pa.table(by_text), by_word], promote_options="default"
            ).to_batches()

    return docs.select(
        row_key().alias("key"), sanitize_text().alias("text")
    ).mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA)
