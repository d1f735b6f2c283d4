"""Text quality filtering with heuristic rules and a calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from offspan.functions.scores import apply_arrow_udf
from offspan.llm import ragged
from offspan.llm.calibration import Calibration, platt_scale, sigmoid
from offspan.llm.corpus import temp_column_name, sanitize_text, with_struct_fields
from offspan.llm.text_measures import NgramHasher, TokenizedTexts, compute_rule_metrics

N_FOLDS = 4
ROWS_PER_SHARD = 500

_EPOCHS = 6
_LEARNING_RATE = 4.0
_CHUNK_BYTES = 1 << 18
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, and a calibration that maps its margins to probabilities."""

    hasher: NgramHasher
    weights: np.ndarray
    calibration: Calibration

    def probabilities(self, batch: TokenizedTexts) -> np.ndarray:
        indices, values, sizes = self.hasher.features(batch)
        margins = ragged.row_sums(self.weights[indices] * values, sizes, np.float64)
        return sigmoid(self.calibration.slope * margins + self.calibration.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    hasher: NgramHasher = NgramHasher(),
) -> QualityModel:
    """Train a quality model on the full text of at most ``max_rows`` labelled documents, sampled by ID hash.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Multiple labels are resolved by majority vote; null labels,
    null IDs and ties are dropped. Documents that share an ID are deduplicated to the lexicographically smallest text.
    With only one class, every text gets the smoothed class prior; with no labels, every text gets probability 0.5.

    Rows are assigned to shards round-robin. In each shard, a task fits one model per fold by gradient descent, and all
    models are then averaged. The calibration is fitted to the out-of-fold margins.
    """
    votes = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("vote")
    )
    sampled = (
        votes.filter("vote != 0.5")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .toArrow()
    )
    n_shards = max(1, math.ceil(len(sampled) / ROWS_PER_SHARD))
    sampled = sampled.append_column(
        "shard", pa.array(np.arange(len(sampled)) % n_shards)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    labelled = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sampled)), "doc_id"
    )
    examples = labelled.groupBy("shard", "doc_id", "vote").agg(
        F.min("text").alias("text")
    )
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold margins.
    examples = examples.withColumn(
        "fold", pmod(xxhash64("text"), lit(N_FOLDS))
    ).repartition(n_shards, "shard")

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        is_positive = shard["vote"].to_numpy() > 0.5
        weights, margins = _cross_fit(
            hasher,
            shard["text"].combine_chunks(),
            is_positive,
            shard["fold"].to_numpy(),
        )
        return pa.table(
            {"weights": [weights], "margins": [margins], "is_good": [is_positive]}
        )

    schema = "weights array<float>, margins array<double>, is_good array<boolean>"
    shards = (
        examples.groupBy("shard")
        .applyInArrow(fit_shard, schema)
        .toArrow()
        .combine_chunks()
    )
    if not len(shards):
        return QualityModel(
            hasher, np.zeros(1 << hasher.bits, np.float32), Calibration()
        )
    weights, margins, is_positive = (
        column.chunk(0).flatten().to_numpy(zero_copy_only=False)
        for column in shards.columns
    )
    mean_weights = np.average(
        weights.reshape(len(shards), -1),
        axis=0,
        weights=ragged.lengths(shards["margins"].chunk(0)),
    )
    return QualityModel(
        hasher, mean_weights.astype(np.float32), platt_scale(margins, is_positive)
    )


def _cross_fit(
    hasher: NgramHasher, texts: pa.Array, labels: np.ndarray, folds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train all fold models simultaneously and return their mean weights and each row's out-of-fold margin."""
    features = []
    for row_slice in ragged.slices_by_size(ragged.lengths(texts), _CHUNK_BYTES):
        indices, values, sizes = hasher.features(TokenizedTexts.split(texts[row_slice]))
        split_points = np.cumsum(sizes)[:-1]
        features += zip(np.split(indices, split_points), np.split(values, split_points))

    weights = np.zeros((1 << hasher.bits, N_FOLDS), np.float32)
    train_mask = (folds[:, None] != np.arange(N_FOLDS)).astype(np.float32)
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        for row in rng.permutation(len(features)):
            indices, values = features[row]
            active_weights = weights.take(indices, axis=0)
            errors = (labels[row] - sigmoid(values @ active_weights)) * train_mask[row]
            weights[indices] = active_weights + np.outer(
                values, errors * (_LEARNING_RATE / (1 + epoch))
            )
    margins = [
        float(values @ weights[indices, fold])
        for (indices, values), fold in zip(features, folds)
    ]
    return weights.mean(axis=1), np.array(margins)


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and filter results for each text in a single pass over Arrow batches.

    * ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and their total length in code points.
    * ``n_symbols``: number of characters from ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: true if there are too few words or too many repeated words. Null and empty texts have no words.
    * ``quality_probability``: the model score. ``kept`` is true if the rules pass and the score meets its threshold.
    """

    def score_chunk(texts: pa.Array) -> pa.StructArray:
        batch = TokenizedTexts.split(texts)
        metrics = compute_rule_metrics(batch)
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * batch.n_words
        )
        fails_rules = (batch.n_words < thresholds.min_words) | is_repetitive
        probability = model.probabilities(batch)
        passes_filter = ~fails_rules & (probability >= thresholds.min_probability)
        results = {
            "base_failed": fails_rules,
            "kept": passes_filter,
            "quality_probability": probability,
        }
        return pa.record_batch(metrics | results).to_struct_array()

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_chunk(texts[rows])
                for rows in ragged.slices_by_size(ragged.lengths(texts), _CHUNK_BYTES)
            ]
        )

    schema = StructType.fromDDL(_QUALITY_SCHEMA)
    return with_struct_fields(
        docs, apply_arrow_udf(score_batch, schema, sanitize_text()), schema.names
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``with_quality`` marks as ``kept``, with their original columns unchanged."""
    row_col = temp_column_name()
    scored = with_quality(
        docs.select(struct("*").alias(row_col), "text"), model, thresholds
    )
    return scored.filter("kept").select(f"{row_col}.*")
