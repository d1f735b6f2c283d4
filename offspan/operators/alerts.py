"""Turn outliers into actionable alerts: top-N ranking, feature attribution and sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
)

from offspan.functions.scores import residual_vector, quantize_score
from offspan.functions.times import interval_start
from offspan.functions.vectors import Dense
from offspan.model import Model


def top_scores_per_batch(
    scored: DataFrame, batch_col: str, id_col: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest-scoring rows per batch, with their 1-based rank in ``place``.

    Spark applies the row number limit within each task before the shuffle, so a large batch is not
    shuffled to a single partition in full.
    """
    rank_window = Window.partitionBy(batch_col).orderBy(
        quantize_score(col("score")).desc(), id_col
    )
    return scored.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )


def top_contributing_features(
    outliers: DataFrame, model: Model, layout: Dense, top_n: int
) -> DataFrame:
    """For each scored row, return the ``top_n`` features with the largest ``share`` of its squared score."""

    def build_contribution(residual: Column, feature_index: Column) -> Column:
        share = try_divide(residual * residual, col("score") * col("score"))
        sort_key = -quantize_score(share)
        return struct(
            sort_key,
            feature_index.alias("feature_no"),
            residual.alias("residual"),
            share.alias("share"),
        )

    top_contributions = F.slice(
        sort_array(transform("_residual", build_contribution)), 1, top_n
    )
    return (
        outliers.withColumn("_residual", residual_vector(layout, model.basis))
        .select(
            *outliers.columns, posexplode(top_contributions).alias("_index", "_part")
        )
        .withColumn("place", col("_index") + 1)
        .select(
            *outliers.columns,
            "place",
            "_part.feature_no",
            "_part.residual",
            "_part.share",
        )
    )


def sessionize_outliers(
    outliers: DataFrame, key_col: str, time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Group each key's outliers into sessions separated by gaps of more than ``max_gap_seconds``.

    Rows are pre-aggregated into time buckets of that length, since a session boundary cannot fall within one.
    The per-key window therefore processes one row per bucket, regardless of how many rows a burst contains.
    """
    buckets = (
        outliers.dropna(subset=[key_col, time_col])
        .groupBy(key_col, interval_start(time_col, max_gap_seconds).alias("slot"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            count("*").alias("n_outliers"),
            F.max("score").alias("max_score"),
        )
    )
    key_window = Window.partitionBy(key_col).orderBy("slot")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(key_window)
    )
    return (
        buckets.withColumn("opens", gap_micros > max_gap_seconds * 1_000_000)
        .withColumn("episode", count_if("opens").over(key_window))
        .groupBy(key_col, "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_outliers").alias("n_outliers"),
            F.max("max_score").alias("max_score"),
        )
        .drop("episode")
    )
