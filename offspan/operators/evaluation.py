"""Evaluate scores against ground-truth labels, select thresholds and calibrate probabilities.

Exact ranking metrics need cumulative counts in score order. Scores are first quantized to steps of 1e-9 and
counted per step, which collapses ties, and the steps are bucketed into bands. Both the steps per band and the
number of bands are bounded by ``SCORE_BAND_WIDTH``, so window partitions stay bounded as the data grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    lit,
    try_divide,
)

from offspan import storage
from offspan.errors import NotConvergedError
from offspan.functions.scores import SCORE_SCALE, quantize_score
from offspan.functions.times import quotient
from offspan.operators.ordering import select_keys_at_position

SCORE_BAND_WIDTH = 1 << 15

MAX_NEWTON_PASSES = 100


def labels(verdicts_df: DataFrame, row_id: str) -> DataFrame:
    """Return one label per row with a non-null verdict: ``is_positive`` if any verdict marks it as an anomaly."""
    non_null_df = verdicts_df.filter(col("is_anomaly").isNotNull())
    return non_null_df.groupBy(row_id).agg(bool_or("is_anomaly").alias("is_positive"))


def confusion_counts(flagged: Column) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``fn`` and ``tn``, ignoring rows where ``is_positive`` is null."""
    positive = col("is_positive")
    cases = {
        "tp": flagged & positive,
        "fp": flagged & ~positive,
        "fn": ~flagged & positive,
        "tn": ~flagged & ~positive,
    }
    return [count_if(condition).alias(name) for name, condition in cases.items()]


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add the true and false positive rates to confusion counts. A rate is null if its class is absent."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return counts_df.withColumns(
        {"tpr": try_divide(tp, tp + fn), "fpr": try_divide(fp, fp + tn)}
    )


def roc_curve(labelled_df: DataFrame) -> DataFrame:
    """Compute confusion counts and rates for each ``threshold_percent`` from 0 to 100 using a single histogram."""
    bucket = (
        quotient(quantize_score(col("score")), SCORE_SCALE // 100)
        .cast("int")
        .alias("threshold_percent")
    )
    thresholds_df = labelled_df.sparkSession.range(101, numPartitions=1).select(
        col("id").cast("int"), lit(None)
    )
    histogram = (
        labelled_df.select(bucket, "is_positive")
        .union(thresholds_df)
        .groupBy("threshold_percent")
    )
    threshold_window = Window.orderBy("threshold_percent")
    at_or_above_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    positives = F.sum("n_positive")
    negatives = F.sum("n_negative")
    counts_df = histogram.agg(*_class_counts()).select(
        "threshold_percent",
        positives.over(at_or_above_window).alias("tp"),
        negatives.over(at_or_above_window).alias("fp"),
        (positives.over(threshold_window) - col("n_positive")).alias("fn"),
        (negatives.over(threshold_window) - col("n_negative")).alias("tn"),
    )
    return with_rates(counts_df)


def auc(labelled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts and exact ROC AUC (the fraction of correctly ranked positive-negative pairs) per group.

    Ties count as half. Pairs are counted within each band and then across bands, without being materialized.
    """
    positives = col("n_positive").cast("double")
    negatives = col("n_negative")
    cum_step_negatives = F.sum(negatives).over(
        Window.partitionBy(*group_cols, "band").orderBy("step")
    )
    cum_band_negatives = F.sum(negatives).over(
        Window.partitionBy(*group_cols).orderBy("band")
    )
    totals = [F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")]
    return (
        _score_histogram(labelled_df, group_cols)
        .withColumn("wins", positives * (cum_step_negatives - negatives / 2))
        .groupBy(*group_cols, "band")
        .agg(*totals)
        .withColumn("wins", col("wins") + positives * (cum_band_negatives - negatives))
        .groupBy(*group_cols)
        .agg(*totals)
        .select(
            *group_cols,
            "n_positive",
            "n_negative",
            try_divide("wins", positives * negatives).alias("auc"),
        )
    )


def find_best_f1_threshold(labelled_df: DataFrame) -> int | None:
    """Return the quantized score threshold that maximizes F1 (the highest on ties), or None for empty input."""
    with storage.temporary_table(_score_histogram(labelled_df, [])) as histogram_df:
        # There are fewer than SCORE_BAND_WIDTH bands, so the unpartitioned windows and the broadcast stay small.
        bands_df = histogram_df.groupBy("band").agg(
            F.sum("n_positive").alias("tp"), F.sum("n_negative").alias("fp")
        )
        band_window = Window.orderBy(desc("band"))
        band_offsets_df = bands_df.select(
            "band",
            (F.sum("tp").over(band_window) - col("tp")).alias("tp"),
            (F.sum("fp").over(band_window) - col("fp")).alias("fp"),
            F.sum("tp").over(Window.partitionBy()).alias("all_positives"),
        )
        step_window = Window.partitionBy("band").orderBy(desc("step"))
        tp = col("tp") + F.sum("n_positive").over(step_window)
        fp = col("fp") + F.sum("n_negative").over(step_window)
        f1 = 2 * tp / (tp + fp + col("all_positives"))
        candidates_df = histogram_df.join(broadcast(band_offsets_df), "band").select(
            f1.alias("f1"), "step"
        )
        best_row = candidates_df.orderBy(desc("f1"), desc("step")).first()
    return best_row and best_row.step


def find_percentile_threshold(
    scored_df: DataFrame, percent: int, n_rows: int | None = None
) -> int | None:
    """Return the quantized score at 1-based rank ceil(percent * n / 100), or None for empty input."""
    if not 0 < percent <= 100:
        raise ValueError(
            f"The percentile must lie above 0 and at most at 100, but got {percent}"
        )
    steps_df = scored_df.select(
        lit(0).alias("group"), quantize_score(col("score")).alias("step")
    )
    result = select_keys_at_position(
        steps_df, "group", ["step"], lambda n: quotient(n * percent - 1, 100), n_rows
    )
    row = result.table.first()
    return row and row.step


class Calibration(NamedTuple):
    """A logistic model that maps a score to an anomaly probability."""

    intercept: float
    slope: float

    def margin(self) -> Column:
        return float(self.intercept) + float(self.slope) * col("score")

    def probability(self) -> Column:
        return 1.0 / (1.0 + exp(-self.margin()))


def calibrate(labelled_df: DataFrame) -> Calibration:
    """Fit a logistic calibration by minimizing log loss plus an L2 penalty of half the squared coefficients.

    Newton's method takes about ten aggregation passes over two materialized columns. The step is halved
    whenever it would increase the loss.
    """
    label = col("is_positive").cast("double").alias("label")
    with storage.temporary_table(labelled_df.select("score", label)) as training_df:
        coefficients = np.zeros(2)
        best_loss = np.inf
        step = np.zeros(2)
        for _ in range(MAX_NEWTON_PASSES):
            loss, gradient, hessian = _penalized_log_loss(
                training_df, coefficients + step
            )
            if loss > best_loss * (1 + 1e-9):
                step /= 2
                continue
            coefficients = coefficients + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
            # Convergence is quadratic, so the remaining error after a step this small is below 1e-12.
            if np.abs(step).max() < 1e-6:
                return Calibration(*(coefficients + step).tolist())
    raise NotConvergedError(
        f"The calibration did not settle in {MAX_NEWTON_PASSES} passes"
    )


def _penalized_log_loss(
    training_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    terms_df = training_df.withColumn(
        "margin", Calibration(*coefficients).margin()
    ).selectExpr(
        "score",
        "greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin AS loss",
        "1 / (1 + exp(-margin)) - label AS error",
        "1 / (2 + exp(margin) + exp(-margin)) AS variance",
    )
    exprs = (
        "loss",
        "error",
        "error * score",
        "variance",
        "variance * score",
        "variance * score * score",
    )
    loss, g0, g1, h00, h01, h11 = terms_df.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in exprs)
    ).first()
    return (
        loss + coefficients @ coefficients / 2,
        np.array([g0, g1]) + coefficients,
        np.array([[h00, h01], [h01, h11]]) + np.eye(2),
    )


def _class_counts() -> list[Column]:
    positive = col("is_positive")
    return [
        count_if(positive).alias("n_positive"),
        count_if(~positive).alias("n_negative"),
    ]


def _score_histogram(labelled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    histogram_df = labelled_df.groupBy(
        *group_cols, quantize_score(col("score")).alias("step")
    ).agg(*_class_counts())
    return histogram_df.withColumn("band", quotient(col("step"), SCORE_BAND_WIDTH))
