"""Jobs that report outliers for alerting and review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offspan import storage
from offspan.functions.text import format_console_line
from offspan.functions.times import MINUTE
from offspan.operators import alerts
from offspan.plans.fleet import (
    POINT_LAYOUT,
    THRESHOLD,
    flag_monitored_points,
    fit_trusted_model,
)
from offspan.sinks.results import print_lines


def print_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    to_console: bool = False,
) -> DataFrame:
    """Print each outlier as ``([x1,...,xm],score)``, with the score rounded to 6 decimals, and return the lines."""
    outliers_df = flag_monitored_points(spark, data_dir, threshold).filter("is_outlier")
    line = format_console_line(score=F.round("score", 6)).alias("printed_line")
    lines_df = storage.materialize(outliers_df.select("point_id", line), "printed")
    print_lines(lines_df.select("printed_line"), to_console)
    return lines_df


def top_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD, count: int = 20
) -> DataFrame:
    """Return the ``count`` highest-scoring outliers in each batch, with their raw feature vectors."""
    outliers_df = flag_monitored_points(spark, data_dir, threshold).filter("is_outlier")
    top_outliers_df = alerts.top_scores_per_batch(
        outliers_df, "batch_no", "point_id", count
    )
    return top_outliers_df.select(
        "batch_no", "place", "point_id", "source_id", "features", "score"
    )


def outlier_feature_attribution(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD, count: int = 3
) -> DataFrame:
    """Return the ``count`` features that contribute most to each outlier's score."""
    model = fit_trusted_model(spark, data_dir)
    outliers_df = flag_monitored_points(spark, data_dir, threshold, model).filter(
        "is_outlier"
    )
    contributions_df = alerts.top_contributing_features(
        outliers_df, model, POINT_LAYOUT, count
    )
    return contributions_df.select(
        "point_id", "place", "feature_no", "residual", "share"
    )


def outlier_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = THRESHOLD,
    max_gap_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Sessionize each device's outliers by measurement time, so that a burst raises a single alert."""
    outliers_df = flag_monitored_points(spark, data_dir, threshold).filter("is_outlier")
    return alerts.sessionize_outliers(
        outliers_df, "source_id", "measured_at", max_gap_seconds
    )
