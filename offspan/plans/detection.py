"""Jobs that score monitored points and classify them as normal or outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from offspan import storage
from offspan.functions.vectors import with_unit_vector
from offspan.model import Model
from offspan.operators import split as splitting
from offspan.operators.batches import MONITOR
from offspan.operators.detect import detect, fit_trimmed, with_score
from offspan.operators.replay import Detector, backfill
from offspan.operators.split import Fraction, Split, Threshold
from offspan.plans.fleet import (
    FRACTION,
    POINT_SHAPE,
    POINT_LAYOUT,
    THRESHOLD,
    flag_monitored_points,
    resolve_output_folder,
    load_point_history,
    load_saved_model,
    score_monitored_points,
    fit_trusted_model,
    read_valid_points,
)
from offspan.sinks.models import save_model
from offspan.sinks.results import ResultFolders


def _save_run(flagged: DataFrame, model: Model, split: Split, folder: str) -> DataFrame:
    """Save the model and each batch's normal and outlier sets, then read back the stored flags."""
    spark = flagged.sparkSession
    result_folders = ResultFolders.create(flagged, f"{folder}/sets")
    save_model(spark, model, f"{folder}/model", **{split.name: split.value})
    return result_folders.read(spark, "point_id long, score double").select(
        "point_id", "batch_no", "score", "is_outlier"
    )


def _detect_with_trusted_model(
    spark: SparkSession, data_dir: str, split: Split, folder: str
) -> DataFrame:
    model = fit_trusted_model(spark, data_dir)
    flagged = detect(
        read_valid_points(spark, data_dir, MONITOR),
        model,
        POINT_LAYOUT,
        split,
        ["point_id"],
        "batch_no",
    )
    return _save_run(flagged, model, split, folder)


def detect_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Fit a model on the training points, flag monitored points by threshold, and save the model and results."""
    return _detect_with_trusted_model(
        spark,
        data_dir,
        Threshold(threshold),
        resolve_output_folder(spark, out_dir, "detect"),
    )


def fraction_split(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    fraction: float = FRACTION,
) -> DataFrame:
    """Flag the exact top-scoring fraction of each batch, for feeds with a known outlier rate."""
    return _detect_with_trusted_model(
        spark,
        data_dir,
        Fraction(fraction),
        resolve_output_folder(spark, out_dir, "fraction"),
    )


def fraction_split_approx(
    spark: SparkSession, data_dir: str, *, fraction: float = FRACTION
) -> DataFrame:
    """Flag an approximate fraction of each batch, using a score cutoff computed in a single aggregation."""
    split = Fraction(fraction)
    scores = storage.materialize(
        score_monitored_points(spark, data_dir).select("point_id", "batch_no", "score"),
        "scores",
    )
    return splitting.flag_outliers_approx(scores, split, "batch_no", "point_id")


def rank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored point's exact rank within its batch, starting at 0 for the lowest score."""
    scores = score_monitored_points(spark, data_dir).select(
        "point_id", "batch_no", "score"
    )
    return splitting.rank_by_score(scores, "batch_no", ["point_id"])


def batch_quota(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: tuple[int, ...] = (0, 50, 333, 900, 1000),
) -> DataFrame:
    """Compute normal and outlier counts per batch for several outlier fractions, without scoring any points."""
    batch_sizes = (
        read_valid_points(spark, data_dir, MONITOR)
        .groupBy("batch_no")
        .agg(count("*").alias("n_rows"))
    )
    return (
        batch_sizes.select(
            "batch_no",
            explode(lit(list(permilles))).alias("fraction_permille"),
            "n_rows",
        )
        .withColumn(
            "n_normal",
            splitting.normal_row_count(
                col("n_rows"), col("fraction_permille") / 1000.0
            ),
        )
        .withColumn("n_outliers", col("n_rows") - col("n_normal"))
    )


def residual_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score points from all feeds against the saved model."""
    scored = with_score(
        read_valid_points(spark, data_dir),
        load_saved_model(spark, data_dir),
        POINT_LAYOUT,
    )
    return scored.select("point_id", "batch_no", "score")


def threshold_split(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Flag monitored points using the saved model, in a single pass that needs no training data."""
    flagged = flag_monitored_points(
        spark, data_dir, threshold, load_saved_model(spark, data_dir)
    )
    return flagged.select("point_id", "batch_no", "score", "is_outlier")


def normal_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Write the unit vectors the saved model classifies as normal, partitioned by batch, for its next update."""
    normal = flag_monitored_points(
        spark, data_dir, threshold, load_saved_model(spark, data_dir)
    ).filter(~col("is_outlier"))
    feedback = with_unit_vector(normal).select("point_id", "batch_no", "unit_vector")
    return storage.write_table(
        feedback, resolve_output_folder(spark, out_dir, "feedback"), ["batch_no"]
    )


def replay_detect_update(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Backfill the adaptive detector over the stored points, and save a model that a stream can resume from."""
    split = Threshold(threshold)
    flagged, model = backfill(
        load_point_history(spark, data_dir),
        Detector(split),
        Model.untrained(POINT_SHAPE),
    )
    return _save_run(
        flagged, model, split, resolve_output_folder(spark, out_dir, "replay")
    )


def trimmed_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    max_fits: int = 10,
) -> DataFrame:
    """Fit on monitored points only, refitting without outliers until convergence or ``max_fits`` is reached."""
    model, n_fits = fit_trimmed(
        read_valid_points(spark, data_dir, MONITOR),
        POINT_LAYOUT,
        Threshold(threshold),
        max_fits,
    )
    save_model(
        spark,
        model,
        resolve_output_folder(spark, out_dir, "trimmed"),
        threshold=threshold,
        n_fits=n_fits,
    )
    flagged = flag_monitored_points(spark, data_dir, threshold, model)
    return flagged.select(
        "point_id", "score", "is_outlier", lit(n_fits).alias("n_rounds")
    )
