"""Jobs that evaluate detection against ground-truth labels, tune the threshold or rank, and calibrate scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when

from offspan import storage
from offspan.functions.scores import SCORE_SCALE, quantize_score, scores_by_rank
from offspan.operators import evaluation
from offspan.operators.batches import MONITOR, TRAIN
from offspan.operators.detect import with_score
from offspan.operators.replay import Detector
from offspan.operators.split import Fraction
from offspan.plans.fleet import (
    POINT_LAYOUT,
    score_labelled_points,
    resolve_output_folder,
    point_labels,
    replay_points,
    load_saved_model,
    score_monitored_points,
    aggregate_summaries,
    fit_trusted_model,
    read_valid_points,
)
from offspan.sinks.models import save_model

FIT = "fit"
HOLDOUT = "holdout"


def _split_name(labelled_df: DataFrame) -> Column:
    """Assign the latest labelled batch to the holdout split, so tuned parameters are validated on later data."""
    (latest_batch_no,) = labelled_df.agg(F.max("batch_no")).first()
    return (
        when(col("batch_no") == latest_batch_no, HOLDOUT)
        .otherwise(FIT)
        .alias("split_name")
    )


def roc_fraction_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: tuple[int, ...] = (10, 20, 50, 100, 200, 333),
) -> DataFrame:
    """Replay the adaptive detector at several outlier fractions, and evaluate each run's flags against the labels."""
    detectors = [Detector(Fraction(permille / 1000)) for permille in permilles]
    replayed_df, outcomes = replay_points(spark, data_dir, detectors)
    flag_cols = {
        f"flag_{index}": outcome.is_outlier for index, outcome in enumerate(outcomes)
    }
    flagged_df = replayed_df.withColumns(flag_cols).select("point_id", *flag_cols)
    labelled_df = flagged_df.join(point_labels(spark, data_dir), "point_id", "left")
    summaries = [
        [
            lit(permille).alias("fraction_permille"),
            count_if(flag_col).alias("n_flagged"),
            *evaluation.confusion_counts(col(flag_col)),
        ]
        for permille, flag_col in zip(permilles, flag_cols)
    ]
    return evaluation.with_rates(aggregate_summaries(labelled_df, summaries))


def roc_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives at every threshold from 0 to 1 in steps of 0.01."""
    return evaluation.roc_curve(score_labelled_points(spark, data_dir))


def roc_auc_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per batch to track the saved model's quality over time."""
    return evaluation.auc(
        score_labelled_points(spark, data_dir, load_saved_model(spark, data_dir)),
        ["batch_no"],
    )


def learn_threshold(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save the model with the threshold that maximizes F1, and return confusion counts for fit and holdout."""
    model = fit_trusted_model(spark, data_dir)
    labelled_df = storage.materialize(
        score_labelled_points(spark, data_dir, model), "labelled"
    )
    labelled_df = labelled_df.select("*", _split_name(labelled_df))
    quantized_threshold = evaluation.find_best_f1_threshold(
        labelled_df.filter(col("split_name") == FIT)
    )
    threshold = (
        None if quantized_threshold is None else quantized_threshold / SCORE_SCALE
    )
    save_model(
        spark,
        model,
        resolve_output_folder(spark, out_dir, "threshold"),
        threshold=threshold,
    )
    count_exprs = evaluation.confusion_counts(
        quantize_score(col("score")) >= quantized_threshold
    )
    metrics_df = labelled_df.groupBy("split_name").agg(
        lit(threshold).cast("double").alias("threshold"), *count_exprs
    )
    return metrics_df.filter(col("threshold").isNotNull())


def learn_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_rank: int = 10,
) -> DataFrame:
    """Save the model at the rank with the best AUC on the fit split, and return each rank's AUC on both splits."""
    model = fit_trusted_model(spark, data_dir)
    scores_col = scores_by_rank(POINT_LAYOUT, model.directions, max_rank).alias(
        "scores"
    )
    scored_df = read_valid_points(spark, data_dir, MONITOR).select(
        "point_id", "batch_no", scores_col
    )
    with storage.temporary_table(
        scored_df.join(point_labels(spark, data_dir), "point_id").drop("point_id")
    ) as labelled_df:
        by_rank_df = labelled_df.select(
            _split_name(labelled_df),
            "is_positive",
            posexplode("scores").alias("place", "score"),
        )
        auc_rows = evaluation.auc(by_rank_df, ["place", "split_name"]).collect()
    auc = {(row.place + 1, row.split_name): row.auc for row in auc_rows}
    ranks = range(1, max_rank + 1)
    candidate_ranks = [rank for rank in ranks if auc.get((rank, FIT)) is not None]
    best_rank = max(candidate_ranks, key=lambda rank: auc[rank, FIT], default=None)
    if best_rank is not None:
        save_model(
            spark,
            model.strongest(best_rank),
            resolve_output_folder(spark, out_dir, "rank"),
            fit_auc=auc[best_rank, FIT],
        )
    rows = [
        (rank, auc.get((rank, FIT)), auc.get((rank, HOLDOUT)), rank == best_rank)
        for rank in ranks
    ]
    return storage.create_local_dataframe(
        spark,
        rows,
        "subspace_rank int, fit_auc double, holdout_auc double, is_chosen boolean",
    )


def calibrate_score_probability(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save the model with a score calibration curve, and return each monitored point's anomaly probability."""
    model = fit_trusted_model(spark, data_dir)
    scores_df = storage.materialize(
        score_monitored_points(spark, data_dir, model).select("point_id", "score"),
        "scores",
    )
    curve = evaluation.calibrate(
        scores_df.join(point_labels(spark, data_dir), "point_id")
    )
    save_model(
        spark,
        model,
        resolve_output_folder(spark, out_dir, "calibration"),
        **curve._asdict(),
    )
    return scores_df.withColumn("probability", curve.probability())


def training_quantile_threshold(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, percent: int = 99
) -> DataFrame:
    """Save the model with a percentile of its training scores as the threshold, and count outliers per batch."""
    model = fit_trusted_model(spark, data_dir).require_trained()
    training_df = with_score(
        read_valid_points(spark, data_dir, TRAIN), model, POINT_LAYOUT
    )
    quantized_threshold = evaluation.find_percentile_threshold(
        training_df, percent, model.n_rows
    )
    save_model(
        spark,
        model,
        resolve_output_folder(spark, out_dir, "threshold"),
        threshold=quantized_threshold / SCORE_SCALE,
    )
    return (
        score_monitored_points(spark, data_dir, model)
        .groupBy("batch_no")
        .agg(
            lit(quantized_threshold / SCORE_SCALE).alias("threshold"),
            count("*").alias("n_rows"),
            count_if(quantize_score(col("score")) >= quantized_threshold).alias(
                "n_outliers"
            ),
        )
    )
