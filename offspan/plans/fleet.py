"""Fleet configuration and helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from offspan import storage
from offspan.functions.vectors import Dense, Sparse
from offspan.model import Model, Shape
from offspan.operators import evaluation
from offspan.operators.batches import MONITOR, TRAIN, in_feed
from offspan.operators.detect import with_score
from offspan.operators.replay import Detector, History, judge, replay
from offspan.operators.split import Threshold, flag_outliers
from offspan.operators.updates import fit
from offspan.sources.sketches import load_subspace
from offspan.sources.tables import is_partitioned_by, read_table
from offspan.streaming.intake import union_feeds

LINE_LAYOUT = Dense(16)
POINT_LAYOUT = Dense(25)
COUNTER_LAYOUT = Sparse(16384)

LINE_SHAPE = Shape.for_width(LINE_LAYOUT.width)
POINT_SHAPE = Shape.for_width(POINT_LAYOUT.width)
COUNTER_SHAPE = Shape(COUNTER_LAYOUT.width, rank=8, sketch_size=8)

THRESHOLD = 0.333
FRACTION = 0.333


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    return out_dir or storage.new_scratch_path(spark, job_name)


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the raw lines from the train and monitor feeds."""
    return union_feeds(
        read_table(spark, data_dir, "train_lines"),
        read_table(spark, data_dir, "monitor_lines"),
    )


def read_valid_points(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Read the valid dense points, optionally filtered to one feed."""
    points = read_table(spark, data_dir, "points")
    return (points if feed is None else points.filter(in_feed(feed))).filter(
        POINT_LAYOUT.is_valid()
    )


def read_valid_counters(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Read the valid sparse points, optionally filtered to one feed."""
    counters = read_table(spark, data_dir, "sparse_points")
    return (counters if feed is None else counters.filter(in_feed(feed))).filter(
        COUNTER_LAYOUT.is_valid()
    )


def load_point_history(spark: SparkSession, data_dir: str) -> History:
    """Load the point history for replay. No staging copy is needed if the table is partitioned by batch."""
    is_partitioned = is_partitioned_by(spark, data_dir, "points", "batch_no")
    return History(
        read_valid_points(spark, data_dir),
        POINT_LAYOUT,
        "batch_no",
        ["point_id"],
        partitioned_by_batch=is_partitioned,
    )


def replay_points(
    spark: SparkSession, data_dir: str, detectors: Sequence[Detector]
) -> tuple[DataFrame, list[Column]]:
    """Replay from an untrained model. Return monitored points and a ``(score, is_outlier)`` column per detector."""
    history = load_point_history(spark, data_dir)
    scored = judge(
        history, replay(history, detectors, Model.untrained(POINT_SHAPE)).criteria
    )
    return scored, [col("outcomes")[index] for index in range(len(detectors))]


def aggregate_summaries(
    df: DataFrame, summaries: Sequence[Sequence[Column]], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute several lists of identically named aggregates in one pass, returning one row per list and group."""
    summary_structs = array(*(struct(*summary) for summary in summaries))
    return (
        df.groupBy(*group_cols)
        .agg(summary_structs.alias("summaries"))
        .select(*group_cols, inline("summaries"))
    )


def point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``is_positive`` for each point with a non-null label."""
    return evaluation.labels(read_table(spark, data_dir, "point_labels"), "point_id")


def saved_sketch(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_sketches").filter(
        col("sketch_name") == name
    )


def load_saved_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the points subspace model saved by a previous deployment."""
    return load_subspace(saved_sketch(spark, data_dir, "points"), POINT_SHAPE)


def fit_trusted_model(spark: SparkSession, data_dir: str) -> Model:
    """Fit an exact model on all valid training points."""
    return fit(read_valid_points(spark, data_dir, TRAIN), POINT_LAYOUT)


def score_monitored_points(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Add ``score`` to the valid monitored points. Defaults to a model fitted on all training points."""
    return with_score(
        read_valid_points(spark, data_dir, MONITOR),
        model or fit_trusted_model(spark, data_dir),
        POINT_LAYOUT,
    )


def flag_monitored_points(
    spark: SparkSession, data_dir: str, threshold: float, model: Model | None = None
) -> DataFrame:
    """Add ``is_outlier`` to the output of ``score_monitored_points``."""
    split = Threshold(threshold)
    return flag_outliers(score_monitored_points(spark, data_dir, model), split)


def score_labelled_points(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return ``batch_no``, ``score`` and ``is_positive`` for labelled points. Vectors are dropped before the join."""
    scores = score_monitored_points(spark, data_dir, model).select(
        "point_id", "batch_no", "score"
    )
    return scores.join(point_labels(spark, data_dir), "point_id").drop("point_id")
