"""Jobs that detect outliers in general-purpose tables not designed as detector input."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, date_from_unix_date, lit, when

from offspan import storage
from offspan.functions.times import utc_day, week_start
from offspan.functions.vectors import Dense, is_finite
from offspan.model import Model, Shape
from offspan.operators.batches import MONITOR, TRAIN
from offspan.operators.detect import with_score
from offspan.operators.replay import Detector, History, backfill
from offspan.operators.split import Fraction, Threshold, flag_outliers
from offspan.operators.updates import fit
from offspan.plans.fleet import FRACTION, resolve_output_folder
from offspan.sinks.results import ResultFolders
from offspan.sources.tables import read_table

# Typical maximum of each column. Without scaling, the price would dominate every vector's direction.
LINEITEM_SCALES = {
    "l_quantity": 50.0,
    "l_extendedprice": 105000.0,
    "l_discount": 0.1,
    "l_tax": 0.08,
    "l_linenumber": 7.0,
}
ORDER_LINE_LAYOUT = Dense(len(LINEITEM_SCALES))

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def _fit_and_flag(df: DataFrame, layout: Dense, threshold: Threshold) -> DataFrame:
    """Fit a model on ``df`` and flag outliers in the same data. The vectors must already be valid."""
    return flag_outliers(with_score(df, fit(df, layout), layout), threshold)


def embedding_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.97, width: int = 64
) -> DataFrame:
    """Score and flag each embedding by its residual from the table's principal subspace."""
    layout = Dense(width, "embedding")
    embeddings = read_table(spark, data_dir, "embeddings").filter(layout.is_valid())
    return _fit_and_flag(embeddings, layout, Threshold(threshold)).select(
        "vec_id", "score", "is_outlier"
    )


def _read_order_line_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled_cols = [col(name) / scale for name, scale in LINEITEM_SCALES.items()]
    lines = read_table(spark, data_dir, "lineitem").filter(
        reduce(and_, map(is_finite, scaled_cols))
    )
    return lines.select(
        "l_orderkey",
        "l_linenumber",
        array(*scaled_cols).alias(ORDER_LINE_LAYOUT.column),
    )


def lineitem_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Return order lines with an anomalous combination of quantity, price, discount, tax and line number."""
    flagged = _fit_and_flag(
        _read_order_line_vectors(spark, data_dir),
        ORDER_LINE_LAYOUT,
        Threshold(threshold),
    )
    return flagged.filter("is_outlier").select("l_orderkey", "l_linenumber", "score")


def fraction_split_unkeyed(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    fraction: float = FRACTION,
) -> DataFrame:
    """Flag an exact fraction of order lines for audit without a unique key, and save the normal and outlier sets.

    Score ties are broken by vector, then by order key. Duplicate rows may be split across the two sets.
    """
    split = Fraction(fraction)
    lines = _read_order_line_vectors(spark, data_dir)
    scored = with_score(lines, fit(lines, ORDER_LINE_LAYOUT), ORDER_LINE_LAYOUT)
    flagged = flag_outliers(scored, split, [ORDER_LINE_LAYOUT.column, "l_orderkey"])
    result_folders = ResultFolders.create(
        flagged.withColumn("batch_no", lit(1)),
        resolve_output_folder(spark, out_dir, "audit"),
    )
    return result_folders.read(
        spark, "l_orderkey long, l_linenumber int, score double"
    ).drop("batch_no")


def event_activity_outliers(
    spark: SparkSession, data_dir: str, *, fraction: float = FRACTION
) -> DataFrame:
    """Flag user-days with an anomalous mix of event types, training on the first week and updating weekly."""
    detector = Detector(Fraction(fraction))
    layout = Dense(len(EVENT_TYPES))
    event_counts = array(
        *(count_if(col("event_type") == name) for name in EVENT_TYPES)
    ).cast("array<double>")
    daily_activity = (
        read_table(spark, data_dir, "events")
        .filter(
            col("user_id").isNotNull()
            & col("ts").isNotNull()
            & col("event_type").isin(*EVENT_TYPES)
        )
        .groupBy("user_id", utc_day("ts").alias("day"))
        .agg(event_counts.alias("features"))
        .withColumn("week", week_start(col("day")))
    )
    daily_activity = storage.write_table(
        daily_activity, storage.new_scratch_path(spark, "activity"), ["week"]
    )
    (first_week,) = daily_activity.agg(F.min("week")).first()
    daily_activity = daily_activity.withColumn(
        "feed", when(col("week") == first_week, TRAIN).otherwise(MONITOR)
    )
    history = History(
        daily_activity,
        layout,
        batch="week",
        tie_break=["user_id", "day"],
        partitioned_by_batch=True,
    )
    flagged, _ = backfill(
        history, detector, Model.untrained(Shape.for_width(layout.width))
    )
    return flagged.select(
        "user_id",
        date_from_unix_date("day").alias("activity_date"),
        "score",
        "is_outlier",
    )
