"""Jobs for per-device models, outlier detection and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offspan import storage
from offspan.model import Shape
from offspan.operators.batches import MONITOR, TRAIN, in_feed
from offspan.operators.keyed import KeyedModels
from offspan.operators.keyed_replay import KeyedReplay
from offspan.operators.matrix import matrices_to_cells
from offspan.operators.split import Threshold
from offspan.plans.fleet import (
    POINT_SHAPE,
    POINT_LAYOUT,
    THRESHOLD,
    resolve_output_folder,
    load_saved_model,
    read_valid_points,
)
from offspan.sources.tables import stream_table
from offspan.streaming.per_key import PerKeyDetector
from offspan.streaming.rates import HourlyRates

DEVICE_MODELS = KeyedModels("source_id", "point_id", POINT_SHAPE)


def per_source_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Fit and save one model per device, then score and flag each monitored point with its device's model."""
    split = Threshold(threshold)
    training = read_valid_points(spark, data_dir, TRAIN).dropna(subset="source_id")
    models = storage.write_table(
        DEVICE_MODELS.update(training), resolve_output_folder(spark, out_dir, "devices")
    )
    flagged = DEVICE_MODELS.detect(
        read_valid_points(spark, data_dir, MONITOR), models, split
    )
    return flagged.select("point_id", "source_id", "basis_size", "score", "is_outlier")


def merge_source_sketches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sketch_size: int = 10,
) -> DataFrame:
    """Save a sketch of each device's training data, then merge them into a single fleet-wide sketch."""
    keyed_models = KeyedModels(
        "source_id",
        "point_id",
        Shape.for_width(POINT_LAYOUT.width, sketch_size=sketch_size),
    )
    sketches = keyed_models.update(read_valid_points(spark, data_dir, TRAIN))
    fleet_model, n_sources = keyed_models.merge(
        storage.write_table(sketches, resolve_output_folder(spark, out_dir, "sketches"))
    )
    return matrices_to_cells(spark, sketch=fleet_model.sketch).withColumn(
        "n_sources", lit(n_sources).cast("long")
    )


def stream_per_source_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Stream the points through one adaptive detector per device. Reuse ``out_dir`` to resume a run."""
    folder = resolve_output_folder(spark, out_dir, "devices")
    detector = PerKeyDetector(
        spark, folder, KeyedReplay(DEVICE_MODELS, "batch_no", Threshold(threshold))
    )
    detector.start(stream_table(spark, data_dir, "points")).wait()
    return detector.results().select("point_id", "source_id", "score", "is_outlier")


def stream_outlier_rate_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Maintain hourly outlier counts per device using the saved model. Reuse ``out_dir`` to resume a run."""
    folder = resolve_output_folder(spark, out_dir, "rates")
    rates = HourlyRates(
        spark, folder, load_saved_model(spark, data_dir), Threshold(threshold)
    )
    rates.start(stream_table(spark, data_dir, "points").filter(in_feed(MONITOR))).wait()
    return rates.hours()
