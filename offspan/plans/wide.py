"""Jobs on the high-dimensional sparse counter vectors, whose second-moment matrix is too large to materialize."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from offspan import storage
from offspan.functions.kernels import pad_with_zeros
from offspan.model import Model, Shape
from offspan.operators import matrix, probing
from offspan.operators.batches import (
    MONITOR,
    TRAIN,
    iter_batches,
    in_feed,
    stage_partitioned,
)
from offspan.operators.detect import detect
from offspan.operators.split import Threshold
from offspan.operators.updates import (
    Deterministic,
    Distributed,
    Randomized,
    UpdateRule,
    fit,
)
from offspan.plans.fleet import (
    COUNTER_SHAPE,
    COUNTER_LAYOUT,
    THRESHOLD,
    resolve_output_folder,
    read_valid_counters,
)
from offspan.sinks.models import ModelVersions, save_model
from offspan.sinks.results import ResultFolders
from offspan.sources.tables import read_table, stream_table
from offspan.streaming.detector import StreamingDetector
from offspan.streaming.options import DetectorOptions

# Accuracy depends on refinement, not on the probe count. This count keeps the first pass as cheap as later ones.
MIN_PROBES = COUNTER_SHAPE.sketch_size + probing.OVERSAMPLING

# Components below this fraction of the largest are treated as noise and excluded from the basis.
BASIS_FLOOR = 1e-9


def matrix_transpose_sparse(
    spark: SparkSession, data_dir: str, *, block_size: int = 4096
) -> DataFrame:
    """Transpose the counter vectors into one sparse series per column and row block."""
    return matrix.transpose_sparse(
        read_valid_counters(spark, data_dir), COUNTER_LAYOUT, "row_id", block_size
    )


def randomized_svd(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = COUNTER_SHAPE.sketch_size,
    seed: int = 0,
    probes: int | None = None,
    tolerance: float = probing.ESTIMATE_TOLERANCE,
) -> DataFrame:
    """Estimate the leading singular values and vectors using Gaussian probes, by default 100 per component."""
    counters_df = read_valid_counters(spark, data_dir)
    spectrum = probing.estimate_spectrum(
        counters_df,
        COUNTER_LAYOUT,
        count,
        probes=probes,
        seed=seed,
        tolerance=tolerance,
    )
    return matrix.build_component_table(
        spark, np.sqrt(spectrum.values), spectrum.vectors
    )


def sparse_truncated_svd(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = COUNTER_SHAPE.sketch_size,
    min_loading: float = 0.01,
) -> DataFrame:
    """Iterate the truncated SVD to convergence and return the loadings with magnitude at least ``min_loading``."""
    probes = count + probing.OVERSAMPLING
    components_df = randomized_svd(
        spark,
        data_dir,
        count=count,
        probes=probes,
        tolerance=probing.CONVERGENCE_TOLERANCE,
    )
    loadings_df = components_df.select(
        "component",
        "singular_value",
        posexplode("direction").alias("col_no", "loading"),
    )
    return loadings_df.filter(F.abs("loading") >= min_loading).select(
        "component", "col_no", "singular_value", "loading"
    )


def update_randomized(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    seed: int = 0,
    probes: int | None = None,
) -> DataFrame:
    """Apply a randomized sketch update per training batch, save each version, and return the weights by batch.

    Given the ``out_dir`` of an earlier run, resume from the latest saved sketch whose batch has no new rows.
    """
    rule = Randomized(seed=seed, probes=probes)
    versions = ModelVersions(spark, resolve_output_folder(spark, out_dir, "sketches"))
    training_df = read_table(spark, data_dir, "sparse_points").filter(in_feed(TRAIN))
    model, pending_df, metadata_by_batch = versions.resume(
        Model.untrained(COUNTER_SHAPE), rule, training_df
    )
    valid_df = pending_df.filter(COUNTER_LAYOUT.is_valid()).select(
        "batch_no", "feed", *COUNTER_LAYOUT.columns
    )
    with stage_partitioned(valid_df, ["batch_no", "feed"]) as staged_df:
        for batch in iter_batches(staged_df, col("batch_no")):
            model = rule.update(model, batch.training, COUNTER_LAYOUT)
            versions.save(
                batch.key,
                model,
                batch_rows=batch.n_training,
                **metadata_by_batch[batch.key],
            )
    weights = [
        (batch_no, component, metadata["batch_rows"], weight)
        for batch_no, (saved_model, metadata) in versions.newest_first()
        for component, weight in enumerate(
            pad_with_zeros(saved_model.weights, COUNTER_SHAPE.sketch_size), start=1
        )
    ]
    return storage.create_local_dataframe(
        spark, weights, "batch_no long, component int, n_rows long, weight double"
    )


def sparse_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    seed: int = 0,
    probes: int = MIN_PROBES,
) -> DataFrame:
    """Fit and save a model of usage profiles from the training vectors, and flag outliers in the monitored ones."""
    split = Threshold(threshold)
    rule = Randomized(seed=seed, probes=probes)
    model = fit(
        read_valid_counters(spark, data_dir, TRAIN),
        COUNTER_LAYOUT,
        COUNTER_SHAPE.rank,
        COUNTER_SHAPE.sketch_size,
        rule,
    )
    flagged_df = detect(
        read_valid_counters(spark, data_dir, MONITOR), model, COUNTER_LAYOUT, split
    )
    save_model(
        spark,
        model,
        resolve_output_folder(spark, out_dir, "profiles"),
        threshold=threshold,
    )
    return flagged_df.select("row_id", "score", "is_outlier")


def stream_sparse_randomized_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    seed: int = 0,
    probes: int = MIN_PROBES,
) -> DataFrame:
    """Run the adaptive detector on the stream of counter vectors, using the randomized update rule.

    Returns every valid monitored row with its source ``arrival_batch``, the detector-assigned
    ``batch_no``, its score and its outlier flag. Pass the ``out_dir`` of an earlier run to resume it.
    """
    rule = Randomized(seed=seed, probes=probes)
    return _stream_counters(
        spark, data_dir, out_dir, Threshold(threshold), rule, COUNTER_SHAPE
    )


def wide_detect_deterministic(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    distributed: bool = False,
) -> DataFrame:
    """Run the adaptive detector on the counter vectors without approximation, deriving the rank from their width.

    Every update is refined to convergence. The ``distributed`` rule skips single-row updates.
    """
    rule = (Distributed if distributed else Deterministic)(basis_floor=BASIS_FLOOR)
    results_df = _stream_counters(
        spark,
        data_dir,
        out_dir,
        Threshold(threshold),
        rule,
        Shape.for_width(COUNTER_LAYOUT.width),
    )
    return results_df.select(
        "row_id", col("arrival_batch").alias("batch_no"), "score", "is_outlier"
    )


def _stream_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    split: Threshold,
    rule: UpdateRule,
    shape: Shape,
) -> DataFrame:
    output_path = resolve_output_folder(spark, out_dir, "counters")
    options = DetectorOptions(
        split,
        rule,
        COUNTER_LAYOUT,
        shape.rank,
        shape.sketch_size,
        batch_column="arrival_batch",
        row_id="row_id",
    )
    sink = ResultFolders.under(f"{output_path}/sets")
    stream_df = stream_table(spark, data_dir, "sparse_points").withColumnRenamed(
        "batch_no", "arrival_batch"
    )
    StreamingDetector(spark, output_path, options, [sink]).run(
        stream_df.filter(in_feed(TRAIN)), stream_df.filter(in_feed(MONITOR))
    )
    results_df = sink.read(spark, "row_id long, arrival_batch long, score double")
    return results_df.select(
        "row_id", "arrival_batch", "batch_no", "score", "is_outlier"
    )
