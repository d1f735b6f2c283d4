"""One step of the adaptive detector: score a batch, write it to the sinks and update the model with its normal rows."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, monotonically_increasing_id

from offspan.model import Model, Moments
from offspan.operators.batches import Batch
from offspan.operators.detect import with_score
from offspan.operators.split import Fraction, flag_outliers
from offspan.operators.summation import sum_over_rows
from offspan.runtime import cached, run_concurrently
from offspan.sinks.results import Sink
from offspan.streaming.intake import BATCH_KEY
from offspan.streaming.options import DetectorOptions

# Sinks run concurrently, so on a cluster each might recompute scores that are not cached yet. Above this row count,
# the duplicate work would cost more than materializing the cache first.
LARGE_BATCH_ROWS = 1_000_000


class BatchReport(NamedTuple):
    """Metrics for one monitored batch, including the time taken to score it, write it and update the model."""

    batch_no: int
    batch_key: int
    n_rows: int
    n_outliers: int
    score_sum: float
    seconds: float


def monitor_batch(
    batch: Batch,
    batch_no: int,
    model: Model,
    options: DetectorOptions,
    sinks: Sequence[Sink],
) -> tuple[Model, BatchReport]:
    """Score a batch with the current model, write it to the sinks, and only then train on its normal rows."""
    start_time = time.perf_counter()
    df = batch.monitored.drop(BATCH_KEY)
    if isinstance(options.split, Fraction) and options.row_id is None:
        df = df.withColumn("_row", monotonically_increasing_id())

    with cached(with_score(df, model.require_trained(), options.layout)) as scored_df:
        if batch.n_monitored > LARGE_BATCH_ROWS:
            scored_df.count()
        tie_break_cols = [options.row_id or "_row"]
        flagged_df = flag_outliers(
            scored_df, options.split, tie_break_cols, n_rows=batch.n_monitored
        ).drop("_row")
        run_concurrently(
            df.sparkSession,
            [partial(sink.write, batch_no, flagged_df) for sink in sinks],
        )
        model, n_outliers, score_sum = _update_model_with_stats(
            model, flagged_df, options
        )

    elapsed_seconds = time.perf_counter() - start_time
    return model, BatchReport(
        batch_no, batch.key, batch.n_monitored, n_outliers, score_sum, elapsed_seconds
    )


def _update_model_with_stats(
    model: Model, flagged_df: DataFrame, options: DetectorOptions
) -> tuple[Model, int, float]:
    """Return the updated model, outlier count and score sum, in a single pass if the rule updates from moments."""
    rule, layout = options.rule, options.layout
    if not rule.folds(layout):
        n_rows, n_outliers, score_sum = flagged_df.agg(
            count("*"), count_if("is_outlier"), F.sum("score")
        ).first()
        if n_outliers < n_rows:
            model = rule.update(model, flagged_df.filter(~col("is_outlier")), layout)
        return model, n_outliers, score_sum

    def compute_partial_sums(
        vectors: pa.Array, scores: pa.Array, flags: pa.Array
    ) -> tuple[int, float, int, np.ndarray]:
        normal_moments = Moments.of(layout.unit_rows(vectors.filter(pc.invert(flags))))
        return (
            flags.true_count,
            scores.to_numpy().sum(),
            normal_moments.n_rows,
            normal_moments.gram,
        )

    shapes = [(), (), (), (layout.width, layout.width)]
    input_df = flagged_df.select(layout.column, "score", "is_outlier")
    n_outliers, score_sum, n_normal, gram = sum_over_rows(
        input_df, compute_partial_sums, shapes
    )
    return (
        rule.fold(model, Moments(int(n_normal), gram)),
        int(n_outliers),
        float(score_sum),
    )
