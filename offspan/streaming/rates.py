"""Hourly outlier counts per device, by event time.

A reading is counted in its event-time hour no matter how late it arrives, and device clocks can be off by decades.
No watermark can support that, and without one Spark's state store would grow without bound. The result
table therefore serves as the state. Each trigger writes only its own counts as a delta that is merged on read,
and the deltas are periodically compacted into their day partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, timestamp_seconds

from offspan import storage
from offspan.functions.times import HOUR, interval_start, utc_day
from offspan.functions.vectors import Dense
from offspan.model import Model
from offspan.operators.detect import detect
from offspan.operators.split import Threshold
from offspan.sinks.merge import MergeTable
from offspan.streaming.running import RunningStream

TRIGGERS_PER_MERGE = 32

_KEY_COLUMNS = ("source_id", "hour_start", "day")
_SCHEMA = (
    "source_id long, hour_start timestamp, n_rows long, n_outliers long, max_score double, "
    "last_trigger long, day int"
)


class HourlyRates:
    """Scores readings ``(source_id, measured_at, features)`` with a fixed model and maintains hourly counts."""

    def __init__(
        self, spark: SparkSession, folder: str, model: Model, threshold: Threshold
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.model = model.require_trained()
        self.threshold = threshold
        self._table = MergeTable(f"{folder}/hours", _SCHEMA, partition="day")

    def start(
        self, readings_df: DataFrame, every_seconds: int | None = None
    ) -> RunningStream:
        layout = Dense(self.model.shape.width)
        valid_df = readings_df.dropna(subset=["source_id", "measured_at"]).filter(
            layout.is_valid()
        )
        projected_df = valid_df.select("source_id", "measured_at", layout.column)
        return RunningStream(
            projected_df, self.process, f"{self.folder}/checkpoint", every_seconds
        )

    def hours(self) -> DataFrame:
        return _merge_counts(self._table.read(self.spark), self._recent()).drop(
            "last_trigger", "day"
        )

    def process(self, readings_df: DataFrame, trigger: int) -> None:
        """Aggregate one micro-batch of valid readings. Idempotent: a retried trigger is not double-counted."""
        hour_start = timestamp_seconds(interval_start("measured_at", HOUR))
        counts_df = (
            detect(
                readings_df, self.model, Dense(self.model.shape.width), self.threshold
            )
            .groupBy(
                "source_id",
                hour_start.alias("hour_start"),
                utc_day("measured_at").alias("day"),
            )
            .agg(
                count("*").alias("n_rows"),
                count_if("is_outlier").alias("n_outliers"),
                F.max("score").alias("max_score"),
            )
        )
        counts_df = counts_df.withColumn("last_trigger", lit(trigger).cast("long"))
        slot = trigger % TRIGGERS_PER_MERGE
        counts_df.write.mode("overwrite").parquet(f"{self.folder}/recent/slot={slot}")
        if slot == TRIGGERS_PER_MERGE - 1:
            self._table.merge(self._recent(), _merge_counts)

    def _recent(self) -> DataFrame:
        return storage.read_table(self.spark, f"{self.folder}/recent", _SCHEMA).drop(
            "slot"
        )


def _merge_counts(stored: DataFrame, recent: DataFrame) -> DataFrame:
    """Add recent counts to the stored hourly aggregates, skipping triggers that are already merged."""
    df = stored.withColumn("merged", col("last_trigger")).unionByName(
        recent, allowMissingColumns=True
    )
    last_merged_trigger = coalesce(
        F.max("merged").over(Window.partitionBy(*_KEY_COLUMNS)), lit(-1)
    )
    df = df.withColumn(
        "counts",
        col("merged").isNotNull() | (col("last_trigger") > last_merged_trigger),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_outliers")]
    max_exprs = [F.max(name).alias(name) for name in ("max_score", "last_trigger")]
    return df.filter("counts").groupBy(*_KEY_COLUMNS).agg(*sum_exprs, *max_exprs)
