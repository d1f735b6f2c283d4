"""Jobs that export, import and reprocess stored results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from offspan import storage
from offspan.functions.text import format_saved_line
from offspan.model import Model
from offspan.operators.batches import MONITOR
from offspan.operators.detect import with_score
from offspan.operators.split import Threshold, flag_outliers
from offspan.plans.fleet import (
    POINT_LAYOUT,
    THRESHOLD,
    flag_monitored_points,
    resolve_output_folder,
    load_saved_model,
    fit_trusted_model,
    read_valid_points,
)
from offspan.runtime import cached
from offspan.sinks.merge import MergeTable
from offspan.sinks.results import NORMAL, OUTLIER, ResultFolders, set_name

_SCORE_TABLE_SCHEMA = (
    "point_id long, model_name string, score double, is_outlier boolean, batch_no long"
)


def format_scored_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Export the scored points as text lines, with scores rounded to 6 decimals.

    The text format has no ID field, so a separate index table maps each line to its point.
    """
    export_dir = resolve_output_folder(spark, out_dir, "export")
    line = format_saved_line(score=F.round("score", 6))
    flagged_df = flag_monitored_points(spark, data_dir, threshold)
    lines_df = storage.write_table(
        flagged_df.select("point_id", "is_outlier", line.alias("saved_line")),
        f"{export_dir}/index",
    )
    lines_df.select("saved_line", set_name()).write.partitionBy("set_name").text(
        f"{export_dir}/text"
    )
    return lines_df


def import_archive(
    spark: SparkSession, archive: ResultFolders, table_path: str
) -> DataFrame:
    """Load the normal and outlier sets of a text archive into one typed table, partitioned by batch."""
    archive_df = archive.read(spark).select(
        "batch_no", "is_outlier", "features", "score"
    )
    return storage.write_table(archive_df, table_path, ["batch_no"])


def compute_set_totals(results_df: DataFrame) -> DataFrame:
    """Compute control totals for each batch's normal and outlier sets, with zeros for an empty set."""
    l1_norm = aggregate("features", lit(0.0), lambda acc, x: acc + F.abs(x))

    def build_totals(name: str) -> Column:
        in_set = set_name() == name
        return struct(
            lit(name).alias("set_name"),
            count_if(in_set).alias("n_lines"),
            F.sum(when(in_set, col("score")).otherwise(0.0)).alias("score_sum"),
            F.sum(when(in_set, col("magnitude")).otherwise(0.0)).alias("magnitude_sum"),
        )

    by_batch = results_df.withColumn("magnitude", l1_norm).groupBy("batch_no")
    return by_batch.agg(
        array(build_totals(NORMAL), build_totals(OUTLIER)).alias("sets")
    ).select("batch_no", inline("sets"))


def compute_batch_totals(results_df: DataFrame, row_id: str) -> DataFrame:
    """Compute control totals per batch. A mismatch between row and distinct ID counts indicates duplicate writes."""
    return results_df.groupBy("batch_no").agg(
        count("*").alias("n_rows"),
        count_distinct(row_id).alias("n_lines"),
        count_if("is_outlier").alias("n_outliers"),
        F.sum("score").alias("score_sum"),
    )


def rerun_batch(
    points: DataFrame,
    model: Model,
    batch_no: int,
    threshold: Threshold,
    archive: ResultFolders,
) -> None:
    """Rescore one batch of valid points and overwrite its stored normal and outlier sets."""
    with cached(
        with_score(points.filter(col("batch_no") == batch_no), model, POINT_LAYOUT)
    ) as scored_df:
        archive.write(batch_no, flag_outliers(scored_df, threshold))


def rerun_overwrite_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    corrected_threshold: float = 0.5,
) -> DataFrame:
    """Write all batches, rerun the one with the most outliers using a corrected threshold, and return set counts."""
    corrected_split = Threshold(corrected_threshold)
    model = fit_trusted_model(spark, data_dir)
    flagged_df = flag_monitored_points(spark, data_dir, threshold, model)
    archive = ResultFolders.create(
        flagged_df, resolve_output_folder(spark, out_dir, "sets")
    )

    def count_stored_rows() -> DataFrame:
        count_aggs = count_if(~col("is_outlier")).alias("n_normal"), count_if(
            "is_outlier"
        ).alias("n_outliers")
        return archive.read(spark).groupBy("batch_no").agg(*count_aggs)

    target_batch = count_stored_rows().orderBy(desc("n_outliers"), "batch_no").first()
    if target_batch is None:
        return count_stored_rows().withColumn("was_rerun", lit(False))
    rerun_batch(
        read_valid_points(spark, data_dir, MONITOR),
        model,
        target_batch.batch_no,
        corrected_split,
        archive,
    )
    return count_stored_rows().withColumn(
        "was_rerun", col("batch_no") == target_batch.batch_no
    )


def rescore_outliers_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Write the saved model's scores, then upsert a refit model's scores for stored outliers and the latest batch."""
    split = Threshold(threshold)
    points = read_valid_points(spark, data_dir, MONITOR)
    table = MergeTable(
        f"{resolve_output_folder(spark, out_dir, 'rescore')}/scores",
        _SCORE_TABLE_SCHEMA,
        partition="batch_no",
    )
    saved_model = load_saved_model(spark, data_dir)
    refit_model = fit_trusted_model(spark, data_dir)
    (latest_batch_no,) = points.agg(F.max("batch_no")).first()
    columns = ["point_id", "batch_no", "model_name", "score", "is_outlier"]

    def score_points(df: DataFrame, model: Model, model_name: str) -> DataFrame:
        flagged_df = flag_outliers(with_score(df, model, POINT_LAYOUT), split)
        return flagged_df.withColumn("model_name", lit(model_name)).select(columns)

    table.create(
        score_points(
            points.filter(col("batch_no") < latest_batch_no), saved_model, "saved"
        )
    )
    # Scoring a point is cheaper than shuffling its vector, so score all points before joining and filtering.
    stored_outliers_df = (
        table.read(spark)
        .filter("is_outlier")
        .select("point_id", lit(True).alias("was_alarm"))
    )
    rescored_df = score_points(points, refit_model, "refit").join(
        stored_outliers_df, "point_id", "left"
    )
    table.upsert(
        rescored_df.filter(
            col("was_alarm") | (col("batch_no") == latest_batch_no)
        ).select(columns),
        keys=["point_id"],
    )
    return table.read(spark).select(columns)
