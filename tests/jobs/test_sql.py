import pytest

from offspan.plans import (
    alerts,
    archive,
    detection,
    devices,
    intake,
    matrices,
    screening,
    sql,
    tuning,
    wide,
)
from tests.support.compare import assert_matches_sql

STATEMENTS = {
    intake.parse_vectors: sql.PARSED_VECTORS,
    intake.validate_vector_files: sql.FILE_REPORT,
    intake.quarantine_invalid_points: sql.INVALID_POINTS,
    intake.infer_dimensions: sql.TRAINING_WIDTHS,
    intake.l2_normalize: sql.UNIT_VECTORS,
    detection.detect_batch: sql.THRESHOLD_FLAGS,
    detection.fraction_split: sql.FRACTION_FLAGS,
    detection.rank_by_score: sql.SCORE_RANKS,
    detection.batch_quota: sql.BATCH_QUOTAS,
    detection.residual_score: sql.SAVED_MODEL_SCORES,
    detection.threshold_split: sql.SAVED_MODEL_FLAGS,
    detection.normal_feedback: sql.NORMAL_UNIT_VECTORS,
    alerts.top_outliers: sql.WORST_OUTLIERS,
    alerts.outlier_feature_attribution: sql.OUTLIER_FEATURES,
    alerts.outlier_episodes: sql.OUTLIER_EPISODES,
    archive.rerun_overwrite_batches: sql.SET_SIZES_AFTER_RERUN,
    archive.rescore_outliers_upsert: sql.MERGED_SCORES,
    matrices.gram_matrix: sql.BATCH_MOMENTS,
    matrices.sketch_union: sql.ROWS_WITH_SKETCH,
    matrices.residual_projector: sql.RESIDUAL_PROJECTOR,
    matrices.matrix_multiply: sql.MATRIX_PRODUCT,
    matrices.matrix_transpose: sql.DENSE_TRANSPOSE,
    matrices.assemble_matrix_rows: sql.ASSEMBLED_ROWS,
    wide.matrix_transpose_sparse: sql.SPARSE_TRANSPOSE,
    devices.stream_outlier_rate_windows: sql.HOURLY_ALARM_COUNTS,
    tuning.roc_threshold_curve: sql.ROC_CURVE,
    tuning.roc_auc_by_batch: sql.AUC_BY_BATCH,
    tuning.learn_threshold: sql.BEST_F1_THRESHOLD,
    tuning.training_quantile_threshold: sql.ALARMS_AT_TRAINING_PERCENTILE,
    screening.embedding_outliers: sql.EMBEDDING_FLAGS,
    screening.lineitem_outliers: sql.ODD_ORDER_LINES,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables.path), STATEMENTS[job], tables.path)
