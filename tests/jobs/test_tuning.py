import math

import numpy as np
import pytest

from offspan import load_model
from offspan.plans import tuning
from tests.support.brute_force import (
    auc,
    group_by_batch,
    count_confusion,
    score_and_flag,
    with_rates,
)
from tests.support.compare import assert_dataframe_matches

COUNTS_SCHEMA = "tp long, fp long, fn long, tn long"
RATES_SCHEMA = f"{COUNTS_SCHEMA}, tpr double, fpr double"


def filter_labelled(rows):
    return [row for row in rows if row.label is not None]


def split_fit_and_holdout(rows):
    *fit_batches, holdout_batch = group_by_batch(filter_labelled(rows)).values()
    return [row for batch in fit_batches for row in batch], holdout_batch


def confusion_at_threshold(rows, threshold):
    return count_confusion(rows, lambda row: round(row.score, 9) >= threshold)


def test_roc_fraction_experiment(spark, tables):
    runs = {
        permille: tables.replayed(fraction=permille / 1000)
        for permille in (10, 20, 50, 100, 200, 333)
    }
    expected = [
        (
            permille,
            sum(row.is_outlier for row in rows),
            *with_rates(*count_confusion(rows, lambda row: row.is_outlier)),
        )
        for permille, rows in runs.items()
    ]
    result_df = tuning.roc_fraction_experiment(spark, tables.path)
    assert_dataframe_matches(
        result_df, f"fraction_permille int, n_flagged long, {RATES_SCHEMA}", expected
    )


def test_roc_threshold_curve(spark, tables):
    rows = filter_labelled(tables.detected())
    expected = [
        (percent, *with_rates(*confusion_at_threshold(rows, percent / 100)))
        for percent in range(101)
    ]
    assert_dataframe_matches(
        tuning.roc_threshold_curve(spark, tables.path),
        f"threshold_percent int, {RATES_SCHEMA}",
        expected,
    )


def test_roc_auc_by_batch(spark, tables):
    expected = [
        (
            batch_no,
            sum(row.label for row in rows),
            sum(not row.label for row in rows),
            auc(rows),
        )
        for batch_no, rows in group_by_batch(
            filter_labelled(score_and_flag(tables.monitored, tables.saved_basis))
        ).items()
    ]
    schema = "batch_no long, n_positive long, n_negative long, auc double"
    assert_dataframe_matches(
        tuning.roc_auc_by_batch(spark, tables.path), schema, expected
    )


def test_learn_threshold(spark, tables, out):
    fit_rows, holdout_rows = split_fit_and_holdout(tables.detected())

    def f1_sort_key(threshold):
        tp, fp, fn, _ = confusion_at_threshold(fit_rows, threshold)
        return 2 * tp / (2 * tp + fp + fn), threshold

    best_threshold = max({round(row.score, 9) for row in fit_rows}, key=f1_sort_key)
    expected = [
        ("fit", best_threshold, *confusion_at_threshold(fit_rows, best_threshold)),
        (
            "holdout",
            best_threshold,
            *confusion_at_threshold(holdout_rows, best_threshold),
        ),
    ]
    result_df = tuning.learn_threshold(spark, tables.path, out_dir=out)
    assert_dataframe_matches(
        result_df,
        f"split_name string, threshold double, {COUNTS_SCHEMA}",
        expected,
        tolerance=0,
    )
    assert load_model(spark, out).notes == {"threshold": best_threshold}


def test_learn_rank(spark, tables, out):
    aucs_by_rank = {
        rank: [auc(rows) for rows in split_fit_and_holdout(tables.detected(rank))]
        for rank in range(1, 11)
    }
    best_rank = max(aucs_by_rank, key=lambda rank: (aucs_by_rank[rank][0], -rank))
    expected = [(rank, *aucs, rank == best_rank) for rank, aucs in aucs_by_rank.items()]
    result_df = tuning.learn_rank(spark, tables.path, out_dir=out)
    assert_dataframe_matches(
        result_df,
        "subspace_rank int, fit_auc double, holdout_auc double, is_chosen boolean",
        expected,
    )
    np.testing.assert_allclose(
        load_model(spark, out).model.basis, tables.trusted_basis(best_rank), atol=1e-9
    )


def test_calibrate_score_probability_minimizes_loss(spark, tables, out):
    result_df = tuning.calibrate_score_probability(spark, tables.path, out_dir=out)
    intercept, slope = (
        load_model(spark, out).notes[name] for name in ("intercept", "slope")
    )
    rows = tables.detected()
    for row in rows:
        row.probability = 1 / (1 + math.exp(-intercept - slope * row.score))
    expected = [(row.point_id, row.score, row.probability) for row in rows]
    assert_dataframe_matches(
        result_df, "point_id long, score double, probability double", expected
    )
    # The loss is strictly convex, so a zero gradient identifies its unique minimum.
    gradient = sum(
        (row.probability - row.label) * np.array([1, row.score])
        for row in filter_labelled(rows)
    )
    assert gradient + [intercept, slope] == pytest.approx([0, 0], abs=1e-8)


def test_training_quantile_threshold(spark, tables, out):
    training_scores = sorted(
        round(row.score, 9)
        for row in score_and_flag(tables.training, tables.trusted_basis())
    )
    threshold = training_scores[math.ceil(99 * len(training_scores) / 100) - 1]
    expected = [
        (
            batch_no,
            threshold,
            len(rows),
            sum(round(row.score, 9) >= threshold for row in rows),
        )
        for batch_no, rows in group_by_batch(tables.detected()).items()
    ]
    result_df = tuning.training_quantile_threshold(spark, tables.path, out_dir=out)
    assert_dataframe_matches(
        result_df,
        "batch_no long, threshold double, n_rows long, n_outliers long",
        expected,
        tolerance=0,
    )
    assert load_model(spark, out).notes == {"threshold": threshold}
