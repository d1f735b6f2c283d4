import math

import pytest
from pyspark.sql.functions import col, lit

from offspan import (
    Dense,
    Fraction,
    Model,
    Shape,
    Threshold,
    UntrainedModelError,
    detect,
    fit,
    with_score,
)
from offspan.operators.split import rank_by_score
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.worked_example import (
    MONITORED_VECTORS,
    EXPECTED_SCORES,
    TRAINING_VECTORS,
    create_features_df,
)

LAYOUT = Dense(5)


@pytest.fixture(scope="module")
def model(spark):
    return fit(create_features_df(spark, TRAINING_VECTORS), LAYOUT)


@pytest.fixture(scope="module")
def monitored(spark):
    return create_features_df(spark, MONITORED_VECTORS).withColumn("batch_no", lit(1))


def test_scores_and_ranks(model, monitored):
    ranked = rank_by_score(with_score(monitored, model, LAYOUT), "batch_no", ["id"])
    assert_rows_equal(
        collect_rows(ranked.select("id", "score", "score_rank")),
        zip(range(1, 7), EXPECTED_SCORES, [0, 3, 4, 5, 1, 2]),
    )


@pytest.mark.parametrize("batch", [None, "batch_no"])
@pytest.mark.parametrize(
    ("split", "outliers"),
    [
        (Threshold(0.333), {2, 3, 4}),
        (Threshold(1), {4}),
        (Threshold(0), {1, 2, 3, 4, 5, 6}),
        (Fraction(0.333), {3, 4}),
        (Fraction(0.8), {2, 3, 4, 5, 6}),
        (Fraction(0), set()),
        (Fraction(1), {1, 2, 3, 4, 5, 6}),
    ],
    ids=str,
)
def test_splits_flag_expected_outliers(model, monitored, split, outliers, batch):
    flagged = detect(monitored, model, LAYOUT, split, ["id"], batch).collect()
    assert {row.id: row.is_outlier for row in flagged} == {
        row_id: row_id in outliers for row_id in range(1, 7)
    }


def test_quota_truncates_floating_point_product(spark):
    assert spark.range(1).select(Fraction(0.9).quota(lit(10))).first()[0] == 0


@pytest.mark.parametrize(
    ("split", "value"),
    [
        (Threshold, -0.1),
        (Threshold, math.nan),
        (Fraction, -0.1),
        (Fraction, 1.1),
        (Fraction, math.nan),
    ],
)
def test_rejects_out_of_range_values(split, value):
    with pytest.raises(ValueError, match="must"):
        split(value)


@pytest.mark.parametrize(
    ("fraction", "outliers"), [(0.8, "23456"), (0, ""), (1, "123456")]
)
def test_fraction_breaks_ties_by_string_id(model, monitored, fraction, outliers):
    string_id_df = monitored.withColumn("id", col("id").cast("string"))
    flagged = detect(string_id_df, model, LAYOUT, Fraction(fraction), ["id"]).collect()
    assert {row.id: row.is_outlier for row in flagged} == {
        row_id: row_id in outliers for row_id in "123456"
    }


def test_fraction_is_exact_on_duplicate_rows_without_id(spark, model):
    rows = [
        (day, [4.0 * scale, 3.0 * scale, 0.0, 0.0, 0.0])
        for day in (1, 2)
        for scale in (1, 2) * 4 * day
    ]
    df = spark.createDataFrame(rows, ["day", "features"])
    flagged = detect(df, model, LAYOUT, Fraction(0.25), batch="day").collect()
    assert len(flagged) == len(rows)
    assert (
        sorted((row.day, row.features[0]) for row in flagged if row.is_outlier)
        == [(1, 8)] * 2 + [(2, 8)] * 4
    )


def test_detect_requires_trained_model_with_matching_width(model, monitored):
    with pytest.raises(UntrainedModelError, match="no training rows"):
        detect(monitored, Model.untrained(Shape.for_width(5)), LAYOUT, Threshold(0.5))
    with pytest.raises(ValueError, match="width 5, not 6"):
        detect(monitored, model, Dense(6), Threshold(0.5))
