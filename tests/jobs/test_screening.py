from datetime import timedelta
from types import SimpleNamespace

from offspan.plans import screening
from tests.support.brute_force import (
    Sketch,
    run_adaptive_detector,
    decompose,
    flag_fraction,
    group_by,
    is_sound,
    score_and_flag,
    stack_unit_vectors,
    l2_normalize,
)
from tests.support.compare import assert_dataframe_matches

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def test_embedding_outliers(spark, tables):
    rows = [
        SimpleNamespace(id=row.vec_id, y=l2_normalize(row.embedding))
        for row in tables.read("embeddings")
        if is_sound(row.embedding, 64)
    ]
    expected = [
        (row.id, row.score, row.is_outlier)
        for row in score_and_flag(
            rows, decompose(stack_unit_vectors(rows, 64), 8)[1], 0.97
        )
    ]
    assert_dataframe_matches(
        screening.embedding_outliers(spark, tables.path),
        "vec_id long, score double, is_outlier boolean",
        expected,
    )


def scored_order_lines(tables):
    rows = []
    for row in tables.read("lineitem"):
        raw_features = [
            row.l_quantity,
            row.l_extendedprice,
            row.l_discount,
            row.l_tax,
            row.l_linenumber,
        ]
        if is_sound(raw_features, 5):
            row.features = [
                value / scale
                for value, scale in zip(raw_features, (50, 105000, 0.1, 0.08, 7))
            ]
            row.id, row.y = (
                *row.features,
                row.l_orderkey is not None,
                row.l_orderkey or 0,
            ), l2_normalize(row.features)
            rows.append(row)
    return score_and_flag(rows, decompose(stack_unit_vectors(rows, 5), 1)[1], 0.7)


def test_fraction_split_unkeyed(spark, tables):
    flagged = flag_fraction(scored_order_lines(tables), 0.333)
    expected = [
        (row.l_orderkey, row.l_linenumber, row.score, row.is_outlier) for row in flagged
    ]
    schema = "l_orderkey long, l_linenumber int, score double, is_outlier boolean"
    assert_dataframe_matches(
        screening.fraction_split_unkeyed(spark, tables.path), schema, expected
    )


def test_lineitem_outliers(spark, tables):
    expected = [
        (row.l_orderkey, row.l_linenumber, row.score)
        for row in scored_order_lines(tables)
        if row.is_outlier
    ]
    assert_dataframe_matches(
        screening.lineitem_outliers(spark, tables.path),
        "l_orderkey long, l_linenumber int, score double",
        expected,
    )


def test_event_activity_outliers(spark, tables):
    events = [
        row
        for row in tables.read("events")
        if None not in (row.user_id, row.ts) and row.event_type in EVENT_TYPES
    ]
    daily_activity = [
        SimpleNamespace(
            id=(user_id, date),
            week=date - timedelta(days=date.weekday()),
            y=l2_normalize(
                [
                    sum(event.event_type == event_type for event in user_events)
                    for event_type in EVENT_TYPES
                ]
            ),
        )
        for (user_id, date), user_events in group_by(
            events, lambda row: (row.user_id, row.ts.date())
        ).items()
    ]
    first_week = min(day.week for day in daily_activity)
    for day in daily_activity:
        day.feed = "train" if day.week == first_week else "monitor"
    expected = [
        (*row.id, row.score, row.is_outlier)
        for row in run_adaptive_detector(
            daily_activity, lambda day: day.week, Sketch(5, 1, 2), fraction=0.333
        )
    ]
    schema = "user_id long, activity_date date, score double, is_outlier boolean"
    assert_dataframe_matches(
        screening.event_activity_outliers(spark, tables.path), schema, expected
    )
