"""Detect and redact PII by generating candidate spans and classifying them with boosted trees.

The trees are compiled to SQL, so detection and redaction run as row-level built-in expressions, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from offspan.llm.boosting import BoostedTrees
from offspan.llm.calibration import Calibration, platt_scale, sigmoid
from offspan.llm.corpus import temp_column_name, sanitize_text
from offspan.llm.expressions import let, prefix_scan
from offspan.llm.pii_candidates import PII_KINDS, find_candidates


@dataclass(frozen=True)
class PiiModel:
    """A boosted tree classifier, its calibration, and a probability threshold for each kind in ``PII_KINDS``."""

    forest: BoostedTrees
    calibration: Calibration
    thresholds: tuple[float, ...]


def fit_pii_model(
    examples: DataFrame, max_candidates: int = 200_000, min_precision: float = 0.98
) -> PiiModel:
    """Train a PII model on texts annotated with ground-truth ``spans`` (structs of kind, start and end).

    A candidate is positive if it exactly matches an annotated span. Candidates are labelled and counted by feature
    vector in Spark, and at most ``max_candidates`` aggregated rows are sampled by hash for fitting. A quarter of the
    texts is held out to calibrate the margins and select each kind's threshold: the lowest value of at least 0.5
    that achieves ``min_precision``. Raises ValueError if there are no candidates other than ``certain`` ones.
    """
    held_out = pmod(xxhash64(sanitize_text()), lit(4)) == 0
    candidates = examples.select(
        "spans", held_out.alias("held_out"), inline(find_candidates(sanitize_text()))
    )
    candidate_span = struct(
        lit(list(PII_KINDS))[col("kind_no")].alias("kind"), "start", "end"
    )
    label = coalesce(array_contains("spans", candidate_span), lit(False)).alias(
        "is_true"
    )
    candidate_counts = (
        candidates.filter("NOT certain")
        .groupBy("features", "kind_no", label, "held_out")
        .count()
    )
    rows = (
        candidate_counts.orderBy(xxhash64(*candidate_counts.columns))
        .limit(max_candidates)
        .collect()
    )
    if not rows:
        raise ValueError("The examples hold no candidate to learn from")
    features, kinds, labels, holdout_mask, counts = map(np.array, zip(*rows))

    forest = BoostedTrees.fit(
        features[~holdout_mask], labels[~holdout_mask], counts[~holdout_mask]
    )
    margins, labels, counts = (
        forest.margins(features[holdout_mask]),
        labels[holdout_mask],
        counts[holdout_mask],
    )
    calibration = platt_scale(margins, labels, counts)
    probabilities = sigmoid(calibration.slope * margins + calibration.intercept)
    kind_masks = kinds[holdout_mask] == np.arange(len(PII_KINDS))[:, None]
    thresholds = [
        _select_threshold(
            probabilities[mask], labels[mask], counts[mask], min_precision
        )
        for mask in kind_masks
    ]
    return PiiModel(forest, calibration, tuple(thresholds))


def _select_threshold(
    probabilities: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    min_precision: float,
) -> float:
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]:
        predicted_positive = probabilities >= threshold
        if (
            counts[predicted_positive & labels].sum()
            >= min_precision * counts[predicted_positive].sum()
        ):
            return threshold
    return 1.0


def with_pii_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii``: structs of kind, start, end, certain and probability, sorted by start and then ``PII_KINDS`` order.

    Offsets are in code points, zero-based and end-exclusive. Well-formed email addresses, IPv4 addresses, card numbers
    and international phone numbers are marked ``certain`` and included even if they overlap. Any other span is included
    if it meets its threshold and is not nested in another. Null and empty texts have no spans.
    """
    candidates_col = temp_column_name()
    margins = expr(
        f"transform({candidates_col}, candidate -> {model.forest.sql('candidate.features')})"
    )

    def score_candidate(candidate: Column, margin: Column) -> Column:
        calibrated_probability = 1 / (
            1 + exp(-(model.calibration.slope * margin + model.calibration.intercept))
        )
        probability = when(candidate["certain"], 1.0).otherwise(calibrated_probability)
        return candidate.dropFields("features").withField("probability", probability)

    def meets_threshold(span: Column) -> Column:
        return span["probability"] >= lit(list(model.thresholds))[span["kind_no"]]

    def with_kind_name(span: Column) -> Column:
        fields = [
            span[name].alias(name)
            for name in ("start", "end", "certain", "probability")
        ]
        return struct(lit(list(PII_KINDS))[span["kind_no"]].alias("kind"), *fields)

    accepted_spans = F.filter(
        zip_with(candidates_col, margins, score_candidate), meets_threshold
    )
    spans = transform(sort_array(_drop_nested_spans(accepted_spans)), with_kind_name)
    return (
        docs.withColumn(candidates_col, find_candidates(sanitize_text()))
        .withColumn("pii", spans)
        .drop(candidates_col)
    )


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
            span.alias("span"),
        )

    def keep_outermost(ordered: Column) -> Column:
        return let(
            _running_max_end(ordered),
            lambda max_ends: F.filter(
                ordered, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            ),
        )

    return let(sort_array(transform(spans, with_sort_key))["span"], keep_outermost)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(lit([0]), spans["end"]), greatest)


def redact_spans(text: str = "text", spans: str = "pii") -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``<email>``. Overlapping spans use the first span's kind."""

    def redact(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("<"), span["kind"], lit(">"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        trailing_text = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    redacted = let(
        split(sanitize_text(text), ""),
        lambda chars: let(
            _running_max_end(col(spans)), lambda ends: redact(chars, ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(sanitize_text(text))
