import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offspan import (
    Dense,
    Deterministic,
    Distributed,
    Global,
    Model,
    Randomized,
    Shape,
    Sparse,
    Threshold,
    detect,
    fit,
)
from offspan.functions import kernels
from offspan.model import Moments
from offspan.operators.moments import MAX_GRAM_WIDTH
from offspan.operators.updates import fold_batches
from tests.support.brute_force import decompose, score, l2_normalize
from tests.support.worked_example import (
    MONITORED_VECTORS,
    PROBE_VECTOR,
    PROBE_SCORE_AFTER_FEEDBACK,
    TRAINING_VECTORS,
    create_features_df,
)

LAYOUT = Dense(5)
SHAPE = Shape(9, rank=2, sketch_size=4)

parametrize_rules = pytest.mark.parametrize(
    "rule",
    [Deterministic(), Randomized(), Distributed(), Global()],
    ids=lambda rule: rule.name,
)


@st.composite
def unit_batches(draw):
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    sizes = draw(st.lists(st.integers(2, 12), min_size=1, max_size=5))
    return [
        kernels.unit_length(rng.normal(size=(size, SHAPE.width)) * np.arange(1, 10))
        for size in sizes
    ]


def fit_batches(batches, rule):
    *_, (_, model) = fold_batches(
        Model.untrained(SHAPE), enumerate(map(Moments.of, batches)), rule
    )
    return model


def probe_score(model):
    return score(l2_normalize(PROBE_VECTOR), model.basis)


@pytest.mark.parametrize(
    ("width", "rank", "sketch_size"),
    [
        (5, 1, 2),
        (9, 1, 3),
        (10, 2, 3),
        (15, 3, 3),
        (16, 3, 4),
        (20, 4, 4),
        (25, 5, 5),
        (64, 8, 8),
        (100, 10, 10),
    ],
)
def test_default_shape_is_derived_from_width(width, rank, sketch_size):
    assert Shape.for_width(width) == Shape(width, rank, sketch_size)


@pytest.mark.parametrize("arguments", [(4,), (25, 0), (25, 6, 5), (25, 5, 26)])
def test_rejects_invalid_shapes(arguments):
    with pytest.raises(ValueError, match="rank <= sketch_size"):
        Shape.for_width(*arguments)


def test_shrinkage_zeroes_weight_of_smallest_eigenvalue(spark):
    model = fit(
        create_features_df(spark, TRAINING_VECTORS), LAYOUT, rule=Deterministic()
    )
    assert (model.eigenvalues.tolist(), model.weights.tolist(), model.n_rows) == (
        [3, 2],
        [1, 0],
        6,
    )
    assert model.basis.tolist() == [PROBE_VECTOR]


@parametrize_rules
def test_only_sketch_rules_lose_earlier_components(spark, rule):
    model = fit(create_features_df(spark, TRAINING_VECTORS), LAYOUT, rule=rule)
    model = rule.update(model, create_features_df(spark, [[0, 0, 0, 1, 0]] * 2), LAYOUT)
    assert probe_score(model) == pytest.approx(
        0 if rule.name == "global" else 1, abs=1e-12
    )


@parametrize_rules
def test_only_distributed_rule_skips_single_row_batch(spark, rule):
    model = fit(create_features_df(spark, TRAINING_VECTORS), LAYOUT, rule=rule)
    assert rule.update(model, create_features_df(spark, []), LAYOUT) is model
    model = rule.update(model, create_features_df(spark, [[4, 3, 0, 0, 0]]), LAYOUT)
    assert probe_score(model) == pytest.approx(
        0 if rule.name == "distributed" else 0.316228, abs=1e-6
    )


@parametrize_rules
def test_inlier_feedback_updates_model(spark, rule):
    model = fit(create_features_df(spark, TRAINING_VECTORS), LAYOUT, rule=rule)
    flagged = detect(
        create_features_df(spark, MONITORED_VECTORS), model, LAYOUT, Threshold(0.333)
    )
    model = rule.update(model, flagged.filter("NOT is_outlier"), LAYOUT)
    assert probe_score(model) == pytest.approx(PROBE_SCORE_AFTER_FEEDBACK, abs=1e-6)


@parametrize_rules
def test_rank_deficient_input_yields_smaller_basis_without_shrinkage(rule):
    model = fit_batches([np.eye(9)[[0, 0, 0]]], rule)
    np.testing.assert_allclose(model.weights, [3])
    assert model.basis.shape == (1, 9)


@settings(deadline=None)
@given(unit_batches())
def test_sketch_rules_produce_same_sketch(batches):
    for rule in Randomized(seed=3), Distributed():
        np.testing.assert_allclose(
            fit_batches(batches, rule).sketch,
            fit_batches(batches, Deterministic()).sketch,
            atol=1e-9,
        )


@settings(deadline=None)
@given(unit_batches())
def test_sketch_underestimates_by_at_most_row_count_over_sketch_size(batches):
    rows = np.vstack(batches)
    errors = np.linalg.eigvalsh(
        rows.T @ rows - fit_batches(batches, Deterministic()).sketch
    )
    assert (
        -1e-9 <= errors.min() and errors.max() <= len(rows) / SHAPE.sketch_size + 1e-9
    )


@settings(deadline=None)
@given(unit_batches())
def test_global_rule_is_independent_of_batch_boundaries(batches):
    rows = np.vstack(batches)
    np.testing.assert_allclose(
        fit_batches(batches, Global()).sketch, rows.T @ rows, atol=1e-9
    )


@pytest.mark.parametrize("layout", [Sparse(100), Dense(5000)])
def test_full_rank_fit_rejects_sparse_or_wide_input_without_fallback(spark, layout):
    with pytest.raises(ValueError, match="sketch rule"):
        fit(create_features_df(spark, []), layout)


@pytest.mark.parametrize(
    "rule",
    [Deterministic(), Distributed(), Randomized(probes=8, tolerance=1e-8)],
    ids=str,
)
@pytest.mark.parametrize("width", [MAX_GRAM_WIDTH, MAX_GRAM_WIDTH + 1])
def test_sketch_rules_match_reference_at_and_above_max_gram_width(spark, rule, width):
    vectors = np.zeros((100, width))
    vectors[:, :30] = np.random.default_rng(1).normal(size=(100, 30))
    eigenvalues, eigenvectors = decompose(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 4
    )
    model = fit(
        create_features_df(spark, vectors).coalesce(1), Dense(width), 4, 4, rule
    )
    np.testing.assert_allclose(model.weights, eigenvalues - eigenvalues[-1], atol=1e-8)
    np.testing.assert_allclose(model.basis, eigenvectors, atol=1e-6)


@pytest.mark.parametrize(
    ("width", "rule"),
    [
        (25, Deterministic()),
        (25, Randomized(probes=10)),
        (25, Distributed()),
        (25, Global()),
        (2500, Randomized()),
    ],
)
def test_detects_exactly_the_injected_outliers(spark, width, rule):
    rng = np.random.default_rng(42)
    basis = np.linalg.qr(rng.normal(size=(width, 5))).Q.T
    inliers = rng.normal(size=(500, 5)) @ basis + rng.normal(
        size=(500, width)
    ) * 0.05 / np.sqrt(width)
    model = fit(
        create_features_df(spark, inliers[:200]), Dense(width), rank=5, rule=rule
    )
    monitored = create_features_df(
        spark, [*rng.normal(size=(20, width)), *inliers[200:]]
    )
    outliers = (
        detect(monitored, model, Dense(width), Threshold(0.333))
        .filter("is_outlier")
        .select("id")
        .collect()
    )
    assert sorted(row.id for row in outliers) == list(range(1, 21))
