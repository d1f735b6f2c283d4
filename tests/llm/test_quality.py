from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offspan.llm import jobs
from offspan.llm.calibration import platt_scale, sigmoid
from offspan.llm.corpus import read_documents, read_labels
from offspan.llm.quality import fit_quality_model, filter_by_quality, with_quality
from offspan.llm.text_measures import NgramHasher, TokenizedTexts
from tests.llm.corpora import assert_rows, create_documents_df, generate_text, words


def expected_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_and_rule_failures_are_rejected(spark, corpus):
    rows = jobs.quality_report(spark, corpus.path).collect()
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    assert_rows(
        rows,
        columns,
        [(doc.doc_id, *expected_quality_metrics(doc.text)) for doc in corpus.docs],
    )
    assert all(
        row.kept == (not row.base_failed and row.quality_probability >= 0.5)
        for row in rows
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, stored_docs):
    docs = read_documents(spark, stored_docs.path)
    labels = read_labels(spark, stored_docs.path)
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    scored_df = with_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    probabilities, true_labels = np.array(
        scored_df.select("quality_probability", "quality").collect()
    ).T
    assert np.mean((probabilities >= 0.5) == true_labels) >= 0.98
    assert np.mean((probabilities - true_labels) ** 2) < 0.02


@pytest.mark.parametrize(
    ("labels", "n_kept"), [([], 2), ([(0, 1)], 2), ([(0, 0), (1, 0)], 0)]
)
def test_model_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, n_kept):
    docs = create_documents_df(
        spark, [generate_text(1, 100), generate_text(2, 100), "too short"]
    )
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert filter_by_quality(docs, model).count() == n_kept


def test_features_are_l2_normalized_and_independent_of_batching():
    texts = ["a", "", generate_text(1, 50), "ab cd"]
    batched = NgramHasher().features(TokenizedTexts.split(pa.array(texts)))
    unbatched = [
        NgramHasher().features(TokenizedTexts.split(pa.array([text]))) for text in texts
    ]
    assert batched.positions.tolist() == [
        position for row in unbatched for position in row.positions
    ]
    assert [np.linalg.norm(row.values) for row in unbatched] == pytest.approx(
        [1, 0, 1, 1]
    )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    assert platt_scale(
        margins, rng.random(50_000) < sigmoid(3 * margins - 1)
    ) == pytest.approx((3, -1), abs=0.1)
