import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offspan.llm import bit_mixer, context_mixing, jobs, unigram
from offspan.llm.bit_mixer import (
    ContextConfig,
    CostTable,
    Mixer,
    aggregate_window_counts,
    merge_window_counts,
)
from offspan.llm.context_mixing import code_lengths, fit_mixing_model
from tests.llm.corpora import create_documents_df, lower, generate_text, words

CONTEXTS = ContextConfig()


def is_held_out(doc):
    return doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % 7 == 2


def tokenize_doc(doc):
    return [*words(lower(doc.text)), None]


def collect_model_counts(model):
    return merge_window_counts(
        context_mixing._decode_batches(model.counts.toArrow().to_batches())
    )


def predictors(model):
    return model.short_predictors.value + model.contexts.long_predictors(
        collect_model_counts(model)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(
        create_documents_df(
            spark, [generate_text(seed, 1000) for seed in range(100)]
        ).repartition(2),
        CONTEXTS,
    )


def test_unigram_scores_are_exact_for_broadcast_and_joined_words(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(unigram, "MAX_HEAD_WORDS", 200)
    counts = Counter(
        token
        for doc in corpus.docs
        if not is_held_out(doc)
        for token in tokenize_doc(doc)
    )
    total = counts.total()
    expected = [
        (
            (
                doc.doc_id,
                is_held_out(doc),
                len(tokenize_doc(doc)),
                sum(token in counts for token in tokenize_doc(doc)),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokenize_doc(doc)
            ),
        )
        for doc in corpus.docs
    ]
    rows = sorted(
        jobs.language_model_scores(spark, corpus.path).collect(),
        key=lambda row: str(row[:5]),
    )
    expected.sort(key=lambda row: str(row[0]))
    assert [row[:5] for row in rows] == [exact_fields for exact_fields, _ in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [score for _, score in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_unseen_text_compresses_better_than_noise(spark, model):
    text = generate_text(500, 1000)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    texts = [text, text.replace("a", "A"), shuffled, None, ""]
    rows = (
        code_lengths(create_documents_df(spark, texts), model).orderBy("key").collect()
    )
    assert rows[0].bits == rows[1].bits and rows[3].bits == rows[4].bits > 0
    assert rows[0].bits < 0.8 * 8 * len(zlib.compress(text.encode(), 9))
    assert rows[2].bits_per_byte > 2 * rows[0].bits_per_byte


def test_trained_mixer_outperforms_uniform_weights_and_individual_predictors(model):
    windows = CONTEXTS.windows(pa.array([generate_text(501, 3000)]))
    trained_cost = Mixer(predictors(model), model.parameters).costs(windows).sum()
    baseline_mixer = Mixer(predictors(model))
    assert trained_cost < baseline_mixer.costs(windows).sum()
    for one_hot in np.eye(len(CONTEXTS.orders)):
        baseline_mixer.weights[:] = one_hot[:, None]
        assert trained_cost < baseline_mixer.costs(windows).sum()


def test_next_byte_probabilities_sum_to_one(model):
    mixer = Mixer(predictors(model), model.parameters)
    for window in CONTEXTS.windows(pa.array(["aner thin ?!"])):
        continuations = np.arange(256, dtype=np.uint64) << 56 | window & np.uint64(
            (1 << 56) - 1
        )
        assert np.exp2(-mixer.costs(continuations)).sum() == pytest.approx(1, abs=1e-4)


def test_cost_caching_and_window_aggregation_preserve_results(model, monkeypatch):
    monkeypatch.setattr(bit_mixer, "MAX_HELD_WINDOWS", 2500)
    batches = [
        CONTEXTS.windows(pa.array([generate_text(seed, 300)])) for seed in range(5)
    ]
    mixer = Mixer(predictors(model), model.parameters)
    cost_table = CostTable(
        batches[0], context_mixing._fixed_point_costs(mixer, batches[0])
    )
    for batch in batches:
        costs, cache_misses = cost_table.look_up(batch)
        costs[cache_misses] += context_mixing._fixed_point_costs(
            mixer, batch[cache_misses]
        )
        assert len(cache_misses) < len(batch) and np.array_equal(
            costs, context_mixing._fixed_point_costs(mixer, batch)
        )
    merged = [
        windows.repeat(counts) for windows, counts in aggregate_window_counts(batches)
    ]
    assert 1 < len(merged) < len(batches) and sorted(np.concatenate(merged)) == sorted(
        np.concatenate(batches)
    )


def test_bit_counts_match_brute_force(spark, monkeypatch):
    def iter_context_bits(texts, order):
        for text in texts:
            padded = b"\xfe" * order + lower(text).encode() + b"\xff"
            for offset in range(order, len(padded)):
                bits = f"{padded[offset]:08b}"
                yield from (
                    ((padded[offset - order : offset], bits[:depth]), bits[depth])
                    for depth in range(8)
                )

    monkeypatch.setattr(context_mixing, "BUCKET_WINDOWS", 100)
    texts = [generate_text(1, 50), "", "😀", generate_text(1, 50)]
    fitted_model = fit_mixing_model(
        create_documents_df(spark, texts).repartition(3), CONTEXTS
    )
    assert fitted_model.n_buckets > 1 and collect_model_counts(fitted_model)[
        1
    ].sum() == sum(len(text.encode()) + 1 for text in texts)
    query_texts = [*texts, generate_text(2, 50)]
    for order, predictor in zip(CONTEXTS.orders, predictors(fitted_model), strict=True):
        counts = Counter(iter_context_bits(texts, order))
        log_odds = [
            math.log((counts[context, "1"] + 0.2) / (counts[context, "0"] + 0.2))
            for context, _ in iter_context_bits(query_texts, order)
        ]
        assert predictor.odds(
            CONTEXTS.windows(pa.array(query_texts))
        ).T.ravel() == pytest.approx(log_odds, abs=1e-5)


def test_unseen_contexts_do_not_use_counts_from_other_contexts(spark):
    # Synthetic data: train on random letters and score random digits.
    rng = random.Random(0)
    letter_texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)) for _ in range(10)
    ]
    fitted_model = fit_mixing_model(create_documents_df(spark, letter_texts))
    digit_texts = ["0" + "".join(rng.sample("0123456789" * 20, 200)) for _ in range(5)]
    bits = [
        row.bits
        for row in code_lengths(
            create_documents_df(spark, digit_texts), fitted_model
        ).collect()
    ]
    assert bits == pytest.approx([bits[0]] * 5)


@pytest.mark.parametrize("n_broadcast", [0, 2000])
def test_broadcast_and_joined_window_costs_match_full_model(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(context_mixing, "BUCKET_WINDOWS", 5000)
    monkeypatch.setattr(context_mixing, "LANE_WINDOWS", 500)
    monkeypatch.setattr(context_mixing, "MAX_HEAD_WINDOWS", n_broadcast)
    fitted_model = fit_mixing_model(
        create_documents_df(spark, [generate_text(seed, 500) for seed in range(10)])
    )
    texts = [generate_text(1, 500), generate_text(77, 500), "😀 unseen", ""]
    mixer = Mixer(predictors(fitted_model), fitted_model.parameters)
    expected = [
        mixer.costs(CONTEXTS.windows(pa.array([text]))).sum(dtype=float)
        for text in texts
    ]
    rows = code_lengths(
        create_documents_df(spark, texts).repartition(3), fitted_model
    ).collect()
    assert fitted_model.n_buckets > 1 and [
        row.bits for row in sorted(rows)
    ] == pytest.approx(expected)


def test_scoring_avoids_row_explosion_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "BUCKET_WINDOWS", 1000)
    monkeypatch.setattr(context_mixing, "MAX_HEAD_WINDOWS", 0)
    texts = [generate_text(seed, 50) for seed in range(200)]
    docs_df = create_documents_df(spark, texts).repartition(2)
    fitted_model = fit_mixing_model(docs_df)
    intermediate_dfs = []

    def spy_map_in_arrow(*args, original=type(docs_df).mapInArrow):
        intermediate_dfs.append(original(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    assert fitted_model.n_buckets > 10 and code_lengths(
        docs_df, fitted_model
    ).count() == len(texts)
    assert max(df.count() for df in intermediate_dfs) < 3 * len(texts)


def test_costs_are_aggregated_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(context_mixing, "_PRICED_WINDOWS", 25)
    monkeypatch.setattr(context_mixing, "_HELD_SUMS", 40)
    rng = np.random.default_rng(0)
    row_ids = rng.integers(100, size=(50, 10), dtype=np.uint64)
    costs = rng.integers(1, 1 << 30, size=(50, 10))
    chunks = list(
        context_mixing._sum_costs_by_row(
            context_mixing._coalesce_blocks(zip(row_ids, costs))
        )
    )
    assert len(chunks) > 1 and all(
        len(set(chunk_row_ids)) == len(chunk_row_ids) < 40 + 30
        for chunk_row_ids, _ in chunks
    )
    totals = sum(
        np.bincount(chunk_row_ids.view(np.int64), partial_sums, 100)
        for chunk_row_ids, partial_sums in chunks
    )
    assert np.array_equal(
        totals, np.bincount(row_ids.ravel().view(np.int64), costs.ravel(), 100)
    )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    untrained_model = fit_mixing_model(create_documents_df(spark, []), CONTEXTS)
    assert code_lengths(
        create_documents_df(spark, ["any text"]), untrained_model
    ).first().bits_per_byte == pytest.approx(8)
