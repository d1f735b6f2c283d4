from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from offspan.llm import jobs, mixing, mixing_tables
from offspan.llm.mixing import plan_mixture
from offspan.llm.mixing_plan import SlotPlan, allocate_capped_targets, permute_indices
from tests.llm.corpora import assert_rows, words


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + index % 3 for index, name in enumerate(names)}
    targets = {}
    remaining = Fraction(sum(sizes.values()))
    for name in sorted(names, key=lambda name: Fraction(sizes[name], weights[name])):
        targets[name] = min(
            remaining * weights[name] / sum(weights.values()), 3 * sizes[name]
        )
        remaining -= targets[name]
        weights[name] = 0
    return targets


@pytest.fixture(scope="module")
def numbered_words(spark):
    """Return documents with globally unique words. Source b is too small for its weight."""
    sources = ["a"] * 30 + ["b"] * 3 + [None] * 17
    rows = [
        (n, " ".join(f"{n}.{i}" for i in range(n * 7 % 40)), source)
        for n, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_each_source_meets_its_target(spark, corpus):
    sizes = Counter()
    for doc in corpus.docs:
        sizes[doc.source] += len(words(doc.text))
    rows = jobs.source_mix_usage(spark, corpus.path).collect()
    expected = [
        (doc.doc_id, len(words(doc.text)), sizes[doc.source]) for doc in corpus.docs
    ]
    assert_rows(rows, "doc_id size source_size", expected)
    for source, target in expected_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 1
        epochs = target / max(sizes[source], 1)
        assert all(
            epochs // 1 * row.size
            <= row.taken
            <= -(-epochs // 1) * row.size
            <= 3 * row.size
            for row in source_rows
        )


def test_targets_are_met_with_over_100k_sources(spark):
    sizes = [1 + n % 7 * 3 for n in range(100_001)]
    columns = (
        "id AS doc_id",
        "repeat('w ', 1 + id % 7 * 3) AS text",
        "format_string('s%06d', id) AS source",
    )
    usage = (
        plan_mixture(spark.range(len(sizes)).selectExpr(*columns), [1, 2, 3])
        .usage()
        .toArrow()
        .sort_by("doc_id")
    )
    targets = allocate_capped_targets(
        sizes, [1 + n % 3 for n in range(len(sizes))], sum(sizes), 3
    )
    assert np.allclose(usage["target"], targets) and np.array_equal(
        usage["taken"], targets.astype(int)
    )


@pytest.mark.parametrize("n_held", [3, 2])
def test_block_and_document_word_counts_match_usage(
    numbered_words, monkeypatch, n_held
):
    monkeypatch.setattr(mixing, "MAX_HELD_SOURCES", n_held)
    monkeypatch.setattr(mixing_tables, "BUNDLE_SOURCES", 2)
    mixture = plan_mixture(
        numbered_words, {"a": 1, "b": 5, None: 2}, block_length=16, shard_blocks=8
    )
    usage_by_doc = Counter({row.doc_id: row.taken for row in mixture.usage().collect()})
    blocks = mixture.blocks().collect()
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert (
        Counter(int(word.split(".")[0]) for word in block_word_counts.elements())
        == usage_by_doc
    )
    assert (
        Counter(
            word for row in mixture.documents().collect() for word in words(row.text)
        )
        == block_word_counts
    )
    assert max(block_word_counts.values()) == 3
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(slot, 8) for slot in range(len(blocks))
    ]
    # Only the last block of an epoch can be partial, and these sources run for one, three and two epochs.
    assert sum(len(block.words) != 16 for block in blocks) <= 6


def test_mixture_depends_on_seed_but_not_partitioning(numbered_words):
    def collect_usage(docs, seed):
        return dict(
            plan_mixture(docs, [1], block_length=16, seed=seed)
            .usage()
            .select("doc_id", "taken")
            .collect()
        )

    assert (
        collect_usage(numbered_words.repartition(5), 0)
        == collect_usage(numbered_words.coalesce(1), 0)
        != collect_usage(numbered_words, 1)
    )


def test_duplicate_rows_are_spread_across_mixture_and_preserved(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_RUN", 7)
    rows = [(0, "the same again", "a")] * 100 + [
        (n, f"only once {n}", "a") for n in range(1, 201)
    ]
    mixture = plan_mixture(
        spark.createDataFrame(rows, "doc_id long, text string, source string"),
        [1],
        block_length=16,
    )
    duplicates = mixture.layout.where("key.row.doc_id = 0").collect()
    assert sorted(row["copy"] for row in duplicates) == list(range(100))
    assert {row.start // 100 for row in duplicates} == set(range(9))
    assert_rows(mixture.documents().collect(), "doc_id text source", rows)
    assert_rows(
        mixture.usage().collect(),
        "doc_id taken",
        [(doc_id, 3) for doc_id, _, _ in rows],
    )
    block_word_counts = Counter(
        word for block in mixture.blocks().collect() for word in block.words
    )
    assert block_word_counts == Counter(
        word for _, text, _ in rows for word in words(text)
    )


def test_shards_have_multinomial_variance_and_use_each_block_once_per_epoch():
    plan = SlotPlan(
        np.array([100_000, 10_000]), np.array([75_000, 25_000]), 1, 100, seed=0
    )
    slots = pa.Table.from_batches(
        shard for group in range(plan.n_groups) for shard in plan.shards(group)
    ).to_pandas()
    second_source_counts = slots.groupby("shard").source_no.sum()
    assert (
        second_source_counts.sum() == 25_000
        and second_source_counts.var() == pytest.approx(100 * 0.25 * 0.75, rel=0.3)
    )
    assert (
        len(slots) == 100_000
        and not slots.duplicated(["source_no", "epoch", "block"]).any()
    )


@pytest.mark.parametrize("count", [1, 2, 3, 4, 17, 1000])
def test_indices_are_permuted(count):
    permuted = permute_indices(
        np.arange(count + 1),
        np.full(count + 1, count),
        np.full(count + 1, 5, np.uint64),
    )
    assert sorted(permuted) == list(range(count + 1)) and permuted[-1] == count
    assert count < 1000 or abs(np.corrcoef(permuted, np.arange(count + 1))[0, 1]) < 0.1
