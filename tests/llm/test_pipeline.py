from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from offspan.llm import jobs
from offspan.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import Doc, assert_rows, words
from tests.llm.test_lines import expected_retained_lines
from tests.llm.test_mixing import expected_targets
from tests.llm.test_quality import expected_quality_metrics
from tests.llm.test_simhash import find_connected_components, find_near_pairs, simhash


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(words(row.text))
    return word_counts


def test_each_stage_processes_previous_stage_output(spark, stored_docs, out):
    docs = spark.read.parquet(f"{stored_docs.path}/documents.parquet")
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, stored_docs.path).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
        results.append(docs.collect())
    filtered, trimmed, deduplicated, mixed, encoded = results

    labels = dict(
        spark.read.parquet(f"{stored_docs.path}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    expected_ids = {
        doc.doc_id
        for doc in stored_docs.docs
        if labels.get(doc.doc_id) and not expected_quality_metrics(doc.text)[-1]
    }
    assert {row.doc_id for row in filtered} & labels.keys() == expected_ids

    texts = map(
        "\n".join,
        expected_retained_lines([Doc(row.doc_id, row.text) for row in filtered]),
    )
    assert_rows(
        trimmed,
        "doc_id text n_chars",
        [(row.doc_id, text, len(text)) for row, text in zip(filtered, texts)],
    )

    groups = find_connected_components(
        find_near_pairs(np.array([simhash(row.text) for row in trimmed], np.uint64), 2)
    )
    representatives = {
        min(trimmed[member][:2] for member in groups.get(row, {row}))
        for row in range(len(trimmed))
    }
    assert_rows(deduplicated, "doc_id text", representatives)

    word_counts = count_words_by_source(mixed)
    assert all(
        abs(word_counts[source] - target) <= 1
        for source, target in expected_targets(
            count_words_by_source(deduplicated)
        ).items()
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    expected = sorted((row.doc_id, tokenizer.encode(row.text).ids) for row in mixed)
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected
    assert sorted(corpus_pipeline.run(spark, stored_docs.path).collect()) == sorted(
        encoded
    )


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, awkward_docs):
    docs = spark.read.parquet(f"{awkward_docs.path}/documents.parquet")
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = stage(spark, docs, awkward_docs.path)
        assert result.dtypes == docs.dtypes
        assert {value for row in result.collect() for value in row[5:]} == {"extra"}
    assert len(encode(spark, docs, awkward_docs.path).collect()) == len(
        awkward_docs.docs
    )


def test_empty_corpus_returns_no_rows(spark, empty_docs):
    assert corpus_pipeline.run(spark, empty_docs.path).count() == 0
