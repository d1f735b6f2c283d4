import re

from offspan import storage
from offspan.llm import jobs, licenses
from offspan.llm.license_templates import PHRASES, TEMPLATES
from offspan.llm.licenses import scan_licenses
from tests.llm.corpora import assert_rows, create_documents_df, lower, generate_text


def tokenize_license(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def notices(spark, texts):
    return [
        row.notices
        for row in scan_licenses(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def shuffle_bytes_written(plan):
    """Return the total shuffle bytes written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffle_bytes_written(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffle_bytes_written(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        shuffle_bytes_written(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_finds_all_exact_phrase_matches(spark, corpus):
    expected = []
    for doc in corpus.docs:
        tokens = tokenize_license(doc.text)
        matches = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in PHRASES.items()
            )
            for start in range(len(tokens))
            if tokens[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        expected.append(
            (doc.doc_id, len(tokens), len(matches), first_start, last_start, labels)
        )
    rows = jobs.license_report(spark, corpus.path).collect()
    assert_rows(
        rows, "doc_id n_words n_base first_word last_word base_labels", expected
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_scan_runs_entirely_in_jvm(spark, awkward_docs, monkeypatch):
    monkeypatch.setattr(storage, "materialize", lambda df, label: df)
    plan = (
        jobs.license_report(spark, awkward_docs.path)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "levenshtein" in plan and not re.search("Python|Arrow", plan)


def test_each_template_matches_itself(spark):
    texts = [
        f"{generate_text(1, 40)} {template.text.upper()}\n{generate_text(2, 40)}"
        for template in TEMPLATES
    ]
    expected = [
        [(40, 40 + len(tokenize_license(template.text)), template.label, 1.0)]
        for template in TEMPLATES
    ]
    assert notices(spark, texts) == expected


def test_alignment_shifts_from_insertions_and_deletions_yield_single_span(spark):
    edited_text = (
        "Redistribution and use in source code and binary forms, with or without any kind of modification, are\n"
        "permitted provided the following conditions are met"
    )
    assert notices(spark, [f"// {edited_text}: x"]) == [[(0, 24, "bsd", 19 / 24)]]


def test_edits_near_span_boundaries_penalize_only_edited_words(spark):
    # These license notice variants are synthetic.
    expected = {
        "Licensed under the Apache License 2.0": [(1, 7, "apache-2.0", 6 / 7)],
        "Licensed under CC BY-NC 3.0": [(1, 7, "cc-by-nc", 5 / 6)],
        "under a Creative Commons Attribution 3.0 Unported License": [
            (0, 9, "cc-by", 7 / 9)
        ],
        "Shared under the Creative Commons Attribution 4.0 International License": [
            (1, 10, "cc-by", 8 / 9)
        ],
        "under Apache License, Version 2.0": [(0, 6, "apache-2.0", 6 / 7)],
        "under the Apache License Version 2. All rights reserved": [
            (0, 6, "apache-2.0", 6 / 7),
            (6, 9, "reserved", 1),
        ],
    }
    assert notices(spark, list(expected)) == list(expected.values())


def test_rejects_candidates_that_fail_verification(spark):
    texts = [
        "Redistribution and use of cake, tea and biscuits in the office is fine if the following conditions are met",
        "Licensed under the Pirate License, Version 2.0",
        "a bridge under the MIT campus",
    ]
    assert notices(spark, texts) == [[], [], []]


def test_repeated_and_adjacent_notices_are_not_merged(spark):
    (detected_notices,) = notices(
        spark, ["Released under the MIT License. All rights reserved. " * 3000]
    )
    assert [notice.label for notice in detected_notices] == ["mit", "reserved"] * 3000


def test_texts_without_candidate_matches_are_not_shuffled(
    spark, settings, monkeypatch, out
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = ["All rights reserved", *(generate_text(seed, 1000) for seed in range(50))]
    docs_df = storage.write_table(create_documents_df(spark, texts), out)
    shuffle_bytes = []

    def spy_materialize(df, label, original=storage.materialize):
        df.collect()
        shuffle_bytes.append(
            shuffle_bytes_written(df._jdf.queryExecution().executedPlan())
        )
        return original(df, label)

    monkeypatch.setattr(storage, "materialize", spy_materialize)
    detected_notices = [row.notices for row in sorted(scan_licenses(docs_df).collect())]
    assert detected_notices == [[(0, 3, "reserved", 1.0)]] + [[]] * 50
    assert 0 < sum(shuffle_bytes) < sum(map(len, texts)) / 20


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_FILTER_CELLS", 1)
    assert (
        notices(spark, ["All rights reserved", "no notice here"] * 100)
        == [[(0, 3, "reserved", 1.0)], []] * 100
    )
