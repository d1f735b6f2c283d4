import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from offspan.llm import jobs
from offspan.llm.lines import drop_shared_lines, build_keep_bitmaps
from tests.llm.corpora import Doc, assert_rows, create_documents_df, lower


def expected_retained_lines(docs, min_length=20, min_documents=3):
    def normalize_line(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in doc.text.split("\n"):
            if doc.doc_id is not None and len(normalize_line(line)) >= min_length:
                doc_ids_by_line[normalize_line(line)].add(doc.doc_id)

    def should_keep(doc, line):
        doc_ids = doc_ids_by_line[normalize_line(line)]
        return (
            doc.doc_id is None
            or len(doc_ids) < min_documents
            or doc.doc_id == max(doc_ids)
        )

    return [
        [line for line in doc.text.split("\n") if should_keep(doc, line)]
        for doc in docs
    ]


def test_shared_line_report_matches_brute_force_and_reference_sql(spark, corpus):
    expected = []
    for doc, retained_lines in zip(corpus.docs, expected_retained_lines(corpus.docs)):
        n_lines = doc.text.count("\n") + 1
        digest = hashlib.sha256("\n".join(retained_lines).encode()).hexdigest()
        expected.append((doc.doc_id, n_lines, n_lines - len(retained_lines), digest))
    rows = jobs.shared_line_report(spark, corpus.path).collect()
    columns = "doc_id n_lines n_dropped kept_sha256"
    assert_rows(rows, columns, expected)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus.path}/documents.parquet").create_view(
            "documents"
        )
        assert_rows(rows, columns, connection.sql(jobs.SHARED_LINES_SQL).fetchall())


@pytest.mark.parametrize(
    ("n_ranges", "batch_rows", "min_documents"), [(40, 2, 3), (3, 1, 2), (23, 7, 5)]
)
def test_deduplicates_across_partition_and_batch_boundaries(
    spark, settings, n_ranges, batch_rows, min_documents
):
    settings(
        {
            "spark.sql.shuffle.partitions": str(n_ranges),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
    )
    rng = random.Random(n_ranges)
    texts = [
        "\n".join(rng.choices(["hot"] * 20 + list(map(str, range(50))), k=5))
        for _ in range(40)
    ]
    retained_lines = expected_retained_lines(
        [Doc(*row) for row in enumerate(texts)], 1, min_documents
    )
    deduplicated_df = drop_shared_lines(
        create_documents_df(spark, texts), 1, min_documents
    )
    assert_rows(
        deduplicated_df, "doc_id text", enumerate(map("\n".join, retained_lines))
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    shared_text = "a line that three documents share\n" * 1000
    bitmaps_df = build_keep_bitmaps(
        create_documents_df(spark, [f"own\n{shared_text}own", shared_text, shared_text])
    )
    assert {row.key.doc_id: row.flips for row in bitmaps_df.collect()} == {
        0: [1, 1001],
        1: [0, 1000],
    }
