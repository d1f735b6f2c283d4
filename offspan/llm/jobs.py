"""End-to-end jobs on the corpus tables. Each takes (spark, data_dir) and returns one row per document."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from offspan import storage
from offspan.llm.bpe import BpeCodec
from offspan.llm.context_mixing import code_lengths, fit_mixing_model
from offspan.llm.corpus import read_documents, read_labels
from offspan.llm.licenses import scan_licenses
from offspan.llm.lines import build_keep_bitmaps, with_kept_lines
from offspan.llm.mixing import plan_mixture
from offspan.llm.pii import fit_pii_model, with_pii_spans
from offspan.llm.pii_examples import generate_annotated_examples
from offspan.llm.quality import fit_quality_model, with_quality
from offspan.llm.simhash import near_duplicate_groups
from offspan.llm.token_files import read_token_files, write_token_files
from offspan.llm.unigram import fit_unigram_model, compute_unigram_scores
from offspan.llm.vocabulary import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)

# DuckDB equivalent of ``shared_line_report``.
SHARED_LINES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM numbered
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text. The checksums allow comparing two runs without transferring token ids or text."""
    return encode_with_checksums(read_documents(spark, data_dir)).drop("ids")


def encode_with_checksums(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each row's token ``ids``, token count, and SHA-256 of the comma-joined ids and of the decoded text."""
    codec = BpeCodec(
        docs.sparkSession, tokenizer_path or resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return codec.encode(docs, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and return every document's metrics and prediction."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_quality(
        docs, fit_quality_model(docs, read_labels(spark, data_dir))
    ).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a checksum of the ``certain`` spans."""

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    annotated = with_pii_spans(
        read_documents(spark, data_dir),
        fit_pii_model(generate_annotated_examples(spark)),
    )
    return annotated.withColumn(
        "certain", F.filter("pii", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and report line counts and a checksum of the kept text."""
    docs = read_documents(spark, data_dir)
    cleaned = with_kept_lines(docs, build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash, as 16 hex digits, and its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license labels per document, from exact phrases alone and with verified notices, plus the best score."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").cast("long").alias("first_word"),
        array_max("phrases.start").cast("long").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's start offset, token count and token id CRC-32."""
    output_path = out_dir or storage.new_scratch_path(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir),
        output_path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    tokenized = read_token_files(spark, output_path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2, 3 and report the number of words sampled per document."""
    return plan_mixture(read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a context-mixing model and a unigram baseline.

    Both models train on six sevenths of the documents, selected by a checksum of the id, plus those with a null id.
    """
    docs = read_documents(spark, data_dir).select(col("doc_id").cast("long"), "text")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_docs = docs.filter(~held_out)
    unigram_model = fit_unigram_model(train_docs)
    # Materialize so Spark can split join partitions skewed by duplicate rows, which it won't do against an aggregate.
    lengths = storage.materialize(
        code_lengths(docs, fit_mixing_model(train_docs)).dropDuplicates(["key"]),
        "code-lengths",
    )
    scores = (
        compute_unigram_scores(docs, unigram_model)
        .join(lengths, "key")
        .withColumn("doc_id", col("key.doc_id"))
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        col("log10_probability").alias("base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        "bits_per_byte",
    )
