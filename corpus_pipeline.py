"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir). All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from offspan import storage
from offspan.llm.corpus import read_documents, read_labels
from offspan.llm.jobs import SOURCE_WEIGHTS, encode_with_checksums
from offspan.llm.lines import drop_shared_lines
from offspan.llm.mixing import plan_mixture
from offspan.llm.quality import fit_quality_model, filter_by_quality
from offspan.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those rejected by the rules or classifier. Labels are read from ``sf_dir``."""
    return filter_by_quality(
        docs,
        fit_quality_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last one. Rows left empty are kept."""
    return _refresh_char_count(drop_shared_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, linking SimHashes of 3-word shingles within Hamming distance 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents appear up to three times, truncated at block boundaries."""
    return _refresh_char_count(plan_mixture(docs, SOURCE_WEIGHTS).documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with checksums of the ids and of the decoded text."""
    return encode_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
