"""Corpus table readers and column expressions shared by all text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id long, text_hash long>"
KEY_FIELD = f"key {KEY_TYPE}"

# A table with fewer files than cores is repartitioned only if its size per core is below this threshold.
MAX_REPARTITION_BYTES_PER_CORE = 8 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars.

    Text processing is CPU-intensive, so a small table that Spark would read in one task is repartitioned first.
    """
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if 0 < len(docs.inputFiles()) < n_cores:
        total_bytes = (
            spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
        )
        if total_bytes < n_cores * MAX_REPARTITION_BYTES_PER_CORE:
            return docs.repartition(n_cores, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which has a ``quality`` label of 0 or 1 for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sanitize_text(column_name: str = "text") -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def row_key() -> Column:
    """Build the join key used to attach results to their input rows.

    The key is a struct of ``doc_id`` and a text hash, so it matches null ids and distinguishes texts with the same id.
    """
    # Cast to the exact stored type so that joining with a materialized key needs no cast or extra shuffle.
    return F.struct("doc_id", xxhash64(sanitize_text())).cast(KEY_TYPE)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Iterable[str]
) -> DataFrame:
    """Compute a struct once and add the named fields as columns."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )
