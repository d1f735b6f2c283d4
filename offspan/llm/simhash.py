"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from offspan import storage
from offspan.llm import ragged
from offspan.llm.components import connected_components
from offspan.llm.corpus import (
    KEY_FIELD,
    ascii_lower,
    row_key,
    temp_column_name,
    sanitize_text,
    extract_words,
)
from offspan.llm.expressions import indices, let
from offspan.llm.gray_index import build_hamming_edges


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``key`` and the 64-bit SimHash ``fingerprint`` of its text, as a long.

    A bit is set if it is set in more than half of the XXH64 hashes (seed 42) of the text's shingles, including
    duplicates. A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter
    text forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = indices(
            greatest(size(words) - shingle_words + 1, least(size(words), lit(1)))
        )
        return transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", F.slice(words, start + 1, shingle_words))
            ),
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": _majority_bits(batch["hashes"])}
            )

    hashes = let(extract_words(ascii_lower(sanitize_text())), hash_shingles).alias(
        "hashes"
    )
    return docs.select(row_key().alias("key"), hashes).mapInArrow(
        compute_fingerprints, f"{KEY_FIELD}, fingerprint long"
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    sizes = ragged.lengths(hash_lists)
    bit_counts = np.zeros((len(hash_lists), 8, 8))
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    for row_slice in ragged.slices_by_size(sizes + 256, 1 << 17):
        hash_bytes = (
            hash_lists[row_slice]
            .flatten()
            .to_numpy()
            .astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bin_offsets = ragged.row_indices(sizes[row_slice]) * 256
        for byte in range(8):
            counts = np.bincount(
                bin_offsets + hash_bytes[:, byte], minlength=len(sizes[row_slice]) * 256
            )
            bit_counts[row_slice, byte] = counts.reshape(-1, 256) @ byte_to_bits
    majority = 2 * bit_counts.reshape(-1, 64) > sizes[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    A group's id is its smallest ``doc_id``, and is null only if all of its ids are null. Texts with no words are
    grouped like any other text.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    grouped = fingerprints.join(representatives, "fingerprint")
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all columns. Duplicate rows are tie-broken arbitrarily."""
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    key_col = temp_column_name()
    keys_to_keep = representatives.filter("is_root").select(
        col("first.key").alias(key_col)
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "semi")
        .drop(key_col)
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and the group representative for each distinct fingerprint.

    Fingerprints are deduplicated before the neighbor search. All joins are between materialized tables, which
    lets Spark split partitions skewed by a hot fingerprint or group.
    """
    fingerprints = storage.materialize(
        compute_simhashes(docs, shingle_words), "simhashes"
    )
    nulls_last = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    with storage.temporary_table(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    ) as distinct:
        roots = connected_components(build_hamming_edges(distinct, max_distance)).toDF(
            "fingerprint", "root"
        )
        members = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        with (
            storage.temporary_table(members) as members,
            storage.temporary_table(
                members.groupBy("root").agg(F.min("first").alias("first"))
            ) as groups,
        ):
            representatives = members.drop("first").join(groups, "root")
            representatives = representatives.select(
                "fingerprint",
                "first",
                (col("root") == col("fingerprint")).alias("is_root"),
            )
            return fingerprints, storage.materialize(representatives, "simhash-groups")
