import random
import re
import struct
from collections import Counter
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import lit, unhex

from offspan.llm.corpus import read_documents
from offspan.llm.order_minhash import CHARACTER_UNITS, OrderMinHash
from tests.llm.corpora import assert_rows, generate_text


def spark_hash(*parts):
    """Reproduce Spark's multi-column xxhash64, where each value's hash seeds the next."""
    return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)


def fingerprint(sketch, text):
    units = [unit.encode() for unit in re.findall(sketch.units, text)]
    kmers = [
        spark_hash(*units[start : start + sketch.k])
        for start in range(max(len(units) - sketch.k + 1, 1))
    ]
    counts, occurrence_hashes = Counter(), []
    for kmer in kmers:
        occurrence_hashes.append(
            spark_hash(
                struct.pack("<Q", kmer >> 28 << 28),
                struct.pack("<i", counts[kmer >> 28]),
            )
            >> 28
        )
        counts[kmer >> 28] += 1
    components = []
    for index in range(sketch.n_components):
        offset = index * ((1 << 32) // sketch.n_components) << 4
        ranked = sorted(
            range(len(kmers)),
            key=lambda position: (occurrence_hashes[position] - offset) % (1 << 36),
        )
        selected = sorted((ranked * sketch.tuple_size)[: sketch.tuple_size])
        components.append(
            spark_hash(
                struct.pack("<i", index),
                *(struct.pack("<Q", kmers[i]) for i in selected),
            )
            >> 32
        )
    return "".join(f"{component:08x}" for component in components)


def compute_similarities(spark, sketch, pairs):
    pairs_df = spark.createDataFrame(pairs, "left string, right string")
    fingerprints_df = pairs_df.select(
        sketch.fingerprint("left").alias("left"),
        sketch.fingerprint("right").alias("right"),
    )
    return [
        similarity
        for (similarity,) in fingerprints_df.select(
            sketch.likeness("left", "right")
        ).collect()
    ]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(4, 3, 5, CHARACTER_UNITS)]
)
def test_fingerprints_match_reference_implementation(spark, awkward_docs, sketch):
    fingerprints_df = read_documents(spark, awkward_docs.path).select(
        "doc_id", sketch.fingerprint().alias("fingerprint")
    )
    expected = [
        (doc.doc_id, fingerprint(sketch, doc.text)) for doc in awkward_docs.docs
    ]
    assert_rows(fingerprints_df, "doc_id fingerprint", expected)


def test_similarity_decreases_with_edit_rate(spark):
    original = generate_text(0, 2000).split()

    def replace_words(edit_rate):
        rng = random.Random(0)
        return " ".join(
            f"new{index}" if rng.random() < edit_rate else word
            for index, word in enumerate(original)
        )

    pairs = [
        (" ".join(original), replace_words(edit_rate))
        for edit_rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    similarities = compute_similarities(spark, OrderMinHash(), pairs)
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first = generate_text(1, 1000)
    second = generate_text(2, 1000)
    pairs = [(f"{first} {second}", f"{second} {first}"), ("a b " * 500, "a b " * 1000)]
    swapped, doubled = compute_similarities(
        spark, OrderMinHash(n_components=256), pairs
    )
    assert swapped == pytest.approx(0.5**0.5, abs=0.1) and doubled < 0.85
    assert compute_similarities(spark, OrderMinHash(tuple_size=1), pairs)[0] > 0.95


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("broken"), lit("a\ufffd").alias("text")
    )
    actual, expected = df.select(
        OrderMinHash().fingerprint("broken"), OrderMinHash().fingerprint()
    ).first()
    assert actual == expected
