import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from offspan.llm import components, gray_index, jobs
from offspan.llm.components import connected_components
from offspan.llm.corpus import read_documents
from offspan.llm.gray_index import PageTree, gray_rank, build_hamming_edges
from offspan.llm.simhash import drop_near_duplicates
from tests.llm.corpora import assert_rows, lower, words


def simhash(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance):
    bits = fingerprints.view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    ).tolist()


def find_connected_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    groups = {}
    for left, right in edges:
        if right not in groups.get(left, ()):
            merged = groups.get(left, {left}) | groups.get(right, {right})
            groups |= dict.fromkeys(merged, merged)
    return groups


def generate_clustered_fingerprints(count):
    """Generate fingerprints by random walks that flip a few bits per step, a third of them in one dense cluster."""
    rng = random.Random(0)
    fingerprints = [0]
    while len(fingerprints) < count:
        start = rng.choice(
            [rng.getrandbits(64), rng.getrandbits(13) << 20, rng.choice(fingerprints)]
        )
        fingerprints.append(
            start ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def test_fingerprints_and_groups_match_reference(spark, corpus):
    fingerprints = [simhash(doc.text) for doc in corpus.docs]
    groups = find_connected_components(
        find_near_pairs(np.array(fingerprints, np.uint64), 2)
    )
    expected = []
    for index, doc in enumerate(corpus.docs):
        ids = {corpus.docs[member].doc_id for member in groups.get(index, {index})} - {
            None
        }
        expected.append(
            (doc.doc_id, f"{fingerprints[index]:016x}", min(ids, default=None))
        )
    assert_rows(
        jobs.simhash_groups(spark, corpus.path),
        "doc_id fingerprint component_id",
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, awkward_docs):
    docs = awkward_docs.docs
    groups = find_connected_components(
        find_near_pairs(np.array([simhash(doc.text) for doc in docs], np.uint64), 2)
    )
    distinct_groups = {
        frozenset(groups.get(index, {index})) for index in range(len(docs))
    }
    expected = [
        (min({docs[index].doc_id for index in group} - {None}, default=None),)
        for group in distinct_groups
    ]
    input_df = read_documents(spark, awkward_docs.path)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows(deduplicated_df, "doc_id", expected)


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_page_search_returns_each_pair_once(distance):
    fingerprints = generate_clustered_fingerprints(2000)
    pairs = [
        pair
        for endpoints in PageTree.over(fingerprints).search(
            fingerprints, distance, own=True
        )
        for pair in zip(*endpoints)
    ]
    assert sorted(pairs) == sorted(
        (fingerprints[left], fingerprints[right])
        for left, right in find_near_pairs(fingerprints, distance)
    )


def test_hamming_edges_preserve_connectivity_across_pages(spark, monkeypatch):
    monkeypatch.setattr(gray_index, "MAX_PAGE_SIZE", 64)
    fingerprints = generate_clustered_fingerprints(2500)
    edges_df = build_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 2
    )
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        fingerprints[find_near_pairs(fingerprints, 2)].tolist()
    )


def test_adjacent_values_in_gray_order_differ_by_one_bit(spark):
    df = spark.range(256).selectExpr("shiftleft(id, 56) AS bits")
    ordered = np.array(
        [bits for (bits,) in df.orderBy(gray_rank(df.bits)).collect()]
    ).view(np.uint64)
    assert ordered[0] == 0 and set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 50)
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, spoke) for spoke in range(900, 1100)),
        (5000, 5001),
        (5001, 5000),
    ]
    expected = [
        (node, min(group))
        for node, group in find_connected_components(edges).items()
        if node != min(group)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        "node root",
        expected,
    )
