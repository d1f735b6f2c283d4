"""Find all pairs of 64-bit fingerprints within a small Hamming distance, using a tree index in Gray code order.

Fingerprints that are close in Gray rank share most of their leading bits, regardless of where a range is split. The
sorted fingerprints form the leaves of a tree in which each node stores the bits common to its descendants. A subtree is
pruned once the distance accumulated from the root exceeds the threshold (Tang et al., 2015).

Consecutive leaves are grouped into pages. Levels above the pages are DataFrames traversed with joins; levels within a
page are arrays traversed by one task. Pages are range-partitioned by rank, not prefix, so dense regions cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
)

from offspan import storage
from offspan.llm.components import EDGE_SCHEMA, contract_edges

MAX_PAGE_SIZE = 1 << 18
MIN_PAGE_SIZE = 1 << 12

_PAIR_SIDES = ("source", "target")
_PAGE_FANOUT_BITS = 4
_MAX_FRONTIER = 1 << 16


def gray_rank(fingerprint: Column) -> Column:
    """Return a fingerprint's rank in the reflected Gray code, offset to sort correctly as a signed long."""
    rank = fingerprint
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(lit(-(1 << 63)))


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as all pairs within Hamming distance ``max_distance``.

    ``fingerprints`` must be a materialized table with a ``fingerprint`` column of distinct longs. Every pair is found,
    but each task contracts its pairs to a spanning forest, so a dense cluster yields no more edges than it has members.
    """
    n_fingerprints = fingerprints.count()
    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_pages = max(
        1,
        math.ceil(n_fingerprints / MAX_PAGE_SIZE),
        min(n_cores, n_fingerprints // MIN_PAGE_SIZE),
    )
    pages = storage.materialize(_build_pages(fingerprints, n_pages), "gray-pages")

    def may_match(probe: Column) -> Column:
        return (
            _hamming_lower_bound(
                probe, bitwise_not(probe), col("target_ones"), col("target_zeros")
            )
            <= max_distance
        )

    sources = pages.select(col("node").alias("source"), "leaves")
    candidates = _find_candidate_page_pairs(pages, max_distance).join(sources, "source")
    candidates = candidates.select(
        "source",
        col("target").alias("node"),
        F.filter("leaves", may_match).alias("probes"),
    )
    candidates = candidates.repartition(2 * n_pages, "node").join(
        pages.select("node", "leaves"), "node"
    )

    def find_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for source, target, probes, leaves in zip(
                *batch.select(["source", "node", "probes", "leaves"]).columns
            ):
                tree = PageTree.over(leaves.values.to_numpy())
                yield from tree.search(
                    probes.values.to_numpy(), max_distance, own=source == target
                )

    return candidates.mapInArrow(
        lambda batches: contract_edges(find_matches(batches)), EDGE_SCHEMA
    )


def _build_pages(fingerprints: DataFrame, n_pages: int) -> DataFrame:
    """Return one row per page with its id, its fingerprints in Gray order, and masks of their common 1 and 0 bits."""
    ranked = fingerprints.select(
        gray_rank(col("fingerprint")).alias("rank"), "fingerprint"
    )
    partitioned = ranked.repartitionByRange(n_pages, "rank").withColumn(
        "node", spark_partition_id()
    )
    return partitioned.groupBy("node").agg(
        sort_array(collect_list(struct("rank", "fingerprint")))["fingerprint"].alias(
            "leaves"
        ),
        bit_and("fingerprint").alias("ones"),
        bit_and(bitwise_not("fingerprint")).alias("zeros"),
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Traverse the tree top-down to find page pairs (``source`` <= ``target``) that may contain a match."""
    max_page_id = pages.agg(F.max("node")).first()[0] or 1
    pairs = None
    for shift in reversed(range(0, max_page_id.bit_length(), _PAGE_FANOUT_BITS)):
        level = pages.groupBy(
            shiftright("node", shift + _PAGE_FANOUT_BITS).alias("parent"),
            shiftright("node", shift).alias("child"),
        ).agg(bit_and("ones"), bit_and("zeros"))
        sources, targets = (
            level.toDF(f"{side}_parent", side, f"{side}_ones", f"{side}_zeros")
            for side in _PAIR_SIDES
        )
        parents = (
            level.select("parent", "parent").toDF(*_PAIR_SIDES).distinct()
            if pairs is None
            else pairs.select(*_PAIR_SIDES)
        )
        pairs = parents.toDF("source_parent", "target_parent")
        pairs = pairs.join(sources, "source_parent").join(targets, "target_parent")
        lower_bound = _hamming_lower_bound(
            *map(col, ("source_ones", "source_zeros", "target_ones", "target_zeros"))
        )
        pairs = pairs.filter(
            (col("source") <= col("target")) & (lower_bound <= max_distance)
        )
    return pairs


def _hamming_lower_bound(
    ones: Column, zeros: Column, other_ones: Column, other_zeros: Column
) -> Column:
    return bit_count(
        ones.bitwiseAND(other_zeros).bitwiseOR(zeros.bitwiseAND(other_ones))
    )


class PageTree(NamedTuple):
    """A binary tree over sorted fingerprints, stored level by level from the leaves up.

    A node's mask selects the bits common to its leaves but not to all of its parent's, and its pattern holds their
    values. The masks on a root-to-leaf path cover each bit once, so the per-node distances sum to the Hamming distance.
    """

    leaves: np.ndarray
    masks: list[np.ndarray]
    patterns: list[np.ndarray]

    @classmethod
    def over(cls, leaves: np.ndarray) -> PageTree:
        ones = [leaves.view(np.uint64)]
        zeros = [~leaves.view(np.uint64)]
        while len(ones[-1]) > 1:
            pair_starts = np.arange(0, len(ones[-1]), 2)
            ones.append(np.bitwise_and.reduceat(ones[-1], pair_starts))
            zeros.append(np.bitwise_and.reduceat(zeros[-1], pair_starts))
        common_bits = list(map(np.bitwise_or, ones, zeros))
        masks = [
            bits & ~parent_bits.repeat(2)[: len(bits)]
            for bits, parent_bits in zip(common_bits, common_bits[1:])
        ]
        return cls(leaves, [*masks, common_bits[-1]], ones)

    def search(
        self, probes: np.ndarray, max_distance: int, own: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned arrays of probes and the leaves within Hamming distance ``max_distance`` of them.

        Set ``own`` for a self-join, where the probes are this tree's leaves. Each probe then matches only later leaves.
        """
        probe_bits = probes.view(np.uint64)
        root_idx = np.zeros(len(probes), np.int64)
        stack = [
            (
                len(self.masks) - 1,
                np.arange(len(probes)),
                root_idx,
                root_idx.astype(np.uint8),
            )
        ]
        while stack:
            level, probe_idx, node_idx, distances = stack.pop()
            if len(probe_idx) > _MAX_FRONTIER:
                halves = zip(
                    *(
                        np.array_split(array, 2)
                        for array in (probe_idx, node_idx, distances)
                    )
                )
                stack += [(level, *half) for half in halves]
                continue
            diff_bits = (
                probe_bits[probe_idx] ^ self.patterns[level][node_idx]
            ) & self.masks[level][node_idx]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = distances <= max_distance
            if own:
                candidates &= node_idx >= (probe_idx + 1) >> level
            candidates = np.flatnonzero(candidates)
            if level == 0:
                yield probes[probe_idx[candidates]], self.leaves[node_idx[candidates]]
            elif len(candidates):
                with_right_child = candidates[
                    2 * node_idx[candidates] + 1 < len(self.masks[level - 1])
                ]
                parents = np.concatenate([candidates, with_right_child])
                children = np.concatenate(
                    [2 * node_idx[candidates], 2 * node_idx[with_right_child] + 1]
                )
                stack.append(
                    (level - 1, probe_idx[parents], children, distances[parents])
                )
