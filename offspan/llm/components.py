"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from offspan import storage

LINKS_PER_TASK = 1 << 20
EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Rows for the roots are omitted.

    ``edges`` must have two non-null long columns. Each task first contracts its partition locally. The partial
    components are then merged by alternating large-star and small-star steps (Kiveris et al., 2014), which never
    increase the edge count and in practice converge in a logarithmic number of iterations.
    """
    with storage.temporary_table(edges.toDF("node", "root")) as staged_edges:
        n_tasks = max(1, math.ceil(staged_edges.count() / LINKS_PER_TASK))
        contracted = staged_edges.repartition(n_tasks).mapInArrow(
            _contract_batches, EDGE_SCHEMA
        )
        star_edges = storage.materialize(contracted, "stars")
    while not _is_star_forest(star_edges):
        with storage.temporary_table(_large_star(star_edges)) as large_star_edges:
            star_edges = storage.materialize(_small_star(large_star_edges), "stars")
    return star_edges


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce edges to star forests with the same connectivity, in batches of about ``LINKS_PER_TASK`` edges."""
    buffer, n_buffered = [], 0
    for endpoints in edges:
        buffer.append(np.stack(endpoints))
        n_buffered += len(endpoints[0])
        if n_buffered >= LINKS_PER_TASK:
            yield _build_star_forest(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_forest(np.hstack(buffer))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _build_star_forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter("degree > 1 AND least < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(edges)
    roots = adjacency.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("root")
    )
    return _join_by_node(adjacency.filter("neighbour > node"), roots).select(
        col("neighbour").alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _join_by_node(
        edges, edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _join_by_node(edges: DataFrame, node_aggregates: DataFrame) -> DataFrame:
    """Join edges to per-node aggregates on ``node``.

    The aggregates are materialized first because Spark only splits the skewed partition of a high-degree node
    when neither side of the join ends in an aggregation.
    """
    return edges.join(storage.materialize(node_aggregates, "least-neighbours"), "node")
