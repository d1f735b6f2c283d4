"""Distributed target and slot planning for mixtures with too many sources to fit in one process."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from offspan import storage
from offspan.llm.mixing_plan import (
    SLOT_SCHEMA,
    SlotPlan,
    draw_multinomial_allocation,
    iter_multinomial_allocations,
)

# Number of sources per bundle. A single task allocates each bundle's blocks to the shard groups.
BUNDLE_SOURCES = 1 << 12

_ALLOCATION_SCHEMA = (
    "source_no int, source_size long, amount long, group long, used long, share long"
)


def build_source_table(
    totals: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float,
    max_epochs: float,
) -> DataFrame:
    """Add ``source_no`` and ``target`` to (``source``, ``source_size``) rows, matching ``allocate_capped_targets``."""
    sources = _with_weights(_with_source_numbers(totals), weights)
    weight = col("weight")
    cap = float(max_epochs) * col("source_size")
    total = float(budget * sources.agg(F.sum("source_size")).first()[0])
    allocation, prev_n_uncapped = lit(0.0), None
    while True:
        uncapped = (weight > 0) & (allocation <= cap)
        aggregates = (
            count_if(uncapped),
            F.sum(when(uncapped, weight)),
            F.sum(when(allocation > cap, cap).otherwise(0)),
        )
        n_uncapped, uncapped_weight, capped_total = sources.agg(*aggregates).first()
        if not n_uncapped or (
            prev_n_uncapped is not None and n_uncapped >= prev_n_uncapped
        ):
            break
        allocation = (total - capped_total) * greatest(weight, lit(0)) / uncapped_weight
        prev_n_uncapped = n_uncapped
    targets = sources.select(
        "source_no", "source", "source_size", least(allocation, cap).alias("target")
    )
    return storage.materialize(targets, "mixture-sources")


def build_slot_table(
    sources: DataFrame, block_length: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Build the slot assignments for all shards, as described in ``SlotPlan``.

    Each shard group's allocation is sampled first across source bundles and then across the sources in each bundle.
    A task therefore holds only the sources in one bundle, or those that contribute to one group.
    """

    def build_plan(rows: pa.Table) -> SlotPlan:
        return SlotPlan(
            rows["source_size"].to_numpy(),
            rows["amount"].to_numpy(),
            block_length,
            shard_blocks,
            seed,
        )

    def sum_bundle_quotas(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"bundle": rows["bundle"][:1], "quota": [build_plan(rows).quotas.sum()]}
        )

    def allocate_to_groups(rows: pa.Table) -> pa.Table:
        bundle = rows["bundle"][0].as_py()
        rows = rows.sort_by("source_no").select(["source_no", "source_size", "amount"])
        quotas = build_plan(rows).quotas
        rng = np.random.default_rng([seed, 2, bundle])
        used_blocks, tables = np.zeros_like(quotas), []
        group_allocations = iter_multinomial_allocations(
            bundle_quotas, n_groups * shard_blocks, np.random.default_rng(seed)
        )
        for group, blocks_by_bundle in enumerate(group_allocations):
            allocation = draw_multinomial_allocation(
                quotas - used_blocks, blocks_by_bundle[bundle], rng
            )
            columns = [
                *rows.columns,
                np.full(len(rows), group),
                used_blocks,
                allocation,
            ]
            tables.append(
                pa.table(
                    columns, [*rows.column_names, "group", "used", "share"]
                ).filter(allocation > 0)
            )
            used_blocks = used_blocks + allocation
        return pa.concat_tables(tables)

    def assign_slots(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("source_no")
        columns = (rows[name].to_numpy() for name in ("source_no", "used", "share"))
        return pa.Table.from_batches(
            build_plan(rows).filled(rows["group"][0].as_py(), n_groups, *columns)
        )

    active_sources = (
        sources.withColumn("amount", floor("target"))
        .filter("amount > 0")
        .drop("source", "target")
    )
    bundles = active_sources.withColumn(
        "bundle", floor(col("source_no") / BUNDLE_SOURCES)
    ).groupBy("bundle")
    bundle_totals = bundles.applyInArrow(
        sum_bundle_quotas, "bundle long, quota long"
    ).toArrow()
    bundle_quotas = np.bincount(
        bundle_totals["bundle"].to_numpy(), bundle_totals["quota"].to_numpy()
    ).astype(np.int64)
    n_groups = math.ceil(math.sqrt(math.ceil(bundle_quotas.sum() / shard_blocks)))
    allocations = bundles.applyInArrow(
        allocate_to_groups, _ALLOCATION_SCHEMA
    ).repartition(max(n_groups, 1), "group")
    return allocations.groupBy("group").applyInArrow(assign_slots, SLOT_SCHEMA)


def _with_source_numbers(totals: DataFrame) -> DataFrame:
    """Number the sources in name order by adding a cumulative partition offset to each row's index in its partition."""
    ordered = totals.orderBy(asc_nulls_last("source"))
    id_columns = {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    materialized = storage.materialize(
        ordered.withColumns(id_columns), "ordered-sources"
    )
    partition_stats = materialized.groupBy("part").agg(
        count("*").alias("count"), F.min("place").alias("first")
    )
    n_preceding = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = partition_stats.select(
        "part", (n_preceding - col("first")).alias("shift")
    )
    source_no = (col("place") + col("shift")).cast("int")
    return materialized.join(broadcast(offsets), "part").select(
        source_no.alias("source_no"), "source", "source_size"
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = storage.create_local_dataframe(
            sources.sparkSession, rows, "name string, weight double"
        )
        return sources.join(
            weight_lookup, col("source").eqNullSafe(col("name")), "left"
        ).fillna({"weight": 0})
    return sources.withColumn(
        "weight", lit([*map(float, weights)])[col("source_no") % len(weights)]
    )
