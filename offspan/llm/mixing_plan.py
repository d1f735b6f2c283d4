"""Data mixture planning: compute per-source targets and assign source blocks to shard slots."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from offspan.llm import ragged

SLOT_SCHEMA = (
    "shard long, slot long, source_no int, epoch int, block long, n_tokens long"
)


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    caps = max_epochs * np.array(sizes, float)
    weights = np.array(weights, float)
    targets = np.zeros(len(caps))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            (total - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        uncapped &= ~over_cap
    return targets


def iter_multinomial_allocations(
    quotas: np.ndarray, allocation_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Split the quotas into allocations of ``allocation_size``, each a multinomial draw weighted by the remaining quotas.

    Any excess over a source's remaining quota is redrawn, so the allocations are random but sum to the quotas exactly.
    """
    remaining = quotas.copy()
    while remaining.any():
        allocation = draw_multinomial_allocation(remaining, allocation_size, rng)
        remaining -= allocation
        yield allocation


def draw_multinomial_allocation(
    quotas: np.ndarray, allocation_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an allocation of ``allocation_size``, or the total quota if smaller, without exceeding any source's quota."""
    allocation = np.zeros_like(quotas)
    remaining = quotas.copy()
    while n_needed := min(allocation_size - allocation.sum(), remaining.sum()):
        drawn = np.minimum(
            rng.multinomial(n_needed, remaining / remaining.sum()), remaining
        )
        allocation += drawn
        remaining -= drawn
    return allocation


def permute_indices(
    indices: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Apply a keyed pseudorandom permutation to each index below its count, leaving other indices unchanged.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results (Black and
    Rogaway, 2002). Each slot can therefore be mapped independently, without a lookup table.
    """
    results = indices.astype(np.uint64)
    pending = np.flatnonzero(indices < counts)
    while len(pending):
        half_bits = ((np.frexp(counts[pending])[1] + 1) // 2).astype(np.uint64)
        mask = (1 << half_bits) - 1
        left = results[pending] >> half_bits
        right = results[pending] & mask
        key = keys[pending]
        for _ in range(6):
            key = _splitmix64(key)
            left, right = right, left ^ _splitmix64(right ^ key) & mask
        results[pending] = left << half_bits | right
        pending = pending[results[pending] >= counts[pending]]
    return results.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class SlotPlan:
    """Assigns source blocks to slots, given each source's available (``sizes``) and target (``amounts``) token counts.

    Blocks are sampled without replacement and reshuffled every epoch. A source's trailing partial block comes last in
    each epoch, and its final sampled block is truncated to match the target token count.

    Blocks are allocated first to shard groups and then to shards within a group, so tasks can plan groups independently.
    """

    sizes: np.ndarray
    amounts: np.ndarray
    block_length: int
    shard_blocks: int
    seed: int

    @property
    def epoch_blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_length)

    @property
    def quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.amounts, np.maximum(self.sizes, 1))
        return epochs * self.epoch_blocks - (-remainder // self.block_length)

    @property
    def n_groups(self) -> int:
        """The number of shard groups, which is also the number of shards in a full group."""
        return math.ceil(math.sqrt(math.ceil(self.quotas.sum() / self.shard_blocks)))

    def shards(self, group: int) -> Iterator[pa.RecordBatch]:
        """Yield one ``SLOT_SCHEMA`` record batch for each shard in a group."""
        used_blocks = np.zeros_like(self.sizes)
        allocations = iter_multinomial_allocations(
            self.quotas,
            self.n_groups * self.shard_blocks,
            np.random.default_rng(self.seed),
        )
        for _ in range(group):
            used_blocks += next(allocations, 0)
        return self.filled(
            group,
            self.n_groups,
            np.arange(len(used_blocks)),
            used_blocks,
            next(allocations, 0 * used_blocks),
        )

    def filled(
        self,
        group: int,
        n_groups: int,
        source_numbers: np.ndarray,
        used_blocks: np.ndarray,
        allocation: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield a group's shards, given each source's number, blocks used by earlier groups and allocation to this group."""
        rng = np.random.default_rng([self.seed, 1, group])
        for shard, counts in enumerate(
            iter_multinomial_allocations(allocation, self.shard_blocks, rng),
            group * n_groups,
        ):
            source_idx = ragged.row_indices(counts)
            sizes = self.sizes[source_idx]
            epoch, epoch_offset = np.divmod(
                used_blocks[source_idx] + ragged.positions_in_row(counts),
                self.epoch_blocks[source_idx],
            )
            keys = _splitmix64(
                _splitmix64(source_numbers[source_idx].astype(np.uint64)) ^ self.seed
            ) ^ epoch.astype(np.uint64)
            remaining_tokens = (
                np.minimum(sizes, self.amounts[source_idx] - epoch * sizes)
                - epoch_offset * self.block_length
            )
            used_blocks = used_blocks + counts
            yield pa.record_batch(
                {
                    "shard": np.full(len(source_idx), shard),
                    "slot": rng.permutation(len(source_idx)),
                    "source_no": source_numbers[source_idx].astype(np.int32),
                    "epoch": epoch.astype(np.int32),
                    "block": permute_indices(
                        epoch_offset, sizes // self.block_length, keys
                    ),
                    "n_tokens": np.minimum(remaining_tokens, self.block_length),
                }
            )
