"""Vectorized kernels for logistic context mixing (Mahoney, 2005).

A byte is predicted as 8 binary decisions. Each context (the preceding few bytes) has its own counters for the bits
that followed it. Their log-odds are mixed using one of several weight sets, and a final stage refines the result.

A *window* packs a target byte and its context into a 64-bit integer, with the target as the most significant byte.
A prediction depends only on its window, so duplicate windows are computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offspan.llm import ragged
from offspan.llm.calibration import sigmoid

MAX_HELD_WINDOWS = 5 << 19

# Below this order, context cardinality is bounded by the alphabet size. From this order up, it grows with the corpus.
LONG_ORDER = 3

# Sorted, distinct windows and their occurrence counts.
WindowCounts = tuple[np.ndarray, np.ndarray]

# Sentinel bytes that never occur in UTF-8: start-of-text context padding and the predicted end-of-text marker.
_BEFORE, _END = 0xFE, 0xFF

# Arrays have one row for each of the 8 decisions and one column per byte, to keep NumPy's inner loops long.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0)
_SIGNS = 1 - 2 * _BITS.astype(np.float32)
_PRIOR_COUNT = 0.2
_MAX_LOGIT = 12
_N_KNOTS = 2 * _MAX_LOGIT + 2
_N_CONFIDENCES = 4

# Windows per batch, sized so that the working arrays fit in the CPU cache.
_TRAIN_BATCH_WINDOWS = 2048
_LOOKUP_BATCH_WINDOWS = 7168


def _decision_nodes() -> np.ndarray:
    """Map each byte's 8 decisions to indices into a context's 255 counters. A nibble's counters are contiguous."""
    byte = np.arange(256)
    depth = np.arange(4)[:, None]
    high, low = byte >> 4, byte & 15
    return np.vstack(
        [
            ((16 | high) >> (4 - depth)) - 1,
            15 * (high + 1) + ((16 | low) >> (4 - depth)) - 1,
        ]
    )


_NODES = _decision_nodes()


@dataclass(frozen=True)
class ContextConfig:
    """Configures one predictor per context length in ``orders``. Lengths are in bytes, ascending and at most 7."""

    orders: tuple[int, ...] = (1, 2, 3, 4, 6)

    def __post_init__(self) -> None:
        if not self.orders or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError("orders must be ascending numbers from 0 to 7")

    def windows(self, texts: pa.Array) -> np.ndarray:
        """Return a window for each byte of the ASCII-lowercased texts and for each end-of-text marker."""
        lowercased = pc.ascii_lower(texts).cast(pa.binary())
        padded = ragged.flat_bytes(
            pc.binary_join_element_wise(
                bytes([_BEFORE] * 7), lowercased, bytes([_END]), b""
            )
        )
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[
            padded[7:] != _BEFORE
        ]
        windows &= _high_bytes_mask(self.orders[-1] + 1)
        return windows

    def short_predictors(
        self, window_counts: WindowCounts, leave_one_out: bool = False
    ) -> list[Predictor]:
        return [
            Predictor(order, window_counts, leave_one_out)
            for order in self.orders
            if order < LONG_ORDER
        ]

    def long_predictors(
        self, window_counts: WindowCounts, leave_one_out: bool = False
    ) -> list[Predictor]:
        return [
            Predictor(order, window_counts, leave_one_out)
            for order in self.orders
            if order >= LONG_ORDER
        ]


class Predictor:
    """Exact bit counts for one context order, stored as log-odds. Each context has a binary trie of observed bits.

    A counter has two slots, for zeros and ones. Counter 0 of each level stays empty and handles unseen prefixes.
    """

    def __init__(
        self, order: int, window_counts: WindowCounts, leave_one_out: bool = False
    ) -> None:
        self.order = order
        self.levels = []
        windows, path_counts = truncate_contexts(window_counts, order)
        paths = _extract_contexts(windows, order) << 8 | windows >> 56
        sort_indices = paths.argsort()
        paths = paths[sort_indices]
        path_counts = path_counts[sort_indices]
        for _ in range(8):
            is_run_start = _run_start_mask(paths >> 1)
            slots = 2 * is_run_start.cumsum() + (paths & 1).view(np.int64)
            paths = paths[is_run_start] >> 1
            counts = np.zeros(2 * len(paths) + 2, np.int64)
            children = np.zeros(2 * len(paths) + 2, np.int32)
            counts[slots], children[slots] = path_counts, np.arange(1, len(slots) + 1)
            path_counts = counts[2::2] + counts[3::2]
            self.levels.insert(0, (log_odds(counts, leave_one_out), children))
        self.seen = paths

    def odds(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-odds of a 1 bit at each of the 8 decisions, with one column per window."""
        indices, found = _search_sorted(
            self.seen, _extract_contexts(windows, self.order)
        )
        counter_indices = (indices + 1) * found
        rows = []
        for (logits, children), bits in zip(
            self.levels, _BITS.take(_extract_target_bytes(windows), axis=1)
        ):
            slots = 2 * counter_indices + bits
            rows.append(logits.take(slots))
            counter_indices = children.take(slots)
        return np.array(rows)


def partition_by_context(
    windows: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition windows into (bucket, ascending indices) pairs. Windows with the same long context share a bucket."""
    return partition_by_hash(_extract_contexts(windows, LONG_ORDER), n_buckets)


def partition_by_hash(
    values: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition values into (bucket, ascending indices) pairs."""
    buckets = _hash_values(values, 32) % n_buckets
    sort_indices = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
    run_starts = np.flatnonzero(_run_start_mask(buckets[sort_indices]))
    return zip(
        buckets[sort_indices[run_starts]].tolist(),
        np.split(sort_indices, run_starts[1:]),
    )


def truncate_contexts(window_counts: WindowCounts, order: int) -> WindowCounts:
    """Truncate contexts to ``order`` bytes and re-aggregate counts. Dropping the oldest bytes preserves sort order."""
    windows, counts = window_counts
    return _sum_sorted_counts(windows & _high_bytes_mask(order + 1), counts)


def merge_window_counts(partial_counts: Iterable[WindowCounts]) -> WindowCounts:
    """Sum partial counts by window, using memory proportional to the number of distinct windows."""

    def merge(buffer: list[WindowCounts]) -> WindowCounts:
        windows, counts = map(np.concatenate, zip(*buffer))
        sort_indices = windows.argsort()
        return _sum_sorted_counts(windows[sort_indices], counts[sort_indices])

    buffer, n_pending = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0
    for window_counts in partial_counts:
        buffer.append(window_counts)
        n_pending += len(window_counts[0])
        if n_pending > 2 * len(buffer[0][0]):
            buffer, n_pending = [merge(buffer)], 0
    return merge(buffer)


def aggregate_window_counts(batches: Iterable[np.ndarray]) -> Iterator[WindowCounts]:
    """Count windows across batches, flushing sorted partial counts at about ``MAX_HELD_WINDOWS`` distinct windows."""
    empty = np.empty(0, np.uint64), np.empty(0, np.int64)
    buffered_windows, buffered_counts = empty
    for batch in batches:
        windows, counts = np.unique(batch, return_counts=True)
        indices, found = _search_sorted(buffered_windows, windows)
        buffered_counts[indices[found]] += counts[found]
        buffered_windows = np.insert(buffered_windows, indices[~found], windows[~found])
        buffered_counts = np.insert(buffered_counts, indices[~found], counts[~found])
        if len(buffered_windows) >= MAX_HELD_WINDOWS:
            yield buffered_windows, buffered_counts
            buffered_windows, buffered_counts = empty
    if len(buffered_windows):
        yield buffered_windows, buffered_counts


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index and whether the key is already present."""
    indices = np.searchsorted(sorted_values, keys)
    return indices, (
        sorted_values.take(indices, mode="clip") == keys
        if len(sorted_values)
        else indices < 0
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _sum_sorted_counts(windows: np.ndarray, repeats: np.ndarray) -> WindowCounts:
    run_starts = np.flatnonzero(_run_start_mask(windows))
    return windows[run_starts], np.add.reduceat(repeats, run_starts)


def log_odds(counts: np.ndarray, leave_one_out: bool = False) -> np.ndarray:
    """Compute, for each slot, the log-odds of a 1 bit at its counter.

    With ``leave_one_out``, the count of the slot's own bit is decremented. Training bits are then predicted
    as if held out, which keeps the mixer from overfitting to contexts whose only observation is that bit.
    """
    zeros, ones = counts.reshape(-1, 2).T.astype(np.float32)
    odds = np.empty((len(zeros), 2), np.float32)
    odds[:, 0] = (ones + _PRIOR_COUNT) / (
        np.maximum(zeros - leave_one_out, 0) + _PRIOR_COUNT
    )
    odds[:, 1] = (np.maximum(ones - leave_one_out, 0) + _PRIOR_COUNT) / (
        zeros + _PRIOR_COUNT
    )
    return np.log(odds, out=odds).ravel()


class _Prediction(NamedTuple):
    inputs: list[np.ndarray]
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    upper_shares: np.ndarray
    refined: np.ndarray


class Mixer:
    """A gated linear mixer and refinement stage over the predictors' log-odds. ``parameters`` is one flat array.

    The gate selects a weight set by bit position, the number of predictors with nonzero log-odds, and the
    confidence of the longest context. The refinement stage adds a correction from a piecewise-linear function of
    the mixed log-odds, with one function per bit prefix of the target byte.
    """

    def __init__(
        self, predictors: list[Predictor], parameters: np.ndarray | None = None
    ) -> None:
        n_inputs = len(predictors)
        n_weights = n_inputs * (n_inputs + 1) * _N_CONFIDENCES * 8
        if parameters is None:
            parameters = np.concatenate(
                [np.full(n_weights, 1 / n_inputs), np.zeros(255 * _N_KNOTS)]
            )
        self.predictors = predictors
        self.parameters = parameters.astype(np.float32)
        self.weights = self.parameters[:n_weights].reshape(n_inputs, -1)
        self.corrections = self.parameters[n_weights:]
        self.squared_gradients = np.full(len(parameters), 10.0)

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Return the coding cost, in bits, of each window's target byte."""
        costs = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _TRAIN_BATCH_WINDOWS):
            batch_slice = slice(start, start + _TRAIN_BATCH_WINDOWS)
            signs = _SIGNS.take(_extract_target_bytes(windows[batch_slice]), axis=1)
            error_logits = (
                self._predict(windows[batch_slice]).refined.reshape(8, -1) * signs
            )
            costs[batch_slice] = sum(np.log2(1 + np.exp(error_logits)))
        return costs

    def learn(
        self, windows: np.ndarray, repeats: np.ndarray, learning_rate: float = 0.05
    ) -> None:
        """Train for one epoch on strided mini-batches, taking one AdaGrad step on each batch's coding cost."""
        n_steps = -(-len(windows) // _TRAIN_BATCH_WINDOWS)
        for step in range(n_steps):
            batch = windows[step::n_steps].copy()
            pred = self._predict(batch)
            bits = _BITS.take(_extract_target_bytes(batch), axis=1).ravel()
            sample_weights = np.tile(repeats[step::n_steps].astype(np.float32), 8)
            errors = sample_weights * (bits - sigmoid(pred.mixed))
            neg_grad = [
                np.bincount(pred.gates, errors * inputs, self.weights.shape[1])
                for inputs in pred.inputs
            ]
            errors = sample_weights * (bits - sigmoid(pred.refined))
            upper_err = np.bincount(
                pred.knots, errors * pred.upper_shares, len(self.corrections)
            )
            neg_grad.append(
                np.bincount(pred.knots, errors, len(self.corrections))
                - upper_err
                + np.roll(upper_err, 1)
            )
            neg_grad = np.concatenate(neg_grad)
            self.squared_gradients += neg_grad**2
            self.parameters += (
                learning_rate * neg_grad / np.sqrt(self.squared_gradients)
            )

    def _predict(self, windows: np.ndarray) -> _Prediction:
        inputs = [predictor.odds(windows).ravel() for predictor in self.predictors]
        n_active = sum((logits != 0).view(np.uint8) for logits in inputs)
        confidence = (
            np.ceil(np.abs(inputs[-1]) / 2).clip(0, _N_CONFIDENCES - 1).astype(np.uint8)
        )
        gates = (n_active * _N_CONFIDENCES + confidence).astype(np.int64).reshape(8, -1)
        gates = (gates * 8 + np.arange(8)[:, None]).ravel()
        mixed = sum(
            weights.take(gates) * logits
            for weights, logits in zip(self.weights, inputs)
        )
        mixed = mixed.clip(-_MAX_LOGIT, _MAX_LOGIT)
        floored = np.floor(mixed)
        knots = _NODES.take(
            _extract_target_bytes(windows), axis=1
        ).ravel() * _N_KNOTS + (floored + _MAX_LOGIT).astype(np.int64)
        lower = self.corrections.take(knots)
        upper = self.corrections[1:].take(knots)
        upper_weights = mixed - floored
        return _Prediction(
            inputs,
            gates,
            mixed,
            knots,
            upper_weights,
            mixed + lower + upper_weights * (upper - lower),
        )


class CostTable:
    """A direct-mapped cache of integer costs by window. On a hash collision, only the first window is stored."""

    def __init__(self, windows: np.ndarray, costs: np.ndarray) -> None:
        self.bits = len(windows).bit_length() + 1
        # Keys and costs are adjacent, so a lookup takes one memory access. The padding byte marks empty slots
        # because it is never a window's most significant byte.
        self.entries = np.full((1 << self.bits, 2), _BEFORE << 56, np.uint64)
        slots, first_indices = np.unique(self._slots(windows), return_index=True)
        self.entries[slots, 0], self.entries[slots, 1] = (
            windows[first_indices],
            costs[first_indices],
        )

    def look_up(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's cost (0 on a cache miss) and the indices of the misses."""
        costs = np.empty(len(windows), np.int64)
        is_miss = np.empty(len(windows), bool)
        for start in range(0, len(windows), _LOOKUP_BATCH_WINDOWS):
            batch_slice = slice(start, start + _LOOKUP_BATCH_WINDOWS)
            entries = self.entries.take(self._slots(windows[batch_slice]), axis=0)
            is_miss[batch_slice], costs[batch_slice] = (
                entries[:, 0] != windows[batch_slice],
                entries[:, 1],
            )
        miss_indices = np.flatnonzero(is_miss)
        costs[miss_indices] = 0
        return costs, miss_indices

    def _slots(self, windows: np.ndarray) -> np.ndarray:
        return (windows * np.uint64(0xBF58476D1CE4E5B9) >> (64 - self.bits)).view(
            np.int64
        )


def _hash_values(values: np.ndarray, n_bits: int) -> np.ndarray:
    hashes = (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15)
    return (
        (hashes ^ hashes >> 32) * np.uint64(0xBF58476D1CE4E5B9) >> (64 - n_bits)
    ).view(np.int64)


def _extract_contexts(windows: np.ndarray, order: int) -> np.ndarray:
    return (windows & ~_high_bytes_mask(1)) >> (56 - 8 * order)


def _extract_target_bytes(windows: np.ndarray) -> np.ndarray:
    return (windows >> 56).view(np.int64)


def _high_bytes_mask(count: int) -> np.uint64:
    return np.uint64((1 << 64) - (1 << (64 - 8 * count)))
