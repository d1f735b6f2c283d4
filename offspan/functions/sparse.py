"""Sparse-dense matrix multiplication for an Arrow batch of sparse vectors."""

from __future__ import annotations

import numpy as np

# Number of elements gathered from the dense matrix per batch, sized to fit in the CPU cache.
_MAX_GATHER_ELEMENTS = 1 << 17


class SparseRows:
    """A compressed sparse row matrix that supports ``len``, ``.T`` and ``@`` like a NumPy matrix."""

    def __init__(
        self, lengths: np.ndarray, indices: np.ndarray, entries: np.ndarray, width: int
    ) -> None:
        self.lengths = lengths
        self.indices = indices
        self.entries = entries
        self.width = width

    def __len__(self) -> int:
        return len(self.lengths)

    def _row_of_entry(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def squared_lengths(self) -> np.ndarray:
        return np.bincount(self._row_of_entry(), self.entries**2, len(self))

    def unit_length(self) -> SparseRows:
        """L2-normalize each row, first scaling by its maximum absolute value to avoid overflow."""
        row_indices = self._row_of_entry()
        max_abs = np.zeros(len(self))
        np.maximum.at(max_abs, row_indices, np.abs(self.entries))
        entries = self.entries / np.where(max_abs > 0, max_abs, 1.0)[row_indices]
        entries /= np.sqrt(
            np.maximum(np.bincount(row_indices, entries**2, len(self)), 1.0)
        )[row_indices]
        return SparseRows(self.lengths, self.indices, entries, self.width)

    @property
    def T(self) -> SparseRows:
        sort_indices = np.argsort(
            self.indices.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        lengths = np.bincount(self.indices, minlength=self.width)
        return SparseRows(
            lengths,
            self._row_of_entry()[sort_indices],
            self.entries[sort_indices],
            len(self),
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by ``dense``, computing in its dtype."""
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        self.add_product(dense, product)
        return product

    def add_product(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Add ``self @ dense`` to ``out`` in place, skipping empty rows and batching rows with equal entry counts."""
        dense = np.ascontiguousarray(dense)
        entries = self.entries.astype(dense.dtype, copy=False)
        row_offsets = np.cumsum(self.lengths) - self.lengths
        for length in np.unique(self.lengths[self.lengths > 0]).tolist():
            row_indices = np.flatnonzero(self.lengths == length)
            batch_size = max(1, _MAX_GATHER_ELEMENTS // max(1, length * dense.shape[1]))
            for start in range(0, len(row_indices), batch_size):
                rows = row_indices[start : start + batch_size]
                offsets = row_offsets[rows, None] + np.arange(length)
                out[rows] += (
                    entries[offsets][:, None, :]
                    @ dense.take(self.indices[offsets], axis=0)
                )[:, 0]
