"""Canonical, length-limited Huffman coding of token ids in independently decodable blocks."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offspan.llm import ragged

# A code plus its offset of up to 7 bits within its first byte must fit in the decoder's 32-bit read.
LONGEST_CODE = 24


def limited_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0. If only one id occurs, it gets length 1.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= LONGEST_CODE or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"max_length must be at most {LONGEST_CODE} and leave room for {len(used_ids)} codes"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_weights = counts[ids_by_frequency]
    weights, leaf_masks = leaf_weights[:0], []
    for _ in range(max_length):
        weights = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        sort_order = np.argsort(weights, kind="stable")
        weights = weights[sort_order]
        leaf_masks.append(sort_order < len(leaf_weights))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaf_weights) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_frequency[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class EncodedRows(NamedTuple):
    """Huffman-encoded rows of token ids. Rows are byte-aligned; a checkpoint is a block's bit offset within its row."""

    payload: np.ndarray
    n_bytes: np.ndarray
    checkpoints: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """Each token id's code, left-aligned in 32 bits, and its length. The lengths alone determine a canonical code."""

    codes: np.ndarray
    lengths: np.ndarray
    block_size: int

    @classmethod
    def canonical(cls, lengths: np.ndarray, block_size: int) -> HuffmanCode:
        """Assign canonical codes in ascending order of code length, then token id."""
        ids = _canonical_symbol_order(lengths)
        codes = np.zeros(len(lengths), np.uint32)
        codes[ids] = ragged.offsets(1 << (32 - lengths[ids].astype(np.int64)))[:-1]
        return cls(codes, lengths, block_size)

    def n_blocks(self, n_ids: np.ndarray) -> np.ndarray:
        return -(-n_ids // self.block_size)

    def encode(self, ids: np.ndarray, n_ids: np.ndarray) -> EncodedRows:
        """Encode rows of token ids, most significant bit first. Every row must be non-empty."""
        row_offsets = ragged.offsets(n_ids)
        bit_widths = self.lengths.take(ids)
        n_bits = ragged.row_sums(bit_widths, n_ids)
        bit_widths[row_offsets[1:] - 1] += (-n_bits % 8).astype(np.uint8)
        bit_offsets = ragged.offsets(bit_widths)

        # Codes never exceed 32 bits, so every word contains the start of a code and no code spans more than two words.
        word_indices = bit_offsets[:-1] >> 5
        shifted_codes = self.codes.take(ids).astype(np.uint64) << (
            32 - (bit_offsets[:-1] & 31)
        ).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(np.diff(word_indices, prepend=-1))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)

        n_blocks = self.n_blocks(n_ids)
        row_starts = np.repeat(row_offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[
                row_starts + ragged.positions_in_row(n_blocks) * self.block_size
            ]
            - bit_offsets[row_starts]
        )
        return EncodedRows(
            words.astype(">u4").view(np.uint8)[: bit_offsets[-1] >> 3],
            (n_bits + 7) >> 3,
            checkpoints,
        )

    def decoding_table(self) -> np.ndarray:
        """Build a decoding lookup table indexed by bit strings of the longest code length.

        Each entry is ``token_id * 32 + code_length`` for the code that prefixes the bit string.
        """
        ids = _canonical_symbol_order(self.lengths)
        lengths = self.lengths[ids].astype(np.int64)
        return np.repeat(
            (ids << 5 | lengths).astype(np.uint32),
            1 << (lengths.max(initial=0) - lengths),
        )

    def decode(
        self, rows: EncodedRows, n_ids: np.ndarray, lookup_table: np.ndarray
    ) -> np.ndarray:
        """Decode all rows to token ids. Blocks are decoded in lockstep from their checkpoints, one lookup per id."""
        n_blocks = self.n_blocks(n_ids)
        block_sizes = np.minimum(
            np.repeat(n_ids, n_blocks)
            - ragged.positions_in_row(n_blocks) * self.block_size,
            self.block_size,
        )
        bit_offsets = (
            np.repeat(8 * ragged.offsets(rows.n_bytes)[:-1], n_blocks)
            + rows.checkpoints
        )
        padded = np.concatenate([rows.payload, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(rows.payload) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        unused_bits = 32 - int(self.lengths.max())

        # Short blocks read past their end; the extra entries are masked out afterwards.
        entries = np.empty((block_sizes.max(initial=0), len(block_sizes)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            lookup_table.take(lookahead >> unused_bits, mode="clip", out=step_entries)
            bit_offsets += step_entries & 31
        return entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> 5


def _canonical_symbol_order(lengths: np.ndarray) -> np.ndarray:
    used_ids = np.flatnonzero(lengths)
    return used_ids[np.argsort(lengths[used_ids], kind="stable")]
