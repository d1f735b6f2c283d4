"""Batch text metrics for the quality rules and feature extraction for the quality classifier."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offspan.llm import ragged

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


class TokenizedTexts(NamedTuple):
    """A batch of texts with their dictionary-encoded words and per-text word counts."""

    texts: pa.Array
    words: pa.DictionaryArray
    n_words: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        words, n_words = ragged.split_words(texts)
        return cls(texts, words.dictionary_encode(), n_words)


class SparseRows(NamedTuple):
    """Sparse feature vectors, stored as flattened indices and values plus the number of entries per row."""

    positions: np.ndarray
    values: np.ndarray
    sizes: np.ndarray


def compute_rule_metrics(batch: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute exact counts per text. See ``quality.with_quality`` for the metric definitions."""
    word_chars = (
        pc.utf8_length(batch.words.dictionary).take(batch.words.indices).to_numpy()
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))[ragged.flat_bytes(batch.texts)]
    return {
        "n_words": batch.n_words,
        "word_chars": ragged.row_sums(word_chars, batch.n_words),
        "n_symbols": ragged.row_sums(is_symbol, ragged.lengths(batch.texts)),
        "n_dup_lines": _count_duplicate_lines(batch.texts),
        "n_repeat_words": _count_repeated_words(batch),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_nonblank = ragged.lengths(pc.ascii_trim_whitespace(lines)) > 0
    row_indices = ragged.row_indices(ragged.lengths(lines_by_text))
    keys = np.sort(
        (row_indices << 32 | lines.dictionary_encode().indices.to_numpy())[is_nonblank]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(batch: TokenizedTexts) -> np.ndarray:
    word_ids = batch.words.indices.to_numpy()
    row_indices = ragged.row_indices(batch.n_words)
    starts = np.flatnonzero(
        ragged.positions_in_row(batch.n_words) + REPEAT_WINDOW
        <= batch.n_words[row_indices]
    )
    ngram_ids = row_indices[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_keys = ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return ragged.row_sums(in_repeated_ngram, batch.n_words)


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps a text's word and character n-grams to 2 ** ``bits`` buckets.

    Each feature is the square root of its bucket's relative frequency. This gives every vector unit L2 norm regardless
    of text length and keeps very frequent n-grams from dominating. Any word that is immediately repeated also counts
    toward bucket 0, since a linear model could not otherwise generalize that signal to unseen words.
    """

    bits: int = 18
    word_orders: tuple[int, ...] = (1, 2)
    char_orders: tuple[int, ...] = (2, 3)

    def features(self, batch: TokenizedTexts) -> SparseRows:
        distinct_words = batch.words.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, distinct_words), np.uint32
        )[batch.words.indices.to_numpy()]
        code_points = np.frombuffer(
            ragged.flat_bytes(batch.texts).tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        n_chars = pc.utf8_length(batch.texts).to_numpy()

        row_starts = np.arange(len(n_chars) + 1) << self.bits
        row_starts = row_starts.astype(
            np.uint32 if row_starts[-1] < 1 << 32 else np.uint64
        )
        word_rows = row_starts[:-1].repeat(batch.n_words)
        char_rows = row_starts[:-1].repeat(n_chars)
        keys = [
            *(self._cells(word_hashes, word_rows, order) for order in self.word_orders),
            *(self._cells(code_points, char_rows, order) for order in self.char_orders),
            word_rows[1:][
                (word_hashes[1:] == word_hashes[:-1])
                & (word_rows[1:] == word_rows[:-1])
            ],
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        sizes = np.diff(np.searchsorted(keys, row_starts))
        frequencies = counts / np.repeat(ragged.row_sums(counts, sizes), sizes)
        return SparseRows(
            (keys & ((1 << self.bits) - 1)).astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
            sizes,
        )

    def _cells(self, tokens: np.ndarray, rows: np.ndarray, order: int) -> np.ndarray:
        """Return a packed (row, hash bucket) key for each n-gram that does not cross a text boundary."""
        n_ngrams = max(len(tokens) - order + 1, 0)
        hashes = np.full(n_ngrams, order, np.uint32)
        for offset in range(order):
            hashes = (
                hashes ^ hashes >> 15 ^ tokens[offset : offset + n_ngrams]
            ) * _ODD_MULTIPLIER
        return (rows[:n_ngrams] | hashes >> (32 - self.bits))[
            rows[:n_ngrams] == rows[order - 1 :]
        ]
