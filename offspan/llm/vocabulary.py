"""A byte-level BPE vocabulary that pre-tokenizes text into words and merges their bytes into token ids."""

from __future__ import annotations

import heapq
import json
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from offspan import storage
from offspan.llm import ragged

# The split pattern implied by the "ByteLevel" pre-tokenizer in a tokenizer file.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Regex engines disagree on whether recent Unicode characters are letters, so fall back to the library's engine for them.
_UNKNOWN_CHARACTER_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{C}]"

# Words up to this many bytes use the vectorized merge, whose cost is quadratic in word length.
_MAX_SHORT_WORD_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max
_BOUNDARY_ID = -1


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from a local path or any URL that Spark supports."""
    return (
        storage.read_bytes(spark, path)
        if urlparse(path).scheme
        else Path(path).read_bytes()
    ).decode()


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer.

    Attributes:
        pieces: The bytes of each token, indexed by token id.
        byte_ids: The token id of each single byte.
        pairs, ranks: The sorted, packed keys of mergeable token pairs, and the rank of each merge.
        merged: The token id produced by each merge, indexed by rank.
        added: The ids of added tokens, which are encoded as a single token wherever they occur.
    """

    pieces: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_json(cls, tokenizer_json: str) -> Vocabulary:
        """Parse the ``tokenizers`` JSON format. Raise ValueError unless the tokenizer is plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        _require_byte_level(config)
        vocab = config["model"]["vocab"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        alphabet = _byte_level_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        pieces = {token_id: token.encode() for token, token_id in added.items()}
        pieces |= {
            token_id: piece.translate(char_to_byte).encode("latin-1")
            for piece, token_id in vocab.items()
            if token_id not in pieces
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(pairs).astype(np.int32)
        return cls(
            pieces=pa.array(
                [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            pairs=pairs[ranks],
            ranks=ranks,
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
            added=added,
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat word array and per-text word counts. Each added token is a separate word."""
        find_words = partial(
            regex.compile(BYTE_LEVEL_PATTERN).findall, concurrent=False
        )
        has_unknown_chars = pc.match_substring_regex(
            texts, _UNKNOWN_CHARACTER_PATTERN
        ).to_pylist()
        added_tokens = sorted(self.added, key=len, reverse=True)
        split_on_added_tokens = regex.compile(
            f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
        ).split
        words, offsets = [], [0]
        for text, needs_fallback in zip(texts.to_pylist(), has_unknown_chars):
            for i, part in enumerate(split_on_added_tokens(text)):
                words += (
                    [part]
                    if i % 2
                    else (
                        _pre_tokenize_with_library(part)
                        if needs_fallback
                        else find_words(part)
                    )
                )
            offsets.append(len(words))
        return pa.array(words, pa.string()), np.diff(offsets)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by merging the leftmost lowest-rank pair until no merge applies."""
        word_bytes = ragged.flat_bytes(words)
        sizes = ragged.lengths(words)
        starts = ragged.offsets(sizes)
        is_added = pc.is_in(words, pa.array(self.added.keys(), words.type)).to_numpy(
            zero_copy_only=False
        )
        fallback_rows = np.flatnonzero(
            is_added | (sizes > _MAX_SHORT_WORD_LENGTH) | (sizes == 0)
        )
        ids = [
            (
                [self.added[words[row].as_py()]]
                if is_added[row]
                else self._merge_long(word_bytes[starts[row] : end])
            )
            for row, end in zip(fallback_rows, starts[fallback_rows + 1])
        ]
        result_rows = [fallback_rows]
        results = [pa.array(ids, pa.list_(pa.int32()))]
        sizes[fallback_rows] = 0

        # Merge one pair in every word of the current width, then batch them with the words one symbol shorter.
        max_width = int(sizes.max(initial=0))
        active_rows = np.empty(0, np.int64)
        symbols = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            new_symbols = np.full((len(new_rows), width + 2), _BOUNDARY_ID, np.int32)
            new_symbols[:, 1:-1] = self.byte_ids[
                word_bytes[starts[new_rows, None] + np.arange(width)]
            ]
            active_rows = np.concatenate([active_rows, new_rows])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack(
                [ranks, self._rank(new_symbols[:, :-1], new_symbols[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == _NO_MERGE
            result_rows.append(active_rows[done])
            results.append(
                ragged.to_list_array(
                    symbols[done, 1:-1].ravel(), np.full(done.sum(), width)
                )
            )
            active_rows = active_rows[~done]
            symbols, ranks = self._merge_once(
                symbols[~done], ranks[~done], merge_pos[~done]
            )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(result_rows)))

    def decode(self, token_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        sizes = ragged.lengths(token_lists)
        texts = []
        for row_slice in ragged.slices_by_size(sizes):
            ids = token_lists[row_slice].flatten()
            is_valid_id = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(self.pieces))
            )
            pieces = self.pieces.take(pc.if_else(is_valid_id, ids, None))
            joined = ragged.to_binary_array(
                ragged.flat_bytes(pieces),
                ragged.row_sums(ragged.lengths(pieces), sizes[row_slice]),
            )
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in joined.to_pylist()],
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs[:-1], keys)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], _NO_MERGE)

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row of symbols and recompute the ranks of the two adjacent pairs."""
        n_rows, width = symbols.shape
        rows = np.arange(n_rows)
        symbols[rows, merge_pos] = self.merged[ranks[rows, merge_pos]]
        symbols = symbols[np.arange(width) != merge_pos[:, None] + 1].reshape(
            n_rows, width - 1
        )
        ranks = ranks[np.arange(width - 1) != merge_pos[:, None]].reshape(
            n_rows, width - 2
        )
        for pos in (merge_pos - 1, merge_pos):
            ranks[rows, pos] = self._rank(symbols[rows, pos], symbols[rows, pos + 1])
        return symbols, ranks

    def _merge_long(self, word_bytes: np.ndarray) -> list[int]:
        """Apply BPE merges to a word of any length in O(n log n), using a heap of pairs over a linked list."""
        symbols = [*self.byte_ids[word_bytes].tolist(), _BOUNDARY_ID]
        prev_pos = list(range(-1, len(word_bytes)))
        next_pos = list(range(1, len(word_bytes) + 2))
        heap: list[tuple[int, int, int, int]] = []

        def push_if_mergeable(left_pos: int, right_pos: int) -> None:
            key = symbols[left_pos] << 32 | symbols[right_pos]
            index = self.pairs[:-1].searchsorted(key)
            if self.pairs[index] == key:
                heapq.heappush(
                    heap,
                    (
                        int(self.ranks[index]),
                        left_pos,
                        symbols[left_pos],
                        symbols[right_pos],
                    ),
                )

        for pos in range(len(word_bytes) - 1):
            push_if_mergeable(pos, pos + 1)
        while heap:
            rank, pos, left_id, right_id = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (symbols[pos], symbols[right_pos]) == (left_id, right_id):
                symbols[pos], symbols[right_pos] = int(self.merged[rank]), _BOUNDARY_ID
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_if_mergeable(prev_pos[pos], pos)
                push_if_mergeable(pos, next_pos[pos])
        return [symbol for symbol in symbols if symbol != _BOUNDARY_ID]


def _pre_tokenize_with_library(text: str) -> list[str]:
    return [
        word
        for word, _ in Split(Regex(BYTE_LEVEL_PATTERN), "isolated").pre_tokenize_str(
            text
        )
    ]


def _byte_level_alphabet() -> list[str]:
    """Return the character for each byte: visible Latin-1 characters map to themselves, the rest to U+0100 and up."""
    extra_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_code_points)
        )
        for byte in range(256)
    ]


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or not model["merges"]
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers, without a normalizer or word markers, are supported"
        )
