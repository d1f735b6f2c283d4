"""Tokenize Arrow batches with the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from offspan.llm import ragged

# Normalizer and pre-tokenizer configs that lowercase text and split it into letter runs, digits and symbol runs.
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation

_SHARED_BYTES = 32 << 20
_ENCODE_CALL_BYTES = 1 << 14


def encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer config is known to give the same ids when a text is encoded word by word."""
    return (
        (config["normalizer"], config["pre_tokenizer"])
        == (_WORD_NORMALIZER, _WORD_PRE_TOKENIZER)
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            for token in config["added_tokens"]
        )
        and config["model"].get("end_of_word_suffix") == "</w>"
        and not config["model"].get("dropout")
    )


class BatchTokenizer:
    """Encodes batches of text without special tokens, padding or truncation.

    If the tokenizer encodes words independently, each distinct word in a batch is encoded only once. Most words are
    Latin letters with optional trailing punctuation. Those letters already form a single pre-token, so they are
    passed directly to the tokenizer's model.
    """

    def __init__(self, content: str) -> None:
        self.tokenizer = _load_tokenizer(content)
        self.by_word = encodes_words_independently(json.loads(content))
        if self.by_word:
            self.of_pieces = _load_tokenizer(content)
            self.of_pieces.normalizer = None
            byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
            self.of_pieces.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
            self.piece_ends = [
                token_id
                for token, token_id in self.tokenizer.get_vocab().items()
                if token.endswith("</w>")
            ]
            # Words never contain a newline, so a newline token can delimit words that are encoded in one call.
            self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in input order, in chunks of bounded size."""
        sizes = ragged.lengths(texts)
        if not self.by_word:
            for chunk in ragged.slices_by_size(sizes):
                yield pa.array(
                    [
                        _encode_text(self.tokenizer, text)
                        for text in texts[chunk].to_pylist()
                    ],
                    pa.list_(pa.int32()),
                )
            return
        for batch in ragged.slices_by_size(sizes, _SHARED_BYTES):
            word_chunks, word_counts = zip(
                *(
                    ragged.split_words(texts[batch][chunk])
                    for chunk in ragged.slices_by_size(sizes[batch])
                )
            )
            words = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
            ids_by_word = self._encode_words(words.dictionary)
            word_offset = 0
            for n_words in word_counts:
                ids = ids_by_word.take(words.indices.slice(word_offset, n_words.sum()))
                word_offset += len(ids)
                yield ragged.to_list_array(
                    ids.flatten(), ragged.row_sums(ragged.lengths(ids), n_words)
                )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_simple_word = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        prefixes = pc.if_else(
            is_simple_word, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
        ).dictionary_encode()
        remainders = pc.if_else(is_simple_word, suffixes, words).dictionary_encode()
        id_lookup = pa.concat_arrays(
            [
                self._encode_pieces(prefixes.dictionary),
                self._encode_any(remainders.dictionary),
            ]
        )
        part_ids = id_lookup.take(
            np.column_stack(
                [prefixes.indices, pc.add(remainders.indices, len(prefixes.dictionary))]
            ).ravel()
        )
        return ragged.to_list_array(
            part_ids.flatten(), ragged.lengths(part_ids).reshape(-1, 2).sum(axis=1)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        ids = _encode_joined_words(self.of_pieces, pieces, " ")
        n_tokens = np.zeros(len(pieces), np.int64)
        n_tokens[ragged.lengths(pieces) > 0] = np.diff(
            np.flatnonzero(np.isin(ids, self.piece_ends)), prepend=-1
        )
        return ragged.to_list_array(ids, n_tokens)

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        ids = _encode_joined_words(self.tokenizer, words, "\n")
        is_delimiter = ids == self.tokenizer.token_to_id("\n")
        return ragged.to_list_array(
            ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        )


def _load_tokenizer(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_joined_words(
    tokenizer: Tokenizer, words: pa.Array, delimiter: str
) -> np.ndarray:
    texts = (
        delimiter.join([*words[chunk].to_pylist(), ""])
        for chunk in ragged.slices_by_size(ragged.lengths(words), _ENCODE_CALL_BYTES)
    )
    return np.fromiter(
        chain.from_iterable(_encode_text(tokenizer, text) for text in texts), np.int32
    )
