"""Order MinHash: text fingerprints that are sensitive to both content and order (Marçais et al., 2019).

Each k-mer is tagged with its occurrence number to make repeats distinct. Each fingerprint component selects the first
few k-mers under its own random permutation, restores their text order and hashes the resulting tuple. Two texts match
on a component only if they share those k-mers in the same order, so the match rate falls as edit distance grows.

The tagged k-mers are hashed once onto a hash ring, and each component starts at a different point on the ring. This
gives every component a uniformly random permutation from a single shared sort. Only built-in expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    get,
    greatest,
    lit,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from offspan.llm.corpus import sanitize_text, extract_words
from offspan.llm.expressions import count_below, indices, let

# Tokenize by word, or by character for scripts written without spaces (Thai, kana and Han).
WORD_UNITS = r"[^\x20\x09-\x0D\u0e00-\u0e7f\u3000-\u9fff]+|[\u0e00-\u0e7f\u3000-\u9fff]"
CHARACTER_UNITS = r"(?s)."

# A hash and a position are packed into one long for sorting. These bits are enough to index any Spark array.
_POSITION_MASK = (1 << 28) - 1
_HEX_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints from ``n_components`` tuples of ``tuple_size`` k-mers, each ``k`` tokens matching ``units``."""

    k: int = 2
    tuple_size: int = 2
    n_components: int = 64
    units: str = WORD_UNITS

    def fingerprint(self, text: str = "text") -> Column:
        """Compute the fingerprint of a text column, encoded as 8 hex digits per component.

        A text with fewer than k tokens forms a single k-mer, so all null, empty and blank texts share one fingerprint.
        """
        return let(
            let(extract_words(sanitize_text(text), self.units), self._kmers),
            self._signature,
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate text similarity, from 0 to 1, from two fingerprint columns. Returns null if either is null.

        A component matches only if its entire tuple matches, so the match rate is rescaled to a per-k-mer
        similarity by taking its ``tuple_size``-th root.
        """

        def component_matches(start: Column) -> Column:
            return substring(left, start, _HEX_DIGITS) == substring(
                right, start, _HEX_DIGITS
            )

        starts = sequence(
            lit(1), lit(_HEX_DIGITS * self.n_components), lit(_HEX_DIGITS)
        )
        n_matches = aggregate(
            starts,
            lit(0),
            lambda count, start: count + component_matches(start).cast("int"),
        )
        return F.pow(n_matches / self.n_components, 1 / self.tuple_size)

    def _kmers(self, tokens: Column) -> Column:
        starts = indices(greatest(size(tokens) - self.k + 1, lit(1)))
        return transform(
            starts,
            lambda start: xxhash64(*(get(tokens, start + i) for i in range(self.k))),
        )

    def _signature(self, kmers: Column) -> Column:
        def hash_component(ring: Column, component_idx: Column) -> Column:
            def select_positions(start: Column) -> Column:
                min_entries = [
                    ring[(start + i) % size(ring)] for i in range(self.tuple_size)
                ]
                return sort_array(
                    array(
                        *(
                            entry.bitwiseAND(_POSITION_MASK).cast("int")
                            for entry in min_entries
                        )
                    )
                )

            origin = shiftleft(
                component_idx.cast("long") * ((1 << 32) // self.n_components), 32
            )
            ordered_kmers = transform(
                let(count_below(ring, origin), select_positions),
                lambda position: kmers[position],
            )
            return lpad(
                F.hex(shiftrightunsigned(xxhash64(component_idx, ordered_kmers), 32)),
                _HEX_DIGITS,
                "0",
            )

        def hash_all_components(ring: Column) -> Column:
            return transform(
                indices(lit(self.n_components)),
                lambda component_idx: hash_component(ring, component_idx),
            )

        by_kmer = sort_array(transform(kmers, _pack_hash_and_position))
        return translate(
            array_join(let(let(by_kmer, _build_hash_ring), hash_all_components), ""),
            "ABCDEF",
            "abcdef",
        )


def _pack_hash_and_position(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _build_hash_ring(by_kmer: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence number (its offset from the first equal k-mer) and sort the result."""

    def hash_with_occurrence(entry: Column, i: Column) -> Column:
        kmer = entry.bitwiseAND(~_POSITION_MASK)
        occurrence = when(
            get(by_kmer, i - 1) >= kmer, i - count_below(by_kmer, kmer)
        ).otherwise(0)
        return _pack_hash_and_position(
            xxhash64(kmer, occurrence), entry.bitwiseAND(_POSITION_MASK)
        )

    return sort_array(transform(by_kmer, hash_with_occurrence))
