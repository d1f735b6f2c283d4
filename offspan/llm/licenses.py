"""Detect license notices, including reworded or reflowed ones, by diagonal voting.

Each word k-gram of a text is hashed and joined to the matching template k-grams. The hits for one notice all have
about the same offset between text and template, so they lie on neighbouring diagonals, as in FASTA (Pearson and
Lipman, 1988). Bands of diagonals with enough votes are then joined back to their texts and verified by word-level
edit distance. All steps use built-in Spark operations.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    element_at,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from offspan import storage
from offspan.llm.corpus import ascii_lower, row_key, sanitize_text, extract_words
from offspan.llm.expressions import indices, let
from offspan.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate

# Expects lower-cased text. The JVM matches this many times faster than the negated class of ASCII separators.
LICENSE_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Templates are broadcast, at about 10 bytes per character. The limit allows for thousands of full licenses.
MAX_TOTAL_CHARS = 16 << 20
MAX_TEMPLATE_CHARS = 100_000

# Diagonals are merged if their gap is at most a quarter of the template length, capped at this value.
MAX_DRIFT = 8
# Minimum fraction of the template's k-grams that a band's hits must cover to qualify for verification.
MIN_VOTE_SHARE = 0.1
# Maximum number of 64-bit cells in the broadcast Bloom filter of texts with candidate bands.
MAX_FILTER_CELLS = 1 << 20


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    k: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and non-null ``phrases`` and ``notices`` arrays in text order.

    Words are split on ASCII punctuation, control characters and spaces, have A to Z lower-cased, and are 0-indexed.
    ``phrases`` holds the start and label of every exact match of one of the lower-case phrases.
    ``notices`` holds start, end (exclusive), label and score: 1 minus the word-level edit distance between span and
    template, normalized by the longer length. Where notices overlap, the one with the most matching words is kept.
    """
    texts = docs.select(
        let(row_key(), lambda key: key).alias("key"),
        _extract_license_words(sanitize_text()).alias("words"),
    )
    exact_matches = texts.select(
        "key",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_matches(phrases).alias("phrases"),
    )

    template_table = _build_template_table(docs.sparkSession, templates)
    windows = _extract_candidate_windows(
        _find_candidate_bands(_match_ngrams(texts, template_table, k), k), docs, k
    )
    notices = _resolve_overlapping_notices(
        _verify_candidates(
            windows.join(broadcast(template_table), "template"), min_score
        )
    )
    # Materialize so Spark can split join partitions skewed by duplicate rows, which it won't do against an aggregate.
    matches = exact_matches.join(storage.materialize(notices, "notices"), "key", "left")
    return matches.select(
        "key.doc_id",
        "n_words",
        "phrases",
        coalesce("notices", array()).alias("notices"),
    )


def _extract_license_words(text: Column) -> Column:
    return extract_words(ascii_lower(text), LICENSE_WORD_PATTERN)


def _find_phrase_matches(phrases: Mapping[str, str]) -> Column:
    words = col("words")

    def match_phrase(starts: Column, phrase: list[str], label: str) -> Column:
        matching = F.filter(
            starts, lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase)
        )
        return transform(
            matching,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )

    def match_all_phrases(starts: Column) -> Column:
        empty = array().cast("array<struct<start int, label string>>")
        return sort_array(
            concat(
                empty,
                *(
                    match_phrase(starts, phrase.split(), label)
                    for phrase, label in phrases.items()
                ),
            )
        )

    first_words = [phrase.split()[0] for phrase in phrases]
    return let(
        F.filter(indices(F.size(words)), lambda start: words[start].isin(first_words)),
        match_all_phrases,
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    sizes = [len(template.text) for template in templates]
    if max(sizes, default=0) > MAX_TEMPLATE_CHARS or sum(sizes) > MAX_TOTAL_CHARS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_CHARS} characters each and {MAX_TOTAL_CHARS} in all"
        )
    serialized = json.dumps(
        [
            {"template": index, **template._asdict()}
            for index, template in enumerate(templates)
        ]
    )
    parsed = from_json(
        lit(serialized),
        "array<struct<template int, label string, text string, keywords string>>",
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(parsed))
        .withColumns(
            {
                "wording": _extract_license_words(col("text")),
                "keywords": _extract_license_words(col("keywords")),
            }
        )
        .drop("text")
    )


def _explode_ngrams(
    df: DataFrame, words_col: str, position_col: str, k: int
) -> DataFrame:
    """Return one row per word k-gram, with its position and its hash ``gram``."""
    starts = sequence(lit(0), F.size(words_col) - k)
    exploded = df.withColumn(
        position_col, explode(when(F.size(words_col) >= k, starts))
    )
    return exploded.withColumn(
        "gram", xxhash64(*(col(words_col)[col(position_col) + i] for i in range(k)))
    )


def _match_ngrams(texts: DataFrame, template_table: DataFrame, k: int) -> DataFrame:
    template_ngrams = _explode_ngrams(template_table, "wording", "place", k)
    template_ngrams = template_ngrams.select(
        "gram", "template", "place", F.size("wording").alias("size")
    )
    hits = _explode_ngrams(texts, "words", "position", k).join(
        broadcast(template_ngrams), "gram"
    )
    diagonal = (col("position") - col("place")).alias("diagonal")
    return hits.select(
        "key", "template", "size", diagonal, struct("position", "place").alias("hit")
    )


def _allowed_drift(size: Column) -> Column:
    return least(greatest((size / 4).cast("int"), lit(1)), lit(MAX_DRIFT))


def _find_candidate_bands(hits: DataFrame, k: int) -> DataFrame:
    """Aggregate votes per diagonal, merge neighbouring diagonals into bands, and keep the bands with enough votes."""
    diagonals = hits.groupBy("key", "template", "size", "diagonal").agg(
        collect_set("hit").alias("votes")
    )
    window_spec = Window.partitionBy("key", "template").orderBy("diagonal")
    banded = (
        diagonals.repartition("key")
        .withColumn(
            "opens_band",
            col("diagonal") - lag("diagonal").over(window_spec)
            > _allowed_drift(col("size")),
        )
        .withColumn("band", count_if("opens_band").over(window_spec))
    )
    votes = sort_array(flatten(collect_list("votes")))
    bands = banded.groupBy("key", "template", "size", "band").agg(votes.alias("votes"))
    return bands.filter(
        F.size(array_distinct("votes.place")) >= MIN_VOTE_SHARE * (col("size") - k + 1)
    )


def _extract_candidate_windows(bands: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Add each band's ``window``: the words in the template's expected span, padded by the drift on both sides.

    The window begins at ``offset``. The hits span ``hit_start`` to ``hit_end``, and their diagonals give the
    expected span of the whole template, ``due_start`` to ``due_end``.
    """
    first_hit = col("votes")[0]
    last_hit = element_at("votes", -1)
    expected_start = first_hit["position"] - first_hit["place"]
    band = struct(
        "template",
        "size",
        first_hit["position"].alias("hit_start"),
        (last_hit["position"] + k).alias("hit_end"),
        expected_start.alias("due_start"),
        (last_hit["position"] - last_hit["place"] + col("size")).alias("due_end"),
        greatest(expected_start - _allowed_drift(col("size")), lit(0)).alias("offset"),
    )
    bands_by_key = storage.materialize(
        bands.groupBy("key").agg(collect_list(band).alias("bands")), "bands"
    )

    def with_window(band: Column, words: Column) -> Column:
        length = band["due_end"] + _allowed_drift(band["size"]) - band["offset"]
        return band.withField("window", F.slice(words, band["offset"] + 1, length))

    texts = docs.select(let(row_key(), lambda key: key).alias("key"), "text")
    texts = _bloom_filter_by_key(texts, bands_by_key).join(bands_by_key, "key")
    windows = let(
        _extract_license_words(sanitize_text()),
        lambda words: transform("bands", lambda band: with_window(band, words)),
    )
    return texts.select("key", inline(windows)).distinct()


def _bloom_filter_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``df`` on ``key`` with a Bloom filter of ``keys`` to reduce join shuffle. May keep false positives.

    Each key sets three bits in one cell. Only non-empty cells are broadcast.
    """
    cell = pmod(xxhash64("key"), lit(MAX_FILTER_CELLS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, pmod(hash(key, {salt}), 64))" for salt in range(3))
    )
    cells = keys.groupBy(cell.alias("cell")).agg(bit_or(bitmask).alias("set_bits"))
    might_contain = (cell == col("cell")) & (
        bitmask.bitwiseAND(bitwise_not("set_bits")) == 0
    )
    return df.join(broadcast(cells), might_contain).select(*df.columns)


def _verify_candidates(windows: DataFrame, min_score: float) -> DataFrame:
    """Extend each band's hits to the window span that best matches the template: first the start, then the end.

    Boundaries are searched within the allowed drift of the hit and expected boundaries. Ties in edit distance go to
    the span with more template words, then to the shorter one, so that a notice does not overlap the next.
    """
    offset, size = col("offset"), col("size")
    window_end = offset + F.size("window")

    def encode_words(words_col: str) -> Column:
        """Encode each word as one character by its first template position, since Spark's levenshtein takes strings."""
        codes = transform(
            words_col,
            lambda word: lpad(F.hex(array_position("wording", word) + 1), 4, "0"),
        )
        return decode(unhex(array_join(codes, "")), "UTF-16BE")

    def list_boundaries(
        hit: Column, expected: Column, low: Column, high: Column
    ) -> Column:
        nearby = array_union(
            *(
                sequence(pos - _allowed_drift(size), pos + _allowed_drift(size))
                for pos in (hit, expected)
            )
        )
        return when(hit == expected, array(hit)).otherwise(
            F.filter(nearby, lambda pos: pos.between(low, high))
        )

    def score_span(start: Column, end: Column) -> Column:
        span = F.slice("window", start - offset + 1, end - start)
        max_length = greatest(end - start, size)

        def build_sort_key(distance: Column) -> Column:
            score = (max_length - distance) / max_length
            return struct(
                (F.size(array_except("keywords", span)) == 0).alias("has_keywords"),
                (score >= min_score).alias("is_near"),
                (-distance).alias("nearness"),
                F.size(array_intersect("wording", span)).alias("n_shared"),
                (start - end).alias("brevity"),
                start.alias("start"),
                end.alias("end"),
                score.alias("score"),
            )

        return let(
            levenshtein(
                substr("spelled_window", start - offset + 1, end - start),
                "spelled_wording",
            ),
            build_sort_key,
        )

    starts = list_boundaries(
        col("hit_start"), col("due_start"), offset, col("hit_start")
    )
    ends = list_boundaries(col("hit_end"), col("due_end"), col("hit_end"), window_end)
    best_start = array_max(
        transform(starts, lambda start: score_span(start, window_end))
    )["start"]
    best = array(
        let(
            best_start,
            lambda start: array_max(
                transform(ends, lambda end: score_span(start, end))
            ),
        )
    )
    encoded = windows.withColumns(
        {
            "spelled_window": encode_words("window"),
            "spelled_wording": encode_words("wording"),
        }
    )
    accepted = encoded.select("key", "size", "label", inline(best)).filter(
        "has_keywords AND is_near"
    )
    return accepted.select("key", "size", "start", "end", "label", "score")


def _resolve_overlapping_notices(notices: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_groups = notices.withColumn("opens_pile", col("start") >= prev_max_end)
    overlap_groups = overlap_groups.withColumn(
        "pile", count_if("opens_pile").over(window_spec)
    )
    notice = struct("start", "end", "label", "score").alias("notice")
    sort_key = struct(
        F.round(col("score") * col("size")).alias("matching"), "score", notice
    )
    best = overlap_groups.groupBy("key", "pile").agg(
        F.max(sort_key)["notice"].alias("notice")
    )
    return best.groupBy("key").agg(sort_array(collect_list("notice")).alias("notices"))
