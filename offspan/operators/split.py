"""Classify scored rows as normal or outliers, by a score threshold or by a fraction of each batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
)
from pyspark.sql.types import IntegralType

from offspan import storage
from offspan.functions.scores import quantize_score, quantize_score_array
from offspan.operators.lookup import LookupTable
from offspan.operators.ordering import select_keys_at_position, add_row_numbers

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class Threshold:
    """Flags rows with a score of at least ``value`` as outliers."""

    name: ClassVar[str] = "threshold"

    value: float

    def __post_init__(self) -> None:
        if not self.value >= 0:
            raise ValueError(
                f"The threshold must not be negative, but got {self.value}"
            )

    def is_outlier(self, tiebreakers: Sequence[str] = ()) -> Column:
        return col("score") >= float(self.value)

    def flags(
        self, scores: np.ndarray, tiebreakers: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Evaluate ``is_outlier`` on NumPy arrays within a task."""
        return scores >= self.value


@dataclass(frozen=True)
class Fraction:
    """Flags the highest-scoring fraction ``value`` of each batch as outliers.

    Rows are ordered by score, quantized to 9 decimal places, and then by the tiebreaker columns.
    """

    name: ClassVar[str] = "fraction"

    value: float

    def __post_init__(self) -> None:
        if not 0 <= self.value <= 1:
            raise ValueError(
                f"The fraction must lie between 0 and 1, but got {self.value}"
            )

    def quota(self, n_rows: Column) -> Column:
        return normal_row_count(n_rows, lit(float(self.value)))


@dataclass(frozen=True)
class SortKeyCutoff:
    """A fraction resolved for one batch: the sort key of the first outlier, or None if there are no outliers."""

    key: tuple[int, ...] | None

    def is_outlier(self, tiebreakers: Sequence[str]) -> Column:
        if self.key is None:
            return lit(False)
        return _is_key_at_or_after(
            _sort_key(tiebreakers), [lit(part) for part in self.key]
        )

    def flags(
        self, scores: np.ndarray, tiebreakers: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Evaluate ``is_outlier`` on NumPy arrays within a task."""
        if self.key is None:
            return np.zeros(len(scores), dtype=bool)
        return _is_key_at_or_after(
            [quantize_score_array(scores), *tiebreakers], self.key
        )


Split = Threshold | Fraction
Cutoff = Threshold | SortKeyCutoff


def normal_row_count(n_rows: Column, fraction: Column) -> Column:
    """Return a batch's normal row count. The floating-point product is floored, so 10 rows at 0.9 give 0."""
    return floor(n_rows.cast("double") * (1.0 - fraction))


def resolve_cutoffs(
    df: DataFrame,
    scores: Column,
    splits: Sequence[Split],
    tiebreakers: Sequence[str],
    n_rows: int | None = None,
) -> list[Cutoff]:
    """Resolve splits to cutoffs for one batch, so that each row can be flagged independently.

    ``scores`` is an array column with one score per split. Thresholds require no scan, and
    all fractions are resolved in the same passes over the data.
    """
    fractions = {
        index: split
        for index, split in enumerate(splits)
        if isinstance(split, Fraction)
    }
    if not fractions:
        return list(splits)
    _check_tie_break(df, tiebreakers)
    keys_df = df.select(*tiebreakers, scores.alias("_scores"))
    keys_df = keys_df.select(
        *tiebreakers, posexplode("_scores").alias("_split", "score")
    )
    keys_df = keys_df.filter(col("_split").isin(*fractions)).withColumn(
        "_step", quantize_score(col("score"))
    )
    split_values = lit([float(split.value) for split in splits])
    cutoffs = select_keys_at_position(
        keys_df,
        "_split",
        ["_step", *tiebreakers],
        lambda n: normal_row_count(n, split_values[col("_split")]),
        n_rows,
    )
    cutoff_keys = {row[0]: tuple(row[1:]) for row in cutoffs.table.collect()}
    return [
        SortKeyCutoff(cutoff_keys.get(index)) if index in fractions else split
        for index, split in enumerate(splits)
    ]


def flag_outliers(
    scored_df: DataFrame,
    split: Split,
    tiebreakers: Sequence[str] = (),
    batch_col: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add an ``is_outlier`` column. Without ``batch_col``, all rows form one batch, of size ``n_rows`` if known.

    Neither split shuffles the full rows. A fraction finds each batch's cutoff from the sort keys alone and
    compares every row with it. This requires integer ``tiebreakers`` that uniquely identify the rows. With
    non-integer or no tiebreakers, duplicates are allowed, and rows tied at the cutoff are split by row number.
    """
    if isinstance(split, Fraction) and not _are_integral_columns(
        scored_df, tiebreakers
    ):
        return _flag_by_numbering_ties(scored_df, split, tiebreakers, batch_col, n_rows)
    if batch_col is None or isinstance(split, Threshold):
        (cutoff,) = resolve_cutoffs(
            scored_df, array("score"), [split], tiebreakers, n_rows
        )
        return scored_df.withColumn("is_outlier", cutoff.is_outlier(tiebreakers))
    _check_tie_break(scored_df, tiebreakers)
    key = _sort_key(tiebreakers)
    cutoff_cols = [f"_first_{index}" for index in range(len(key))]
    cutoffs = select_keys_at_position(
        scored_df.withColumns(dict(zip(cutoff_cols, key))),
        batch_col,
        cutoff_cols,
        split.quota,
    )
    is_outlier = coalesce(
        _is_key_at_or_after(key, [col(name) for name in cutoff_cols]), lit(False)
    )
    return cutoffs.attach(scored_df, [batch_col], tiebreakers).select(
        *scored_df.columns, is_outlier.alias("is_outlier")
    )


def flag_outliers_approx(
    scored_df: DataFrame, fraction: Fraction, batch_col: str, id_col: str
) -> DataFrame:
    """Flag roughly ``fraction`` of each batch, using a ``cutoff`` score from a mergeable quantile summary."""
    cutoff = percentile_approx("score", 1.0 - fraction.value, QUANTILE_ACCURACY)
    cutoffs = LookupTable.of(scored_df.groupBy(batch_col).agg(cutoff.alias("cutoff")))
    is_outlier = (col("score") >= col("cutoff")).alias("is_outlier")
    return cutoffs.attach(scored_df, [batch_col], [id_col]).select(
        *scored_df.columns, "cutoff", is_outlier
    )


def rank_by_score(
    scored_df: DataFrame, batch_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``score_rank``, each row's exact zero-based rank within its batch, ordered as in ``Fraction``."""
    quantized_df = scored_df.withColumn("_step", quantize_score(col("score")))
    return add_row_numbers(
        quantized_df, ["_step", *tiebreakers], within=[batch_col], output="score_rank"
    ).drop("_step")


def _flag_by_numbering_ties(
    scored_df: DataFrame,
    fraction: Fraction,
    tiebreakers: Sequence[str],
    batch_col: str | None,
    n_rows: int | None,
) -> DataFrame:
    """Flag outliers by cutoff score, breaking ties with a distributed sort of only the rows at the cutoff."""
    keys = {
        "_batch": lit(0) if batch_col is None else col(batch_col),
        "_step": quantize_score(col("score")),
    }
    df = storage.materialize(
        scored_df.withColumns(keys).withColumn("_row", monotonically_increasing_id()),
        "scored",
    )
    candidates_df = df.withColumnRenamed("_step", "_border")
    df = select_keys_at_position(
        candidates_df, "_batch", ["_border"], fraction.quota, n_rows
    ).attach(df, ["_batch"], ["_row"])
    quantized_score = col("_step")
    cutoff = col("_border")
    n_normal_ties = fraction.quota(count("*")) - count_if(quantized_score < cutoff)
    quotas = LookupTable.of(
        df.groupBy("_batch").agg(n_normal_ties.alias("_normal_ties"))
    )
    tied_df = add_row_numbers(
        df.filter(quantized_score == cutoff),
        [*tiebreakers, "_row"],
        ["_batch"],
        output="_tie",
    )
    tied_df = quotas.attach(tied_df, ["_batch"], ["_row"]).withColumn(
        "is_outlier", col("_tie") >= col("_normal_ties")
    )
    untied_df = df.filter(~quantized_score.eqNullSafe(cutoff)).withColumn(
        "is_outlier", coalesce(quantized_score > cutoff, lit(False))
    )
    return untied_df.select(*scored_df.columns, "is_outlier").union(
        tied_df.select(*scored_df.columns, "is_outlier")
    )


def _are_integral_columns(df: DataFrame, columns: Sequence[str]) -> bool:
    return bool(columns) and all(
        isinstance(df.schema[name].dataType, IntegralType) for name in columns
    )


def _check_tie_break(df: DataFrame, tiebreakers: Sequence[str]) -> None:
    if not _are_integral_columns(df, tiebreakers):
        raise ValueError(
            f"A fraction needs whole-number tie-break columns, but got {list(tiebreakers)}"
        )


def _sort_key(tiebreakers: Sequence[str]) -> list[Column]:
    return [quantize_score(col("score")), *map(col, tiebreakers)]


def _is_key_at_or_after(key: Sequence, cutoff: Sequence) -> Column | np.ndarray:
    """Return whether ``key >= cutoff`` in lexicographic order. Supports Spark columns and NumPy arrays."""
    if len(key) == 1:
        return key[0] >= cutoff[0]
    return (key[0] > cutoff[0]) | (
        (key[0] == cutoff[0]) & _is_key_at_or_after(key[1:], cutoff[1:])
    )
