"""Parse and format vectors in the input, console and saved-file text formats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    raise_error,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import StringType

from offspan.functions.scores import apply_arrow_udf
from offspan.functions.vectors import all_finite

# Matches a decimal number. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DOUBLE_PATTERN = rf"(?:{NUMBER_PATTERN}|[+-]?+(?:NaN|Infinity))"

# Characters U+0000 through U+0020 are trimmed from both ends of a line.
_TRIM_CHARS = "".join(map(chr, range(0x21)))

# Magnitudes in this range are formatted without an exponent.
_DECIMAL_NOTATION_RANGE = (1e-3, 1e7)

_EXPONENTS = np.arange(-324, 309)
_POWERS_OF_TEN = np.array([float(f"1e{exponent}") for exponent in _EXPONENTS])


def _token_list_pattern(token_pattern: str) -> str:
    return rf"\A{token_pattern}(?: {token_pattern})*+\z"


def parse_lines(
    df: DataFrame, width: int | None = None, column: str = "line_text"
) -> DataFrame:
    """Parse lines of numbers delimited by single spaces into ``features``, adding a ``reason`` for invalid lines.

    The reason is the first match among ``empty_token``, ``not_a_number``, ``non_finite`` and, if
    ``width`` is given, ``wrong_width``. Exactly one of the two new columns is null.
    """
    text = col("_text")
    numbers = col("_numbers")
    malformed_reason = (
        when((text == "") | text.contains("  "), "empty_token")
        .when(text.rlike(_token_list_pattern(_DOUBLE_PATTERN)), "non_finite")
        .otherwise("not_a_number")
    )
    reason = when(numbers.isNull(), malformed_reason).when(
        ~all_finite(numbers), "non_finite"
    )
    if width is not None:
        reason = reason.when(size(numbers) != width, "wrong_width")
    return (
        df.withColumn("_text", btrim(column, lit(_TRIM_CHARS)))
        .withColumn(
            "_numbers",
            when(
                text.rlike(_token_list_pattern(NUMBER_PATTERN)),
                split(text, " ").cast("array<double>"),
            ),
        )
        .withColumn("reason", reason)
        .withColumn("features", when(col("reason").isNull(), numbers))
        .drop("_text", "_numbers")
    )


def format_console_line(
    features: str | Column = "features", score: str | Column = "score"
) -> Column:
    """Format a vector and its score for the console, e.g. ``([4.0,3.0,-1.0E-4],0.6)``."""
    return _format_scored_line(
        features, score, opening="([", separator=",", middle="],", closing=")"
    )


def format_saved_line(
    features: str | Column = "features", score: str | Column = "score"
) -> Column:
    """Format a vector and its score for saving: the console format with a space for each bracket and comma."""
    return _format_scored_line(
        features, score, opening="  ", separator=" ", middle="  ", closing=" "
    )


def parse_saved_lines(df: DataFrame, column: str = "value") -> DataFrame:
    """Replace a column of saved lines with the parsed ``features`` and ``score``. Malformed lines raise an error."""
    parse_error = raise_error(concat(lit("Not a saved line: "), column))
    parts = when(size("_parts") == 2, col("_parts")).otherwise(parse_error)
    return df.withColumn("_parts", split(trim(column), "  ")).select(
        split(parts[0], " ").cast("array<double>").alias("features"),
        parts[1].cast("double").alias("score"),
        *df.drop(column).columns,
    )


def _format_scored_line(
    features: str | Column,
    score: str | Column,
    *,
    opening: str,
    separator: str,
    middle: str,
    closing: str,
) -> Column:
    def scored_line(vectors: pa.Array, scores: pa.Array) -> pa.Array:
        offsets = pc.subtract(vectors.offsets, vectors.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, format_doubles(vectors.flatten())),
            separator,
        )
        return pc.binary_join_element_wise(
            opening, joined, middle, format_doubles(scores), closing, ""
        )

    return apply_arrow_udf(scored_line, StringType(), features, score)


def format_doubles(numbers: pa.Array) -> pa.Array:
    """Format finite doubles with the fewest digits that round-trip: ``4.0``, ``-0.0``, ``1.25E7``, ``1.0E-4``.

    Spark's string cast uses the same format, but before Java 19 it prints extra digits for some values, such
    as 2e23, so the output would depend on the cluster's Java version.
    """
    values = numbers.to_numpy()
    formatted = pc.cast(numbers, pa.string())
    formatted = pc.binary_join_element_wise(
        formatted, pc.if_else(values == np.trunc(values), ".0", ""), ""
    )
    magnitudes = np.abs(values)
    is_scientific = (magnitudes >= _DECIMAL_NOTATION_RANGE[1]) | (
        (magnitudes < _DECIMAL_NOTATION_RANGE[0]) & (values != 0)
    )
    if not is_scientific.any():
        return formatted
    return pc.replace_with_mask(
        formatted, is_scientific, _format_scientific(values[is_scientific])
    )


def _format_scientific(values: np.ndarray) -> pa.Array:
    magnitudes = np.abs(values)
    digits = pc.ascii_trim(
        pc.replace_substring_regex(pc.cast(magnitudes, pa.string()), r"\.|e.*", ""), "0"
    )
    leading_digit = pc.utf8_slice_codeunits(digits, 0, 1)
    fraction = pc.ascii_rpad(pc.utf8_slice_codeunits(digits, 1), 1, "0")
    exponents = _EXPONENTS[
        np.searchsorted(_POWERS_OF_TEN, magnitudes, side="right") - 1
    ]
    sign = pc.if_else(values < 0, "-", "")
    return pc.binary_join_element_wise(
        sign, leading_digit, ".", fraction, "E", pc.cast(exponents, pa.string()), ""
    )
