"""Profile and validate input data so that invalid records do not reach the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    floor,
    least,
    mode,
    size,
    sqrt,
    struct,
    when,
)

from offspan.errors import InvalidInputError
from offspan.model import FEATURES_PER_DIRECTION
from offspan.operators.lookup import LookupTable

FILE_KEY = ("feed", "file_name")

_MAX_FILE_NAME_BYTES = 255
_MAX_EXAMPLE_CHARS = 300


def raise_on_invalid_rows(validated_df: DataFrame) -> None:
    """Enforce strict mode: raise with an example row if any row has a non-null ``reason``."""
    invalid_row = validated_df.filter(col("reason").isNotNull()).first()
    if invalid_row is not None:
        details = ", ".join(
            f"{name}={value!r:.{_MAX_EXAMPLE_CHARS}}"
            for name, value in invalid_row.asDict().items()
        )
        raise InvalidInputError(f"Invalid input: {details}")


def build_file_report(parsed_df: DataFrame) -> DataFrame:
    """Report line counts, the first invalid line and the acceptance status for each feed and file."""
    is_invalid = col("reason").isNotNull()
    first_invalid = F.min(when(is_invalid, struct("line_no", "line_id", "reason")))
    return parsed_df.groupBy(*FILE_KEY).agg(
        count("*").alias("n_lines"),
        count("reason").alias("n_invalid"),
        first_invalid.line_no.alias("first_bad_line"),
        first_invalid.reason.alias("first_reason"),
        (count("reason") == 0).alias("accepted"),
    )


def with_file_status(lines_df: DataFrame, stored_report_df: DataFrame) -> DataFrame:
    """Join each file's ``accepted`` flag onto its lines."""
    file_statuses = LookupTable.of_stored(
        stored_report_df.select(*FILE_KEY, "accepted"), row_bytes=_MAX_FILE_NAME_BYTES
    )
    return file_statuses.attach(lines_df, FILE_KEY, spread_by=["line_id"])


def build_width_report(
    df: DataFrame, batch_col: str, id_col: str, features_col: str = "features"
) -> DataFrame:
    """Report the row count and implied model shape for each batch and vector width.

    ``is_inferred`` marks the width of the batch's first non-null vector.
    """
    widths_df = (
        df.filter(col(features_col).isNotNull())
        .groupBy(batch_col, size(features_col).alias("width"))
        .agg(count("*").alias("n_rows"), F.min(id_col).alias("first_row"))
    )
    sketch_size = floor(sqrt("width")).cast("int")
    rank = least(floor(col("width") / FEATURES_PER_DIRECTION).cast("int"), sketch_size)
    return widths_df.select(
        batch_col,
        "width",
        "n_rows",
        sketch_size.alias("sketch_size"),
        rank.alias("subspace_rank"),
        (rank >= 1).alias("usable"),
        (
            col("first_row") == F.min("first_row").over(Window.partitionBy(batch_col))
        ).alias("is_inferred"),
    )


def get_most_common_width(df: DataFrame, features_col: str = "features") -> int | None:
    """Return the most common vector width, or None if there are no vectors.

    Using the mode prevents a malformed first line from determining the width.
    """
    return df.agg(mode(array_size(features_col), deterministic=True)).first()[0]
