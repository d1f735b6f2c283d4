"""Jobs that treat a table of vectors as a tall-and-skinny matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from offspan import storage
from offspan.functions.scores import matrix_product
from offspan.functions.times import quotient
from offspan.functions.vectors import Dense, with_unit_vector
from offspan.operators import matrix
from offspan.operators.batches import TRAIN
from offspan.operators.moments import compute_moments_by_key
from offspan.operators.updates import append_sketch, sketch_to_dataframe
from offspan.plans.fleet import (
    POINT_SHAPE,
    POINT_LAYOUT,
    resolve_output_folder,
    saved_sketch,
    fit_trusted_model,
    read_valid_points,
)
from offspan.sources.sketches import load_sketch
from offspan.sources.tables import read_table


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of each batch's unit vectors stacked with the saved sketch's weighted rows."""
    sketch = load_sketch(saved_sketch(spark, data_dir, "points"), POINT_SHAPE)
    moments = compute_moments_by_key(
        read_valid_points(spark, data_dir),
        "batch_no",
        POINT_LAYOUT,
        appended=sketch.weighted_rows,
    )
    cells = moments.select(
        "batch_no", posexplode("gram").alias("cell", "gram"), "n_rows"
    )
    i = quotient(col("cell"), POINT_LAYOUT.width).cast("int")
    j = col("cell") % POINT_LAYOUT.width
    return cells.select("batch_no", i.alias("i"), j.alias("j"), "gram", "n_rows")


def sketch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training unit vectors with the saved sketch's weighted rows for a warm-start decomposition."""
    sketch = sketch_to_dataframe(
        spark, load_sketch(saved_sketch(spark, data_dir, "points"), POINT_SHAPE)
    )
    unit_vectors = with_unit_vector(
        read_valid_points(spark, data_dir, TRAIN)
    ).withColumnRenamed("unit_vector", "entries")
    return append_sketch(
        unit_vectors.select("point_id", "entries"),
        sketch,
        Dense(POINT_LAYOUT.width, "entries"),
    )


def truncated_svd(
    spark: SparkSession, data_dir: str, *, count: int = POINT_SHAPE.sketch_size
) -> DataFrame:
    """Compute the top singular values of all points' unit vectors, with each component's feature loadings."""
    components = matrix.build_component_table(
        spark,
        *matrix.truncated_svd(read_valid_points(spark, data_dir), POINT_LAYOUT, count),
    )
    loadings = components.select(
        "*", posexplode("direction").alias("feature_no", "loading")
    )
    return loadings.select("component", "feature_no", "singular_value", "loading")


def svd_row_factors(
    spark: SparkSession, data_dir: str, *, count: int = POINT_SHAPE.sketch_size
) -> DataFrame:
    """Compute each point's coordinates and leverage score with respect to the top singular vectors."""
    row_factors = matrix.with_row_factors(
        read_valid_points(spark, data_dir), POINT_LAYOUT, count
    )
    return row_factors.select("point_id", "factors", "leverage")


def residual_projector(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the trusted model's basis and residual projection matrix so other systems can score unit vectors."""
    folder = resolve_output_folder(spark, out_dir, "projector")
    model = fit_trusted_model(spark, data_dir).require_trained()
    sketch_to_dataframe(spark, model).filter(
        col("component") <= model.basis_size
    ).write.parquet(f"{folder}/basis")
    return storage.write_table(
        matrix.matrices_to_cells(spark, projector=model.projector).coalesce(1),
        f"{folder}/projector",
    )


def matrix_multiply(
    spark: SparkSession, data_dir: str, *, n_outputs: int = 6
) -> DataFrame:
    """Multiply every raw vector by the small matrix in ``factor_cells``."""
    factors = matrix.collect_matrix(
        read_table(spark, data_dir, "factor_cells"), (POINT_LAYOUT.width, n_outputs)
    )
    return read_valid_points(spark, data_dir).select(
        "point_id", matrix_product(POINT_LAYOUT, factors).alias("product")
    )


def matrix_transpose(
    spark: SparkSession, data_dir: str, *, block_size: int = 1024
) -> DataFrame:
    """Transpose the points into one series per feature, split into blocks to keep row size bounded."""
    return matrix.transpose(
        read_valid_points(spark, data_dir), POINT_LAYOUT, "point_id", block_size
    )


def assemble_matrix_rows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, width: int = 12
) -> DataFrame:
    """Build a vector table from the cell change log, keeping each cell's latest value and zero-filling the rest."""
    rows = matrix.assemble_rows(read_table(spark, data_dir, "matrix_cells"), width)
    return storage.write_table(rows, resolve_output_folder(spark, out_dir, "rows"))
