"""Model persistence and versioning.

A model is stored as a folder that Spark can read as a sketch table, with a manifest next to the data file. The
manifest is written last and contains that file's checksum, so partially written models are always detected.
"""

from __future__ import annotations

import json
import logging
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offspan import storage
from offspan.errors import LateRowsError, MissingModelError
from offspan.functions import kernels
from offspan.model import Model, Shape
from offspan.operators.lookup import iter_rows_by_key
from offspan.operators.updates import UpdateRule, sketch_to_columns

_SKETCH_FILE = "sketch.parquet"
_MANIFEST_FILE = "_model.json"

_log = logging.getLogger(__name__)


class SavedModel(NamedTuple):
    model: Model
    notes: dict[str, Any]


class ResumeState(NamedTuple):
    """The model to resume from, the pending training rows, and the metadata to save with each batch's version."""

    model: Model
    rows: DataFrame
    notes: dict[int, dict[str, Any]]


def save_model(spark: SparkSession, model: Model, path: str, **notes: Any) -> None:
    """Save a model with JSON metadata from ``notes``, such as its tuned threshold."""
    sketch_bytes = storage.to_parquet_bytes(pa.table(sketch_to_columns(model)))
    counts = {
        "basis_size": model.basis_size,
        "n_rows": model.n_rows,
        "n_updates": model.n_updates,
    }
    manifest = {
        "shape": asdict(model.shape),
        "counts": counts,
        "checksum": zlib.crc32(sketch_bytes),
        "notes": notes,
    }
    storage.write_bytes(spark, f"{path}/{_SKETCH_FILE}", sketch_bytes)
    storage.write_bytes(
        spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest, indent=2).encode()
    )


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load a model exactly as it was saved. Raises ``MissingModelError`` if it is missing or incomplete."""
    if not storage.exists(spark, f"{path}/{_MANIFEST_FILE}"):
        raise MissingModelError(f"There is no complete model at {path}")
    try:
        manifest = json.loads(storage.read_bytes(spark, f"{path}/{_MANIFEST_FILE}"))
    except json.JSONDecodeError as error:
        raise MissingModelError(f"The manifest at {path} is cut off") from error
    sketch_bytes = storage.read_bytes(spark, f"{path}/{_SKETCH_FILE}")
    if zlib.crc32(sketch_bytes) != manifest["checksum"]:
        raise MissingModelError(f"The sketch at {path} does not belong to its manifest")
    shape = Shape(**manifest["shape"])
    sketch = pq.ParquetFile(pa.BufferReader(sketch_bytes)).read()
    directions = kernels.to_matrix(sketch["direction"], shape.width)
    eigenvalues_and_weights = (
        sketch["eigenvalue"].to_numpy(),
        sketch["weight"].to_numpy(),
    )
    return SavedModel(
        Model(shape, directions, *eigenvalues_and_weights, **manifest["counts"]),
        manifest["notes"],
    )


@dataclass(frozen=True)
class ModelVersions:
    """Versioned models, each in a folder ``<path>/<counter>=<n>``. Spark reads them as one partitioned table."""

    spark: SparkSession
    path: str
    counter: str = "batch_no"

    def folder(self, version: int) -> str:
        return f"{self.path}/{self.counter}={version}"

    def save(self, version: int, model: Model, **notes: Any) -> None:
        save_model(self.spark, model, self.folder(version), **notes)

    def load(self, version: int) -> SavedModel:
        return load_model(self.spark, self.folder(version))

    def newest_first(self) -> Iterator[tuple[int, SavedModel]]:
        """Lazily yield ``(version, saved model)`` pairs, newest first, skipping incomplete versions."""
        entries = (
            name.partition("=") for name in storage.list_names(self.spark, self.path)
        )
        for version in sorted(
            (int(value) for name, _, value in entries if name == self.counter),
            reverse=True,
        ):
            try:
                yield version, self.load(version)
            except MissingModelError as error:
                _log.warning("Ignoring a half-written model: %s", error)

    def resume(
        self, initial_model: Model, rule: UpdateRule, df: DataFrame
    ) -> ResumeState:
        """Return the state from which to resume training on ``df``.

        Do not pre-filter ``df`` on its vector columns, since already processed rows are only counted.
        If the latest saved batch has new rows, it is reprocessed from the previous version. Raises
        ``LateRowsError`` if an older batch has, and ValueError if the versions used a different rule or seed.
        """
        rule_options = {"name": rule.name, **asdict(rule)}
        counts = dict(iter_rows_by_key(df.groupBy(self.counter).count(), self.counter))
        metadata_by_batch = {
            version: {
                "rule": rule_options,
                "input_rows": count,
                "earlier_rows": cumulative_count - count,
            }
            for (version, count), cumulative_count in zip(
                counts.items(), accumulate(counts.values())
            )
        }
        versions = self.newest_first()
        for version, (model, saved_metadata) in versions:
            if saved_metadata["rule"] != rule_options:
                raise ValueError(
                    f"{self.path} holds models of other options: {saved_metadata['rule']}"
                )
            if saved_metadata["earlier_rows"] != sum(
                count for batch, count in counts.items() if batch < version
            ):
                raise LateRowsError(
                    f"Batches before {version} have changed since {self.path} learned them; start anew"
                )
            if (
                counts.get(version, saved_metadata["input_rows"])
                == saved_metadata["input_rows"]
            ):
                return ResumeState(
                    model, df.filter(df[self.counter] > version), metadata_by_batch
                )
            previous_model = next((saved.model for _, saved in versions), initial_model)
            return ResumeState(
                previous_model,
                df.filter(df[self.counter] >= version),
                metadata_by_batch,
            )
        return ResumeState(initial_model, df, metadata_by_batch)
