"""Streaming detector options, validated on construction and stored with the model."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col

from offspan.functions.times import interval_start
from offspan.functions.vectors import Dense, Layout, Sparse
from offspan.model import Shape
from offspan.operators.split import Fraction, Split, Threshold
from offspan.operators.updates import RULES, Deterministic, UpdateRule

_OPTION_TYPES = {
    option_type.__name__: option_type
    for option_type in (Threshold, Fraction, Dense, Sparse, *RULES.values())
}


@dataclass(frozen=True)
class DetectorOptions:
    """Configuration for a streaming detector.

    Attributes:
        split: The outlier criterion, either a ``Threshold`` or a ``Fraction``.
        rule: The model update rule.
        layout: The vector layout. Defaults to dense, with the most common width among the first training rows.
        rank, sketch_size: Overrides for the defaults derived from the width.
        batch_seconds: Batch rows into tumbling windows of this many seconds on ``arrived_at``, so that a
            backlog produces the same batches as live processing.
        batch_column: Batch rows by this integer column instead. If neither is set, each trigger is one batch.
        arrival_order: An integer column giving the arrival order of rows, including within a trigger. If set, a row
            is late if it follows a row from a later interval; otherwise, only if an earlier trigger had such a row.
        row_id: The tie-break column for a ``Fraction`` split. By default, ties are broken by read order.
        strict: Fail on an invalid row instead of quarantining it.
    """

    split: Split
    rule: UpdateRule = Deterministic()
    layout: Layout | None = None
    rank: int | None = None
    sketch_size: int | None = None
    batch_seconds: int | None = None
    batch_column: str | None = None
    row_id: str | None = None
    strict: bool = False
    arrival_order: str | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.split, Split) or not isinstance(self.rule, UpdateRule):
            raise TypeError(
                "split must be a Threshold or a Fraction, and rule an UpdateRule"
            )
        if self.batch_seconds is not None and (
            self.batch_seconds < 1 or self.batch_column is not None
        ):
            raise ValueError(
                "batch_seconds must be positive, and cannot be combined with batch_column"
            )
        if (
            self.arrival_order is not None
            and self.batch_seconds is None
            and self.batch_column is None
        ):
            raise ValueError("arrival_order needs batch_seconds or batch_column")
        if self.layout is not None:
            self.rule.check(self.layout)
            self.shape(self.layout.width)

    def shape(self, width: int) -> Shape:
        return Shape.for_width(width, self.rank, self.sketch_size)

    def batch_key(self) -> Column | None:
        if self.batch_seconds is not None:
            return interval_start("arrived_at", self.batch_seconds)
        return (
            None if self.batch_column is None else col(self.batch_column).cast("long")
        )

    def to_json(self) -> dict[str, Any]:
        payload = asdict(self)
        for name, value in payload.items():
            if isinstance(value, dict):
                value["kind"] = type(getattr(self, name)).__name__
        return payload

    @classmethod
    def from_json(cls, payload: dict[str, Any]) -> DetectorOptions:
        def deserialize(kind: str, **fields: Any) -> Any:
            return _OPTION_TYPES[kind](**fields)

        return cls(
            **{
                name: deserialize(**value) if isinstance(value, dict) else value
                for name, value in payload.items()
            }
        )
