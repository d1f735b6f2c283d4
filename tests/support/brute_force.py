"""Brute-force, single-node reference implementation of the detector.

It runs SVD directly on the stacked rows and sorts entire batches, so it is independent of the library
implementation, which only operates on aggregates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

THRESHOLD = 0.333
EPOCH = datetime(1970, 1, 1)


def l2_normalize(vector) -> np.ndarray:
    norm = math.hypot(*vector)
    return np.array(vector, dtype=float) / (norm or 1.0)


def is_sound(vector, width: int) -> bool:
    return (
        vector is not None
        and len(vector) == width
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(sorted(groups.items(), key=lambda item: (item[0] is None, item[0])))


def group_by_batch(rows: Iterable) -> dict:
    return group_by(rows, lambda row: row.batch_no)


def stack_unit_vectors(rows: Iterable, width: int = 25) -> np.ndarray:
    return np.reshape([row.y for row in rows], (-1, width))


def decompose(
    matrix: np.ndarray, max_components: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero squared singular values and their right singular vectors.

    Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    _, values, vectors = np.linalg.svd(matrix, full_matrices=False)
    top_indices = np.flatnonzero(values > 1e-6 * values.max(initial=0.0))[
        :max_components
    ]
    signs = [
        np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[top_indices]
    ]
    return values[top_indices] ** 2, vectors[top_indices] * np.reshape(signs, (-1, 1))


def residual(y: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return y - basis.T @ (basis @ y)


def score(y: np.ndarray, basis: np.ndarray) -> float:
    return float(np.linalg.norm(residual(y, basis)))


def score_and_flag(
    rows: Iterable, basis: np.ndarray, threshold: float = THRESHOLD
) -> list[SimpleNamespace]:
    row_scores = ((row, score(row.y, basis)) for row in rows)
    return [
        SimpleNamespace(**vars(row), score=value, is_outlier=value >= threshold)
        for row, value in row_scores
    ]


def sort_by_score(rows: Iterable) -> list:
    return sorted(rows, key=lambda row: (round(row.score, 9), row.id))


def flag_fraction(rows: list, fraction: float) -> list:
    for index, row in enumerate(sort_by_score(rows)):
        row.is_outlier = index >= int(len(rows) * (1 - fraction))
    return rows


class Sketch:
    """Reference sketch model.

    The update rule is one of ``deterministic``, ``randomized``, ``distributed``, ``global`` or ``frozen``.
    """

    def __init__(
        self,
        width: int,
        rank: int,
        size: int,
        rule: str = "deterministic",
        floor: float = 0.0,
    ) -> None:
        self.width = width
        self.rank = rank
        self.size = size
        self.rule = rule
        self.floor = floor
        self.rows, self.basis = np.zeros((0, width)), None

    def learn(self, rows: list) -> bool:
        if len(rows) < (2 if self.rule == "distributed" else 1) or (
            self.rule == "frozen" and self.basis is not None
        ):
            return False
        size = None if self.rule == "global" else self.size
        self.values, self.vectors = decompose(
            np.vstack([self.rows, stack_unit_vectors(rows, self.width)]), size
        )
        self.weights = self.values - (
            self.values[-1] if len(self.values) == size else 0.0
        )
        self.rows = np.sqrt(self.weights)[:, None] * self.vectors
        self.basis = self.vectors[
            self.values > self.floor * self.values.max(initial=0.0)
        ][: self.rank]
        return True


def run_adaptive_detector(
    rows: Iterable,
    batch_key: Callable,
    sketch: Sketch,
    threshold=THRESHOLD,
    fraction=None,
) -> list:
    """Run the adaptive detector and return the monitored rows with their score, outlier flag and batch ``number``."""
    results, batch_number = [], 0
    for batch in group_by(rows, batch_key).values():
        sketch.learn([row for row in batch if row.feed == "train"])
        if scored_rows := score_and_flag(
            (row for row in batch if row.feed == "monitor"), sketch.basis, threshold
        ):
            batch_number += 1
            for row in (
                scored_rows
                if fraction is None
                else flag_fraction(scored_rows, fraction)
            ):
                row.number = batch_number
            sketch.learn([row for row in scored_rows if not row.is_outlier])
            results += scored_rows
    return results


def parse(text: str, width: int = 16) -> tuple[list[float] | None, str | None]:
    def is_number(token: str) -> bool:
        try:
            float(token)
        except ValueError:
            return False
        return set(token) <= set("0123456789+-.eE") or token.lstrip("+-") in (
            "NaN",
            "Infinity",
        )

    tokens = text.strip("".join(map(chr, range(33)))).split(" ")
    if "" in tokens:
        return None, "empty_token"
    if not all(map(is_number, tokens)):
        return None, "not_a_number"
    if not all(math.isfinite(float(token)) for token in tokens):
        return None, "non_finite"
    return (
        ([float(token) for token in tokens], None)
        if len(tokens) == width
        else (None, "wrong_width")
    )


def number_text(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    normalized = Decimal(repr(abs(value))).normalize()
    digits = "".join(map(str, normalized.as_tuple().digits))
    return f"{'-' if value < 0 else ''}{digits[0]}.{digits[1:] or 0}E{normalized.adjusted()}"


def count_confusion(rows: Iterable, is_flagged: Callable) -> tuple[int, ...]:
    outcomes = [(bool(is_flagged(row)), row.label) for row in rows]
    return tuple(
        outcomes.count(outcome)
        for outcome in ((True, True), (True, False), (False, True), (False, False))
    )


def with_rates(tp: int, fp: int, fn: int, tn: int) -> tuple:
    return (
        tp,
        fp,
        fn,
        tn,
        tp / (tp + fn) if tp + fn else None,
        fp / (fp + tn) if fp + tn else None,
    )


def auc(rows: list) -> float | None:
    positives, negatives = (
        [round(row.score, 9) for row in rows if row.label is label]
        for label in (True, False)
    )
    score_diffs = np.subtract.outer(positives, negatives)
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


class Tables:
    """Load test tables from a directory into memory, adding an ``id`` and unit vector ``y`` to each valid row."""

    def __init__(self, path: str) -> None:
        self.path = path

    def read(self, table_name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()
        ]

    @cached_property
    def points(self) -> list:
        labels_by_point = group_by(self.read("point_labels"), lambda row: row.point_id)
        points = [row for row in self.read("points") if is_sound(row.features, 25)]
        for row in points:
            labels = [
                label.is_anomaly
                for label in labels_by_point.get(row.point_id, [])
                if label.is_anomaly is not None
            ]
            row.id, row.y, row.label = (
                row.point_id,
                l2_normalize(row.features),
                max(labels, default=None),
            )
        return points

    @property
    def training(self) -> list:
        return [row for row in self.points if row.feed == "train"]

    @property
    def monitored(self) -> list:
        return [row for row in self.points if row.feed == "monitor"]

    def trusted_basis(self, rank: int = 5) -> np.ndarray:
        return decompose(stack_unit_vectors(self.training), rank)[1]

    def detected(self, rank: int = 5) -> list:
        return score_and_flag(self.monitored, self.trusted_basis(rank))

    def saved(self, name: str, width: int) -> list:
        return [
            row
            for row in self.read("saved_sketches")
            if row.sketch_name == name and is_sound(row.direction, width)
        ]

    @cached_property
    def saved_basis(self) -> np.ndarray:
        return decompose(
            np.array([l2_normalize(row.direction) for row in self.saved("points", 25)])
        )[1]

    def saved_sketch(self, name: str, sketch: Sketch) -> Sketch:
        rows = [
            row for row in self.saved(name, sketch.width) if 0 <= row.weight < math.inf
        ]
        sketch.rows = np.array(
            [math.sqrt(row.weight) * np.array(row.direction) for row in rows]
        )
        sketch.basis = decompose(
            np.array(
                [
                    l2_normalize(row.direction)
                    for row in rows
                    if 1 <= row.component <= sketch.rank
                ]
            )
        )[1]
        return sketch

    def replayed(
        self, rule: str = "deterministic", fraction: float | None = None
    ) -> list:
        return run_adaptive_detector(
            self.points,
            lambda row: row.batch_no,
            Sketch(25, 5, 5, rule),
            fraction=fraction,
        )

    @cached_property
    def raw_lines(self) -> list:
        lines = []
        for feed in "train", "monitor":
            for row in self.read(f"{feed}_lines"):
                row.id = row.line_id
                row.feed = feed
                row.second = (row.arrived_at - EPOCH) // timedelta(seconds=1)
                row.features, row.reason = parse(row.line_text)
                row.y = row.features and l2_normalize(row.features)
                lines.append(row)
        return lines

    def lines(self, *feeds: str) -> list:
        return [
            row
            for row in self.raw_lines
            if row.reason is None and row.feed in (feeds or ("train", "monitor"))
        ]

    def streamed(
        self, rule: str = "deterministic", seconds: int = 60, **split: float
    ) -> list:
        return run_adaptive_detector(
            self.lines(),
            lambda row: row.second // seconds,
            Sketch(16, 3, 4, rule),
            **split,
        )

    @cached_property
    def counters(self) -> list:
        counters = []
        for row in self.read("sparse_points"):
            if (
                row.width != 16384
                or row.indices is None
                or not is_sound(row.entries, len(row.indices))
            ):
                continue
            if None not in row.indices and all(
                a < b for a, b in zip([-1, *row.indices], [*row.indices, 16384])
            ):
                row.id, row.y = row.row_id, np.zeros(16384)
                row.y[row.indices] = l2_normalize(row.entries)
                counters.append(row)
        return counters
