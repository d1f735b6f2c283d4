"""The subspace model and its sufficient statistics. Their sizes depend on vector width, never on row count."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from offspan.errors import UntrainedModelError
from offspan.functions import kernels

FEATURES_PER_DIRECTION = 5


@dataclass(frozen=True)
class Shape:
    """Model dimensions: vector ``width``, ``rank`` of the normal subspace, and number of directions in the sketch."""

    width: int
    rank: int
    sketch_size: int

    def __post_init__(self) -> None:
        if not 1 <= self.rank <= self.sketch_size <= self.width:
            raise ValueError(f"Need 1 <= rank <= sketch_size <= width, but got {self}")

    @classmethod
    def for_width(
        cls, width: int, rank: int | None = None, sketch_size: int | None = None
    ) -> Shape:
        """Build a shape, defaulting to sketch_size = max(isqrt(width), rank) and rank = min(width // 5, sketch_size)."""
        if sketch_size is None:
            sketch_size = max(math.isqrt(width), rank or 0)
        if rank is None:
            rank = min(width // FEATURES_PER_DIRECTION, sketch_size)
        return cls(width, rank, sketch_size)


@dataclass(frozen=True, eq=False)
class Moments:
    """A row count and Gram matrix (the sum of the rows' outer products). Additive across disjoint sets of rows."""

    n_rows: int
    gram: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        return cls(len(rows), rows.T @ rows)

    @classmethod
    def zero(cls, width: int) -> Moments:
        return cls(0, np.zeros((width, width)))

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n_rows + other.n_rows, self.gram + other.gram)


@dataclass(frozen=True, eq=False)
class Model:
    """Weighted directions in descending eigenvalue order. The first ``basis_size`` span the normal subspace.

    ``eigenvalues`` come from the most recent update, and ``weights`` are the values retained after applying
    the update rule to them. A direction with weight 0 can still belong to the basis.
    """

    shape: Shape
    directions: np.ndarray
    eigenvalues: np.ndarray
    weights: np.ndarray
    basis_size: int
    n_rows: int = 0
    n_updates: int = 0

    @classmethod
    def untrained(cls, shape: Shape) -> Model:
        return cls(
            shape, np.zeros((0, shape.width)), np.zeros(0), np.zeros(0), basis_size=0
        )

    @property
    def is_trained(self) -> bool:
        return self.n_updates > 0

    def require_trained(self) -> Model:
        if not self.is_trained:
            raise UntrainedModelError
        return self

    def strongest(self, rank: int) -> Model:
        """Return a model truncated to the top ``rank`` directions, all of which are in its basis."""
        truncated = {
            name: getattr(self, name)[:rank]
            for name in ("directions", "eigenvalues", "weights")
        }
        return replace(
            self,
            shape=Shape.for_width(self.shape.width, rank),
            basis_size=len(truncated["weights"]),
            **truncated,
        )

    @cached_property
    def basis(self) -> np.ndarray:
        """Orthonormal rows that span the normal subspace."""
        return kernels.orthonormal_basis(self.directions[: self.basis_size])

    @property
    def weighted_rows(self) -> np.ndarray:
        """The directions scaled by the square roots of their weights: a low-rank summary of the training data."""
        return np.sqrt(self.weights)[:, None] * self.directions

    @property
    def sketch(self) -> np.ndarray:
        """The second-moment (Gram) matrix retained by the model."""
        return Moments.of(self.weighted_rows).gram

    @property
    def projector(self) -> np.ndarray:
        """The projection matrix that maps a unit vector to its residual, whose norm is the score."""
        return np.eye(self.shape.width) - self.basis.T @ self.basis
