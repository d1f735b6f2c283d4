"""Gradient-boosted trees trained with log loss and evaluated as a single SQL expression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from offspan.llm.calibration import sigmoid

_L2 = 1.0
_MIN_GAIN = 0.05


class Split(NamedTuple):
    """A tree node that routes rows to ``low`` if feature <= threshold, otherwise ``high``. A float child is a leaf."""

    feature: int
    threshold: int
    low: Split | float
    high: Split | float


class BoostedTrees(NamedTuple):
    """A tree ensemble over integer features. The margin is the sum of the trees' leaf values."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        n_trees: int = 30,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit the ensemble with Newton boosting on distinct feature rows, using ``counts`` as sample weights."""
        margins = np.zeros(len(labels))

        def build_tree(rows: np.ndarray, max_depth: int) -> Split | float:
            split = (
                _best_split(features[rows], gradients[rows], hessians[rows])
                if max_depth
                else None
            )
            if split is None:
                leaf_value = (
                    -learning_rate
                    * gradients[rows].sum()
                    / (hessians[rows].sum() + _L2)
                )
                margins[rows] += leaf_value
                return float(leaf_value)
            is_low = features[rows, split[0]] <= split[1]
            return Split(
                *split,
                build_tree(rows[is_low], max_depth - 1),
                build_tree(rows[~is_low], max_depth - 1),
            )

        trees = []
        for _ in range(n_trees):
            probabilities = sigmoid(margins)
            gradients, hessians = counts * (
                probabilities - labels
            ), counts * probabilities * (1 - probabilities)
            trees.append(build_tree(np.arange(len(labels)), max_depth))
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        def predict(tree: Split | float) -> np.ndarray | float:
            if not isinstance(tree, Split):
                return tree
            return np.where(
                features[:, tree.feature] <= tree.threshold,
                predict(tree.low),
                predict(tree.high),
            )

        return sum(map(predict, self.trees), np.zeros(len(features)))

    def sql(self, features_sql: str) -> str:
        """Build a Spark SQL expression for the margin, given an expression for the feature array."""

        def to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            return f"IF({features_sql}[{tree.feature}] <= {tree.threshold}, {to_sql(tree.low)}, {to_sql(tree.high)})"

        return " + ".join(map(to_sql, self.trees))


def _best_split(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    gradient = gradients.sum()
    hessian = hessians.sum()
    best_split = None
    best_score = gradient**2 / (hessian + _L2) + _MIN_GAIN
    for feature_index, column in enumerate(features.T):
        values, bins = np.unique(column, return_inverse=True)
        low_gradient, low_hessian = (
            np.bincount(bins, weights).cumsum()[:-1]
            for weights in (gradients, hessians)
        )
        scores = low_gradient**2 / (low_hessian + _L2) + (
            gradient - low_gradient
        ) ** 2 / (hessian - low_hessian + _L2)
        if len(scores) and scores.max() > best_score:
            best_split = (feature_index, int(values[scores.argmax()]))
            best_score = scores.max()
    return best_split
