"""Calibrate classifier margins into probabilities."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Calibration(NamedTuple):
    """Parameters that map a margin m to the probability ``sigmoid(slope * m + intercept)``."""

    slope: float = 1.0
    intercept: float = 0.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def platt_scale(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> Calibration:
    """Fit a sigmoid to the classifier's margins on held-out rows (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the slope stays finite even if the classes are perfectly separable.
    """
    counts = np.ones(len(margins)) if counts is None else counts
    n_positive = counts[labels].sum()
    n_negative = counts[~labels].sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(parameters: np.ndarray) -> float:
        logits = inputs @ parameters
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    coefficients = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
    for _ in range(100):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (counts * probs * (1 - probs))[:, None]
        ) + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (probs - targets)))
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(*coefficients.tolist())
