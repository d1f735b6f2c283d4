"""Exceptions that callers are expected to handle separately."""


class UntrainedModelError(RuntimeError):
    """Raised when rows are scored before the model has been trained."""

    def __str__(self) -> str:
        return "There are no training rows to judge by. Send training data first, or start from a saved model."


class MissingModelError(FileNotFoundError):
    """Raised when a directory contains no model, or only a partially written one."""


class InvalidInputError(ValueError):
    """Raised in strict mode when an input line or vector is invalid."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit reaches its maximum number of passes without converging."""


class LateRowsError(ValueError):
    """Raised when a batch's rows have changed after the model was trained on later batches."""
