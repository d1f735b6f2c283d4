"""Array algorithms built from native Spark expressions, all subquadratic in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-null values under an associative operation, using power-of-two strides."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values, lambda array: aggregate(_powers_of_two(size(array)), array, scan_step)
    )


def count_below(sorted_values: Column, threshold: Column) -> Column:
    """Count the values less than ``threshold`` in an ascending array, using binary search.

    Both arguments must be cheap to evaluate.
    """
    return aggregate(
        _powers_of_two(size(sorted_values)),
        lit(0),
        lambda count, step: when(
            get(sorted_values, count + step - 1) < threshold, count + step
        ).otherwise(count),
    )


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two up to ``limit`` in descending order."""
    count = log2(greatest(limit, lit(1)) + 0.5).cast("int") + 1
    return F.slice(lit([1 << bit for bit in range(30, -1, -1)]), -count, count)
