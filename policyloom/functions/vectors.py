"""Expressions over embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    col,
    expr,
    lit,
    size,
    sqrt,
)


def is_finite(vector: Column) -> Column:
    """Return true if no element is null, NaN or infinite.

    `array_contains` is false only when the array has neither the value nor a null, so one call checks
    both. Unlike `forall`, these functions support whole-stage codegen.
    """
    has_no_null_or_nan = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    return (
        has_no_null_or_nan
        & (array_max(vector) < math.inf)
        & (array_min(vector) > -math.inf)
    )


def is_zero(vector: Column) -> Column:
    """Return true if every element is zero."""
    return (array_max(vector) == 0) & (array_min(vector) == 0)


def is_valid_vector(column: str, dimensions: int) -> Column:
    """Return true if the column holds `dimensions` finite numbers that are not all zero. Never returns null."""
    vector = col(column)
    return (
        vector.isNotNull()
        & (size(vector) == dimensions)
        & is_finite(vector)
        & ~is_zero(vector)
    )


def norm(vector: Column) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )


def mean_vector(column: str, dimensions: int) -> Column:
    """Compute a group's element-wise mean, with partial aggregation before the shuffle regardless of group size."""
    return expr(
        "array({})".format(
            ", ".join(f"avg(`{column}`[{i}])" for i in range(dimensions))
        )
    )
