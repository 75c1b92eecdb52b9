"""Column expressions for numeric arrays."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_vector(values: Iterable[float]) -> Column:
    """Build an array<double> literal from finite values without losing precision."""
    elements = ", ".join(f"{float(value)!r}D" for value in values)
    return F.expr(f"CAST(array({elements}) AS array<double>)")


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Check whether the vector has exactly ``dim`` elements, all of them finite."""
    return (
        vector.isNotNull()
        & (F.size(vector) == dim)
        # array_contains returns null instead of false if the array has a null element.
        & F.array_contains(vector, -math.inf).eqNullSafe(False)
        # Spark sorts NaN above infinity, so this also rejects NaN.
        & (F.array_max(vector) < math.inf)
    )


def is_zero_vector(vector: Column) -> Column:
    """Check whether all elements are zero."""
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def total(vector: Column) -> Column:
    """Sum the elements in array order."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def mean(vector: Column) -> Column:
    """Compute the mean of the elements; null for an empty array."""
    return F.try_divide(total(vector), F.size(vector))


def vector_stddev(vector: Column, mean_value: Column) -> Column:
    """Compute the population standard deviation of the elements, given their mean."""
    return F.sqrt(mean(F.transform(vector, lambda x: (x - mean_value) ** 2)))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of the same length."""
    return total(F.zip_with(left, right, lambda x, y: x * y))
