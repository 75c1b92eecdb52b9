"""Price validation, conversion between prices and log-scale labels, and error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SMAPE = 200.0


def is_valid_price(price: Column) -> Column:
    """Check whether a price is finite and positive. NaN fails, as Spark sorts it above infinity."""
    return price.isNotNull() & (price > 0) & (price < math.inf)


def to_label(price: Column) -> Column:
    """Convert a price to ln(1 + price) to reduce skew; null for an invalid price."""
    return F.when(is_valid_price(price), F.log1p(price))


def to_price(label: Column) -> Column:
    """Convert a label back to a price. A negative label gives a negative price."""
    return F.expm1(label)


def to_clipped_price(label: Column) -> Column:
    """Convert a label back to a price, clipping negative values to zero and preserving nulls."""
    return F.when(label < 0, 0.0).otherwise(F.expm1(label))


def blend(
    weight_a: float | Column, a: Column | None = None, b: Column | None = None
) -> Column:
    """Return the weighted mean of two models' predicted labels, by default pred_a and pred_b."""
    a = F.col("pred_a") if a is None else a
    b = F.col("pred_b") if b is None else b
    return weight_a * a + (1 - weight_a) * b


def percentage_error(predicted: Column, actual: Column) -> Column:
    """Compute the symmetric absolute percentage error (0 to 200); null if both prices are zero."""
    ratio = F.try_divide(F.abs(predicted - actual), F.abs(predicted) + F.abs(actual))
    # An overflowed prediction gives inf / inf = NaN, so use the limit, which is the maximum error.
    return MAX_SMAPE * F.nanvl(ratio, F.lit(1.0))


def smape(predicted: Column, actual: Column) -> Column:
    """Aggregate rows into the symmetric mean absolute percentage error (SMAPE)."""
    return F.avg(percentage_error(predicted, actual))
