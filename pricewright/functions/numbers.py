"""Strict numeric parsing and validation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding and suffixes such as "1.5f", so validate the format first.
_INTEGER = r"^[+-]?[0-9]++\z"
_DECIMAL = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return number.isNotNull() & (F.abs(number) < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent as a double; null on invalid input."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
