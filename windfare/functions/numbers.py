"""Numeric parsing, and sums and means that do not depend on row order.

Each double is interpreted as its shortest decimal representation. Speeds and monetary amounts have
two decimal places, so they are summed as integer hundredths. A double represents those exactly up to
2**53, stays within Spark's generated code and, unlike a decimal, cannot overflow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast validates number syntax, but also accepts values such as NaN, 1d and 0x1p3.
_NON_DECIMAL_PATTERN = "[^-+.0-9eE ]"

# Relative tolerance below which differences between computed values are floating-point noise.
_FLOAT_TOLERANCE = 1e-13


def is_finite(value: Column) -> Column:
    """Check whether the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional surrounding spaces, returning null if invalid."""
    value = text.try_cast("double")
    return F.when(~text.rlike(_NON_DECIMAL_PATTERN) & is_finite(value), value)


def parse_numbers(texts: Column) -> Column:
    """Parse an array of strings as doubles. Invalid values become null, and overflows become infinite."""
    return F.transform(
        texts,
        lambda text: F.when(~text.rlike(_NON_DECIMAL_PATTERN), text.try_cast("double")),
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a number as a bigint, returning null if it is invalid or has a fractional part."""
    value = F.when(~text.rlike(_NON_DECIMAL_PATTERN), text.try_cast("decimal(38,18)"))
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def to_hundredths(value: Column | str) -> Column:
    """Scale a value with at most two decimal places to a whole number of hundredths."""
    return F.rint((F.col(value) if isinstance(value, str) else value) * 100)


def exact_sum(value: Column | str) -> Column:
    """Aggregate function: return the exact sum of values with at most two decimal places."""
    return F.sum(to_hundredths(value)) / 100


def exact_mean(value: Column | str) -> Column:
    """Aggregate function: return the double nearest the exact mean of values with at most two decimal places."""
    return F.try_divide(F.sum(to_hundredths(value)), F.count(value) * 100.0)


def has_variance(value: Column | str) -> Column:
    """Aggregate function: check whether computed values differ by more than floating-point noise."""
    min_value, max_value = F.min(value), F.max(value)
    return max_value - min_value > _FLOAT_TOLERANCE * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )


def correlation(left: Column | str, right: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation coefficient, or null if either column is constant."""
    coefficient = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(has_variance(left) & has_variance(right), coefficient)
