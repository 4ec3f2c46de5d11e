"""Aggregation of the wind speeds reported by multiple providers for the same hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windfare.functions.numbers import is_finite
from windfare.functions.values import bind_once

_MILLIONTHS_PER_UNIT = 1e6
_WIDE_DECIMAL_TYPE = "decimal(34,20)"


def finite_speeds(speeds: Column) -> Column:
    """Remove null, NaN and infinite values from the array."""
    return F.filter(speeds, is_finite)


def speed_sum(speeds: Column) -> Column:
    return F.aggregate(speeds, F.lit(0.0), lambda acc, speed: acc + speed)


def provider_mean(speeds: Column) -> Column:
    """Return the exact decimal mean of the finite speeds, rounded half-up to 2 places, or null if there are none.

    About half of all two-provider means fall exactly between two hundredths, where double arithmetic can
    round either way. Typical speeds are therefore summed as integer millionths. Values with more decimal
    places use the slower decimal type, and only values that overflow it fall back to doubles.
    """

    def compute_mean(values: Column) -> Column:
        count = F.array_size(values)
        millionths_sum = F.aggregate(
            values, F.lit(0.0), lambda acc, speed: acc + _to_exact_millionths(speed)
        )
        decimal_sum = F.aggregate(
            values,
            F.lit(0).cast(_WIDE_DECIMAL_TYPE),
            lambda acc, speed: (acc + speed.try_cast(_WIDE_DECIMAL_TYPE)).try_cast(
                _WIDE_DECIMAL_TYPE
            ),
        )
        double_mean = F.aggregate(
            values, F.lit(0.0), lambda acc, speed: acc + speed / count
        )
        rounded_mean = F.coalesce(
            F.round(millionths_sum / (count * 1e4)) / 100,
            F.round(decimal_sum / count, 2).cast("double"),
            F.round(double_mean, 2),
        )
        return F.when(count > 0, rounded_mean)

    return bind_once(finite_speeds(speeds), compute_mean)


def _to_exact_millionths(speed: Column) -> Column:
    scaled = F.rint(speed * _MILLIONTHS_PER_UNIT)
    return F.when(
        (scaled / _MILLIONTHS_PER_UNIT == speed)
        & (F.abs(speed) < _MILLIONTHS_PER_UNIT),
        scaled,
    )
