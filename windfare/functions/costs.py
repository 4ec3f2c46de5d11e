"""Cost calculations and category buckets for the fact table. Inputs are unrounded and null when unknown."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing

MISSING_KEY = -1
FUEL_CATEGORIES = ("Low", "Medium", "High")

# Typical quotes fit these types, and Spark multiplies them without losing precision.
_PRICE_TYPE = "decimal(18,9)"
_RATE_TYPE = "decimal(18,11)"
_WIND_TYPE = "decimal(32,20)"
# The fuel term keeps more decimal places than the weather term can have, plus a sticky digit that flags truncation.
_FUEL_SCALE = 24
_FUEL_TYPE = f"decimal(37,{_FUEL_SCALE + 1})"
_WEATHER_TYPE = f"decimal(36,{_FUEL_SCALE})"


def key_or_missing(key: Column) -> Column:
    return F.coalesce(key, F.lit(MISSING_KEY))


def fuel_cost(price: Column, rate: Column) -> Column:
    """Return price times rate as a decimal: 0 if either is null, and null on overflow."""
    decimal_price = price.try_cast(_PRICE_TYPE)
    decimal_rate = rate.try_cast(_RATE_TYPE)
    is_lossless = (decimal_price.cast("double") == price) & (
        decimal_rate.cast("double") == rate
    )
    return (
        F.when(price.isNull() | rate.isNull(), F.lit(0).cast(_FUEL_TYPE))
        .when(is_lossless, (decimal_price * decimal_rate).try_cast(_FUEL_TYPE))
        .otherwise(_high_precision_product(price, rate))
    )


def total_cost(
    price: Column,
    rate: Column,
    wind: Column,
    costing: Costing = DEFAULT_COSTING,
    fuel: Column | None = None,
) -> Column:
    """Return fuel cost plus weather cost in exact decimal arithmetic, rounded half-up to cents.

    The fuel cost is omitted if price or rate is null, and the total is 0 if wind is null. Price and rate
    use full precision; wind uses 20 decimal places. If a term reaches a trillion dollars, where a double
    can barely represent cents, the calculation falls back to doubles instead of failing the job. When
    many rows share the same quotes, pass their precomputed ``fuel_cost`` as ``fuel``.
    """
    fuel = fuel_cost(price, rate) if fuel is None else fuel
    weather = (
        wind.try_cast(_WIND_TYPE) * F.lit(Decimal(str(costing.wind_factor)))
    ).try_cast(_WEATHER_TYPE)
    overflow_fallback = (
        F.coalesce(price * rate, F.lit(0.0)) + wind * costing.wind_factor
    )
    return F.coalesce(
        F.round(fuel + weather, 2).cast("double"),
        F.round(overflow_fallback, 2),
        F.lit(0.0),
    )


def _high_precision_product(left: Column, right: Column) -> Column:
    """Multiply the decimal representations of two doubles, giving up to 34 digits at any scale.

    The unscaled values are multiplied as integers. Digits beyond the retained scale collapse into one
    sticky digit (5 if any is nonzero, otherwise 0), so the result rounds the same way as the exact product.
    """

    def extract_digits_and_scale(value: Column) -> tuple[Column, Column]:
        text = F.abs(value).cast("string")
        exponent = F.coalesce(
            F.regexp_extract(text, "E(.*)", 1).try_cast("int"), F.lit(0)
        )
        scale = F.length(F.regexp_extract(text, r"\.(\d*)", 1)) - exponent
        return F.regexp_replace(text, r"\.|E.*", "").try_cast("decimal(18,0)"), scale

    (left_digits, left_scale), (right_digits, right_scale) = map(
        extract_digits_and_scale, (left, right)
    )
    digits = (left_digits * right_digits).cast("string")
    scale = left_scale + right_scale
    excess_scale = F.greatest(scale - _FUEL_SCALE, F.lit(0))
    sticky_digit = F.when(F.right(digits, excess_scale).rlike("[1-9]"), "5").otherwise(
        "0"
    )
    sign = F.when((left < 0) != (right < 0), "-").otherwise("")
    truncated = F.left(digits, F.length(digits) - excess_scale)
    return F.concat(
        sign,
        truncated,
        sticky_digit,
        F.lit("E"),
        (excess_scale - scale - 1).cast("string"),
    ).try_cast(_FUEL_TYPE)


def brent_cost(price: Column) -> Column:
    """Round the price to cents, defaulting to 0 if null."""
    return F.coalesce(F.round(price, 2), F.lit(0.0))


def exchange_rate(rate: Column) -> Column:
    """Round the rate to 4 decimal places, defaulting to 1 if null."""
    return F.coalesce(F.round(rate, 4), F.lit(1.0))


def weather_impact_score(wind: Column, costing: Costing = DEFAULT_COSTING) -> Column:
    """Return 3 for severe wind, 2 for rough wind, and 1 for calm or unknown wind."""
    return (
        F.when(wind > costing.severe_wind, 3)
        .when(wind > costing.rough_wind, 2)
        .otherwise(1)
    )


def fuel_cost_category(price: Column, costing: Costing = DEFAULT_COSTING) -> Column:
    """Categorize the price as High, Medium or Low. A null price is Low."""
    return (
        F.when(price > costing.high_price, "High")
        .when(price > costing.medium_price, "Medium")
        .otherwise("Low")
    )
