"""Daily cost fact tables built from the dimensions.

Wind is aggregated by day before any join to limit skew: map-side aggregation reduces a zone with
a large share of the readings to one row per day. Only DataFrames with at most one row per
calendar day are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions import costs
from windfare.functions.dates import timestamp_in_range, utc_date, date_in_ranges
from windfare.functions.numbers import exact_mean
from windfare.operators.calendar import explode_days
from windfare.operators.dimensions import (
    PRICES,
    StarDimensions,
    deduplicate_by_natural_key,
)
from windfare.operators.feeds import filter_prices
from windfare.operators.frames import top_row_per_group
from windfare.schemas import ZONE_FACT

ZONE_DAY_KEY = ["zone_id", "date"]


def aggregate_daily_wind(
    weather: DataFrame, *extra_aggs: Column, by: Sequence[str] = ("zone_id",)
) -> DataFrame:
    """Compute the daily mean ``wind`` and minimum ``weather_key``, including duplicate readings."""
    return weather.groupBy(*by, F.col("reading_date").alias("date")).agg(
        exact_mean("avg_wind_speed").alias("wind"),
        F.min("weather_key").alias("weather_key"),
        *extra_aggs,
    )


def get_first_stored_prices(prices: DataFrame, few_keys: bool = False) -> DataFrame:
    """Return the first stored price for each series and ``date``."""
    return deduplicate_by_natural_key(
        prices, PRICES, few_keys=few_keys
    ).withColumnRenamed("price_date", "date")


def get_closing_rates(rates: DataFrame) -> DataFrame:
    """Return the latest snapshot's ``rate`` per currency and UTC ``date``, breaking ties by highest surrogate key."""
    dated_rates = rates.filter(F.col("time_last_update_utc").isNotNull()).withColumn(
        "date", utc_date("time_last_update_utc")
    )
    latest_rates = top_row_per_group(
        dated_rates,
        ["home_code", "date"],
        ["time_last_update_utc", "currency_key", "usd_rate"],
        highest=True,
    )
    return latest_rates.withColumnRenamed("usd_rate", "rate")


def get_calendar_wind(
    weather: DataFrame, costing: Costing, by: Sequence[str] = ("zone_id",)
) -> DataFrame:
    return aggregate_daily_wind(
        weather.filter(date_in_ranges("reading_date", [costing.span])), by=by
    )


def get_calendar_prices(prices: DataFrame, costing: Costing) -> DataFrame:
    """Return at most one price per calendar day for the configured series and date range."""
    return get_first_stored_prices(
        filter_prices(prices, costing.series, costing.span), few_keys=True
    ).drop("series")


def get_calendar_rates(rates: DataFrame, costing: Costing) -> DataFrame:
    """Return at most one rate per calendar day for the configured currency and date range."""
    predicate = (F.col("home_code") == costing.home_code) & timestamp_in_range(
        "time_last_update_utc", costing.span
    )
    return get_closing_rates(rates.filter(predicate)).drop("home_code")


def with_price(days: DataFrame, prices: DataFrame, costing: Costing) -> DataFrame:
    return days.join(F.broadcast(get_calendar_prices(prices, costing)), "date", "left")


def with_rate(days: DataFrame, rates: DataFrame, costing: Costing) -> DataFrame:
    return days.join(
        F.broadcast(get_calendar_rates(rates, costing).drop("time_last_update_utc")),
        "date",
        "left",
    )


def with_quotes(days: DataFrame, star: StarDimensions, costing: Costing) -> DataFrame:
    """Add each date's price and rate with their surrogate keys, or null where missing."""
    return with_rate(with_price(days, star.prices, costing), star.rates, costing)


def with_pooled_wind(
    days: DataFrame, weather: DataFrame, costing: Costing
) -> DataFrame:
    return days.join(
        F.broadcast(get_calendar_wind(weather, costing, by=())), "date", "left"
    )


def join_all_prices(days: DataFrame, prices: DataFrame, costing: Costing) -> DataFrame:
    """Left join calendar days to all their price rows without shuffling the prices by date.

    Refetched history skews the prices towards a few dates, so this uses a broadcast inner join
    and then unions in the days that have no price.
    """
    price_rows = (
        filter_prices(prices, costing.series, costing.span)
        .drop("series")
        .withColumnRenamed("price_date", "date")
    )
    unpriced_days = days.join(
        F.broadcast(price_rows.select("date").distinct()), "date", "left_anti"
    )
    return price_rows.join(F.broadcast(days), "date").unionByName(
        unpriced_days, allowMissingColumns=True
    )


def day_cost(costing: Costing) -> Column:
    return costs.total_cost(F.col("price"), F.col("rate"), F.col("wind"), costing)


def _quote_columns(costing: Costing) -> dict[str, Column]:
    price, rate = F.col("price"), F.col("rate")
    return {
        **{
            key: costs.key_or_missing(F.col(key))
            for key in ("brent_key", "currency_key")
        },
        "brent_cost_usd": costs.brent_cost(price),
        "fuel_cost_category": costs.fuel_cost_category(price, costing),
        "currency_exchange_rate": costs.exchange_rate(rate),
    }


def _wind_columns(
    costing: Costing, fuel_cost: Column | None = None
) -> dict[str, Column]:
    return {
        "weather_key": costs.key_or_missing(F.col("weather_key")),
        "total_cost_usd": costs.total_cost(
            F.col("price"), F.col("rate"), F.col("wind"), costing, fuel_cost
        ),
        "weather_impact_score": costs.weather_impact_score(F.col("wind"), costing),
    }


def fact_columns(costing: Costing) -> list[Column]:
    """Return the fact table's key and measure columns, derived from daily wind, price and rate."""
    columns = _quote_columns(costing) | _wind_columns(costing)
    return [
        columns[name].alias(name)
        for name in ZONE_FACT.columns
        if name not in ZONE_DAY_KEY
    ]


def get_calendar_days(calendar: DataFrame, costing: Costing) -> DataFrame:
    return calendar.select(F.col("date_key").alias("date")).filter(
        date_in_ranges("date", [costing.span])
    )


def build_daily_fact(
    calendar: DataFrame, star: StarDimensions, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Build the cost fact pooled across zones: one row per stored price, plus one per day without a price."""
    days_with_prices = join_all_prices(
        get_calendar_days(calendar, costing), star.prices, costing
    )
    inputs = with_rate(
        with_pooled_wind(days_with_prices, star.weather, costing), star.rates, costing
    )
    return inputs.select("date", *fact_columns(costing)).distinct()


def _build_zone_day_grid(
    days: DataFrame, zones: DataFrame, weather: DataFrame, costing: Costing
) -> DataFrame:
    grid = zones.select("zone_id", explode_days(costing.span).alias("date"))
    return grid.join(get_calendar_wind(weather, costing), ZONE_DAY_KEY, "left").join(
        F.broadcast(days), "date"
    )


def build_zone_fact_inputs(
    calendar: DataFrame,
    zones: DataFrame,
    star: StarDimensions,
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Return wind, price and rate for every zone and calendar day, or null where missing."""
    return _build_zone_day_grid(
        with_quotes(get_calendar_days(calendar, costing), star, costing),
        zones,
        star.weather,
        costing,
    )


def build_zone_fact(
    calendar: DataFrame,
    zones: DataFrame,
    star: StarDimensions,
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Build the cost fact with exactly one row per zone and calendar day, computing shared columns once per day."""
    shared_columns = {
        "fuel": costs.fuel_cost(F.col("price"), F.col("rate")),
        **_quote_columns(costing),
    }
    days = with_quotes(get_calendar_days(calendar, costing), star, costing).withColumns(
        shared_columns
    )
    zone_costs = _build_zone_day_grid(days, zones, star.weather, costing).withColumns(
        _wind_columns(costing, F.col("fuel"))
    )
    return zone_costs.select(*ZONE_FACT.columns)


def get_observed_days(
    zones: DataFrame, weather: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Return daily wind and zone columns for each calendar day on which a zone in ``zones`` has readings."""
    return get_calendar_wind(weather, costing).join(zones, "zone_id")


def compute_observed_costs(
    zones: DataFrame, star: StarDimensions, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Return observed zone-days with their quotes and ``cost``, omitting the fact's default rows for unobserved days."""
    days = with_quotes(get_observed_days(zones, star.weather, costing), star, costing)
    return days.withColumn("cost", day_cost(costing))
