"""Entry points that run each report on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windfare.operators.fact import compute_observed_costs
from windfare.reports import costs, forecasts, markets, wind
from windfare.session import new_scratch_dir
from windfare.sources.files import save
from windfare.sources.landing import RATE_FEED, TableLanding
from windfare.sources.tables import Tables


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return compute_observed_costs(tables.zones, tables.star)


def cost_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll costs up by basin, quarter and month, with subtotals and a grand total."""
    return costs.calendar_rollup(_days(spark, data_dir))


def cost_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare costs by weekday, showing how days without a market price lower the mean cost."""
    return costs.summarize_by_weekday(_days(spark, data_dir))


def cost_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate weather impact scores and fuel categories for each month."""
    return costs.band_matrix(_days(spark, data_dir))


def costliest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each zone's five most expensive days and the wind component of their cost."""
    return costs.top_days_by_cost(_days(spark, data_dir), Tables(spark, data_dir).zones)


def cost_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's 7-day and 30-day moving average cost and its year-to-date total."""
    return costs.moving_averages(_days(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each zone's monthly cost change into price, rate and wind effects."""
    return costs.change_breakdown(_days(spark, data_dir))


def cost_with_carried_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observed day's cost using forward-filled prices and rates."""
    tables = Tables(spark, data_dir)
    return costs.with_forward_filled_quotes(tables.zones, tables.star)


def cost_with_zone_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observed day's cost using the zone's own price series and currency."""
    tables = Tables(spark, data_dir)
    return costs.with_zone_settings(tables.zones, tables.star)


def cost_with_neighbour_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use wind from nearby zones to estimate costs for days without readings, which cost 0 in the fact table.

    Days on which no neighbour has readings either cannot be estimated and are omitted.
    """
    tables = Tables(spark, data_dir)
    return costs.with_neighbour_wind(tables.zones, tables.star)


def cost_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute monthly costs under a grid of price shocks and wind factors."""
    tables = Tables(spark, data_dir)
    return costs.compute_scenario_costs(tables.zones, tables.star)


def cheapest_sailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest window of three consecutive days per zone and month."""
    return costs.find_cheapest_windows(_days(spark, data_dir))


def daily_wind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored wind readings per zone and day."""
    return wind.compute_daily_summary(Tables(spark, data_dir).weather)


def rough_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's periods of consecutive rough-weather days."""
    return wind.find_rough_spells(Tables(spark, data_dir).weather)


def fill_wind_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in each zone's hourly series by interpolation."""
    return wind.interpolate_gaps(Tables(spark, data_dir).weather)


def wind_grid_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and extreme wind speeds per one-degree grid cell and month."""
    tables = Tables(spark, data_dir)
    return wind.compute_grid_climate(tables.weather, tables.zones)


def approx_wind_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wind speed percentiles per basin and month from mergeable histograms."""
    tables = Tables(spark, data_dir)
    return wind.compute_basin_percentiles(tables.weather, tables.zones)


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day, and estimate distinct zones and zone-hours from the stored sketches."""
    sketches = save(
        wind.build_daily_sketches(Tables(spark, data_dir).weather),
        new_scratch_dir(spark, "sketches"),
    )
    return wind.estimate_distinct_counts(sketches)


def sample_readings_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic weighted sample that keeps severe weather and small zones represented."""
    return wind.sample_by_band(Tables(spark, data_dir).weather)


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the wind providers pairwise over the hours that both reported."""
    return forecasts.compare_provider_pairs(Tables(spark, data_dir).wind_hours)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of earlier forecasts against the latest one, by lead time in days."""
    return forecasts.compute_error_by_lead_time(Tables(spark, data_dir).wind_hours)


def price_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each price series into monthly OHLC bars."""
    return markets.compute_monthly_bars(Tables(spark, data_dir).prices)


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, rolling volatility and drawdown for every price series."""
    return markets.compute_volatility(Tables(spark, data_dir).prices)


def price_benchmark_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of each price series' returns against the crude benchmark."""
    return markets.compute_benchmark_correlation(Tables(spark, data_dir).prices)


def daily_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's daily closing rate, its change from the prior close and its implied euro price."""
    return markets.compute_rate_changes(Tables(spark, data_dir).rates)


def daily_rates_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a daily rate table for every currency quoted in the rate documents."""
    rates = markets.extract_daily_currency_rates(
        TableLanding(spark, data_dir).payloads(RATE_FEED)
    )
    return save(rates, new_scratch_dir(spark, "daily-rates"))
