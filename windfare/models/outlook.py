"""Cost forecasts with prediction intervals, from a joint model of wind, oil price and exchange rate.

Each zone's wind is a mean-reverting AR(1) process. Log price and log rate follow a correlated
random walk whose increments may also be correlated with wind. The cost's mean and variance have
a closed form, and the intervals come from a log-normal distribution matched to those two moments.
Costs use the last known quotes, so weekends still include the fuel term.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing, DateRange
from windfare.functions.dates import date_in_ranges
from windfare.functions.values import constant_array
from windfare.operators.dimensions import StarDimensions
from windfare.operators.fact import (
    get_calendar_prices,
    get_calendar_rates,
    get_observed_days,
)
from windfare.session import checkpoint_dataframe

COVERAGE_LEVELS = (80, 95)

# Weight, in days, given to the pooled variance when shrinking a zone's variance towards it.
_POOLED_DAYS = 10
# A log quote this far from the rolling median is treated as a misplaced decimal point.
_OUTLIER_THRESHOLD = 0.7
# Dates outside this range are placeholders, such as 0001-01-01 and 9999-12-31.
_VALID_DATE_SPAN = DateRange(date(1000, 1, 1), date(9000, 1, 1))


@dataclass(frozen=True)
class MarketModel:
    """The latest price and rate, plus the daily log returns (``steps``) of their product and the return variance."""

    price: float | None
    rate: float | None
    variance: float
    steps: list[float]

    @property
    def fuel(self) -> float:
        return self.price * self.rate if self.price and self.rate else 0.0


@dataclass(frozen=True)
class ClimateModel:
    """Wind parameters pooled across all zones.

    ``memory`` is the AR(1) coefficient of the daily wind anomaly, and ``covariance`` is the anomaly's
    covariance with the daily log return of fuel cost. ``variance_of_means`` is the variance of the true
    zone means, and an n-day mean has a sampling variance of ``noise_of_mean / n``.
    """

    mean: float
    variance: float
    memory: float
    covariance: float
    variance_of_means: float
    noise_of_mean: float


def fit_market(star: StarDimensions, history: Costing) -> MarketModel:
    """Fit the market model to at most one price and one rate per day, indexed by offset from ``history.end``."""
    day_offset = F.date_diff("date", F.lit(history.end))
    prices = (
        get_calendar_prices(star.prices, history)
        .where("price > 0")
        .select(F.lit("price"), day_offset, F.log("price"))
    )
    rates = (
        get_calendar_rates(star.rates, history)
        .where("rate > 0")
        .select(F.lit("rate"), day_offset, F.log("rate"))
    )
    quotes = prices.union(rates)
    quotes_pdf = pd.DataFrame(quotes.collect(), columns=["kind", "day", "log"])
    day_index = range(min(quotes_pdf.day, default=0), 1)

    def clean_and_forward_fill(kind: str) -> pd.Series:
        log_quotes = (
            quotes_pdf[quotes_pdf.kind == kind]
            .set_index("day")["log"]
            .astype(float)
            .sort_index()
        )
        is_inlier = (
            log_quotes - log_quotes.rolling(9, center=True, min_periods=1).median()
        ).abs() < _OUTLIER_THRESHOLD
        return log_quotes[is_inlier].reindex(day_index).ffill()

    log_price = clean_and_forward_fill("price")
    log_rate = clean_and_forward_fill("rate")
    log_returns = (log_price + log_rate).diff()
    latest_quotes = [
        None if np.isnan(series.iat[-1]) else float(np.exp(series.iat[-1]))
        for series in (log_price, log_rate)
    ]
    return MarketModel(
        *latest_quotes,
        float(np.nan_to_num(log_returns.pow(2).mean())),
        log_returns.fillna(0.0).tolist(),
    )


def get_last_observed_day(zones: DataFrame, weather: DataFrame) -> date | None:
    """Return the latest date with at least two distinct readings in ``zones`` and at least one the day before.

    This keeps an isolated row from shifting the result. If no date qualifies, use the latest with any reading.
    """
    readings = weather.join(zones, "zone_id", "left_semi").where(
        date_in_ranges("reading_date", [_VALID_DATE_SPAN])
    )
    reading_hash = F.xxhash64("zone_id", "reading_time")
    days = readings.groupBy("reading_date").agg(
        (F.min(reading_hash) < F.max(reading_hash)).alias("has_several")
    )
    next_days = days.select(
        F.date_add("reading_date", 1).alias("reading_date"),
        F.lit(True).alias("follows_on"),
    )
    is_covered = F.col("has_several") & F.col("follows_on")
    latest_date = F.coalesce(
        F.max(F.when(is_covered, F.col("reading_date"))), F.max("reading_date")
    )
    return days.join(next_days, "reading_date", "left").agg(latest_date).first()[0]


def forecast_costs(
    zones: DataFrame,
    star: StarDimensions,
    origin: date | None = None,
    horizon: int = 30,
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Forecast each zone's expected cost and prediction intervals for the ``horizon`` days after ``origin``.

    Uses all history up to ``origin`` and nothing later; ``origin`` defaults to ``get_last_observed_day``. If none
    of the zones has a reading by then, wind, cost and intervals are null.
    """
    origin = origin or get_last_observed_day(zones, star.weather) or costing.end
    history = replace(costing, start=_VALID_DATE_SPAN.first, end=origin)
    market = fit_market(star, history)
    zone_stats = checkpoint_dataframe(
        _aggregate_zone_climate_stats(
            get_observed_days(zones.select("zone_id"), star.weather, history),
            history,
            market,
        )
    )

    pooled = _fit_pooled_climate(zone_stats)
    ar_coef = pooled.memory

    # Shrink towards the pooled mean: a zone's own mean gains weight with its effective sample size.
    num_days = F.coalesce("days", F.lit(0))
    zone_weight = (
        num_days
        * pooled.variance_of_means
        / (num_days * pooled.variance_of_means + pooled.noise_of_mean)
    )
    zone_mean = pooled.mean + F.coalesce(
        zone_weight * (F.col("mean") - pooled.mean), F.lit(0.0)
    )
    posterior_variance = pooled.variance_of_means * (1 - zone_weight)
    zone_variance = (
        F.coalesce("squares", F.lit(0.0)) + pooled.variance * _POOLED_DAYS
    ) / (num_days + _POOLED_DAYS)
    forecast_grid = (
        zones.select("zone_id")
        .join(zone_stats, "zone_id", "left")
        .select(
            "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("days_ahead")
        )
    )
    forecast_date = F.date_add(F.lit(origin), F.col("days_ahead"))
    decay = F.coalesce(
        F.pow(F.lit(ar_coef), F.date_diff(forecast_date, "last_date")), F.lit(0.0)
    )
    expected_wind = F.greatest(
        zone_mean + decay * (F.coalesce("last_wind", zone_mean) - zone_mean), F.lit(0.0)
    )
    wind_variance = zone_variance * (1 - decay * decay) + posterior_variance * F.pow(
        1 - decay, 2
    )
    fuel_variance = market.fuel**2 * F.expm1(F.col("days_ahead") * market.variance)
    covariance = (
        market.fuel
        * pooled.covariance
        * (1 - F.pow(F.lit(ar_coef), F.col("days_ahead")))
        / (1 - ar_coef)
    )

    wind_factor = costing.wind_factor
    moments = forecast_grid.select(
        "zone_id",
        forecast_date.alias("date"),
        "days_ahead",
        expected_wind.alias("expected_wind"),
        F.lit(market.price).cast("double").alias("expected_price"),
        F.lit(market.rate).cast("double").alias("expected_rate"),
        (wind_factor * expected_wind + market.fuel).alias("expected_cost"),
        F.greatest(
            wind_factor**2 * wind_variance
            + fuel_variance
            + 2 * wind_factor * covariance,
            F.lit(0.0),
        ).alias("variance"),
    )
    mean = F.col("expected_cost")
    log_variance = F.coalesce(
        F.log1p(F.try_divide("variance", mean * mean)), F.lit(0.0)
    )
    interval_bounds = {}
    for coverage in COVERAGE_LEVELS:
        log_half_width = NormalDist().inv_cdf(0.5 + coverage / 200) * F.sqrt(
            log_variance
        )
        interval_bounds[f"low_{coverage}"] = mean * F.exp(
            -log_half_width - log_variance / 2
        )
        interval_bounds[f"high_{coverage}"] = mean * F.exp(
            log_half_width - log_variance / 2
        )
    forecast = moments.withColumns(interval_bounds).drop("variance")
    null_columns = (
        ["expected_wind", "expected_cost", *interval_bounds]
        if zone_stats.isEmpty()
        else []
    )
    return forecast.withColumns(
        {name: F.lit(None).cast("double") for name in null_columns}
    )


def _fit_pooled_climate(zone_stats: DataFrame) -> ClimateModel:
    """Estimate the pooled parameters by the method of moments, weighting each zone by its number of days."""
    num_days, mean = F.col("days"), F.col("mean")
    aggregated = zone_stats.agg(
        F.try_divide(F.sum(mean * num_days), F.sum(num_days)).alias("mean"),
        F.try_divide(F.sum(mean * mean * num_days), F.sum(num_days)).alias(
            "mean_square"
        ),
        F.try_divide(F.count("*"), F.sum(num_days)).alias("zones_per_day"),
        F.try_divide(F.sum("squares"), F.sum(num_days - 1)).alias("variance"),
        F.try_divide(F.sum("lag_products"), F.sum("lag_squares")).alias("memory"),
        F.try_divide(F.sum("fuel_products"), F.sum(num_days)).alias("covariance"),
    )
    estimates = aggregated.na.fill(0.0).first()
    ar_coef = min(max(estimates.memory, 0.0), 0.98)
    long_run_variance = max(estimates.variance, 1e-9) * (1 + ar_coef) / (1 - ar_coef)
    between_zone_variance = (
        estimates.mean_square
        - estimates.mean**2
        - long_run_variance * estimates.zones_per_day
    )
    return ClimateModel(
        estimates.mean,
        estimates.variance,
        ar_coef,
        estimates.covariance,
        max(between_zone_variance, 0.0),
        long_run_variance,
    )


def _aggregate_zone_climate_stats(
    daily_wind: DataFrame, history: Costing, market: MarketModel
) -> DataFrame:
    """Aggregate the per-zone statistics used to estimate mean, variance, AR(1) coefficient and fuel covariance."""
    zone_window = Window.partitionBy("zone_id").orderBy("date")
    centred = daily_wind.withColumn(
        "anomaly", F.col("wind") - F.avg("wind").over(Window.partitionBy("zone_id"))
    )
    is_consecutive = F.date_diff("date", F.lag("date").over(zone_window)) == 1
    lagged = centred.withColumn(
        "before", F.when(is_consecutive, F.lag("anomaly").over(zone_window))
    )
    log_returns = constant_array(market.steps[::-1], "double")
    log_return = F.get(log_returns, F.date_diff(F.lit(history.end), "date"))
    anomaly = F.col("anomaly")
    previous_anomaly = F.col("before")
    return lagged.groupBy("zone_id").agg(
        F.count("*").alias("days"),
        F.avg("wind").alias("mean"),
        F.sum(anomaly * anomaly).alias("squares"),
        F.sum(anomaly * previous_anomaly).alias("lag_products"),
        F.sum(previous_anomaly * previous_anomaly).alias("lag_squares"),
        F.sum(anomaly * log_return).alias("fuel_products"),
        F.max("date").alias("last_date"),
        F.max_by("wind", "date").alias("last_wind"),
    )
