"""Holt's linear smoothing of price series."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from windfare.operators.dimensions import PRICES, deduplicate_by_natural_key


def compute_smoothed_prices(
    prices: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Compute the smoothed level and one-step-ahead forecast for each price series.

    The recurrence is sequential, so each series is processed in a single task. Deduplicating first
    limits a series to one row per day.
    """

    def smooth_series(series_pdf: pd.DataFrame) -> pd.DataFrame:
        series_pdf = series_pdf.sort_values("price_date")
        first_price, *remaining_prices = series_pdf["price"].tolist()
        level, trend = first_price, 0.0
        levels, forecasts = [level], [level]
        for price in remaining_prices:
            previous_level = level
            level = level_weight * price + (1 - level_weight) * (previous_level + trend)
            trend = trend_weight * (level - previous_level) + (1 - trend_weight) * trend
            levels.append(level)
            forecasts.append(level + trend)
        return series_pdf.assign(level=levels, next_price=forecasts)

    daily_prices = deduplicate_by_natural_key(prices, PRICES).select(
        "series", "price_date", "price"
    )
    return daily_prices.groupBy("series").applyInPandas(
        smooth_series,
        "series string, price_date date, price double, level double, next_price double",
    )
