"""Per-zone Weibull fits of wind speed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare.operators.dimensions import WEATHER, deduplicate_by_natural_key

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13


def fit_weibull_by_zone(
    weather: DataFrame, min_distinct_speeds: int = 24, severe_speed: float = 20.0
) -> DataFrame:
    """Estimate shape and scale by maximum likelihood for each zone with enough distinct positive speeds.

    Spark aggregates each zone to a count per distinct speed, a few thousand rows at most for speeds with
    two decimals, and the likelihood equation is solved on those counts. ``p99_wind`` is the fitted 99th
    percentile, and ``severe_chance`` is the probability of a reading above ``severe_speed``.
    The job fails if a fit does not converge.
    """

    def fit_zone(histogram: pd.DataFrame) -> pd.DataFrame:
        columns = ["zone_id", "readings", "shape", "scale"]
        if len(histogram) < min_distinct_speeds:
            return pd.DataFrame(columns=columns)
        speeds = histogram["avg_wind_speed"].to_numpy()
        counts = histogram["count"].to_numpy()
        # Normalise by the maximum speed so the powers cannot overflow for any shape.
        log_speeds = np.log(speeds / speeds.max())
        frequencies = counts / counts.sum()
        mean_log = frequencies @ log_speeds
        low, high = 0.0, math.inf
        shape = math.pi / math.sqrt(6 * (frequencies @ (log_speeds - mean_log) ** 2))
        # The score increases with the shape; fall back to bisection when a Newton step leaves the bracket.
        for _ in range(_MAX_ITERATIONS):
            weights = frequencies * np.exp(shape * log_speeds)
            weights /= weights.sum()
            weighted_mean_log = weights @ log_speeds
            score = weighted_mean_log - mean_log - 1 / shape
            step = score / (weights @ (log_speeds - weighted_mean_log) ** 2 + shape**-2)
            if min(abs(step), high - low) <= _TOLERANCE * shape:
                break
            low, high = (low, shape) if score > 0 else (shape, high)
            shape = shape - step if low < shape - step < high else (low + high) / 2
        else:
            raise ArithmeticError(
                f"the fit of zone {histogram['zone_id'].iat[0]} did not converge"
            )
        scale = speeds.max() * (frequencies @ np.exp(shape * log_speeds)) ** (1 / shape)
        return pd.DataFrame(
            [(histogram["zone_id"].iat[0], counts.sum(), shape, scale)], columns=columns
        )

    histograms = (
        deduplicate_by_natural_key(weather, WEATHER)
        .where("avg_wind_speed > 0")
        .groupBy("zone_id", "avg_wind_speed")
        .count()
    )
    output_schema = "zone_id bigint, readings bigint, shape double, scale double"
    fits = histograms.groupBy("zone_id").applyInPandas(fit_zone, output_schema)
    return fits.select(
        "*",
        (F.col("scale") * F.pow(F.lit(math.log(100)), 1 / F.col("shape"))).alias(
            "p99_wind"
        ),
        F.exp(-F.pow(severe_speed / F.col("scale"), F.col("shape"))).alias(
            "severe_chance"
        ),
    )
