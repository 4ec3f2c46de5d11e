"""Entry points that run each model on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.models import next_day, rhythms
from windfare.models.calibration import estimate_provider_offsets
from windfare.models.outlook import forecast_costs
from windfare.models.smoothing import compute_smoothed_prices
from windfare.models.storms import find_storm_cells
from windfare.models.weibull import fit_weibull_by_zone
from windfare.session import checkpoint_dataframe, new_scratch_dir
from windfare.sources.files import save
from windfare.sources.tables import Tables

HELD_OUT_FROM = date(2025, 10, 1)


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track storms across adjacent grid cells and days."""
    tables = Tables(spark, data_dir)
    return find_storm_cells(tables.weather, tables.zones)


def calibrate_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wind provider's systematic offset and residual error."""
    return estimate_provider_offsets(Tables(spark, data_dir).wind_hours)


def smooth_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth every price series and forecast its next price."""
    return compute_smoothed_prices(Tables(spark, data_dir).prices)


def fit_wind_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each zone's wind and return its 99th percentile and severe wind probability."""
    return fit_weibull_by_zone(Tables(spark, data_dir).weather)


def predict_next_day_wind(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Train and save a model of next-day mean wind, then score the held-out days with it."""
    examples = checkpoint_dataframe(
        next_day.build_examples(Tables(spark, data_dir).weather)
    )
    model_path = new_scratch_dir(spark, "wind-model")
    next_day.train_wind_model(examples, held_out_from, model_path)
    return next_day.predict_wind(
        examples.filter(F.col("date") >= held_out_from), model_path
    )


def predict_rough_day(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Train and save a model of the probability that the next day is rough, then score the held-out days with it."""
    examples = checkpoint_dataframe(
        next_day.build_examples(Tables(spark, data_dir).weather)
    )
    model_path = new_scratch_dir(spark, "rough-day-model")
    next_day.train_rough_day_model(examples, held_out_from, model_path)
    return next_day.predict_rough(
        examples.filter(F.col("date") >= held_out_from), model_path
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by their hourly wind profile and save each cluster's mean profile."""
    clustering = rhythms.cluster_profiles(
        rhythms.build_hourly_profiles(Tables(spark, data_dir).weather)
    )
    save(clustering.typical_days, new_scratch_dir(spark, "typical-days"))
    return clustering.zones


def forecast_cost_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's cost for the 30 days after the last observed day, with 80% and 95% prediction intervals."""
    tables = Tables(spark, data_dir)
    return forecast_costs(tables.zones, tables.star)
