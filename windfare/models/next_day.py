"""Predict each zone's next-day wind from recency-weighted readings of the previous day."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.dates import SECONDS_PER_HOUR, date_to_epoch_seconds
from windfare.operators.fact import aggregate_daily_wind

# Speeds above this (m/s) are mostly sensor spikes and are capped before computing features.
_MAX_PLAUSIBLE_WIND = 35.0
# The features are the previous day's exponentially weighted means, one per decay time constant below
# (in hours), followed by that day's unweighted mean and the zone's mean over all earlier days.
_MEMORY_HOURS = (3, 9)
_NUM_FEATURES = len(_MEMORY_HOURS) + 2
_RIDGE_PENALTY = 1e-4


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def build_examples(weather: DataFrame) -> DataFrame:
    """Build one example per zone-day whose previous day also has readings. Features use earlier dates only."""
    speed = _clamp(F.col("avg_wind_speed"), 0.0, _MAX_PLAUSIBLE_WIND)
    hour = _clamp(
        (F.unix_seconds("reading_time") - date_to_epoch_seconds("reading_date"))
        / SECONDS_PER_HOUR,
        -24.0,
        48.0,
    )
    weights = [F.exp(hour / decay_hours) for decay_hours in _MEMORY_HOURS]
    weighted_means = [
        (F.sum(speed * weight) / F.sum(weight)).alias(f"recent_{n}")
        for n, weight in enumerate(weights)
    ]
    daily_wind = aggregate_daily_wind(
        weather, F.avg(speed).alias("plain"), *weighted_means
    )

    zone_window = Window.partitionBy("zone_id").orderBy("date")
    historical_mean = F.avg("plain").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_features = [
        F.lag(name).over(zone_window)
        for name in (*(f"recent_{n}" for n in range(len(weighted_means))), "plain")
    ]
    return (
        daily_wind.select(
            "zone_id",
            "date",
            F.col("wind").alias("actual_wind"),
            F.lag("wind").over(zone_window).alias("previous_wind"),
            F.array(*lag_features, historical_mean).alias("inputs"),
            F.date_diff("date", F.lag("date").over(zone_window)).alias("days_since"),
        )
        .filter("days_since = 1")
        .drop("days_since")
    )


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build low-weight synthetic examples of a persistence forecast, which matter only when there is no history."""
    speed = F.col("id") * _MAX_PLAUSIBLE_WIND / 7
    return spark.range(8, numPartitions=1).select(
        speed.alias("actual_wind"),
        F.array_repeat(speed, _NUM_FEATURES).alias("inputs"),
        F.lit(1e-3).alias("weight"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("inputs")))


def _build_training_set(examples: DataFrame, cutoff_date: date) -> DataFrame:
    history = examples.filter(F.col("date") < cutoff_date).select(
        "actual_wind", "inputs", F.lit(1.0).alias("weight")
    )
    return _with_features(history.union(_build_prior_examples(examples.sparkSession)))


def _is_rough(costing: Costing) -> Column:
    return (F.col("actual_wind") > costing.rough_wind).cast("int")


def train_wind_model(examples: DataFrame, cutoff_date: date, path: str) -> None:
    """Fit a linear regression for daily mean wind on examples before ``cutoff_date``, and save the model."""
    training_set = _build_training_set(examples, cutoff_date).withColumn(
        "label", _clamp(F.col("actual_wind"), 0.0, 2 * _MAX_PLAUSIBLE_WIND)
    )
    LinearRegression(weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal").fit(
        training_set
    ).write().overwrite().save(path)


def predict_wind(examples: DataFrame, path: str) -> DataFrame:
    scored = LinearRegressionModel.load(path).transform(_with_features(examples))
    predicted = F.greatest("prediction", F.lit(0.0)).alias("predicted_wind")
    return scored.select("zone_id", "date", "actual_wind", "previous_wind", predicted)


def train_rough_day_model(
    examples: DataFrame,
    cutoff_date: date,
    path: str,
    costing: Costing = DEFAULT_COSTING,
) -> None:
    """Fit a logistic regression for rough days on examples before ``cutoff_date``, and save the model."""
    training_set = _build_training_set(examples, cutoff_date).withColumn(
        "label", _is_rough(costing)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, family="binomial", tol=1e-5
    )
    estimator.fit(training_set).write().overwrite().save(path)


def predict_rough(
    examples: DataFrame, path: str, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    scored = LogisticRegressionModel.load(path).transform(_with_features(examples))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return scored.select(
        "zone_id", "date", _is_rough(costing).alias("is_rough"), probability
    )
