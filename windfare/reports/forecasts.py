"""Reports on wind provider agreement and forecast error, built from the hourly messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.functions.dates import SECONDS_PER_DAY, MICROS_PER_SECOND
from windfare.functions.numbers import correlation, is_finite
from windfare.functions.wind import speed_sum
from windfare.operators.dimensions import WEATHER
from windfare.operators.feeds import filter_valid_messages
from windfare.operators.frames import top_row_per_group
from windfare.operators.skew import salted_join


def get_multi_provider_messages(wind_hours: DataFrame) -> DataFrame:
    """Deduplicate messages and return the valid ``entries`` of those with at least two, sorted by provider.

    An entry is valid if it has a non-null provider and a finite speed.
    """
    deduplicated = wind_hours.select("record_id", "speeds").dropDuplicates(
        ["record_id"]
    )
    valid_entries = F.filter(
        "speeds", lambda entry: entry.provider.isNotNull() & is_finite(entry.speed)
    )
    # The explode blocks pushdown of the size predicate, which would filter and sort the array a second time.
    return deduplicated.select(
        F.explode(F.array(F.sort_array(valid_entries))).alias("entries")
    ).filter(F.array_size("entries") > 1)


def compare_provider_pairs(wind_hours: DataFrame) -> DataFrame:
    """Compute speed differences and correlation for each provider pair, over the messages that contain both.

    Pairs are generated from each message's small array and partially aggregated in the same task.
    """

    def average_provider_entries(provider: Column) -> Column:
        speeds = F.filter("entries", lambda entry: entry.provider == provider).speed
        return F.struct(
            provider.alias("provider"),
            (speed_sum(speeds) / F.array_size(speeds)).alias("speed"),
        )

    providers = F.array_distinct("entries.provider")
    has_unique_providers = F.array_size(providers) == F.array_size("entries")
    provider_means = F.when(has_unique_providers, F.col("entries")).otherwise(
        F.transform(providers, average_provider_entries)
    )
    pairs = (
        get_multi_provider_messages(wind_hours)
        .select(provider_means.alias("entries"))
        .select("entries", F.posexplode("entries").alias("place", "a"))
        .select(
            "a",
            F.explode(
                F.slice("entries", F.col("place") + 2, F.array_size("entries"))
            ).alias("b"),
        )
    )
    difference = F.col("a.speed") - F.col("b.speed")
    return pairs.groupBy(
        F.col("a.provider").alias("provider_a"), F.col("b.provider").alias("provider_b")
    ).agg(
        F.count("*").alias("records"),
        F.avg(difference).alias("mean_difference"),
        F.avg(F.abs(difference)).alias("mean_abs_difference"),
        correlation("a.speed", "b.speed").alias("correlation"),
    )


def compute_error_by_lead_time(wind_hours: DataFrame) -> DataFrame:
    """Compute forecast error against the latest value for each zone and hour, by lead time in whole days."""
    messages = (
        filter_valid_messages(wind_hours)
        .filter(F.col("zone_id").isNotNull())
        .distinct()
    )
    latest_readings = top_row_per_group(
        messages,
        WEATHER.natural_key,
        ["fetched_at", "record_id", "avg_wind_speed"],
        highest=True,
    ).select(
        *WEATHER.natural_key,
        F.col("fetched_at").alias("final_at"),
        F.col("avg_wind_speed").alias("final_speed"),
    )
    fetched_micros = F.unix_micros("fetched_at")
    reading_micros = F.unix_micros("reading_time")
    # A single predicate on both sides' columns is not pushed down to either, so they reuse the same input shuffle.
    is_forecast = fetched_micros <= F.least(
        F.unix_micros("final_at") - 1, reading_micros
    )
    error = F.col("avg_wind_speed") - F.col("final_speed")
    lead_days = F.call_function(
        "div",
        reading_micros - fetched_micros,
        F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND),
    ).cast("int")
    return (
        salted_join(
            messages, latest_readings, WEATHER.natural_key, "record_id", like=wind_hours
        )
        .filter(is_forecast)
        .groupBy(lead_days.alias("lead_days"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
