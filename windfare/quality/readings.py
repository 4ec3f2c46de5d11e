"""Gap, outlier and stuck-value detection for stored wind readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.functions.dates import SECONDS_PER_HOUR, periods_since_epoch
from windfare.functions.numbers import to_hundredths
from windfare.operators.skew import detect_hot_keys, salted_join

_HOURS_PER_MASK = 64


def gap_ranges(weather: DataFrame) -> DataFrame:
    """Return the ranges of missing UTC hours between each zone's first and last reading.

    Hours are aggregated map-side into 64-bit masks, so only 137 rows per zone and year are shuffled
    and sorted, regardless of the number of readings and duplicates.
    """
    hours = weather.select(
        "zone_id", periods_since_epoch("reading_time", SECONDS_PER_HOUR).alias("hour")
    )
    masks = hours.groupBy("zone_id", F.shiftright("hour", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(hour & 63 AS INT))")).alias("mask"),
        F.max("hour").alias("last_hour"),
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_HOURS_PER_MASK - 1)),
        lambda bit: F.getbit("mask", bit) == 1,
    )
    blocks = masks.select(
        "zone_id",
        F.lag("last_hour")
        .over(Window.partitionBy("zone_id").orderBy("block"))
        .alias("hour_before"),
        F.transform(set_bits, lambda bit: F.col("block") * _HOURS_PER_MASK + bit).alias(
            "present"
        ),
    )

    def get_preceding_gap(hour: Column, index: Column) -> Column:
        previous_hour = F.coalesce(F.get("present", index - 1), "hour_before")
        return F.struct((previous_hour + 1).alias("first"), (hour - 1).alias("last"))

    gaps = F.filter(
        F.transform("present", get_preceding_gap),
        lambda gap: gap["first"] <= gap["last"],
    )
    return blocks.select("zone_id", F.inline(gaps)).select(
        "zone_id",
        F.timestamp_seconds(F.col("first") * SECONDS_PER_HOUR).alias("gap_start"),
        F.timestamp_seconds(F.col("last") * SECONDS_PER_HOUR).alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("missing_hours"),
    )


def find_spikes(
    weather: DataFrame, min_deviation: float = 5, mad_multiplier: float = 6
) -> DataFrame:
    """Return readings far from their zone's daily median, both in m/s and in median absolute deviations (MAD).

    Each zone-day is normally processed in one task. Hot keys are pre-aggregated to a count per distinct
    speed, and the outlier speeds are joined back to the readings. Speeds are scaled to hundredths so that
    medians are multiples of 0.5 or 0.25, which doubles represent exactly.
    """
    partition_cols = ["zone_id", "reading_date"]
    day_window = Window.partitionBy(*partition_cols)
    speed = to_hundredths("avg_wind_speed")
    deviation = F.abs(speed - F.col("median"))

    def find_outliers(df: DataFrame, frequency: Column) -> DataFrame:
        return (
            df.withColumn(
                "spread", F.max(speed).over(day_window) - F.min(speed).over(day_window)
            )
            .filter(F.col("spread") > min_deviation * 100)
            .withColumn("median", F.percentile(speed, 0.5, frequency).over(day_window))
            .withColumn("mad", F.percentile(deviation, 0.5, frequency).over(day_window))
            .filter(
                (deviation > min_deviation * 100)
                & (deviation > mad_multiplier * F.col("mad"))
            )
        )

    is_hot_key = detect_hot_keys(weather, partition_cols)
    outliers = find_outliers(
        weather if is_hot_key is None else weather.filter(~is_hot_key), F.lit(1)
    )
    if is_hot_key is not None:
        hot_key_rows = weather.filter(is_hot_key)
        join_keys = [*partition_cols, "avg_wind_speed"]
        outlier_speeds = find_outliers(
            hot_key_rows.groupBy(*join_keys).count(), F.col("count")
        ).drop("count")
        outliers = outliers.unionByName(
            salted_join(hot_key_rows, outlier_speeds, join_keys, "weather_key")
        )
    return outliers.select(
        "weather_key",
        "zone_id",
        "reading_time",
        "avg_wind_speed",
        (F.col("median") / 100).alias("day_median"),
        (F.col("mad") / 100).alias("day_mad"),
    )


def find_stuck_days(weather: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return the zone-days whose readings all have the same speed and cover at least ``min_hours`` distinct UTC hours."""
    readings = weather.withColumn(
        "hour", periods_since_epoch("reading_time", SECONDS_PER_HOUR)
    )
    daily_stats = readings.groupBy("zone_id", "reading_date").agg(
        F.count("*").alias("readings"),
        F.bit_count(
            F.bit_or(F.expr("shiftleft(1L, CAST(pmod(hour, 24) AS INT))"))
        ).alias("hours"),
        F.min("avg_wind_speed").alias("stuck_at"),
        F.max("avg_wind_speed").alias("highest"),
    )
    return daily_stats.filter(
        (F.col("stuck_at") == F.col("highest")) & (F.col("hours") >= min_hours)
    ).drop("highest")
