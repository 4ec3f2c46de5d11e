"""Reports on the stored wind readings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.costs import weather_impact_score
from windfare.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    month_start,
    periods_since_epoch,
)
from windfare.functions.numbers import to_hundredths
from windfare.operators.dimensions import WEATHER, deduplicate_by_natural_key
from windfare.operators.fact import aggregate_daily_wind
from windfare.operators.zones import CELL_KEY, with_basin, get_zone_cells

_HLL_LG_CONFIG_K = 14


def compute_daily_summary(
    weather: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Summarize wind per zone and day: the mean used by the fact table, min, max and hours above each threshold."""
    group_cols = ["zone_id", "reading_date"]
    timestamp_stats = weather.groupBy(*group_cols, "reading_time").agg(
        F.count("*").alias("copies"),
        F.sum(to_hundredths("avg_wind_speed")).alias("total"),
        F.min("avg_wind_speed").alias("low"),
        F.max("avg_wind_speed").alias("high"),
        F.min("weather_key").alias("weather_key"),
    )
    thresholds = (costing.rough_wind, costing.severe_wind)
    summary = timestamp_stats.groupBy(*group_cols).agg(
        F.sum("copies").alias("readings"),
        F.count("*").alias("hours"),
        (F.sum("total") / (F.sum("copies") * 100.0)).alias("avg_wind"),
        F.min("low").alias("min_wind"),
        F.max("high").alias("max_wind"),
        F.min("weather_key").alias("weather_key"),
        *(
            F.count_if(F.col("high") > threshold).alias(f"hours_above_{threshold:g}")
            for threshold in thresholds
        ),
    )
    return summary.withColumn(
        "weather_impact_score", weather_impact_score(F.col("avg_wind"), costing)
    )


def find_rough_spells(
    weather: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Find each zone's runs of consecutive days with mean wind above the rough-wind threshold."""
    rough_days = aggregate_daily_wind(weather).filter(
        F.col("wind") > costing.rough_wind
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    spell_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("zone_id").orderBy("date")
    )
    return (
        rough_days.withColumn("spell", spell_id)
        .groupBy("zone_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.count_if(F.col("wind") > costing.severe_wind)
            .cast("int")
            .alias("severe_days"),
            F.max("wind").alias("peak_wind"),
            F.min_by("date", F.struct(-F.col("wind"), "date")).alias("peak_date"),
        )
        .drop("spell")
    )


def interpolate_gaps(weather: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Deduplicate readings and linearly interpolate each full hour within gaps of up to ``max_gap_hours``.

    Each zone is sorted in multi-day buckets. Readings just after the end of a bucket are also replicated
    into that bucket, where they serve only as the end point of its last gap.
    """
    micros_per_hour = SECONDS_PER_HOUR * MICROS_PER_SECOND
    max_gap_seconds = max_gap_hours * SECONDS_PER_HOUR
    bucket_seconds = max(7 * SECONDS_PER_DAY, max_gap_seconds + 1)
    seconds = F.unix_seconds("reading_time")
    bucket = periods_since_epoch("reading_time", bucket_seconds)
    overlap_bucket = F.floor((seconds - max_gap_seconds - 1) / bucket_seconds)
    readings = deduplicate_by_natural_key(weather, WEATHER).select(
        "zone_id",
        F.unix_micros("reading_time").alias("at"),
        F.col("avg_wind_speed").alias("speed"),
        bucket.alias("home"),
        F.explode(F.sequence(overlap_bucket, bucket)).alias("block"),
    )
    window = Window.partitionBy("zone_id", "block").orderBy("at")
    pairs = readings.withColumns(
        {
            "next_at": F.lead("at").over(window),
            "next_speed": F.lead("speed").over(window),
        }
    )

    ts = F.col("at")
    next_ts = F.col("next_at")
    speed = F.col("speed")
    next_hour = ts - F.pmod(ts, F.lit(micros_per_hour)) + micros_per_hour
    should_fill = (next_ts - ts <= max_gap_seconds * MICROS_PER_SECOND) & (
        next_hour < next_ts
    )
    missing_hours = F.sequence(next_hour, next_ts - 1, F.lit(micros_per_hour))
    timestamps = F.when(should_fill, F.array_prepend(missing_hours, ts)).otherwise(
        F.array(ts)
    )
    is_interpolated = F.col("moment") != ts
    interpolated_speed = speed + (F.col("next_speed") - speed) * (
        (F.col("moment") - ts) / (next_ts - ts)
    )
    return (
        pairs.filter("block = home")
        .withColumn("moment", F.explode(timestamps))
        .select(
            "zone_id",
            F.timestamp_micros("moment").alias("reading_time"),
            F.when(is_interpolated, interpolated_speed).otherwise(speed).alias("wind"),
            is_interpolated.alias("interpolated"),
        )
    )


def _add_cumulative_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add the cumulative count (``rank``) and the group total (``total``) to counts per group and ``speed``."""
    window = Window.partitionBy(*group_cols).orderBy("speed")
    reading_count = F.when(F.col("speed").isNotNull(), F.col("count"))
    return counts.withColumns(
        {
            "rank": F.sum(reading_count).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum(reading_count).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _percentile_from_counts(percent: int) -> Column:
    """Aggregate cumulative counts to the lowest speed with at least ``percent`` percent of readings at or below it."""
    return F.min(
        F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col("speed"))
    )


def compute_grid_climate(
    weather: DataFrame, zones: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Compute typical and extreme wind statistics per one-degree grid cell and month.

    Speeds have two decimals, so exact percentiles need only a count per distinct speed. The same
    pass counts each cell's distinct zones in a single row with a null speed.
    """
    group_cols = [*CELL_KEY, "month_start"]
    readings = (
        deduplicate_by_natural_key(weather, WEATHER)
        .join(get_zone_cells(zones), "zone_id")
        .select(
            *CELL_KEY,
            month_start("reading_date").alias("month_start"),
            "zone_id",
            F.col("avg_wind_speed").alias("speed"),
        )
    )
    grouped_counts = readings.groupingSets(
        [[*group_cols, "speed"], [*group_cols, "zone_id"]],
        *group_cols,
        "speed",
        "zone_id",
    ).count()
    counts = grouped_counts.groupBy(*group_cols, "speed").agg(
        F.sum("count").alias("count"), F.count("zone_id").alias("zones")
    )
    total = F.max("total")
    return (
        _add_cumulative_counts(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("zones").alias("zones"),
            total.alias("readings"),
            (F.sum(to_hundredths("speed") * F.col("count")) / (total * 100.0)).alias(
                "mean_wind"
            ),
            _percentile_from_counts(50).alias("median_wind"),
            _percentile_from_counts(95).alias("p95_wind"),
            (
                F.sum(
                    F.when(
                        F.col("speed") > costing.rough_wind, F.col("count")
                    ).otherwise(0)
                )
                / total
            ).alias(f"share_above_{costing.rough_wind:g}"),
        )
    )


def compute_basin_percentiles(
    weather: DataFrame, zones: DataFrame, percentiles: Mapping[str, int] | None = None
) -> DataFrame:
    """Compute wind percentiles per basin and month, including duplicate readings.

    Percentiles come from a histogram at the readings' native resolution of 0.01 m/s. It is merged by
    summing counts, is as compact as a quantile sketch, and is exact.
    """
    group_cols = ["basin", "month_start"]
    counts = (
        with_basin(weather, zones)
        .groupBy(
            "basin",
            month_start("reading_date").alias("month_start"),
            F.col("avg_wind_speed").alias("speed"),
        )
        .count()
    )
    requested = percentiles or {"p50": 50, "p90": 90, "p99": 99}
    return (
        _add_cumulative_counts(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("readings"),
            *(
                _percentile_from_counts(percent).alias(name)
                for name, percent in requested.items()
            ),
        )
    )


def build_daily_sketches(weather: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of zones and zone-hours, each at most 16 KB with under 1% error."""
    return weather.groupBy("reading_date").agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("zone_id", _HLL_LG_CONFIG_K).alias("zones"),
        F.hll_sketch_agg(F.xxhash64("zone_id", "reading_time"), _HLL_LG_CONFIG_K).alias(
            "hours"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct zones and zone-hours per day, per month and overall, using only the daily sketches."""
    period_starts = {
        "day": F.col("reading_date"),
        "month": month_start("reading_date"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        )
    )
    grouped = sketches.select("*", F.inline(periods)).groupBy("grain", "period_start")
    return grouped.agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("zones")).alias("distinct_zones"),
        F.hll_sketch_estimate(F.hll_union_agg("hours")).alias("distinct_hours"),
    )


def sample_by_band(
    weather: DataFrame,
    size: int = 20,
    seed: int = 0,
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Sample up to ``size`` readings per zone and impact band, each weighted by the number of rows it represents.

    Rows with the lowest key hashes are selected, so the sample is deterministic and each task
    shuffles at most ``size`` rows per stratum.
    """
    strata_cols = ["zone_id", "band"]
    banded = weather.withColumn(
        "band", weather_impact_score(F.col("avg_wind_speed"), costing)
    )
    hash_window = Window.partitionBy(*strata_cols).orderBy("lot", "weather_key")
    sampled = (
        banded.withColumn("lot", F.xxhash64("weather_key", F.lit(seed)))
        .withColumn("turn", F.row_number().over(hash_window))
        .filter(F.col("turn") <= size)
    )
    return sampled.join(banded.groupBy(*strata_cols).count(), strata_cols).select(
        *strata_cols,
        F.row_number()
        .over(Window.partitionBy(*strata_cols).orderBy("weather_key"))
        .alias("draw"),
        "weather_key",
        "reading_time",
        "avg_wind_speed",
        (F.col("count") / F.least("count", F.lit(size))).alias("weight"),
    )
