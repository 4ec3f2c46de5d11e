"""Gaps-and-islands operations on timestamps and time intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.functions.dates import MICROS_PER_SECOND, periods_since_epoch


def aggregate_period_intervals(
    df: DataFrame, time_col: str, gap_seconds: int, *aggs: Column
) -> DataFrame:
    """Aggregate rows into one interval per zone and non-empty ``period`` of ``gap_seconds``.

    Rows in the same period are always close enough to merge. Pre-aggregating them bounds a zone's
    row count by the time range it covers, regardless of how many records it has.
    """
    by_period = df.groupBy(
        "zone_id", periods_since_epoch(time_col, gap_seconds).alias("period")
    )
    return by_period.agg(
        F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"), *aggs
    )


def merge_intervals(intervals: DataFrame, gap_seconds: int, *aggs: Column) -> DataFrame:
    """Merge each zone's intervals that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("zone_id").orderBy("first_time", "last_time")
    prev_max_end = F.max(F.unix_micros("last_time")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = F.coalesce(
        F.unix_micros("first_time") - prev_max_end > gap_seconds * MICROS_PER_SECOND,
        F.lit(True),
    )
    islands_df = intervals.withColumn("opens", is_island_start.cast("int")).withColumn(
        "chain", F.sum("opens").over(window)
    )
    by_island = islands_df.groupBy("zone_id", "chain")
    bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    return by_island.agg(*bounds, *aggs).drop("chain")


def find_coverage_gaps(
    covered_df: DataFrame, excluded_df: DataFrame, threshold_seconds: int
) -> DataFrame:
    """Find each zone's gaps longer than ``threshold_seconds`` between the intervals in ``covered_df``.

    Each interval in ``excluded_df`` decrements the coverage count by one. Both inputs and the result
    have three columns: zone, start timestamp and end timestamp.
    """

    def to_boundary_events(intervals: DataFrame, sign: int) -> DataFrame:
        zone_col, start_col, end_col = intervals.columns
        return intervals.selectExpr(
            zone_col,
            f"stack(2, {start_col}, {sign}, {end_col}, {-sign}) AS (first_time, change)",
        )

    window = Window.partitionBy("zone_id").orderBy("first_time")
    segments_df = (
        to_boundary_events(covered_df, 1)
        .union(to_boundary_events(excluded_df, -1))
        .withColumns(
            {
                "last_time": F.lead("first_time").over(window),
                "layers": F.sum("change").over(window),
            }
        )
    )
    exceeds_threshold = (
        F.unix_micros("last_time") - F.unix_micros("first_time")
        > threshold_seconds * MICROS_PER_SECOND
    )
    return segments_df.filter((F.col("layers") <= 0) & exceeds_threshold).select(
        "zone_id", "first_time", "last_time"
    )
