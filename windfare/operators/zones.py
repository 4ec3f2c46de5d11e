"""Map zones to sea basins and grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.operators.skew import salted_join

UNKNOWN_BASIN = "unknown"
CELL_KEY = ["cell_lat", "cell_lng"]


def basin_or_unknown() -> Column:
    return F.coalesce("basin", F.lit(UNKNOWN_BASIN))


def with_basin(weather: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each reading's basin, defaulting to ``UNKNOWN_BASIN`` for unmatched zones.

    The zones table grows with the data, so it has no broadcast hint: Spark broadcasts it only
    while it is below the broadcast threshold.
    """
    joined_df = salted_join(
        weather, zones.select("zone_id", "basin"), ["zone_id"], "weather_key", "left"
    )
    return joined_df.withColumn("basin", basin_or_unknown())


def get_zone_cells(zones: DataFrame) -> DataFrame:
    """Return each zone's one-degree grid cell, identified by its south-west corner."""
    return zones.select(
        "zone_id",
        F.floor("lat").cast("int").alias("cell_lat"),
        F.floor("lng").cast("int").alias("cell_lng"),
    )
