"""Streaming jobs for wind payloads, hourly messages and readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare import schemas
from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.costs import weather_impact_score
from windfare.functions.dates import SECONDS_PER_HOUR, MICROS_PER_SECOND, utc_date
from windfare.functions.numbers import exact_mean
from windfare.operators.dimensions import WEATHER
from windfare.operators.feeds import filter_valid_messages, extract_wind_readings
from windfare.operators.frames import union_by_name
from windfare.operators.intervals import merge_intervals, aggregate_period_intervals
from windfare.operators.skew import with_lag
from windfare.operators.zones import basin_or_unknown
from windfare.schemas import table
from windfare.sources.store import ParquetStore
from windfare.streaming.job import StreamJob
from windfare.streaming.tables import (
    DeduplicatedTable,
    IntervalTable,
    build_idempotent_sums,
    epoch_week,
)

READINGS = table(
    "readings",
    dated_by="reading_date",
    zone_id="bigint",
    reading_time="timestamp",
    reading_date="date",
    avg_wind_speed="double",
)
MESSAGES = table(
    "messages",
    dated_by="utc_date",
    record_id="bigint",
    zone_id="bigint",
    fetched_at="timestamp",
    reading_time="timestamp",
    avg_wind_speed="double",
    utc_date="date",
)
WIND_DAYS = table(
    "wind_days",
    dated_by="utc_date",
    zone_id="bigint",
    utc_date="date",
    records="bigint",
    avg_wind="double",
    max_wind="double",
)
DAILY_WIND = table("daily_wind", **WIND_DAYS.types, late_records="bigint")
BASIN_WINDOWS = table(
    "basin_windows",
    basin="string",
    window_start="timestamp",
    readings="bigint",
    avg_wind="double",
    max_wind="double",
    severe_readings="bigint",
)
EPISODES = table(
    "episodes",
    zone_id="bigint",
    first_time="timestamp",
    last_time="timestamp",
    readings="bigint",
    peak_wind="double",
    last_batch="bigint",
)
FORECAST_BANDS = table(
    "forecast_bands",
    record_id="bigint",
    zone_id="bigint",
    reading_time="timestamp",
    fetched_at="timestamp",
    old_score="int",
    new_score="int",
)

ZONE_UTC_DAY_KEY = ["zone_id", "utc_date"]
_NUM_SALT_BUCKETS = 32


def get_messages_with_utc_date(wind_hours: DataFrame) -> DataFrame:
    """Return the valid messages with the UTC date of their reading time."""
    return (
        filter_valid_messages(wind_hours)
        .withColumn("utc_date", utc_date("reading_time"))
        .select(*MESSAGES.columns)
    )


def build_daily_wind_aggregates() -> list[Column]:
    speed_col = "avg_wind_speed"
    return [
        F.count("*").alias("records"),
        exact_mean(speed_col).alias("avg_wind"),
        F.max(speed_col).alias("max_wind"),
    ]


def _deduplicate_messages(wind_hours: DataFrame) -> DataFrame:
    """Deduplicate valid messages by record ID. State is unbounded because duplicates may arrive at any time."""
    return get_messages_with_utc_date(wind_hours).dropDuplicates(["record_id"])


class WindIngest(StreamJob):
    """Extracts readings from incoming wind payloads and appends them without duplicates."""

    inputs = (schemas.WIND_PAYLOADS,)
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.readings = DeduplicatedTable(
            ParquetStore(spark, base_dir), READINGS, READINGS.columns
        )

    def plan(self, wind_payloads: DataFrame) -> DataFrame:
        return extract_wind_readings(wind_payloads.select("zone_id", "body")).select(
            *READINGS.columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.add(batch_df)

    def result(self) -> DataFrame:
        return self.readings.read()


class DailyWind(StreamJob):
    """Maintains wind aggregates per zone and UTC day, ignoring duplicate messages however late they arrive."""

    inputs = (schemas.WIND_HOURS,)

    def __init__(
        self, spark: SparkSession, base_dir: str, late_after_hours: int = 48
    ) -> None:
        super().__init__(spark, base_dir)
        self.late_after = late_after_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        self.days = self.sink(DAILY_WIND, ZONE_UTC_DAY_KEY, epoch_week("utc_date"))

    def plan(self, wind_hours: DataFrame) -> DataFrame:
        is_late = (
            F.unix_micros("fetched_at") - F.unix_micros("reading_time")
            > self.late_after
        )
        by_zone_day = _deduplicate_messages(wind_hours).groupBy(*ZONE_UTC_DAY_KEY)
        return by_zone_day.agg(
            *build_daily_wind_aggregates(), F.count_if(is_late).alias("late_records")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.days.read()


class BandChanges(StreamJob):
    """Alerts when a newer forecast changes an hour's impact band; a late forecast may retract an alert.

    The table stores each forecast's band and the previous forecast's band; alerts are the rows where they
    differ. The number of forecasts per hour is unbounded, so they are not collected into a single state row.
    A redelivered message just overwrites its own row in the table, so the job needs no other state.
    """

    inputs = (schemas.WIND_HOURS,)
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, base_dir: str, costing: Costing = DEFAULT_COSTING
    ) -> None:
        super().__init__(spark, base_dir)
        self.costing = costing
        self.bands = self.sink(
            FORECAST_BANDS, ["record_id"], epoch_week(utc_date("reading_time"))
        )

    def plan(self, wind_hours: DataFrame) -> DataFrame:
        score = weather_impact_score(F.col("avg_wind_speed"), self.costing).alias(
            "new_score"
        )
        return filter_valid_messages(wind_hours).select(
            "record_id", *WEATHER.natural_key, "fetched_at", score
        )

    def reduced(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.dropDuplicates(["record_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        week_partitions = self.bands.parts_of(batch_df)
        order_cols = ["fetched_at", "record_id"]
        forecasts_df = self.bands.merged(batch_df, week_partitions)
        self.bands.replace(
            with_lag(
                forecasts_df, WEATHER.natural_key, order_cols, "new_score", "old_score"
            ),
            week_partitions,
        )

    def result(self) -> DataFrame:
        return self.bands.read().filter("old_score != new_score")


class BasinWindows(StreamJob):
    """Aggregates wind per basin over sliding windows, including late readings.

    Spark does not split a skewed join in a stateful stream, so the join key is salted to spread each zone across tasks.
    """

    inputs = (schemas.STORED_WEATHER,)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        zones: DataFrame,
        window_duration: str = "6 hours",
        slide_duration: str = "3 hours",
        costing: Costing = DEFAULT_COSTING,
    ) -> None:
        super().__init__(spark, base_dir)
        self.zones = zones
        self.length = window_duration
        self.slide = slide_duration
        self.costing = costing
        self.windows = self.sink(
            BASIN_WINDOWS,
            ["basin", "window_start"],
            epoch_week(utc_date("window_start")),
        )

    def plan(self, weather: DataFrame) -> DataFrame:
        salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1))).alias(
            "share"
        )
        salted_df = weather.withColumn(
            "share", F.pmod(F.hash("weather_key"), F.lit(_NUM_SALT_BUCKETS))
        )
        joined_df = salted_df.join(
            self.zones.select("zone_id", "basin", salts), ["zone_id", "share"], "left"
        )
        by_basin_window = joined_df.groupBy(
            basin_or_unknown().alias("basin"),
            F.window("reading_time", self.length, self.slide),
        )
        return by_basin_window.agg(
            F.count("*").alias("readings"),
            exact_mean("avg_wind_speed").alias("avg_wind"),
            F.max("avg_wind_speed").alias("max_wind"),
            F.count_if(F.col("avg_wind_speed") > self.costing.severe_wind).alias(
                "severe_readings"
            ),
        ).withColumn("window_start", F.col("window.start"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()


class GaleEpisodes(StreamJob):
    """Sessionizes each zone's severe readings into episodes; a late reading may merge two episodes.

    Spark's session windows need a watermark or else rewrite every session in each batch, so each batch is merged
    with adjacent stored episodes instead. Each episode records its last applied batch ID, making replays idempotent.
    """

    inputs = (schemas.STORED_WEATHER,)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        gap_hours: int = 3,
        costing: Costing = DEFAULT_COSTING,
    ) -> None:
        super().__init__(spark, base_dir)
        self.gap = gap_hours * SECONDS_PER_HOUR
        self.costing = costing
        self.episodes = IntervalTable(
            spark, base_dir, EPISODES, ["zone_id", "first_time"]
        )

    def plan(self, weather: DataFrame) -> DataFrame:
        severe_df = weather.filter(F.col("avg_wind_speed") > self.costing.severe_wind)
        return severe_df.select(*WEATHER.natural_key, "avg_wind_speed")

    def reduced(self, batch_df: DataFrame) -> DataFrame:
        aggregates = F.count("*").alias("readings"), F.max("avg_wind_speed").alias(
            "peak_wind"
        )
        return aggregate_period_intervals(
            batch_df, "reading_time", self.gap, *aggregates
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        adjacent_df = self.episodes.near(batch_df, self.gap)
        aggregates = *build_idempotent_sums(batch_id, "readings"), F.max(
            "peak_wind"
        ).alias("peak_wind")
        self.episodes.revise(
            adjacent_df,
            merge_intervals(
                union_by_name([adjacent_df, batch_df]), self.gap, *aggregates
            ),
        )

    def result(self) -> DataFrame:
        return self.episodes.read().drop("last_batch")
