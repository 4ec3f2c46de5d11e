"""Steps that build the calendar and parse the feeds' date and timestamp formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, DateRange
from windfare.functions import dates
from windfare.operators import calendar, feeds
from windfare.sources.landing import PRICE_FEED, RATE_FEED, WIND_FEED, TableLanding
from windfare.sources.tables import Tables


def _get_history_span(spark: SparkSession, data_dir: str) -> DateRange:
    min_date, max_date = (
        Tables(spark, data_dir)
        .weather.agg(F.min("reading_date"), F.max("reading_date"))
        .first()
    )
    return DateRange(min_date, max_date) if min_date else DEFAULT_COSTING.span


def _select_reading_date_attributes(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    weather_df = Tables(spark, data_dir).weather.withColumns(
        calendar.calendar_columns("reading_date")
    )
    return weather_df.select("weather_key", "reading_date", *attributes)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the earliest stored reading to the latest."""
    return calendar.build_date_spine(spark, _get_history_span(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering all stored readings."""
    return calendar.build_calendar(spark, _get_history_span(spark, data_dir))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month, day and quarter of each reading date."""
    return _select_reading_date_attributes(
        spark, data_dir, "year", "month", "day", "quarter"
    )


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English weekday and month names of each reading date."""
    return _select_reading_date_attributes(spark, data_dir, "day_of_week", "month_name")


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reading falls on a weekend."""
    return _select_reading_date_attributes(spark, data_dir, "is_weekend")


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each forecast hour's ISO 8601 string as a timestamp, applying its UTC offset."""
    hours_df = feeds.explode_wind_hours(
        TableLanding(spark, data_dir).payloads(WIND_FEED)
    )
    reading_time = dates.parse_iso_moment(hours_df.time_text).alias("reading_time")
    return hours_df.select("fetch_id", "position", "time_text", reading_time)


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each forecast hour's ISO 8601 string, ignoring its UTC offset."""
    hours_df = feeds.explode_wind_hours(
        TableLanding(spark, data_dir).payloads(WIND_FEED)
    )
    return hours_df.select(
        "fetch_id",
        "position",
        "time_text",
        dates.written_date(hours_df.time_text).alias("reading_date"),
    )


def parse_period_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price's period string as a date."""
    records_df = feeds.parse_price_records(
        TableLanding(spark, data_dir).payloads(PRICE_FEED)
    )
    return records_df.select("fetch_id", "position", "period_text", "price_date")


def epoch_date_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each price's period to epoch seconds and back to a date."""
    epoch_df = parse_period_date(spark, data_dir).withColumn(
        "epoch_seconds", dates.date_to_epoch_seconds("price_date")
    )
    return epoch_df.drop("price_date").withColumn(
        "date", dates.date_of_epoch(F.col("epoch_seconds"))
    )


def parse_rfc2822_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each rate snapshot's RFC 2822 string as a timestamp."""
    records_df = feeds.parse_rate_records(
        TableLanding(spark, data_dir).payloads(RATE_FEED)
    )
    return records_df.select("fetch_id", "time_text", "time_last_update_utc")


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each stored snapshot's update timestamp."""
    update_date = dates.utc_date("time_last_update_utc").alias("update_date")
    return Tables(spark, data_dir).rates.select(
        "currency_key", "time_last_update_utc", update_date
    )
