"""Steps that parse and clean raw responses into dimension rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, DateRange
from windfare.functions.numbers import parse_number
from windfare.functions.wind import finite_speeds, speed_sum
from windfare.operators import feeds
from windfare.operators.dimensions import PRICES, RATES, WEATHER, Dimension
from windfare.plans import landing, loads
from windfare.quality.responses import explode_provider_entries
from windfare.session import new_scratch_dir
from windfare.sources.landing import (
    PRICE_FEED,
    RATE_FEED,
    WIND_FEED,
    Feed,
    TableLanding,
)
from windfare.sources.store import ParquetStore, create_scratch_store
from windfare.sources.tables import Tables


def _read_payloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return TableLanding(spark, data_dir).payloads(feed)


def filter_run_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each wind document to the hours of its run date and return the resulting manifest."""
    filtered_df = landing.run_day_hours(_read_payloads(spark, data_dir, WIND_FEED))
    return landing.build_wind_manifest(
        filtered_df.withColumn("body", F.to_json("body"))
    )


def filter_series_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed prices in scope for a historical load: one series, from the calendar start date onward."""
    prices_df = feeds.extract_daily_prices(_read_payloads(spark, data_dir, PRICE_FEED))
    filtered_df = feeds.filter_prices(
        prices_df, DEFAULT_COSTING.series, DateRange(DEFAULT_COSTING.start, date.max)
    )
    return filtered_df.select("fetch_id", "position", "series", "price_date", "price")


def stamp_fetched_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch date added to each rate document alongside the document's own timestamp."""
    return landing.build_rate_manifest(
        landing.stamped(_read_payloads(spark, data_dir, RATE_FEED))
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the wind documents into one row per forecast hour, with its provider count."""
    hours_df = feeds.explode_wind_hours(_read_payloads(spark, data_dir, WIND_FEED))
    return hours_df.select(
        "fetch_id",
        "position",
        "time_text",
        F.array_size(F.map_keys("speed_texts")).alias("providers"),
    )


def discover_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct providers in each zone's documents."""
    return (
        explode_provider_entries(_read_payloads(spark, data_dir, WIND_FEED))
        .select("zone_id", "provider")
        .distinct()
    )


def provider_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast hour's speeds ordered by provider name, with null for non-numeric values."""
    speeds = F.transform(
        F.sort_array(F.map_entries("speed_texts")),
        lambda entry: parse_number(entry.value),
    )
    hours_df = feeds.explode_wind_hours(_read_payloads(spark, data_dir, WIND_FEED))
    return hours_df.select("fetch_id", "position", speeds.alias("speeds"))


def array_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finite, non-null speeds used to compute each hourly message's mean."""
    return Tables(spark, data_dir).wind_hours.select(
        "record_id", finite_speeds(F.col("speeds.speed")).alias("speeds")
    )


def array_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the finite speeds in each hourly message."""
    return array_drop_nulls(spark, data_dir).select(
        "record_id", speed_sum(F.col("speeds")).alias("speed_sum")
    )


def array_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the finite speeds in each hourly message."""
    return array_drop_nulls(spark, data_dir).select(
        "record_id", F.array_size("speeds").alias("speed_count")
    )


def provider_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly message's mean speed to 2 decimal places, or null if no provider reported a speed."""
    return feeds.with_message_speed(Tables(spark, data_dir).wind_hours).select(
        "record_id", "avg_wind_speed"
    )


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the USD and EUR rates from each rate document, with null for a missing rate."""
    return feeds.parse_rate_records(_read_payloads(spark, data_dir, RATE_FEED)).select(
        "fetch_id", "usd_rate", "eur_rate"
    )


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed price as a number, including the raw text where parsing fails."""
    records_df = feeds.parse_price_records(_read_payloads(spark, data_dir, PRICE_FEED))
    invalid_text = F.when(records_df.price.isNull(), records_df.value_text)
    return records_df.select(
        "fetch_id", "position", "price", invalid_text.alias("junk")
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed prices that have both a date and a numeric value."""
    prices_df = feeds.extract_daily_prices(_read_payloads(spark, data_dir, PRICE_FEED))
    return prices_df.select("fetch_id", "position", "price_date", "price")


def tag_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base currency code assigned to each complete snapshot alongside the requested currency."""
    return feeds.extract_rate_snapshots(
        _read_payloads(spark, data_dir, RATE_FEED)
    ).select("fetch_id", "home_code", "base_code")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings with the simplified column names used by dashboards."""
    weather_df = Tables(spark, data_dir).weather
    renamed_df = weather_df.withColumnsRenamed(
        {"reading_time": "time", "reading_date": "date"}
    )
    return renamed_df.select("zone_id", "time", "avg_wind_speed", "date")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid hourly messages to remove redeliveries."""
    return feeds.filter_valid_messages(Tables(spark, data_dir).wind_hours).distinct()


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys assigned to the landed prices when they are appended to the stored prices."""
    store = create_scratch_store(Tables(spark, data_dir))
    appended_df = loads.append_feed(
        TableLanding(spark, data_dir), store, PRICES, in_fetch_order=True
    )
    return appended_df.select("fetch_id", "position", "brent_key")


def _run_initial_load(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    store = ParquetStore(spark, new_scratch_dir(spark, "store"))
    loads.append_feed(
        TableLanding(spark, data_dir), store, dimension, in_fetch_order=True
    )
    return store.read(dimension.table)


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather dimension after an initial load into an empty store."""
    return _run_initial_load(spark, data_dir, WEATHER)


def dim_brent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price dimension after an initial load into an empty store."""
    return _run_initial_load(spark, data_dir, PRICES)


def dim_currency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate dimension after an initial load into an empty store."""
    return _run_initial_load(spark, data_dir, RATES)
