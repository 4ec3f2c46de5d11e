"""Flatten raw feed payloads into typed records.

The ``parse_*_records`` functions keep every record with its raw fields and set unparseable values
to null. The cleaning functions keep the complete records and the quarantine takes the rest, so the
two are always consistent. Any other payload columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare import schemas
from windfare.costing import DEFAULT_COSTING, DateRange
from windfare.functions.dates import (
    parse_date,
    parse_iso_moment,
    parse_mail_moment,
    date_in_ranges,
    written_date,
)
from windfare.functions.numbers import parse_number, parse_numbers
from windfare.functions.wind import provider_mean
from windfare.operators.documents import parse_documents
from windfare.operators.frames import with_columns_evaluated_once


def _explode_elements(payloads: DataFrame, schema: str, path: str) -> DataFrame:
    """Explode the JSON array at ``path`` into one row per element, with its 1-based position."""
    exploded_df = parse_documents(payloads, schema).select(
        "*", F.posexplode(f"document.{path}").alias("position", "element")
    )
    return exploded_df.drop("document").withColumn("position", F.col("position") + 1)


def explode_wind_hours(payloads: DataFrame) -> DataFrame:
    """Return one row per forecast hour, with the raw ``time_text`` and provider map ``speed_texts``."""
    hours_df = _explode_elements(payloads, schemas.WIND_JSON_SCHEMA, "hours")
    return hours_df.withColumns(
        {"time_text": hours_df.element.time, "speed_texts": hours_df.element.windSpeed}
    ).drop("element")


def parse_wind_records(payloads: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        explode_wind_hours(payloads),
        reading_time=parse_iso_moment(F.col("time_text")),
        avg_wind_speed=provider_mean(parse_numbers(F.map_values("speed_texts"))),
    ).withColumn("reading_date", written_date(F.col("time_text")))


def extract_wind_readings(payloads: DataFrame) -> DataFrame:
    """Return hourly readings averaged across reporting providers, using the date in the raw timestamp."""
    return (
        parse_wind_records(payloads)
        .dropna(subset=["reading_time", "avg_wind_speed"])
        .drop("time_text", "speed_texts")
    )


def parse_price_records(payloads: DataFrame) -> DataFrame:
    """Parse one record per price element, preferring the element's series over the requested one."""
    exploded_df = _explode_elements(
        payloads, schemas.PRICE_JSON_SCHEMA, "response.data"
    )
    raw_df = exploded_df.withColumns(
        {
            "series": F.coalesce("element.series", "series"),
            "period_text": F.col("element.period"),
            "value_text": F.col("element.value"),
        }
    )
    return with_columns_evaluated_once(
        raw_df.drop("element"),
        price_date=parse_date(F.col("period_text")),
        price=parse_number(F.col("value_text")),
    )


def extract_daily_prices(payloads: DataFrame) -> DataFrame:
    """Return typed, unrounded prices, including zero and negative values."""
    return (
        parse_price_records(payloads)
        .dropna(subset=["price_date", "price"])
        .drop("period_text", "value_text")
    )


def may_contain_series(series: str) -> Column:
    """Match price responses that were requested for ``series``, mention it, or might contain it JSON-escaped.

    A substring search is far cheaper than parsing the responses for all other series.
    """
    return (
        (F.col("series") == series)
        | F.col("body").contains(series)
        | F.col("body").contains("\\")
    )


def filter_prices(prices: DataFrame, series: str, date_range: DateRange) -> DataFrame:
    return prices.filter(
        (F.col("series") == series) & date_in_ranges("price_date", [date_range])
    )


def parse_rate_records(payloads: DataFrame) -> DataFrame:
    """Parse one record per document that contains ``conversion_rates``."""
    documents_df = parse_documents(payloads, schemas.RATE_JSON_SCHEMA).filter(
        F.col("document.conversion_rates").isNotNull()
    )
    raw_df = documents_df.withColumns(
        {
            "position": F.lit(1),
            "time_text": F.col("document.time_last_update_utc"),
            "usd_text": F.col("document.conversion_rates.USD"),
            "eur_text": F.col("document.conversion_rates.EUR"),
        }
    )
    return with_columns_evaluated_once(
        raw_df.drop("document"),
        usd_rate=parse_number(F.col("usd_text")),
        eur_rate=parse_number(F.col("eur_text")),
        time_last_update_utc=parse_mail_moment(F.col("time_text")),
    )


def extract_rate_snapshots(
    payloads: DataFrame, base_code: str = DEFAULT_COSTING.base_code
) -> DataFrame:
    """Return snapshots with a timestamp and both rates. ``base_code`` is only a label, independent of the request."""
    valid_df = parse_rate_records(payloads).dropna(
        subset=["usd_rate", "eur_rate", "time_last_update_utc"]
    )
    return valid_df.drop("time_text", "usd_text", "eur_text").withColumn(
        "base_code", F.lit(base_code)
    )


def with_message_speed(wind_hours: DataFrame) -> DataFrame:
    """Add ``avg_wind_speed`` to hourly messages; it is null if no provider reported a finite speed."""
    return with_columns_evaluated_once(
        wind_hours, avg_wind_speed=provider_mean(F.col("speeds.speed"))
    )


def filter_valid_messages(wind_hours: DataFrame) -> DataFrame:
    """Keep hourly messages with a timestamp and a speed. Redelivered messages are not deduplicated."""
    messages_df = with_message_speed(
        wind_hours.filter(F.col("reading_time").isNotNull())
    )
    return messages_df.drop("speeds").filter(F.col("avg_wind_speed").isNotNull())
