"""Landing: keep one successful response per source and run date, filtered to what the run needs.

Landing overwrites every run date it is given, even if all of that date's fetches failed. Each date partition
therefore reflects its most recent landing, and a load never mistakes stale documents for fresh ones.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING
from windfare.functions.dates import parse_date
from windfare.operators.documents import (
    parse_documents,
    is_successful_fetch,
    with_document,
)
from windfare.operators.frames import union_by_name, top_row_per_group
from windfare.schemas import GENERIC_JSON_SCHEMA
from windfare.session import map_concurrently
from windfare.sources.folders import collect_partition_values
from windfare.sources.landing import (
    FEEDS,
    PRICE_FEED,
    RATE_FEED,
    WIND_FEED,
    Feed,
    JsonLanding,
    Landing,
    filter_landing_by_run_date,
)

# Array elements are parsed as variants so they land unchanged, including unknown fields and invalid values.
_RAW_HOURS_SCHEMA = "struct<hours: array<variant>>"
_RAW_PRICES_SCHEMA = "struct<response: struct<data: array<variant>>>"


def _get_string_field(element: Column, field: str) -> Column:
    return F.try_variant_get(element, f"$.{field}", "string")


def _filter_elements(array_col: str, predicate) -> Column:
    return F.filter(F.coalesce(array_col, F.array()), predicate)


def run_day_hours(payloads: DataFrame) -> DataFrame:
    """Filter each wind document to the hours whose time string starts with the run date."""
    date_prefix = F.col("run_date").cast("string")
    hours = _filter_elements(
        "document.hours",
        lambda hour: _get_string_field(hour, "time").startswith(date_prefix),
    )
    return (
        parse_documents(payloads, _RAW_HOURS_SCHEMA)
        .withColumn("body", F.struct(hours.alias("hours")))
        .drop("document")
    )


def prices_in_range(
    payloads: DataFrame, start: date = DEFAULT_COSTING.start, end: date | None = None
) -> DataFrame:
    """Filter each price document to the requested series, from ``start`` to ``end`` inclusive."""

    def matches_request(element: Column) -> Column:
        matches_series = F.coalesce(
            _get_string_field(element, "series"), F.col("series")
        ) == F.col("series")
        return matches_series & parse_date(
            _get_string_field(element, "period")
        ).between(start, end or date.max)

    response = F.struct(
        _filter_elements("document.response.data", matches_request).alias("data")
    )
    return (
        parse_documents(payloads, _RAW_PRICES_SCHEMA)
        .withColumn("body", F.struct(response.alias("response")))
        .drop("document")
    )


def _with_fetched_date() -> Column:
    other_fields = F.map_filter("document", lambda name, _: name != "fetched_date")
    return F.map_concat(
        other_fields,
        F.create_map(
            F.lit("fetched_date"), F.col("run_date").cast("string").cast("variant")
        ),
    )


def stamped(payloads: DataFrame) -> DataFrame:
    """Set ``fetched_date`` in every document to the run date, as a string."""
    return (
        with_document(payloads, GENERIC_JSON_SCHEMA)
        .withColumn("body", F.to_json(_with_fetched_date()))
        .drop("document")
    )


def get_latest_fetches(fetches: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest fetch for each source and run date."""
    return top_row_per_group(
        fetches,
        [feed.source, "run_date"],
        ["fetched_at", "fetch_id", "http_status", "body"],
        highest=True,
    )


def _parse_full_documents(payloads: DataFrame) -> DataFrame:
    return parse_documents(payloads, GENERIC_JSON_SCHEMA).withColumnRenamed(
        "document", "body"
    )


def _parse_and_stamp_documents(payloads: DataFrame) -> DataFrame:
    return parse_documents(payloads, GENERIC_JSON_SCHEMA).withColumn(
        "body", _with_fetched_date()
    )


def _land(
    payloads: DataFrame,
    landing: JsonLanding,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame],
    run_dates: Collection[date] | None = None,
) -> None:
    latest_fetches = get_latest_fetches(
        transform(payloads.filter(is_successful_fetch())).withColumn(
            "body", F.to_json("body")
        ),
        feed,
    )
    dates_to_overwrite = run_dates or collect_partition_values(
        payloads, F.col("run_date")
    )
    landing.land(
        feed,
        latest_fetches.withColumn("body", F.parse_json("body")),
        dates_to_overwrite,
    )


def land_full_documents(payloads: DataFrame, landing: JsonLanding, feed: Feed) -> None:
    """Land a feed's documents in full, as required by a history load."""
    _land(payloads, landing, feed, _parse_full_documents)


def land_wind(payloads: DataFrame, landing: JsonLanding) -> None:
    _land(payloads, landing, WIND_FEED, run_day_hours)


def land_prices(
    payloads: DataFrame,
    landing: JsonLanding,
    start: date = DEFAULT_COSTING.start,
    end: date | None = None,
) -> None:
    _land(payloads, landing, PRICE_FEED, partial(prices_in_range, start=start, end=end))


def land_rates(payloads: DataFrame, landing: JsonLanding) -> None:
    _land(payloads, landing, RATE_FEED, _parse_and_stamp_documents)


def land_run(
    responses: Landing,
    landing: JsonLanding,
    run_date: date,
    start: date | None = None,
    end: date | None = None,
    feeds: Collection[Feed] = FEEDS,
) -> DataFrame:
    """Land the feeds for one run date and return that date's manifest (see ``build_run_manifest``).

    Prices are kept from ``start`` to ``end``, which both default to the run date. A feed with no successful fetch
    ends up with no data for that date. Pass ``feeds`` to land a refetch of some feeds without overwriting the others.
    """
    transforms = {
        WIND_FEED: run_day_hours,
        PRICE_FEED: partial(
            prices_in_range, start=start or run_date, end=end or run_date
        ),
        RATE_FEED: _parse_and_stamp_documents,
    }

    def land_feed(feed: Feed) -> None:
        _land(
            filter_landing_by_run_date(responses, run_date).payloads(feed),
            landing,
            feed,
            transforms[feed],
            [run_date],
        )

    map_concurrently(landing.spark, land_feed, feeds)
    return build_run_manifest(filter_landing_by_run_date(landing, run_date))


def build_run_manifest(landing: Landing) -> DataFrame:
    """List the landed documents of all feeds with their source (as a string), record count and ``fetched_date``, if any."""
    null_fetched_date = F.lit(None).cast("string")
    feed_specs = {
        WIND_FEED: (
            _RAW_HOURS_SCHEMA,
            F.array_size("document.hours"),
            null_fetched_date,
        ),
        PRICE_FEED: (
            _RAW_PRICES_SCHEMA,
            F.array_size("document.response.data"),
            null_fetched_date,
        ),
        RATE_FEED: (
            "struct<fetched_date: string>",
            F.lit(1),
            F.col("document.fetched_date"),
        ),
    }
    return union_by_name(
        parse_documents(landing.payloads(feed), schema).select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.source).cast("string").alias("source"),
            "run_date",
            "fetch_id",
            record_count.alias("record_count"),
            fetched_date.alias("fetched_date"),
        )
        for feed, (schema, record_count, fetched_date) in feed_specs.items()
    )


def build_wind_manifest(payloads: DataFrame) -> DataFrame:
    """Return the hour count and the first and last time strings of each landed wind document."""
    times = F.col("document.hours.time")
    return parse_documents(
        payloads, "struct<hours: array<struct<time: string>>>"
    ).select(
        "zone_id",
        "run_date",
        "fetch_id",
        F.array_size(times).alias("hour_count"),
        F.try_element_at(times, F.lit(1)).alias("first_time"),
        F.try_element_at(times, F.lit(-1)).alias("last_time"),
    )


def build_price_manifest(payloads: DataFrame) -> DataFrame:
    """Return the record count and date range of each landed price document."""
    periods = F.col("document.response.data.period")
    return parse_documents(
        payloads, "struct<response: struct<data: array<struct<period: date>>>>"
    ).select(
        "series",
        "run_date",
        "fetch_id",
        F.array_size(periods).alias("record_count"),
        F.array_min(periods).alias("first_period"),
        F.array_max(periods).alias("last_period"),
    )


def build_rate_manifest(payloads: DataFrame) -> DataFrame:
    """Return the fetched date, last update time string and quote count of each landed rate document."""
    schema = "struct<fetched_date: string, time_last_update_utc: string, conversion_rates: map<string, string>>"
    return parse_documents(payloads, schema).select(
        "home_code",
        "document.fetched_date",
        "fetch_id",
        "document.time_last_update_utc",
        F.coalesce(
            F.array_size(F.map_keys("document.conversion_rates")), F.lit(0)
        ).alias("quote_count"),
    )
