"""Batch jobs that run on a directory of input tables.

The input directory is never written to. Each job gets a fresh store in the shared directory, seeded with
the exported dimensions, so a load can be tested against production data and its result inspected.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING
from windfare.operators.calendar import build_calendar
from windfare.operators.dimensions import PRICES, RATES, WEATHER, Dimension
from windfare.operators.fact import build_zone_fact
from windfare.operators.versions import build_price_versions
from windfare.plans import landing, loads, reverts, single_site, upkeep
from windfare.schemas import SITE_PRICES, ZONE_FACT
from windfare.session import checkpoint_dataframe, new_scratch_dir
from windfare.sources.database import (
    Database,
    DatabaseStore,
    lasting_tables,
    trial_database,
)
from windfare.sources.files import save
from windfare.sources.landing import (
    PRICE_FEED,
    RATE_FEED,
    WIND_FEED,
    JsonLanding,
    FilteredLanding,
    TableLanding,
)
from windfare.sources.store import ParquetStore, read_star, create_scratch_store
from windfare.sources.tables import Tables

RUN_DATE = date(2025, 6, 9)
APPEND_START_DATE = date(2025, 7, 1)


def transform_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all three feeds without deduplicating and rebuild the daily fact across all zones."""
    return loads.run_transformation(
        TableLanding(spark, data_dir), create_scratch_store(Tables(spark, data_dir))
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed records not yet stored, then rebuild the zone fact. Safe to rerun."""
    tables = Tables(spark, data_dir)
    return loads.run_history_load(
        TableLanding(spark, data_dir), create_scratch_store(tables), tables.zones
    )


def load_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append one run date's wind, price and rates, then rebuild the zone fact. Safe to rerun."""
    tables = Tables(spark, data_dir)
    return loads.run_daily_load(
        TableLanding(spark, data_dir),
        create_scratch_store(tables),
        tables.zones,
        run_date,
    )


def backfill_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every landed run date and log the row counts for each."""
    tables = Tables(spark, data_dir)
    return loads.run_backfill(
        TableLanding(spark, data_dir), create_scratch_store(tables), tables.zones
    )


def revert_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load every run date, revert one, and return the removed rows with their replacements."""
    tables = Tables(spark, data_dir)
    source_landing = TableLanding(spark, data_dir)
    store = create_scratch_store(tables)
    loads.run_backfill(source_landing, store, tables.zones)
    return reverts.revert_load(source_landing, store, tables.zones, run_date)


def _load_feed(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    store = ParquetStore(spark, new_scratch_dir(spark, "store"))
    appended_rows = loads.append_feed(TableLanding(spark, data_dir), store, dimension)
    return appended_rows.select(
        "fetch_id", *(name for name in dimension.table.columns if name != dimension.key)
    )


def load_wind_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every landed hourly reading, averaged over the providers that reported."""
    return _load_feed(spark, data_dir, WEATHER)


def load_price_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every landed price that has a valid date and a numeric value."""
    return _load_feed(spark, data_dir, PRICES)


def load_rate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the dollar and euro rate of every landed snapshot."""
    return _load_feed(spark, data_dir, RATES)


def build_daily_cost_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily fact aggregated across all zones, with one row per stored price."""
    store = create_scratch_store(Tables(spark, data_dir))
    loads.write_calendar(store)
    return loads.rebuild_daily_fact(store)


def build_zone_cost_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the zone fact, with one row per monitored zone and calendar day."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    loads.write_calendar(store)
    return loads.rebuild_zone_fact(store, tables.zones)


def land_wind_run_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest valid wind document per zone and run date, filtered to that date's hours."""
    target = JsonLanding(spark, new_scratch_dir(spark, "landing"))
    landing.land_wind(TableLanding(spark, data_dir).payloads(WIND_FEED), target)
    return landing.build_wind_manifest(target.payloads(WIND_FEED))


def land_price_range(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_COSTING.start,
    end: date | None = None,
) -> DataFrame:
    """Land the latest valid price document per series and run date, filtered to a date range."""
    target = JsonLanding(spark, new_scratch_dir(spark, "landing"))
    landing.land_prices(
        TableLanding(spark, data_dir).payloads(PRICE_FEED), target, start, end
    )
    return landing.build_price_manifest(target.payloads(PRICE_FEED))


def land_stamped_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest valid rate document per currency and run date, with ``fetched_date`` set to that date."""
    target = JsonLanding(spark, new_scratch_dir(spark, "landing"))
    landing.land_rates(TableLanding(spark, data_dir).payloads(RATE_FEED), target)
    return landing.build_rate_manifest(target.payloads(RATE_FEED))


def land_run_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land one run date's wind hours, prices and date-stamped rates, and return a manifest of the landed documents."""
    target = JsonLanding(spark, new_scratch_dir(spark, "landing"))
    return landing.land_run(TableLanding(spark, data_dir), target, run_date)


def publish_single_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema for a single-site dashboard and return the fact joined to the published prices."""
    target = ParquetStore(spark, new_scratch_dir(spark, "site"))
    fact = single_site.publish(create_scratch_store(Tables(spark, data_dir)), target)
    return fact.join(target.read(SITE_PRICES), "brent_key", "left").select(
        *fact.columns, "period", "value"
    )


def append_keyed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the hourly messages with surrogate keys that continue the existing sequence without gaps."""
    tables = Tables(spark, data_dir)
    return upkeep.append_messages(create_scratch_store(tables), tables.wind_hours)


def upsert_latest_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecasts into the wind dimension and return the changes."""
    tables = Tables(spark, data_dir)
    merged = upkeep.merge_latest_wind(create_scratch_store(tables), tables.wind_hours)
    previous_speed = merged.previous.alias("previous_speed")
    return merged.select(
        "zone_id",
        "reading_time",
        "weather_key",
        "avg_wind_speed",
        previous_speed,
        "action",
    )


def upsert_revised_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revised prices into the price dimension and return the changes."""
    payloads = TableLanding(spark, data_dir).payloads(PRICE_FEED)
    merged = upkeep.merge_revised_prices(
        create_scratch_store(Tables(spark, data_dir)), payloads
    )
    return merged.select(
        "series",
        "price_date",
        "price",
        merged.previous.alias("previous_price"),
        "action",
    )


def refresh_changed_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone fact partitioned by day, then ingest late readings and rewrite only the affected partitions."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables, by_day=True)
    loads.write_calendar(store)
    loads.rebuild_zone_fact(store, tables.zones)
    return upkeep.refresh_fact(store, tables.wind_hours)


def compact_weather_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the wind dimension, rewrite it by date and return a mapping for the removed keys."""
    return upkeep.compact_weather(create_scratch_store(Tables(spark, data_dir)))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each day's price."""
    return save(
        build_price_versions(Tables(spark, data_dir).prices),
        new_scratch_dir(spark, "price-history"),
    )
