"""Entry points that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windfare.plans import loads, upkeep
from windfare.quality import audits, quotes, readings, responses
from windfare.session import new_scratch_dir
from windfare.sources.files import save
from windfare.sources.landing import PRICE_FEED, RATE_FEED, WIND_FEED, TableLanding
from windfare.sources.store import read_star, create_scratch_store
from windfare.sources.tables import Tables


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the responses that cannot be loaded, each with its rejection reason."""
    rejected = responses.quarantine_payloads(
        TableLanding(spark, data_dir), new_scratch_dir(spark, "payloads")
    )
    return rejected.select("feed", "fetch_id", "run_date", "reason")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that cleaning would silently drop."""
    rejected = save(
        responses.find_bad_records(TableLanding(spark, data_dir)),
        new_scratch_dir(spark, "records"),
    )
    return rejected.drop("raw_fields")


def discover_wind_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wind providers in the landed documents, with their coverage and valid entry counts."""
    return responses.summarize_wind_providers(
        TableLanding(spark, data_dir).payloads(WIND_FEED)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's top-level fields, their JSON types and when they were first and last seen."""
    return responses.detect_schema_drift(TableLanding(spark, data_dir))


def audit_snapshot_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rate snapshot's RFC 2822 and Unix timestamps, and report its age at fetch time."""
    return responses.compare_snapshot_timestamps(
        TableLanding(spark, data_dir).payloads(RATE_FEED)
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, repeated and late fetches and API quota violations, per feed and day."""
    return responses.build_fetch_report(TableLanding(spark, data_dir))


def audit_repeated_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and keys with conflicting values in each dimension."""
    return audits.count_duplicates(Tables(spark, data_dir).star)


def audit_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows computed from source data and from defaults, per zone and month."""
    tables = Tables(spark, data_dir)
    return audits.compute_fact_coverage(tables.zones, tables.star)


def audit_rows_missing_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension rows used by the zone fact, and the unused rows by exclusion reason."""
    tables = Tables(spark, data_dir)
    return audits.classify_row_usage(tables.zones, tables.star)


def reconcile_landed_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the readings a wind load would insert and the revisions it would ignore."""
    return audits.reconcile_wind(
        TableLanding(spark, data_dir).payloads(WIND_FEED),
        Tables(spark, data_dir).weather,
    )


def wind_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing hours to backfill for each zone."""
    return readings.gap_ranges(Tables(spark, data_dir).weather)


def wind_spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier readings that would distort a day's mean wind speed and cost."""
    return readings.find_spikes(Tables(spark, data_dir).weather)


def wind_stuck_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a zone's wind speed is stuck at one value, making its cost unreliable."""
    return readings.find_stuck_days(Tables(spark, data_dir).weather)


def quote_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges missing a price or a rate, for which costs omit the fuel component."""
    return quotes.find_gap_ranges(Tables(spark, data_dir).star)


def slipped_rate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landed snapshots whose USD rate is an outlier against the stored rates, before they are loaded."""
    return quotes.find_outlier_snapshots(
        TableLanding(spark, data_dir).payloads(RATE_FEED), Tables(spark, data_dir).rates
    )


def audit_stale_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone fact, merge the revised prices, and list the zone-days that become stale."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    loads.write_calendar(store)
    stored_fact = loads.rebuild_zone_fact(store, tables.zones)
    upkeep.merge_revised_prices(
        store, TableLanding(spark, data_dir).payloads(PRICE_FEED)
    )
    return audits.find_stale_fact_rows(stored_fact, tables.zones, read_star(store))
