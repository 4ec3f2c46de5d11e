"""Validation, quarantine and feed health checks for landed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare import schemas
from windfare.functions.dates import date_of_epoch, parse_mail_moment, utc_date
from windfare.functions.numbers import parse_number, parse_whole_number
from windfare.operators import feeds
from windfare.operators.documents import (
    parse_documents,
    json_type,
    is_successful_fetch,
    with_document,
)
from windfare.operators.frames import union_by_name, with_columns_evaluated_once
from windfare.sources.files import save
from windfare.sources.landing import (
    FEEDS,
    PRICE_FEED,
    RATE_FEED,
    WIND_FEED,
    Feed,
    Landing,
)

WIND_CALLS_PER_DAY = 10

# Schema and data path for each feed. Only the structure is validated, so the parser can skip most fields.
_MINIMAL_SCHEMAS = {
    WIND_FEED.name: ("struct<hours: array<struct<time: string>>>", "document.hours"),
    PRICE_FEED.name: (
        "struct<response: struct<data: array<struct<period: string>>>>",
        "document.response.data",
    ),
    RATE_FEED.name: (
        "struct<conversion_rates: struct<USD: string>>",
        "document.conversion_rates",
    ),
}


def _feed_label(feed: Feed) -> Column:
    return F.lit(feed.name).alias("feed")


def validate_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return every response with its first rejection ``reason``, which is null for valid responses."""
    schema, data_path = _MINIMAL_SCHEMAS[feed.name]
    reason = (
        F.when(~is_successful_fetch(), "http_error")
        .when(
            F.col("body").isNull() | F.col("body").rlike(r"\A[ \t\r\n]*\z"),
            "empty_body",
        )
        .when(F.col("document").isNull(), "malformed")
        .when(F.col(data_path).isNull(), "missing_data")
    )
    source = F.col(feed.source).cast("string").alias("source")
    return with_document(payloads, schema).select(
        _feed_label(feed),
        "fetch_id",
        source,
        "run_date",
        "fetched_at",
        "http_status",
        "body",
        reason.alias("reason"),
    )


def quarantine_payloads(landing: Landing, output_dir: str) -> DataFrame:
    """Write all responses in one pass, partitioned by ``verdict`` (accepted or rejected), and return the rejected ones."""
    validated = union_by_name(
        validate_payloads(landing.payloads(feed), feed) for feed in FEEDS
    )
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    return save(
        validated.withColumn("verdict", status), output_dir, ["verdict"]
    ).filter(F.col("verdict") == "rejected")


def find_bad_records(landing: Landing) -> DataFrame:
    """Return the records that the loads drop, with their document position, rejection reason and raw fields."""

    def select_rejected(
        feed: Feed,
        records: DataFrame,
        time_col: str,
        value_cols: list[str],
        raw_cols: list[str],
    ) -> DataFrame:
        has_null_value = F.array_contains(
            F.array(*(F.col(name).isNull() for name in value_cols)), True
        )
        reason = F.when(F.col(time_col).isNull(), "bad_time").when(
            has_null_value, "bad_value"
        )
        raw_json = F.to_json(F.struct(*raw_cols), {"ignoreNullFields": "false"})
        return records.filter(reason.isNotNull()).select(
            _feed_label(feed),
            "fetch_id",
            "position",
            reason.alias("reason"),
            raw_json.alias("raw_fields"),
        )

    wind = feeds.parse_wind_records(landing.payloads(WIND_FEED))
    prices = feeds.parse_price_records(landing.payloads(PRICE_FEED))
    rates = feeds.parse_rate_records(landing.payloads(RATE_FEED))
    return union_by_name(
        [
            select_rejected(
                WIND_FEED,
                wind,
                "reading_time",
                ["avg_wind_speed"],
                ["time_text", "speed_texts"],
            ),
            select_rejected(
                PRICE_FEED,
                prices,
                "price_date",
                ["price"],
                ["series", "period_text", "value_text"],
            ),
            select_rejected(
                RATE_FEED,
                rates,
                "time_last_update_utc",
                ["usd_rate", "eur_rate"],
                ["time_text", "usd_text", "eur_text"],
            ),
        ]
    )


def explode_provider_entries(wind_payloads: DataFrame) -> DataFrame:
    """Explode each forecast hour into one row per provider, with its raw speed string."""
    return feeds.explode_wind_hours(wind_payloads).select(
        "zone_id", "run_date", F.explode("speed_texts").alias("provider", "speed_text")
    )


def summarize_wind_providers(wind_payloads: DataFrame) -> DataFrame:
    """Summarize each provider's zone and date coverage and how many of its entries are numeric."""
    return (
        explode_provider_entries(wind_payloads)
        .groupBy("provider")
        .agg(
            F.count("*").alias("entries"),
            F.count(parse_number(F.col("speed_text"))).alias("usable"),
            F.count_distinct("zone_id").alias("zones"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def detect_schema_drift(landing: Landing) -> DataFrame:
    """Profile each feed's top-level fields by JSON type, with their frequency and first and last run dates."""
    fields = union_by_name(
        parse_documents(landing.payloads(feed), schemas.GENERIC_JSON_SCHEMA).select(
            _feed_label(feed),
            "run_date",
            F.posexplode_outer("document").alias("place", "field", "value"),
        )
        for feed in FEEDS
    )
    # Each document yields one row at position 0, or one with a null position if it is empty. Counting
    # those rows gives the number of documents without a second parse.
    field_stats = fields.groupBy(
        "feed", "field", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("documents"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("opened"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )
    document_share = F.col("documents") / F.sum("opened").over(
        Window.partitionBy("feed")
    )
    return field_stats.select(
        "feed",
        "field",
        "json_type",
        "documents",
        document_share.alias("share"),
        "first_run_date",
        "last_run_date",
    ).filter(F.col("field").isNotNull())


def compare_snapshot_timestamps(rate_payloads: DataFrame) -> DataFrame:
    """Compare each snapshot's RFC 2822 timestamp with its Unix timestamp and its fetch time."""
    timestamps = with_columns_evaluated_once(
        parse_documents(rate_payloads, schemas.RATE_TIMESTAMP_JSON_SCHEMA),
        written=parse_mail_moment(F.col("document.time_last_update_utc")),
        stated=parse_whole_number(F.col("document.time_last_update_unix")),
    )
    epoch_seconds = F.unix_seconds("written")
    return timestamps.filter(F.col("written").isNotNull()).select(
        "fetch_id",
        epoch_seconds.alias("epoch_seconds"),
        utc_date("written").alias("snapshot_date"),
        date_of_epoch(F.col("stated")).alias("stated_date"),
        F.try_subtract("stated", epoch_seconds).alias("skew_seconds"),
        (F.unix_seconds("fetched_at") - epoch_seconds).alias("age_seconds"),
    )


def build_fetch_report(
    landing: Landing, wind_calls_per_day: int = WIND_CALLS_PER_DAY
) -> DataFrame:
    """Count failed, repeated and late fetches and zones over their API quota, per feed and UTC day."""
    fetches = union_by_name(
        landing.payloads(feed).select(
            _feed_label(feed),
            utc_date("fetched_at").alias("fetch_date"),
            F.col(feed.source).cast("string").alias("source"),
            "run_date",
            "http_status",
        )
        for feed in FEEDS
    )
    source_stats = fetches.groupBy("feed", "fetch_date", "source").agg(
        F.count("*").alias("fetches"),
        F.count_if(~is_successful_fetch()).alias("failed"),
        F.count_if(F.col("run_date") < F.col("fetch_date")).alias("late"),
        F.count_distinct("run_date").alias("runs"),
    )
    over_quota = (F.col("feed") == WIND_FEED.name) & (
        F.col("fetches") > wind_calls_per_day
    )
    return source_stats.groupBy("feed", "fetch_date").agg(
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed"),
        F.sum("late").alias("late"),
        F.count("*").alias("sources"),
        F.sum(F.col("fetches") - F.col("runs")).alias("repeats"),
        F.count_if(over_quota).alias("over_quota"),
    )
