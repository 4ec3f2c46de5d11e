"""Audits of the stored dimensions and their coverage of the fact table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.dates import month_start, utc_date, date_in_ranges
from windfare.operators.calendar import build_calendar, build_date_spine
from windfare.operators.dimensions import (
    DIMENSIONS,
    PRICES,
    RATES,
    WEATHER,
    Dimension,
    StarDimensions,
    first_offered,
    deduplicate_by_natural_key,
)
from windfare.operators.fact import ZONE_DAY_KEY, with_quotes, build_zone_fact
from windfare.operators.feeds import extract_wind_readings
from windfare.operators.frames import union_by_name
from windfare.schemas import ZONE_FACT


def count_duplicates(star: StarDimensions) -> DataFrame:
    """Count duplicate rows and natural keys with conflicting values, per dimension and source."""

    def count_by_natural_key(dimension: Dimension) -> DataFrame:
        has_conflict = reduce(
            or_, (F.min(measure) != F.max(measure) for measure in dimension.measures)
        )
        key_counts = (
            star[dimension]
            .groupBy(*dimension.natural_key)
            .agg(F.count("*").alias("copies"), has_conflict.alias("differs"))
        )
        return key_counts.select(
            F.lit(dimension.label).alias("dimension"),
            F.col(dimension.source).cast("string").alias("source"),
            F.col(dimension.moment).isNotNull().alias("dated"),
            "copies",
            "differs",
        )

    has_date = F.col("dated")
    rows_per_key = F.col("copies")
    return (
        union_by_name(map(count_by_natural_key, DIMENSIONS))
        .groupBy("dimension", "source")
        .agg(
            F.sum(rows_per_key).alias("row_count"),
            F.sum(F.when(has_date, 0).otherwise(rows_per_key)).alias("undated_rows"),
            F.count_if(has_date).alias("natural_keys"),
            F.sum(F.when(has_date, rows_per_key - 1).otherwise(0)).alias(
                "surplus_rows"
            ),
            F.count_if(has_date & F.col("differs")).alias("conflicting_keys"),
            F.max(F.when(has_date, rows_per_key).otherwise(0)).alias("max_copies"),
        )
    )


def compute_fact_coverage(
    zones: DataFrame, star: StarDimensions, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Count the days costed from complete data, wind only or defaults, per zone and month.

    Each month's days are encoded as a bitmask to avoid generating a row per zone and day.
    """

    def build_day_mask(condition: Column) -> Column:
        return F.bit_or(
            F.when(condition, F.expr("shiftleft(1L, dayofmonth(date))")).otherwise(0)
        )

    month = month_start("date").alias("month_start")
    spine = build_date_spine(zones.sparkSession, costing.span).withColumnRenamed(
        "date_key", "date"
    )
    market_coverage = (
        with_quotes(spine, star, costing)
        .groupBy(month)
        .agg(
            F.count("*").cast("int").alias("days"),
            build_day_mask(F.col("price").isNotNull()).alias("priced"),
            build_day_mask(F.col("rate").isNotNull()).alias("rated"),
        )
    )
    readings = star.weather.filter(
        date_in_ranges("reading_date", [costing.span])
    ).withColumnRenamed("reading_date", "date")
    wind_coverage = readings.groupBy("zone_id", month).agg(
        build_day_mask(F.lit(True)).alias("windy")
    )
    months = F.sequence(
        F.lit(costing.start.replace(day=1)),
        F.lit(costing.end),
        F.expr("INTERVAL 1 MONTH"),
    )
    zone_months = zones.select("zone_id", F.explode(months).alias("month_start"))

    wind_mask = F.coalesce("windy", F.lit(0))
    wind_days = F.bit_count(wind_mask)
    full_days = F.bit_count(
        wind_mask.bitwiseAND(F.col("priced")).bitwiseAND(F.col("rated"))
    )
    return (
        zone_months.join(wind_coverage, ["zone_id", "month_start"], "left")
        .join(F.broadcast(market_coverage), "month_start")
        .select(
            "zone_id",
            F.month("month_start").alias("month"),
            "days",
            wind_days.alias("wind_days"),
            F.bit_count("priced").alias("price_days"),
            F.bit_count("rated").alias("rate_days"),
            full_days.alias("full_days"),
            (wind_days - full_days).alias("wind_only_days"),
            (F.col("days") - wind_days).alias("default_days"),
        )
    )


def classify_row_usage(
    zones: DataFrame, star: StarDimensions, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Count the dimension rows used by the zone fact, and the unused rows by first exclusion reason.

    Exactly one price row and one rate row are used per day, so daily counts are sufficient.
    """
    zone_day_counts = star.weather.groupBy("zone_id", WEATHER.day().alias("date")).agg(
        F.count("*").alias("rows")
    )
    wind_counts = zone_day_counts.join(
        zones.select("zone_id", F.lit(True).alias("wanted")), "zone_id", "left"
    ).select(
        F.lit(WEATHER.label).alias("dimension"),
        "date",
        "wanted",
        "rows",
        F.col("rows").alias("used"),
    )

    def count_daily_quotes(dimension: Dimension, source: str) -> DataFrame:
        matches_source = (F.col(dimension.source) == source).alias("wanted")
        daily_counts = (
            star[dimension]
            .groupBy(dimension.day().alias("date"), matches_source)
            .agg(F.count("*").alias("rows"))
        )
        return daily_counts.withColumns(
            {"dimension": F.lit(dimension.label), "used": F.lit(1).cast("bigint")}
        )

    exclusion_reason = (
        F.when(F.col("date").isNull(), "undated")
        .when(~date_in_ranges("date", [costing.span]), "outside_calendar")
        .when(~F.coalesce("wanted", F.lit(False)), "other_source")
    )

    def label_count(status: Column, row_count: Column) -> Column:
        return F.struct(status.alias("fate"), row_count.alias("rows"))

    usage_counts = F.when(
        exclusion_reason.isNotNull(),
        F.array(label_count(exclusion_reason, F.col("rows"))),
    ).otherwise(
        F.array(
            label_count(F.lit("used"), F.col("used")),
            label_count(F.lit("superseded"), F.col("rows") - F.col("used")),
        )
    )
    return (
        union_by_name(
            [
                wind_counts,
                count_daily_quotes(PRICES, costing.series),
                count_daily_quotes(RATES, costing.home_code),
            ]
        )
        .select("dimension", "date", F.inline(usage_counts))
        .filter("rows > 0")
        .groupBy("dimension", "fate")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_stale_fact_rows(
    stored_fact: DataFrame,
    zones: DataFrame,
    star: StarDimensions,
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Return the zone-days where the stored fact differs from a fresh rebuild, with the type of mismatch."""
    non_key_values = F.struct(
        *(column for column in ZONE_FACT.columns if column not in ZONE_DAY_KEY)
    )
    expected = build_zone_fact(
        build_calendar(zones.sparkSession, costing.span), zones, star, costing
    )
    actual = stored_fact.groupBy(*ZONE_DAY_KEY).agg(
        F.count("*").alias("copies"), F.min(non_key_values).alias("held")
    )
    mismatch_type = (
        F.when(F.col("held").isNull(), "missing")
        .when(F.col("due").isNull(), "surplus")
        .when(F.col("copies") > 1, "repeated")
        .when(F.col("held") != F.col("due"), "outdated")
    )
    compared = actual.join(
        expected.select(*ZONE_DAY_KEY, non_key_values.alias("due")),
        ZONE_DAY_KEY,
        "full",
    )
    return compared.filter(mismatch_type.isNotNull()).select(
        *ZONE_DAY_KEY,
        mismatch_type.alias("problem"),
        F.col("held.total_cost_usd").alias("stored_total_usd"),
        F.col("due.total_cost_usd").alias("due_total_usd"),
    )


def reconcile_wind(wind_payloads: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the readings a load would insert and the revisions it would ignore, per zone and UTC day."""
    join_keys = WEATHER.natural_key
    incoming = first_offered(extract_wind_readings(wind_payloads), WEATHER).select(
        *join_keys, F.col("avg_wind_speed").alias("landed")
    )
    existing = deduplicate_by_natural_key(weather, WEATHER).select(
        *join_keys, F.col("avg_wind_speed").alias("stored")
    )
    landed_speed = F.col("landed")
    stored_speed = F.col("stored")
    return (
        incoming.join(existing, join_keys, "full")
        .groupBy("zone_id", utc_date("reading_time").alias("utc_date"))
        .agg(
            F.count_if(stored_speed.isNull()).alias("landed_only"),
            F.count_if(landed_speed.isNull()).alias("stored_only"),
            F.count_if(landed_speed == stored_speed).alias("matching"),
            F.count_if(landed_speed != stored_speed).alias("differing"),
            F.round(F.max(F.abs(landed_speed - stored_speed)), 2).alias(
                "max_difference"
            ),
        )
    )
