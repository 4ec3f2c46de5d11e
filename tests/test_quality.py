"""Tests for data quality checks, using rows designed to trigger them."""

from __future__ import annotations

from datetime import date, timedelta

from tests.rows import utc_datetime, create_df, payloads, make_rate_payload, values
from windfare import schemas
from windfare.costing import Costing
from windfare.operators.calendar import build_calendar
from windfare.operators.dimensions import StarDimensions
from windfare.operators.fact import build_zone_fact
from windfare.quality import audits, quotes, readings
from windfare.sources.landing import RATE_FEED

MONDAY = date(2025, 6, 2)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def star(spark, weather=(), prices=(), rates=()) -> StarDimensions:
    table_schemas = schemas.DIM_WEATHER, schemas.DIM_PRICES, schemas.DIM_RATES
    keyed_rows = (
        [(key, *row) for key, row in enumerate(rows, 1)]
        for rows in (weather, prices, rates)
    )
    return StarDimensions(
        *(
            create_df(spark, schema, rows)
            for schema, rows in zip(table_schemas, keyed_rows)
        )
    )


def rate(offset: int, usd_rate: float) -> tuple:
    return "TND", "USD", usd_rate, 0.3, utc_datetime(f"{day(offset)}T23:59")


def test_duplicate_readings_do_not_count_toward_stuck_day_threshold(spark):
    def make_readings(zone: int, speeds: list[float]) -> list[tuple]:
        return [
            (zone, utc_datetime(f"{MONDAY}T{hour:02}:00"), speed, MONDAY)
            for hour, speed in enumerate(speeds)
        ]

    weather_df = star(
        spark,
        make_readings(1, [7.5] * 6) * 2
        + make_readings(2, [7.5] * 5) * 3
        + make_readings(3, [7.5] * 9 + [7.51]),
    ).weather
    assert values(readings.find_stuck_days(weather_df)) == [(1, MONDAY, 12, 6, 7.5)]


def test_weekends_count_as_gaps_for_rates_but_not_prices(spark):
    prices = [("RBRTE", day(offset), 60.0) for offset in (3, 4, 4, 7, 10, 15)] + [
        ("RBRTE", None, 60.0)
    ]
    dimensions = star(spark, prices=prices, rates=[rate(4, 0.3), rate(7, 0.3)])
    assert values(quotes.find_gap_ranges(dimensions, Costing(day(4), day(7)))) == [
        ("prices", "RBRTE", day(8), day(9), 2),
        ("prices", "RBRTE", day(11), day(14), 2),
        ("rates", "TND", day(5), day(6), 2),
    ]


def test_gap_ranges_include_leading_and_trailing_gaps(spark):
    dimensions = star(
        spark,
        prices=[("RBRTE", day(2), 60.0), ("GAS", None, 2.0)],
        rates=[rate(0, 0.3)],
    )
    assert values(quotes.find_gap_ranges(dimensions, Costing(day(0), day(13)))) == [
        ("prices", "GAS", day(0), day(13), 10),
        ("prices", "RBRTE", day(0), day(1), 2),
        ("prices", "RBRTE", day(3), day(13), 7),
        ("rates", "TND", day(1), day(13), 13),
    ]


def test_outliers_are_detected_when_history_contains_an_outlier(spark):
    stored_df = star(
        spark, rates=[rate(0, 0.33), rate(1, 0.34), rate(2, 3.5), rate(3, 0.0)]
    ).rates
    bodies = [
        make_rate_payload("Fri, 06 Jun 2025 00:00:01 +0000", USD=usd, EUR=0.3)
        for usd in (0.36, 3.4, 0.034, 0, "n/a")
    ]
    outliers_df = quotes.find_outlier_snapshots(
        payloads(spark, RATE_FEED, bodies), stored_df
    )
    assert values(outliers_df, "usd_rate", "usual_rate") == [
        (0.0, 0.34),
        (0.034, 0.34),
        (3.4, 0.34),
    ]


def test_outlier_check_uses_nearby_dates_and_flags_snapshots_without_baseline(spark):
    stored_df = star(
        spark, rates=[rate(0, 0.3), *(rate(offset, 3.0) for offset in range(100, 140))]
    ).rates
    timestamps = [
        "Tue, 17 Jun 2025 23:59:59 +0000",
        "Wed, 18 Jun 2025 00:00:00 +0000",
        "Mon, 29 Sep 2025 00:00:01 +0000",
    ]
    landed_df = payloads(
        spark,
        RATE_FEED,
        [make_rate_payload(timestamp, USD=0.3, EUR=0.3) for timestamp in timestamps],
    )
    actual = values(
        quotes.find_outlier_snapshots(landed_df, stored_df),
        "fetch_id",
        "usual_rate",
        "problem",
    )
    assert actual == [(2, None, "unjudged"), (3, 3.0, "slipped")]


def test_fact_audit_reports_each_discrepancy_type(spark):
    costing = Costing(day(0), day(3))
    dimensions = star(spark, [(1, utc_datetime(f"{day(2)}T00:00"), 4.0, day(2))])
    zones_df = create_df(
        spark, schemas.SEA_ZONES, [(1, None, None, 0.0, 0.0, None, None)]
    )
    _, second, third, fourth = values(
        build_zone_fact(
            build_calendar(spark, costing.span), zones_df, dimensions, costing
        )
    )
    stored_rows = [
        second,
        second,
        (*third[:2], 99, *third[3:]),
        fourth,
        (2, *fourth[1:]),
    ]
    assert values(
        audits.find_stale_fact_rows(
            create_df(spark, schemas.ZONE_FACT, stored_rows),
            zones_df,
            dimensions,
            costing,
        )
    ) == [
        (1, day(0), "missing", None, 0.0),
        (1, day(1), "repeated", 0.0, 0.0),
        (1, day(2), "outdated", 20.0, 20.0),
        (2, day(3), "surplus", 0.0, None),
    ]
