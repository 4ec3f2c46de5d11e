"""Tests that publishing preserves the keys, indexes and unchanged rows of existing database tables."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.rows import FakeLanding, payloads, make_price_payload, values
from windfare import schemas
from windfare.plans import landing, queries
from windfare.sources.landing import PRICE_FEED, JsonLanding

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
COSTS_TABLE = schemas.ZONE_FACT.named("costs")


def cost(
    zone: int,
    day: date,
    total_cost: float,
    weather_key: int = 1,
    category: str | None = "Low",
) -> tuple:
    return zone, day, weather_key, -1, -1, total_cost, 0.0, 1, category, 1.0


def test_land_run_is_idempotent_and_preserves_other_run_dates(spark, tmp_path):
    body = make_price_payload(
        ("2025-06-03", "70"), ("2025-06-03", "n/a"), ("2025-06-02", "64.5")
    )
    fetches_df = payloads(spark, PRICE_FEED, [body], MONDAY).union(
        payloads(spark, PRICE_FEED, [body, "{"], TUESDAY, 2)
    )
    source = FakeLanding(spark, {"price": fetches_df})
    target = JsonLanding(spark, str(tmp_path))
    expected_monday = ("price", "RBRTE", MONDAY, 1, 1, None)
    expected_tuesday = ("price", "RBRTE", TUESDAY, 2, 2, None)
    assert values(landing.land_run(source, target, MONDAY)) == [expected_monday]
    for _ in range(2):
        assert values(landing.land_run(source, target, TUESDAY)) == [expected_tuesday]
    assert values(landing.build_run_manifest(target)) == [
        expected_monday,
        expected_tuesday,
    ]
