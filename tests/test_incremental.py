"""Tests that incremental fact table updates match a full rebuild after any change to the store."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from tests.rows import (
    FakeLanding,
    utc_datetime,
    create_df,
    make_wind_hour,
    payloads,
    make_price_payload,
    make_rate_payload,
    values,
)
from windfare import schemas
from windfare.costing import Costing
from windfare.operators.calendar import build_calendar
from windfare.operators.dimensions import PRICES, WEATHER
from windfare.operators.fact import build_zone_fact
from windfare.plans import loads, upkeep
from windfare.plans.appends import append_rows
from windfare.sources.landing import FEEDS, PRICE_FEED
from windfare.sources.store import ParquetStore, read_star

COSTING = Costing(date(2025, 5, 28), date(2025, 6, 4))
THURSDAY = date(2025, 5, 29)
MONDAY = date(2025, 6, 2)


def create_zones_df(spark, *zone_ids: int):
    return create_df(
        spark,
        schemas.SEA_ZONES,
        [(zone_id, None, None, 40.0, 7.0, None, None) for zone_id in zone_ids],
    )


@pytest.fixture
def zones(spark):
    return create_zones_df(spark, 1, 2)


@pytest.fixture
def store(spark, tmp_path, zones):
    """Return a store with an up-to-date fact table and one wind reading and price for Thursday."""
    store = ParquetStore(spark, str(tmp_path), by_day=True)
    loads.write_calendar(store, COSTING)
    append_wind_reading(store, THURSDAY, 2.0)
    append_rows(
        store, PRICES, create_df(spark, PRICES.table, [(0, "RBRTE", THURSDAY, 60.0)])
    )
    loads.update_zone_fact(store, zones, COSTING)
    return store


def append_wind_reading(store, day: date, speed: float) -> None:
    append_rows(
        store,
        WEATHER,
        create_df(
            store.spark,
            WEATHER.table,
            [(0, 1, utc_datetime(f"{day}T05:00"), speed, day)],
        ),
    )


def list_fact_files(store) -> set[Path]:
    return set(Path(store.folder(schemas.ZONE_FACT)).glob("date=*/*.parquet"))


def collect_total_costs(fact_df) -> list[tuple]:
    return values(
        fact_df.filter("total_cost_usd > 0"), "zone_id", "date", "total_cost_usd"
    )


def assert_matches_full_rebuild(
    fact_df, store, zones, costing: Costing = COSTING
) -> None:
    assert values(fact_df) == values(
        build_zone_fact(
            build_calendar(store.spark, costing.span), zones, read_star(store), costing
        )
    )


def test_daily_load_rewrites_only_run_date_and_stale_snapshot_partitions(
    spark, store, zones
):
    bodies = (
        {"hours": [make_wind_hour("2025-06-02T01:00:00Z", a=6)]},
        make_price_payload(("2025-06-02", 65)),
        make_rate_payload("Thu, 29 May 2025 00:00:01 +0000", USD=0.5, EUR=0.4),
    )
    landing = FakeLanding(
        spark,
        {feed.name: payloads(spark, feed, [body]) for feed, body in zip(FEEDS, bodies)},
    )
    files_before = list_fact_files(store)
    fact_df = loads.run_daily_load(
        landing, store, zones, MONDAY, COSTING, incremental=True
    )
    assert collect_total_costs(fact_df) == [
        (1, THURSDAY, 60 * 0.5 + 5 * 2),
        (1, MONDAY, 5 * 6),
    ]
    assert {path.parent.name for path in files_before - list_fact_files(store)} == {
        f"date={THURSDAY}",
        f"date={MONDAY}",
    }
    assert_matches_full_rebuild(fact_df, store, zones)

    written_paths = set(Path(store.root).rglob("*"))
    loads.update_zone_fact(store, zones, COSTING)
    assert set(Path(store.root).rglob("*")) == written_paths


def test_recomputes_all_dates_after_zone_change_costing_change_or_full_rebuild(
    spark, store
):
    new_zones_df = create_zones_df(spark, 1, 3)
    new_costing = replace(COSTING, wind_factor=7)
    assert values(
        loads.update_zone_fact(store, new_zones_df, COSTING)
        .select("zone_id")
        .distinct()
    ) == [(1,), (3,)]
    assert collect_total_costs(
        loads.update_zone_fact(store, new_zones_df, new_costing)
    ) == [(1, THURSDAY, 14)]
    loads.rebuild_zone_fact(store, new_zones_df, COSTING)
    assert collect_total_costs(
        loads.update_zone_fact(store, new_zones_df, new_costing)
    ) == [(1, THURSDAY, 14)]


def test_price_revisions_with_existing_keys_propagate_to_fact(spark, store, zones):
    for price in (70, 80):
        upkeep.merge_revised_prices(
            store,
            payloads(spark, PRICE_FEED, [make_price_payload((str(THURSDAY), price))]),
        )
        fact_df = loads.update_zone_fact(store, zones, COSTING)
        assert (
            values(fact_df.filter("brent_cost_usd > 0"), "date", "brent_cost_usd")
            == [(THURSDAY, price)] * 2
        )
