"""Tests that reverting a daily load leaves the star schema as if the load had never run."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.failures import stopping_between_delete_and_rename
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
from tests.test_loads import collect_dimension_rows, collect_costs
from windfare import schemas
from windfare.costing import Costing
from windfare.operators.dimensions import WEATHER
from windfare.operators.frames import union_by_name
from windfare.plans import loads
from windfare.plans.reverts import revert_load
from windfare.quality.audits import find_stale_fact_rows
from windfare.sources.database import trial_database
from windfare.sources.landing import FEEDS, FilteredLanding
from windfare.sources.store import ParquetStore, read_star

COSTING = Costing(date(2025, 5, 28), date(2025, 6, 4))
SUNDAY, MONDAY, TUESDAY = (date(2025, 6, day) for day in (1, 2, 3))
STALE_TIMESTAMP = "Thu, 29 May 2025 00:00:01 +0000"

# The Sunday and Monday runs overlap at 23:00 UTC, and all three runs contain the stale snapshot.
RUNS = {
    SUNDAY: (
        [
            {
                "hours": [
                    make_wind_hour(f"2025-06-01T{hour}:00:00Z", a=90)
                    for hour in ("05", "06", "23")
                ]
            }
        ],
        [make_price_payload(("2025-06-01", 640))],
        [
            make_rate_payload(STALE_TIMESTAMP, USD=3.4, EUR=3),
            make_rate_payload("Sun, 01 Jun 2025 00:00:01 +0000", USD=3.5, EUR=3),
        ],
    ),
    MONDAY: (
        [
            {
                "hours": [
                    make_wind_hour("2025-06-02T01:00:00+02:00", a=speed)
                    for speed in (7, 6)
                ]
            }
        ],
        [make_price_payload(("2025-06-01", 64), ("2025-06-02", 65))],
        [make_rate_payload(STALE_TIMESTAMP, USD=0.36, EUR=0.3)],
    ),
    TUESDAY: (
        [{"hours": [make_wind_hour("2025-06-03T00:00:00Z", a=4)]}],
        [],
        [make_rate_payload(STALE_TIMESTAMP, USD=0.34, EUR=0.3)],
    ),
}
INITIAL_WEATHER_ROWS = [
    (key, 1, utc_datetime("2025-06-01T05:00"), 3.0, SUNDAY) for key in (1, 2)
]
SUNDAY_REVERTED = [
    ("prices", "RBRTE", utc_datetime("2025-06-01"), 640.0, None),
    ("rates", "TND", utc_datetime("2025-05-29T00:00:01"), 3.4, 0.36),
    ("rates", "TND", utc_datetime("2025-06-01T00:00:01"), 3.5, None),
    ("weather", "1", utc_datetime("2025-06-01T06:00"), 90.0, None),
    ("weather", "1", utc_datetime("2025-06-01T23:00"), 90.0, 6.0),
]


@pytest.fixture
def landing(spark):
    payloads_by_feed = {
        feed.name: union_by_name(
            payloads(spark, feed, bodies[feed_index], run_date, 10 * run_date.day)
            for run_date, bodies in RUNS.items()
        )
        for feed_index, feed in enumerate(FEEDS)
    }
    return FakeLanding(spark, payloads_by_feed)


@pytest.fixture
def zones(spark):
    return create_df(
        spark, schemas.SEA_ZONES, [(1, "Home Roads", None, 40.0, 7.0, None, None)]
    )


@pytest.fixture
def store(spark, tmp_path):
    create_df(spark, WEATHER.table, INITIAL_WEATHER_ROWS).write.parquet(
        str(tmp_path / "opening")
    )
    return ParquetStore(
        spark, str(tmp_path / "store"), {WEATHER.table.name: str(tmp_path / "opening")}
    )


def assert_fact_is_current(store, zones) -> None:
    assert find_stale_fact_rows(
        store.read(schemas.ZONE_FACT), zones, read_star(store), COSTING
    ).isEmpty()


def test_revert_matches_backfill_without_run_date_and_is_idempotent(
    landing, store, zones
):
    loads.run_backfill(landing, store, zones, COSTING)
    dimensions_before = collect_dimension_rows(store)
    assert (
        values(revert_load(landing, store, zones, SUNDAY, COSTING)) == SUNDAY_REVERTED
    )
    assert [
        len(set(old) - set(new))
        for old, new in zip(dimensions_before, collect_dimension_rows(store))
    ] == [2, 1, 2]
    assert_fact_is_current(store, zones)

    expected_store = replace(store, root=f"{store.root}-never")
    loads.run_backfill(
        FilteredLanding(landing, F.col("run_date") != SUNDAY),
        expected_store,
        zones,
        COSTING,
    )
    assert collect_dimension_rows(store, keys=False) == collect_dimension_rows(
        expected_store, keys=False
    )
    assert collect_costs(store.read(schemas.ZONE_FACT)) == collect_costs(
        expected_store.read(schemas.ZONE_FACT)
    )

    files_before = set(Path(store.root).rglob("*"))
    assert all(
        revert_load(landing, store, zones, run_date, COSTING).isEmpty()
        for run_date in (SUNDAY, date(2025, 1, 1))
    )
    assert set(Path(store.root).rglob("*")) == files_before


@pytest.mark.parametrize("in_database", [False, True])
def test_replacement_rows_come_only_from_loaded_run_dates(
    spark, landing, store, zones, in_database
):
    with (
        trial_database(spark)
        if in_database
        else nullcontext(replace(store, opening={}, by_day=True))
    ) as target:
        for run_date in (SUNDAY, MONDAY):
            loads.run_daily_load(landing, target, zones, run_date, COSTING)
        used_keys = {row[0] for row in collect_dimension_rows(target)[0]}
        revert_load(landing, target, zones, SUNDAY, COSTING)
        # The replacement rows now belong to Monday's load. Sunday is reverted and Tuesday was never loaded.
        reverted = values(
            revert_load(landing, target, zones, MONDAY, COSTING),
            "old_value",
            "new_value",
        )
        assert reverted == [(0.36, None), (6.0, None), (65.0, None)]
        assert collect_dimension_rows(target) == [[], [], []]
        assert_fact_is_current(target, zones)

        loads.run_daily_load(landing, target, zones, SUNDAY, COSTING)
        new_keys = {row[0] for row in collect_dimension_rows(target)[0]}
        assert len(new_keys) == 3 and not new_keys & used_keys


def test_revert_completes_on_retry_after_two_failures(landing, store, zones):
    class FailingWeatherStore(ParquetStore):
        """Fails on the weather dimension, after the fact table and other dimensions have been written."""

        def exchange_rows(self, table, removed, added, key):
            if table is WEATHER.table:
                raise ConnectionError("lost")
            super().exchange_rows(table, removed, added, key)

    loads.run_backfill(landing, store, zones, COSTING)
    with stopping_between_delete_and_rename():
        revert_load(landing, store, zones, SUNDAY, COSTING)
    with pytest.raises(ConnectionError):
        revert_load(
            landing,
            FailingWeatherStore(store.spark, store.root, store.opening),
            zones,
            SUNDAY,
            COSTING,
        )
    assert (
        values(revert_load(landing, store, zones, SUNDAY, COSTING))
        == SUNDAY_REVERTED[3:]
    )
    assert values(store.read(WEATHER.table), "avg_wind_speed") == [
        (3.0,),
        (3.0,),
        (4.0,),
        (6.0,),
    ]
    assert [row[1] for row in collect_costs(store.read(schemas.ZONE_FACT))] == [
        0,
        0,
        0,
        0,
        15,
        30,
        20,
        0,
    ]
    assert_fact_is_current(store, zones)
