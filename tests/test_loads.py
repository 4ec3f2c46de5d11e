"""Tests for loads against a week of hand-calculated costs, including idempotency and failure recovery."""

from __future__ import annotations

import json
import shutil
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest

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
from windfare import schemas
from windfare.costing import Costing
from windfare.operators.dimensions import DIMENSIONS, PRICES, WEATHER
from windfare.plans import loads, queries, single_site, upkeep
from windfare.sources.database import trial_database
from windfare.sources.landing import PRICE_FEED, RATE_FEED, WIND_FEED
from windfare.sources.store import ParquetStore

WEEK_COSTING = Costing(date(2025, 6, 2), date(2025, 6, 8))

WIND_PAYLOAD = {
    "hours": [
        make_wind_hour("2025-06-02T00:00:00+00:00", a=4.0, b=6.02, c=None),
        make_wind_hour("2025-06-02T01:00:00+00:00", a=7.0, b=8.0, c=8.0),
        make_wind_hour("2025-06-02T02:00:00+00:00", a=None, b=None),
        make_wind_hour("2025-06-03T00:00:00+00:00", a=10),
        make_wind_hour("2025-06-04T00:00:00+00:00", a=19.0, b=21.0),
        make_wind_hour("2025-06-05T00:00:00+00:00", d=20.01),
        make_wind_hour("2025-06-07T00:00:00+00:00", b=10.01),
    ]
}
PRICE_PAYLOADS = [
    make_price_payload(("2024-12-31", "74"), ("2025-06-02", "64.5")),
    make_price_payload(("2025-06-03", "50"), ("2025-06-04", 100)),
    make_price_payload(("2025-06-05", "100.004"), ("2025-06-06", "50.01")),
    make_price_payload(("2025-06-07", "n/a")),
    make_price_payload(),
]
RATE_PAYLOADS = [
    make_rate_payload("Mon, 02 Jun 2025 00:00:01 +0000", USD=0.34, EUR=0.3),
    make_rate_payload("Tue, 03 Jun 2025 00:00:01 +0000", USD=0.33456, EUR=0.3),
    make_rate_payload("Wed, 04 Jun 2025 00:00:01 +0000", USD=0.3, EUR=0.3),
    make_rate_payload("Wed, 04 Jun 2025 12:00:00 +0000", USD=0.35, EUR=0.3),
    make_rate_payload("Thu, 05 Jun 2025 00:00:01 +0000", USD=0.34),
    make_rate_payload("Fri, 06 Jun 2025 00:00:01 +0000", USD=0.34, EUR=0.3),
    make_rate_payload("Sat, 07 Jun 2025 00:00:01 +0000", USD=0.34, EUR=0.3),
]
# One row per day: whether the wind, price and rate key lookups matched, followed by the five measures.
EXPECTED_COSTS = [
    ((True, True, True), 53.63, 64.5, 1, "Medium", 0.34),
    ((True, True, True), 66.73, 50.0, 1, "Low", 0.3346),
    ((True, True, True), 135.0, 100.0, 2, "Medium", 0.35),
    ((True, True, False), 100.05, 100.0, 3, "High", 1.0),
    ((False, True, True), 0.0, 50.01, 1, "Medium", 0.34),
    ((True, False, True), 50.05, 0.0, 2, "Low", 0.34),
    ((False, False, False), 0.0, 0.0, 1, "Low", 1.0),
]


def collect_costs(fact_df) -> list[tuple]:
    return [
        (tuple(key != -1 for key in row[1:4]), *row[4:])
        for row in values(fact_df, *schemas.DAILY_FACT.columns)
    ]


def collect_dimension_rows(store, keys: bool = True) -> list[list[tuple]]:
    return [
        values(store.read(dimension.table).drop("" if keys else dimension.key))
        for dimension in DIMENSIONS
    ]


def make_message(
    record_id: int, fetched_at: str, event_time: str, speed: float
) -> tuple:
    return (
        record_id,
        1,
        utc_datetime(fetched_at),
        utc_datetime(event_time),
        [{"provider": "a", "speed": speed}],
    )


@pytest.fixture
def week(spark):
    feeds = (
        (WIND_FEED, [WIND_PAYLOAD]),
        (PRICE_FEED, PRICE_PAYLOADS),
        (RATE_FEED, RATE_PAYLOADS),
    )
    return FakeLanding(
        spark, {feed.name: payloads(spark, feed, bodies) for feed, bodies in feeds}
    )


@pytest.fixture
def zones(spark):
    return create_df(
        spark, schemas.SEA_ZONES, [(1, "Home Roads", None, 40.0, 7.0, None, None)]
    )


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"))


def test_transformation_computes_costs_and_duplicates_priced_days_on_rerun(week, store):
    assert (
        collect_costs(loads.run_transformation(week, store, WEEK_COSTING))
        == EXPECTED_COSTS
    )
    assert loads.run_transformation(week, store, WEEK_COSTING).count() == 7 + 5
    assert values(store.read(schemas.DIM_PRICES), "brent_key") == [
        (key,) for key in range(1, 13)
    ]


def test_history_load_into_database_is_idempotent(spark, week, zones):
    with trial_database(spark) as store:
        assert (
            collect_costs(loads.run_history_load(week, store, zones, WEEK_COSTING))
            == EXPECTED_COSTS
        )
        first_run_rows = collect_dimension_rows(store)
        assert [len(rows) for rows in first_run_rows] == [6, 5, 6]
        assert (
            collect_costs(loads.run_history_load(week, store, zones, WEEK_COSTING))
            == EXPECTED_COSTS
        )
        assert collect_dimension_rows(store) == first_run_rows


@dataclass(frozen=True)
class FailingStore(ParquetStore):
    """Store that simulates a connection failure after appending half of the price rows."""

    def append(self, table, rows):
        if table is PRICES.table:
            super().append(table, rows.filter("brent_key % 2 = 0"))
            raise ConnectionError("lost")
        super().append(table, rows)


def test_rerun_completes_partially_failed_load(spark, week, zones, store):
    with pytest.raises(ConnectionError):
        loads.run_history_load(
            week, FailingStore(spark, store.root), zones, WEEK_COSTING
        )
    before = collect_dimension_rows(store)
    assert (
        collect_costs(loads.run_history_load(week, store, zones, WEEK_COSTING))
        == EXPECTED_COSTS
    )
    after = collect_dimension_rows(store)
    assert all(
        set(rows_before) <= set(rows_after)
        for rows_before, rows_after in zip(before, after)
    )
    assert (
        [len(rows) for rows in after]
        == [len({row[0] for row in rows}) for rows in after]
        == [6, 5, 6]
    )


def test_surrogate_keys_continue_after_rows_written_without_high_water_mark(
    spark, week, store
):
    loads.append_feed(week, store, PRICES)
    store.append(
        PRICES.table,
        create_df(spark, PRICES.table, [(40, "GAS", date(2025, 6, 2), 2.0)]),
    )
    assert values(loads.append_feed(week, store, PRICES), "brent_key") == [
        (key,) for key in range(41, 47)
    ]


def test_readings_with_extreme_timestamps_are_loaded_once(spark, store):
    # Synthetic sentinel timestamps that fall in years 0 and 10000 in UTC.
    hours = [
        make_wind_hour("0001-01-01T00:00:00+01:00", a=1),
        make_wind_hour("9999-12-31T23:59:59-05:00", a=2),
    ]
    landing = FakeLanding(
        spark, {WIND_FEED.name: payloads(spark, WIND_FEED, [{"hours": hours}])}
    )
    assert [
        loads.append_history(landing, store, WEATHER).count() for _ in range(2)
    ] == [2, 0]


def test_daily_load_rerun_writes_no_new_dimension_files(week, zones, store):
    def list_dimension_files() -> set[Path]:
        table_dirs = (
            store.folder(table)
            for dimension in DIMENSIONS
            for table in (dimension.table, dimension.marks)
        )
        return {
            path
            for table_dir in table_dirs
            for path in Path(table_dir).rglob("*.parquet")
        }

    first_run_rows = values(
        loads.run_daily_load(week, store, zones, date(2025, 6, 2), WEEK_COSTING)
    )
    first_run_files = list_dimension_files()
    assert (
        values(loads.run_daily_load(week, store, zones, date(2025, 6, 2), WEEK_COSTING))
        == first_run_rows
    )
    assert first_run_files and list_dimension_files() == first_run_files


def test_uncommitted_output_from_killed_application_is_not_published(
    week, store, tmp_path
):
    loads.append_feed(week, ParquetStore(store.spark, str(tmp_path / "other")), PRICES)
    orphaned_task_dir = Path(
        store.folder(PRICES.table), "_temporary", "0", "task_202501010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "other" / PRICES.table.name, orphaned_task_dir)
    loads.append_feed(week, store, PRICES)
    assert store.read(PRICES.table).count() == 6


def test_backfill_matches_sequential_daily_loads(spark, zones, tmp_path):
    monday = date(2025, 6, 2)
    tuesday = date(2025, 6, 3)
    revised_wind = {
        "hours": [
            make_wind_hour("2025-06-03T00:00:00Z", a=12),
            make_wind_hour("2025-06-03T01:00:00+01:00", a=11),
        ]
    }
    stale_rates = [
        make_rate_payload("Mon, 02 Jun 2025 00:00:01 +0000", USD=0.1, EUR=0.1),
        RATE_PAYLOADS[1],
    ]
    runs = {
        WIND_FEED: ([WIND_PAYLOAD], [revised_wind]),
        PRICE_FEED: (PRICE_PAYLOADS, PRICE_PAYLOADS),
        RATE_FEED: (RATE_PAYLOADS[:1], stale_rates),
    }
    landing = FakeLanding(
        spark,
        {
            feed.name: payloads(spark, feed, first, monday).union(
                payloads(spark, feed, second, tuesday, first_id=100)
            )
            for feed, (first, second) in runs.items()
        },
    )
    daily_store, backfill_store = (
        ParquetStore(spark, str(tmp_path / name)) for name in ("days", "backfill")
    )
    for run_date in (monday, tuesday):
        loads.run_daily_load(landing, daily_store, zones, run_date, WEEK_COSTING)
    log_df = loads.run_backfill(landing, backfill_store, zones, WEEK_COSTING)
    assert collect_dimension_rows(backfill_store, keys=False) == collect_dimension_rows(
        daily_store, keys=False
    )
    assert collect_costs(backfill_store.read(schemas.ZONE_FACT)) == collect_costs(
        daily_store.read(schemas.ZONE_FACT)
    )
    assert values(log_df.filter("feed = 'wind'")) == [
        ("wind", monday, 1, 2, 2),
        ("wind", tuesday, 1, 2, 1),
    ]
    assert set(
        values(
            loads.run_backfill(landing, backfill_store, zones, WEEK_COSTING), "appended"
        )
    ) == {(0,)}


@pytest.mark.parametrize("by_day", [False, True])
def test_refresh_matches_full_rebuild_and_rewrites_only_changed_partition(
    spark, week, zones, tmp_path, by_day
):
    store = ParquetStore(spark, str(tmp_path), by_day=by_day)
    costing = Costing(date(2025, 5, 30), date(2025, 6, 8))
    loads.append_feed(week, store, WEATHER)
    loads.write_calendar(store, costing)
    loads.rebuild_zone_fact(store, zones, costing)
    files_before = set(Path(store.folder(schemas.ZONE_FACT)).glob("*/*.parquet"))
    late_messages = [
        make_message(1, "2025-06-09", "2025-06-03T05:00", 30.0),
        make_message(2, "2025-06-09", "2025-06-04T00:00", 1.0),
    ]
    messages_df = create_df(spark, schemas.WIND_HOURS, late_messages)

    assert values(upkeep.refresh_fact(store, messages_df, costing)) == [
        (1, date(2025, 6, 3), 1, 50.0, 100.0, 1, 2)
    ]
    rewritten_partitions = {
        path.parent.name for path in files_before if not path.exists()
    }
    assert rewritten_partitions == {
        "date=2025-06-03" if by_day else "month_start=2025-06-01"
    }
    assert upkeep.refresh_fact(store, messages_df, costing).count() == 0
    refreshed_rows = values(store.read(schemas.ZONE_FACT))
    assert refreshed_rows == values(loads.rebuild_zone_fact(store, zones, costing))


def test_refresh_query_rewrites_only_changed_date_partitions(
    spark, small_tables, monkeypatch
):
    original_refresh_fact = upkeep.refresh_fact
    files_before = set()

    def spy_refresh_fact(store, messages_df):
        files_before.update(Path(store.folder(schemas.ZONE_FACT)).glob("*/*.parquet"))
        return original_refresh_fact(store, messages_df.filter("record_id % 100 = 0"))

    monkeypatch.setattr(upkeep, "refresh_fact", spy_refresh_fact)
    changed_dates = {
        day
        for (day,) in values(
            queries.refresh_changed_fact_days(spark, small_tables), "date"
        )
    }
    assert 0 < len(changed_dates) < 100
    assert {path.parent.name for path in files_before if not path.exists()} == {
        f"date={day}" for day in changed_dates
    }


def test_subsequent_wind_merge_rewrites_only_changed_partition(spark, week, store):
    def merge(*rows: tuple) -> list[tuple]:
        merged_rows = values(
            upkeep.merge_latest_wind(store, create_df(spark, schemas.WIND_HOURS, rows)),
            "action",
            "weather_key",
        )
        assert sorted(key for _, key in merged_rows) == [
            key for (key,) in values(store.read(WEATHER.table), "weather_key")
        ]
        return [row for row in merged_rows if row[0] != "unchanged"]

    def merge_and_track_rewrites(*rows: tuple) -> tuple[list[tuple], set[str]]:
        files_before = set(Path(store.folder(WEATHER.table)).glob("*/*.parquet"))
        return merge(*rows), {
            path.parent.name for path in files_before if not path.exists()
        }

    loads.append_feed(week, store, WEATHER)
    assert merge(make_message(1, "2025-07-01", "2025-07-01", 3.0)) == [("inserted", 7)]
    revision = make_message(2, "2025-07-02", "2025-07-01", 4.0)
    new_reading = make_message(3, "2025-07-02", "2025-07-02", 5.0)
    assert merge_and_track_rewrites(revision, new_reading) == (
        [("inserted", 8), ("updated", 7)],
        {"month_start=2025-07-01"},
    )
    assert merge_and_track_rewrites(revision) == ([], set())
    loads.append_feed(week, store, WEATHER)
    assert merge(revision) == [] and store.read(WEATHER.table).count() == 8


def test_subsequent_price_merge_rewrites_only_changed_partition(spark, store):
    def merge(*prices: tuple) -> list[tuple]:
        return values(
            upkeep.merge_revised_prices(
                store, payloads(spark, PRICE_FEED, [make_price_payload(*prices)])
            ),
            "price",
            "action",
        )

    merge(("2025-05-02", 60), ("2025-06-02", 61))
    files_before = set(Path(store.folder(PRICES.table)).glob("*/*.parquet"))
    assert merge(("2025-06-02", 62)) == [(60.0, "unchanged"), (62.0, "updated")]
    assert {path.parent.name for path in files_before if not path.exists()} == {
        "month_start=2025-06-01"
    }


def test_merge_interrupted_after_partition_delete_loses_no_rows(spark, store):
    def create_payloads_df(*prices: tuple):
        return payloads(spark, PRICE_FEED, [make_price_payload(*prices)])

    upkeep.merge_revised_prices(
        store, create_payloads_df(("2025-06-02", 61), ("2025-06-03", 63))
    )
    with stopping_between_delete_and_rename():
        upkeep.merge_revised_prices(store, create_payloads_df(("2025-06-02", 62)))
    assert not list(Path(store.folder(PRICES.table)).glob("month_start=*"))
    assert values(store.read(PRICES.table, [WEEK_COSTING.span]), "price") == [
        (62.0,),
        (63.0,),
    ]

    # Completing the interrupted merge must not discard rows appended to the same month partition.
    loads.append_feed(
        FakeLanding(spark, {PRICE_FEED.name: create_payloads_df(("2025-06-04", 64))}),
        store,
        PRICES,
    )
    for df in (
        store.read(PRICES.table),
        spark.read.parquet(store.folder(PRICES.table)),
    ):
        assert values(df, "price") == [(62.0,), (63.0,), (64.0,)]


def test_finds_series_in_responses_to_other_requests_even_when_json_escaped(
    spark, store
):
    plain_body, body_to_escape = (
        json.dumps(make_price_payload((f"2025-06-0{day}", day))) for day in (2, 3)
    )
    bodies = [
        plain_body,
        body_to_escape.replace("RBRTE", "\\u0052BRTE"),
        plain_body.replace("RBRTE", "GAS"),
    ]
    payloads_df = payloads(spark, PRICE_FEED, bodies).replace("RBRTE", "GAS", "series")
    appended_df = loads.append_history(
        FakeLanding(spark, {PRICE_FEED.name: payloads_df}), store, PRICES
    )
    assert values(appended_df, "series", "price") == [("RBRTE", 2.0), ("RBRTE", 3.0)]


def test_daily_load_skips_existing_readings_at_extreme_utc_offsets(spark, zones, store):
    hours = [
        make_wind_hour("2025-06-02T00:00:00+18:00", a=1),
        make_wind_hour("2025-06-02T23:59:59-18:00", a=2),
    ]
    landing = FakeLanding(
        spark, {WIND_FEED.name: payloads(spark, WIND_FEED, [{"hours": hours}])}
    )
    loads.append_feed(landing, store, WEATHER)
    loads.run_daily_load(landing, store, zones, date(2025, 6, 2), WEEK_COSTING)
    assert store.read(WEATHER.table).count() == 2


def test_wind_merge_is_idempotent(spark, week, store):
    loads.append_feed(week, store, WEATHER)
    revisions = [
        make_message(1, "2025-06-01", "2025-06-03T00:00", 3.0),
        make_message(2, "2025-06-02", "2025-06-03T00:00", 4.0),
    ]
    messages_df = create_df(
        spark,
        schemas.WIND_HOURS,
        [*revisions, make_message(3, "2025-06-02", "2025-06-08T00:00", 5.0)],
    )
    changes_df = upkeep.merge_latest_wind(store, messages_df).filter(
        "action != 'unchanged'"
    )
    assert values(changes_df, "action", "previous", "avg_wind_speed") == [
        ("inserted", None, 5.0),
        ("updated", 10.0, 4.0),
    ]
    merged_rows = values(store.read(WEATHER.table))
    assert len({row[0] for row in merged_rows}) == 7
    assert set(values(upkeep.merge_latest_wind(store, messages_df), "action")) == {
        ("unchanged",)
    }
    assert values(store.read(WEATHER.table)) == merged_rows


def test_compaction_maps_removed_keys_and_never_reuses_them(week, store):
    for _ in range(2):
        loads.append_feed(week, store, WEATHER, in_fetch_order=True)
    assert set(values(upkeep.compact_weather(store), "copies")) == {(2,)}
    assert Path(store.folder(WEATHER.table), "reading_date=2025-06-02").is_dir()
    assert set(values(upkeep.compact_weather(store), "copies")) == {(1,)}
    assert values(store.read(schemas.WEATHER_KEY_MAP)) == [
        (key + 6, key) for key in range(1, 7)
    ]
    loads.append_feed(week, store, WEATHER)
    assert values(store.read(WEATHER.table), "weather_key") == [
        (key,) for key in (*range(1, 7), *range(13, 19))
    ]


def test_single_site_tables_round_trip_through_database(spark, week, store, tmp_path):
    loads.run_transformation(week, store, WEEK_COSTING)
    import_store = ParquetStore(spark, str(tmp_path / "adopted"))
    with trial_database(spark) as site_db:
        assert (
            collect_costs(single_site.publish(store, site_db, WEEK_COSTING))
            == EXPECTED_COSTS
        )
        assert values(site_db.read(schemas.SITE_PRICES), "period", "value")[0] == (
            date(2024, 12, 31),
            74.0,
        )
        single_site.import_site_tables(
            site_db, import_store, zone_id=1, costing=WEEK_COSTING
        )
        with pytest.raises(ValueError, match="collide"):
            single_site.import_site_tables(
                site_db, import_store, zone_id=2, costing=WEEK_COSTING
            )
    assert collect_dimension_rows(import_store) == collect_dimension_rows(store)


def test_incremental_publish_with_custom_fact_name_matches_full_publish(
    spark, week, store
):
    with trial_database(spark) as site_db:
        for _ in range(2):
            fact_rows = values(loads.run_transformation(week, store, WEEK_COSTING))
            assert (
                values(
                    single_site.publish(
                        store, site_db, WEEK_COSTING, "harbour_costs", only_new=True
                    )
                )
                == fact_rows
            )
        assert (
            values(site_db.read(schemas.DAILY_FACT.named("harbour_costs"))) == fact_rows
        )
        assert not site_db.has(schemas.DAILY_FACT)
        assert values(site_db.read(schemas.SITE_PRICES), "brent_key") == [
            (key,) for key in range(1, 13)
        ]


def test_daily_appends_use_database_generated_identity_keys(spark, week):
    key_ddl = "BIGINT GENERATED ALWAYS AS IDENTITY (START WITH 101) PRIMARY KEY"
    tables = {
        "dim_weather": f"weather_key {key_ddl}, time TIMESTAMP, avg_wind_speed DOUBLE, date DATE",
        "dim_brent_prices": f"brent_key {key_ddl}, period DATE, value DOUBLE",
        "dim_currency_rates": f"currency_key {key_ddl}, base_code VARCHAR(3), usd_rate DOUBLE, eur_rate DOUBLE, "
        "time_last_update_utc TIMESTAMP",
    }
    sunday_landing = FakeLanding(
        spark,
        {
            PRICE_FEED.name: payloads(
                spark, PRICE_FEED, [make_price_payload(("2025-06-08", 120))]
            )
        },
    )
    with trial_database(spark) as site_db:
        with pytest.raises(ValueError, match="identity column"):
            single_site.append_landed_records(week, site_db, WEEK_COSTING)
        site_db._transact(
            *(f"CREATE TABLE {name} ({columns})" for name, columns in tables.items())
        )
        assert (
            collect_costs(
                single_site.append_landed_records(week, site_db, WEEK_COSTING)
            )
            == EXPECTED_COSTS
        )
        first_run_rows = values(site_db.read(schemas.SITE_PRICES))
        assert [row[::2] for row in first_run_rows] == list(
            enumerate([74.0, 64.5, 50.0, 100.0, 100.004, 50.01], 101)
        )
        assert collect_costs(
            single_site.append_landed_records(sunday_landing, site_db, WEEK_COSTING)
        )[-1] == ((False, True, False), 0.0, 120.0, 1, "High", 1.0)
        assert values(site_db.read(schemas.SITE_PRICES)) == [
            *first_run_rows,
            (107, date(2025, 6, 8), 120.0),
        ]
