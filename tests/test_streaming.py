"""Streams must end with the same table whatever the arrival order, batches and failures."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.comparing import run_duckdb_query, assert_tables_equal
from tests.failures import stopping_between_delete_and_rename
from tests.rows import create_arrow_table, utc_datetime, create_df, values
from windfare import schemas
from windfare.sources.folders import Folders
from windfare.sources.tables import Tables
from windfare.streaming import duckdb_sql as sql
from windfare.streaming import queries
from windfare.streaming.closing import ClosingDays, FeedClock, FetchDay
from windfare.streaming.costs import LiveCostFact
from windfare.streaming.fetches import FeedSilences, RateBoard, RunReadiness
from windfare.streaming.tables import BatchFolders
from windfare.streaming.wind import (
    BandChanges,
    BasinWindows,
    DailyWind,
    GaleEpisodes,
    WindIngest,
)

FINAL_TABLES = {
    WindIngest: sql.STREAM_WIND_INGEST,
    LiveCostFact: sql.STREAM_COST_FACT,
    DailyWind: sql.STREAM_DAILY_WIND,
    BasinWindows: sql.STREAM_BASIN_WIND_WINDOWS,
    RateBoard: sql.STREAM_LATEST_RATES,
    GaleEpisodes: sql.STREAM_GALE_EPISODES,
    BandChanges: sql.STREAM_FORECAST_BAND_CHANGES,
    RunReadiness: sql.STREAM_RUN_READINESS,
    FeedSilences: sql.STREAM_FEED_SILENCES,
}


def make_job_fail_before_commit(job: type) -> type:
    """The job, stopping when a batch has written its tables but is not yet marked as done."""

    class Failing(job):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise ConnectionError("lost")

    return Failing


@pytest.mark.parametrize("job", FINAL_TABLES, ids=lambda job: job.__name__)
def test_shuffled_waves_with_stops_and_failures(spark, awkward_tables, tmp_path, job):
    arrivals = Tables(spark, str(tmp_path / "arrivals"))
    chance = random.Random(5)
    waves = 4
    shuffled = {
        name: rows.take(chance.sample(range(len(rows)), len(rows)))
        for name, rows in awkward.generate_tables().items()
    }
    settings = (
        {"zones": Tables(spark, awkward_tables).zones}
        if job in (LiveCostFact, BasinWindows)
        else {}
    )

    def run(kind: type):
        return kind(spark, str(tmp_path / "job"), **settings).catch_up(
            *map(arrivals.stream, job.inputs)
        )

    for wave in range(waves):
        share = {
            name: rows.take(list(range(wave, len(rows), waves)))
            for name, rows in shuffled.items()
        }
        awkward.write(tmp_path / "arrivals", share, f"wave-{wave}")
        if wave == 1 and job is not WindIngest:
            with stopping_between_delete_and_rename():
                run(job)
        elif wave == 2:
            with pytest.raises(StreamingQueryException, match="lost"):
                run(make_job_fail_before_commit(job))
        else:
            result = run(job)
    assert_tables_equal(result, run_duckdb_query(FINAL_TABLES[job], awkward_tables))


def write_input_batch(folder, layout, part: str, rows: list[tuple]) -> str:
    return awkward.write(folder, {layout.name: create_arrow_table(layout, rows)}, part)


@pytest.mark.parametrize("unwritten", ["fact", "quotes"])
def test_late_quotes_reach_the_fact_whichever_table_a_stop_left_unwritten(
    spark, awkward_tables, tmp_path, monkeypatch, unwritten
):
    def failing(folders, *arguments):
        if folders.path.endswith(unwritten):
            raise ConnectionError("lost")
        replace(folders, *arguments)

    def run():
        return job.catch_up(
            *map(Tables(spark, str(tmp_path / "in")).stream, job.inputs)
        )

    job = LiveCostFact(
        spark, str(tmp_path / "job"), Tables(spark, awkward_tables).zones
    )
    replace = Folders.replace
    quotes = {
        layout.name: awkward.generate_tables()[layout.name] for layout in job.inputs
    }
    wind = quotes.pop(schemas.STORED_WEATHER.name)
    no_quotes = {name: rows[:0] for name, rows in quotes.items()}
    zones = {schemas.SEA_ZONES.name: awkward.generate_tables()[schemas.SEA_ZONES.name]}
    awkward.write(
        tmp_path / "in",
        {**zones, **no_quotes, schemas.STORED_WEATHER.name: wind[::2]},
        "wind",
    )
    run()
    arrivals = awkward.write(tmp_path / "in", quotes, "quotes")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Folders, "replace", failing)
        run()
    assert_tables_equal(run(), run_duckdb_query(sql.STREAM_COST_FACT, arrivals))
    awkward.write(
        tmp_path / "in", {schemas.STORED_WEATHER.name: wind[1::2]}, "more-wind"
    )
    assert_tables_equal(run(), run_duckdb_query(sql.STREAM_COST_FACT, arrivals))


def test_a_silence_opens_as_time_passes_and_is_withdrawn_by_a_late_fetch(
    spark, tmp_path
):
    def arrive(fetch_id: int, zone: int, fetched: str, status: int):
        row = (fetch_id, zone, date(2025, 6, 1), utc_datetime(fetched), status, None)
        tables = write_input_batch(
            tmp_path / "in", schemas.WIND_PAYLOADS, f"part-{fetch_id}", [row]
        )
        return values(
            queries.stream_feed_silences(spark, tables, str(tmp_path / "job"))
        )

    assert arrive(1, 1, "2025-06-01T00:00", 200) == []
    assert arrive(2, 2, "2025-06-02T12:00:01", 503) == [
        (1, utc_datetime("2025-06-01T00:00"), None)
    ]
    assert arrive(3, 1, "2025-06-02T12:00", 200) == []


def make_message(record_id: int, fetched: str, described: str, speed: float) -> tuple:
    return (
        record_id,
        1,
        utc_datetime(fetched),
        utc_datetime(described),
        [{"provider": "a", "speed": speed}],
    )


def test_a_day_is_published_once_and_later_messages_are_set_aside(spark, tmp_path):
    job = ClosingDays(spark, str(tmp_path / "job"), wait_hours=24)
    tables = Tables(spark, str(tmp_path / "in"))
    first = make_message(1, "2025-06-01", "2025-06-01T05:00", 4.0)
    write_input_batch(
        tmp_path / "in",
        schemas.WIND_HOURS,
        "a",
        [first, make_message(2, "2025-06-02T23:59", "2025-06-01T06:00", 6.0)],
    )
    assert job.catch_up(tables.stream(schemas.WIND_HOURS)).count() == 0

    write_input_batch(
        tmp_path / "in",
        schemas.WIND_HOURS,
        "b",
        [first, make_message(3, "2025-06-03", "2025-06-03T01:00", 9.0)],
    )
    failing = make_job_fail_before_commit(ClosingDays)(spark, job.folder, wait_hours=24)
    with pytest.raises(StreamingQueryException, match="lost"):
        failing.catch_up(tables.stream(schemas.WIND_HOURS))
    published = [(1, date(2025, 6, 1), 2, 5.0, 6.0)]
    assert values(job.catch_up(tables.stream(schemas.WIND_HOURS))) == published

    write_input_batch(
        tmp_path / "in",
        schemas.WIND_HOURS,
        "c",
        [first, make_message(4, "2025-06-01", "2025-06-01T07:00", 50.0)],
    )
    assert values(job.catch_up(tables.stream(schemas.WIND_HOURS))) == published
    assert values(job.late_messages(), "record_id") == [(4,)]
    assert values(job.open_messages(), "record_id") == [(3,)]


def test_a_backlog_closes_the_same_days_at_any_batch_size_and_file_order(
    spark, small_tables, tmp_path
):
    messages = (
        Tables(spark, small_tables)
        .wind_hours.orderBy("fetched_at", ascending=False)
        .toArrow()
    )
    for part in range(3):
        share = messages.slice(part * len(messages) // 3, len(messages) // 3 + 5)
        awkward.write(tmp_path / "in", {schemas.WIND_HOURS.name: share}, f"part-{part}")
    late = []
    for files_per_batch in (1, 3):
        job = ClosingDays(spark, str(tmp_path / f"job-{files_per_batch}"))
        closed = job.catch_up(
            Tables(spark, str(tmp_path / "in")).stream(
                schemas.WIND_HOURS, files_per_batch
            )
        )
        assert_tables_equal(
            closed, run_duckdb_query(sql.STREAM_CLOSE_WIND_DAYS, small_tables)
        )
        late.append(values(job.late_messages(), "record_id"))
    assert late[0] == late[1] and len(late[0]) == len(set(late[0]))


@pytest.mark.parametrize(
    ("more", "time"),
    [
        ([], 9),
        ([(12, 2)], 9),
        ([(90, 1), (91, 1)], 9),
        ([(90, 99)], 9),
        ([(12, 30)], 12),
        ([(90, 99), (91, 99)], 91),
    ],
)
def test_the_clock_follows_the_feed_and_not_its_strays(more, time):
    days = [*((day, 100) for day in range(10)), *more]
    assert (
        FeedClock().time(
            [FetchDay(day, messages, latest=day) for day, messages in days]
        )
        == time
    )


def test_messages_from_the_future_change_no_day_and_only_open_days_are_held(
    spark, small_tables, tmp_path
):
    messages = Tables(spark, small_tables).wind_hours
    # Wrong dates, made up for the test.
    strays = [
        make_message(-n, f"2026-06-0{n}", f"2026-06-0{n}T05:00", 4.0) for n in (1, 2)
    ]
    job = ClosingDays(spark, str(tmp_path / "job"))
    arrivals = Tables(spark, str(tmp_path / "in"))
    write_input_batch(tmp_path / "in", schemas.WIND_HOURS, "strays", strays)
    for part, rows in enumerate(
        [messages.filter("fetched_at < '2025-07-01 00:00:00Z'"), messages]
    ):
        awkward.write(
            tmp_path / "in", {schemas.WIND_HOURS.name: rows.toArrow()}, f"part-{part}"
        )
        closed = job.catch_up(arrivals.stream(schemas.WIND_HOURS))

    assert_tables_equal(
        closed, run_duckdb_query(sql.STREAM_CLOSE_WIND_DAYS, small_tables)
    )
    assert {(-1,), (-2,)} <= set(values(job.early_messages(), "record_id"))
    published = sum(records for (records,) in values(closed, "records"))
    held = job.open_messages().count()
    usable = sum(
        run_duckdb_query(sql.STREAM_DAILY_WIND, small_tables)["records"].to_pylist()
    )
    assert published + held + job.late_messages().count() == usable + len(strays)
    assert (
        held < usable / 5 and not (tmp_path / "job" / "checkpoint" / "state").exists()
    )


def make_june_messages(*days: int) -> list[tuple]:
    return [
        make_message(day, f"2025-06-0{day}", f"2025-06-0{day}T05:00", 4.0)
        for day in days
    ]


def test_a_running_job_keeps_publishing(spark, tmp_path):
    job = ClosingDays(spark, str(tmp_path / "job"), wait_hours=24)
    arrivals = Tables(spark, str(tmp_path / "in"))
    write_input_batch(
        tmp_path / "in", schemas.WIND_HOURS, "backlog", make_june_messages(1, 2, 3)
    )
    running = job.start(arrivals.stream(schemas.WIND_HOURS), every="1 second")
    try:
        assert job.result().count() == 1
        later = create_df(spark, schemas.WIND_HOURS, make_june_messages(4, 5))
        later.coalesce(1).write.parquet(arrivals.path(schemas.WIND_HOURS), "append")
        # The first wait may end with a trigger that listed the folder just before the file came.
        for _ in range(2):
            running.processAllAvailable()
        assert job.result().count() == 3
    finally:
        running.stop()


def test_a_message_that_follows_an_unfinished_closing_is_late_and_not_lost(
    spark, tmp_path, monkeypatch
):
    def failing(folders, rows, batch_id):
        if folders is job.held:
            raise ConnectionError("lost")
        write(folders, rows, batch_id)

    job = ClosingDays(spark, str(tmp_path / "job"), wait_hours=24)
    arrivals = Tables(spark, str(tmp_path / "in"))
    write = BatchFolders.write
    write_input_batch(
        tmp_path / "in", schemas.WIND_HOURS, "a", make_june_messages(1, 2, 3)
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(BatchFolders, "write", failing)
        job.catch_up(arrivals.stream(schemas.WIND_HOURS))
    write_input_batch(
        tmp_path / "in",
        schemas.WIND_HOURS,
        "b",
        [make_message(9, "2025-06-01", "2025-06-01T06:00", 50.0)],
    )
    assert values(job.catch_up(arrivals.stream(schemas.WIND_HOURS))) == [
        (1, date(2025, 6, 1), 1, 4.0, 4.0)
    ]
    assert values(job.late_messages(), "record_id") == [(9,)]


@pytest.mark.parametrize(
    ("job", "table"), [(GaleEpisodes, "episodes"), (FeedSilences, "silences")]
)
def test_a_day_of_all_zones_leaves_older_files_alone_and_late_rows_still_count(
    spark, tmp_path, job, table
):
    def arrive(part: str, hours_by_zone: dict) -> set[Path]:
        first = utc_datetime("2025-01-01")
        moments = [
            (zone, first + timedelta(hours=hour))
            for zone, hours in hours_by_zone.items()
            for hour in hours
        ]
        rows = {
            schemas.STORED_WEATHER: [
                (next(ids), zone, when, 25.0, when.date()) for zone, when in moments
            ],
            schemas.WIND_PAYLOADS: [
                (next(ids), zone, when.date(), when, 200, None)
                for zone, when in moments
            ],
        }
        (layout,) = job.inputs
        arrivals = write_input_batch(tmp_path / "in", layout, part, rows[layout])
        result = job(spark, str(tmp_path / "job")).catch_up(
            Tables(spark, arrivals).stream(layout)
        )
        assert_tables_equal(result, run_duckdb_query(FINAL_TABLES[job], arrivals))
        return set((tmp_path / "job" / table).glob("part=*/*.parquet"))

    # Zone 20 is never calm or quiet after a pause in its sixth week, and zone 21 has been both from the first hour.
    ids, end = count(1), 24 * 70
    steady = [hour for hour in range(0, end, 3) if hour != 900]
    before = arrive(
        "history",
        {zone: range(zone, end, 50) for zone in range(20)} | {20: steady, 21: range(1)},
    )
    after = arrive("day", dict.fromkeys(range(22), range(end, end + 24, 3)))
    assert (
        len({path.parent for path in before - after}) <= 2
        and len({path.parent for path in before & after}) >= 9
    )
    arrive("late", {20: [900], 21: [700], 0: [25]})


@pytest.mark.parametrize(
    "job",
    [
        LiveCostFact,
        DailyWind,
        BasinWindows,
        GaleEpisodes,
        BandChanges,
        RunReadiness,
        FeedSilences,
    ],
)
def test_a_small_batch_neither_reads_nor_writes_the_rest_of_its_table(
    spark, tmp_path, job
):
    def arrive(part: str, zones: range) -> None:
        moments = [
            (
                zone,
                utc_datetime("2025-02-01") + timedelta(days=8 * zone, hours=len(zones)),
            )
            for zone in zones
        ]
        ids = range(100 * len(zones), 10_000)
        speeds = [{"provider": "a", "speed": 25.0}]
        tables = {
            schemas.STORED_WEATHER: [
                (n, zone, when, 25.0, when.date())
                for n, (zone, when) in zip(ids, moments)
            ],
            schemas.WIND_HOURS: [
                (n, zone, when, when, speeds) for n, (zone, when) in zip(ids, moments)
            ],
            schemas.WIND_PAYLOADS: [
                (n, zone, when.date(), when, 200, None)
                for n, (zone, when) in zip(ids, moments)
            ],
        }
        for layout in job.inputs:
            write_input_batch(tmp_path / "in", layout, part, tables.get(layout, []))
        running.start(
            *map(Tables(spark, str(tmp_path / "in")).stream, job.inputs)
        ).awaitTermination()

    def files() -> set[Path]:
        return {
            path
            for path in (tmp_path / "job").glob("*/part=*/*.parquet")
            if path.parent.name != "part=0"
        }

    listed = create_df(
        spark,
        schemas.SEA_ZONES,
        [(zone, None, None, 0.0, 0.0, None, None) for zone in range(12)],
    )
    settings = {"zones": listed} if job in (LiveCostFact, BasinWindows) else {}
    running = job(spark, str(tmp_path / "job"), **settings)
    arrive("history", range(12))
    before = files()
    arrive("one", range(3, 4))
    untouched = before & files()
    assert (
        len({path.parent.name for path in before - untouched}) == 1
        and len(untouched) >= 9
    )

    # Made-up damage: a batch that read any of the other files would fail on it.
    for path in untouched:
        path.write_bytes(b"unreadable")
    arrive("again", range(3, 4))
