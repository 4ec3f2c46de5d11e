"""Tests that the number of rows grouped or sorted per task stays bounded as stored tables grow."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.jobs import stages_of
from tests.rows import utc_datetime, create_df, values
from windfare import schemas, session
from windfare.operators import skew
from windfare.operators.dimensions import WEATHER, deduplicate_by_natural_key, unseen
from windfare.plans import upkeep
from windfare.sources.store import ParquetStore

ROWS_PER_TASK = 100
DAY = date(2025, 6, 2)
START = utc_datetime("2025-06-02T00:00")


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(skew, "_FEWEST_HOT_ROWS", ROWS_PER_TASK)


def readings(hot_copies: int) -> list[tuple]:
    """Build 3,000 zone-hour rows for one day, plus conflicting duplicates of the first 500 and ``hot_copies`` of the first key."""
    zone_hour_indexes = [*range(3000), *range(500), *[0] * hot_copies]
    records = (
        {
            "weather_key": key,
            "zone_id": index // 24,
            "reading_time": START + timedelta(hours=index % 24),
            "avg_wind_speed": float(key),
            "reading_date": DAY,
        }
        for key, index in enumerate(zone_hour_indexes)
    )
    return [
        tuple(record[column] for column in schemas.DIM_WEATHER.columns)
        for record in records
    ]


def get_max_partition_rows(df) -> int:
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))[0]


@pytest.mark.parametrize("hot_copies", [0, 1500])
def test_deduplication_keeps_first_stored_rows_with_bounded_partition_size(
    spark, hot_copies
):
    deduplicated_df = deduplicate_by_natural_key(
        create_df(spark, schemas.DIM_WEATHER, readings(hot_copies)), WEATHER
    )
    assert values(deduplicated_df, *schemas.DIM_WEATHER.columns) == sorted(
        readings(0)[:3000]
    )
    assert get_max_partition_rows(deduplicated_df) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("hot_copies", [0, 1500])
def test_compaction_groups_joins_and_writes_with_bounded_partition_size(
    spark, tmp_path, hot_copies
):
    store = ParquetStore(spark, str(tmp_path))
    store.append(
        schemas.DIM_WEATHER, create_df(spark, schemas.DIM_WEATHER, readings(hot_copies))
    )
    with stages_of(spark) as stages:
        compacted_df = upkeep.compact_weather(store)
    expected_copies = [2 + hot_copies, *[2] * 499, *[1] * 2500]
    assert values(compacted_df, "weather_key", "copies", "conflicting") == [
        (key, copies, copies > 1) for key, copies in enumerate(expected_copies)
    ]
    expected_key_map = list(enumerate([*range(500), *[0] * hot_copies], 3000))
    assert (
        values(store.read(schemas.WEATHER_KEY_MAP), "removed_key", "kept_key")
        == expected_key_map
    )
    assert values(store.read(schemas.DIM_WEATHER)) == sorted(readings(0)[:3000])
    assert (
        max(stage.numTasks for stage in stages)
        >= len(readings(hot_copies)) / ROWS_PER_TASK
    )
    assert len(store.read(schemas.DIM_WEATHER).inputFiles()) >= 3000 / ROWS_PER_TASK / 2


@pytest.mark.parametrize("hot_copies", [0, 1500])
def test_anti_join_against_stored_keys_has_bounded_partition_size(
    spark, hints_only, hot_copies
):
    incoming_df = create_df(spark, schemas.DIM_WEATHER, readings(0)[:3000])
    stored_df = create_df(spark, schemas.DIM_WEATHER, readings(hot_copies)).filter(
        "zone_id % 2 = 0"
    )
    new_df = unseen(incoming_df, stored_df, WEATHER)
    assert values(new_df, "weather_key") == [(n,) for n in range(3000) if n // 24 % 2]
    assert get_max_partition_rows(new_df) < 1.5 * ROWS_PER_TASK
