"""Tests that distributed operators match their straightforward equivalents."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rows import utc_datetime, create_df, make_wind_hour, payloads, values
from windfare import schemas
from windfare.operators import feeds
from windfare.operators.documents import with_document
from windfare.operators.frames import build_date_pruning_filter, get_covering_spans
from windfare.operators.keys import assign_sequential_keys
from windfare.schemas import table
from windfare.sources.landing import WIND_FEED

VALID_PAYLOAD = '{"hours": [{"time": "2025-06-02T00:00:00Z", "windSpeed": {"a": 1}}]}'


@pytest.mark.parametrize(
    "schema", [schemas.WIND_JSON_SCHEMA, schemas.GENERIC_JSON_SCHEMA]
)
def test_with_document_parses_only_a_single_valid_json_object(spark, schema):
    # Synthetic malformed JSON payloads.
    invalid_bodies = [
        None,
        "",
        "null",
        "7",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
    ]
    invalid_bodies += [
        VALID_PAYLOAD + "x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + "]}",
    ]
    invalid_bodies += [
        '{"hours": [], "a": NaN}',
        '{"hours": [],}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
    ]
    valid_bodies = [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\r\n",
        "{}",
        '{"hours": 5}',
        '{"hours": [1, {"windSpeed": []}]}',
    ]
    parsed_df = with_document(
        payloads(spark, WIND_FEED, invalid_bodies + valid_bodies), schema
    )
    assert values(parsed_df.filter(parsed_df.document.isNotNull()), "body") == sorted(
        (body,) for body in valid_bodies
    )


def test_extract_wind_readings_skips_only_invalid_elements_and_values(spark):
    hours = [
        7,
        make_wind_hour(
            "2025-06-08T23:30:00-02:00", a="bad", b=2.0, c=True, d={"e": 9}, f=" 3.01 "
        ),
        None,
        {"time": "2025-06-09T00:00:00Z", "windSpeed": [1]},
        make_wind_hour("2025-06-09T01:00:00Z", never_seen_before=4),
    ]
    readings_df = feeds.extract_wind_readings(
        payloads(spark, WIND_FEED, [{"hours": hours}])
    )
    assert values(
        readings_df, "position", "reading_time", "reading_date", "avg_wind_speed"
    ) == [
        (2, utc_datetime("2025-06-09T01:30"), date(2025, 6, 8), 2.51),
        (5, utc_datetime("2025-06-09T01:00"), date(2025, 6, 9), 4.0),
    ]


def test_large_document_is_not_truncated(spark):
    hours = [make_wind_hour("2025-06-09T01:00:00Z", a=n) for n in range(20_000)]
    readings_df = feeds.extract_wind_readings(
        payloads(spark, WIND_FEED, [{"hours": hours}])
    )
    assert tuple(readings_df.agg(F.count("*"), F.max("avg_wind_speed")).first()) == (
        20_000,
        19_999,
    )


def test_keys_are_consecutive_across_uneven_and_empty_partitions(spark):
    df = (
        spark.range(0, 3000, numPartitions=12)
        .filter("id % 1000 < 300")
        .select((-F.col("id") * 10**12).alias("id"))
    )
    keyed_df, keys = assign_sequential_keys(df, "key", after=2**40)
    assert (
        values(keyed_df, "key")
        == [(2**40 + n,) for n in range(1, 901)]
        == [(key,) for key in keys]
    )
    assert [
        key
        for _, key in values(assign_sequential_keys(df, "key", order_by=["id"]).rows)
    ] == list(range(1, 901))
    empty_result = assign_sequential_keys(df.filter("id > 0"), "key")
    assert empty_result.rows.count() == len(empty_result.keys) == 0


def test_keys_are_stable_after_shuffle_output_loss(spark):
    # Partition randomly on each evaluation to simulate the retry of an order-dependent stage.
    df = spark.range(0, 2000, numPartitions=4).repartition(
        6, F.expr("reflect('java.lang.Math', 'random')")
    )
    keyed_df = assign_sequential_keys(df, "key").rows
    rows_before = values(keyed_df)
    jvm_env = spark.sparkContext._jsc.sc().env()
    jvm_env.mapOutputTracker().removeOutputsOnExecutor(jvm_env.executorId())
    assert values(keyed_df.filter("id >= 0")) == rows_before
    assert sorted(key for _, key in rows_before) == list(range(1, 2001))


def test_covering_spans_merge_adjacent_months_and_skip_empty_months(spark):
    days = [
        date(1999, 1, 5),
        date(2025, 6, 2),
        date(2025, 6, 30),
        date(2025, 7, 1),
        date(2025, 7, 4),
        None,
    ]
    df = create_df(spark, table("days", day="date"), [(day,) for day in days])
    assert get_covering_spans(df, "day") == [(days[0], days[0]), (days[1], days[4])]
    assert values(
        df.filter(build_date_pruning_filter(df.filter("day < '2000-01-01'"), "day"))
    ) == [(days[0],)]
