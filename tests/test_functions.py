"""Tests for column functions, covering boundary values and invalid input."""

from __future__ import annotations

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.rows import utc_datetime, evaluate_column_function, values
from windfare.costing import Costing, DateRange
from windfare.functions import costs, dates, numbers
from windfare.functions.wind import provider_mean
from windfare.operators.calendar import build_calendar


def round_to_cents(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)) / 100, value)


def exactly(value: float) -> Fraction:
    return Fraction(repr(value))


def assert_cases(spark, function, cases: dict, *input_types: str) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, list(cases), *input_types),
            )
        )
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "64.5": 64.5,
        " -0.25 ": -0.25,
        "+3": 3.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e2": 100.0,
    }
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "4,5",
        "1d",
        "1f",
        "0x1p3",
        "1e999",
    ]
    invalid += ["1 2", "1.2.3", "--", "e", ".", "true", "1\n", "٣"]
    assert_cases(
        spark, numbers.parse_number, {**valid, **dict.fromkeys(invalid)}, "string"
    )


def test_parse_whole_number_preserves_precision(spark):
    cases = {
        "1748822401": 1748822401,
        " 7.0 ": 7,
        "9007199254740993": 9007199254740993,
        "7.5": None,
        "1e30": None,
    }
    assert_cases(spark, numbers.parse_whole_number, cases, "string")


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [None, "", "2025-6-8", "2025-02-30", "2025-06", "0000-01-01"]
    invalid += [" 2025-06-08", "2025-06-08\n", "2025-06-08T00:00:00Z"]
    assert_cases(
        spark,
        dates.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
        "string",
    )


def test_iso_timestamp_parsing_applies_utc_offset(spark):
    valid = {
        "2025-06-08T23:30:00-02:00": utc_datetime("2025-06-09T01:30"),
        "2025-06-08T00:00:00Z": utc_datetime("2025-06-08T00:00"),
    }
    invalid = [
        "2025-06-08T23:30:00",
        "2025-06-08T24:00:00Z",
        "2025-06-08T00:00:60Z",
        "2025-06-31T00:00:00Z",
    ]
    invalid += [
        "2025-06-08 00:00:00Z",
        "2025-06-08T00:00:00.5Z",
        "2025-06-08T00:00:00+0200",
        "2025-06-08T00:00:00+02:60",
    ]
    assert_cases(
        spark, dates.parse_iso_moment, {**valid, **dict.fromkeys(invalid)}, "string"
    )
    assert_cases(
        spark,
        dates.written_date,
        {"2025-06-08T23:30:00-02:00": date(2025, 6, 8)},
        "string",
    )


def test_rfc_2822_timestamp_parsing_ignores_weekday(spark):
    valid = {
        "Mon, 02 Jun 2025 00:00:01 +0000": utc_datetime("2025-06-02T00:00:01"),
        "Fri, 2 Jun 2025 00:30:00 +0530": utc_datetime("2025-06-01T19:00"),
        "Tue, 31 Dec 2024 23:00:00 -0200": utc_datetime("2025-01-01T01:00"),
    }
    invalid = [None, "unknown", "02 Jun 2025 00:00:01 +0000"]
    invalid += ["Mon, 31 Jun 2025 00:00:01 +0000", "Mon, 02 Jux 2025 00:00:01 +0000"]
    assert_cases(
        spark, dates.parse_mail_moment, {**valid, **dict.fromkeys(invalid)}, "string"
    )


def test_utc_dates_ignore_session_time_zone(spark):
    cases = {
        utc_datetime("2025-06-08T23:59:59.999999"): date(2025, 6, 8),
        utc_datetime("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    assert_cases(spark, dates.utc_date, cases, "timestamp")
    assert_cases(
        spark, dates.date_of_epoch, {-1: date(1969, 12, 31), 2**62: None}, "bigint"
    )
    # Epoch milliseconds read as seconds give a date far beyond year 9999, which Spark's DateType can still represent.
    assert_cases(
        spark,
        lambda seconds: F.unix_date(dates.date_of_epoch(seconds)),
        {1748822401000: 20241000},
        "bigint",
    )


def test_provider_mean_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    speed_arrays = [
        [
            round(rng.uniform(-5, 40), rng.choice([1, 2, 2, 3, 7, 15]))
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(2000)
    ]
    speed_arrays += [
        [1.005],
        [1.0, 1.01],
        [-1.0, -1.01],
        [1.0049999999999997],
        [1e7, 0.01],
        [1e13, 0.03, -1e13],
    ]
    expected = [
        round_to_cents(sum(map(exactly, speeds)) / len(speeds))
        for speeds in speed_arrays
    ]
    assert (
        evaluate_column_function(spark, provider_mean, speed_arrays, "array<double>")
        == expected
    )


def test_provider_mean_ignores_null_and_non_finite_speeds(spark):
    speed_arrays = [None, [], [None, math.nan], [math.inf, 2.0, None], [1e308, 1e308]]
    assert evaluate_column_function(
        spark, provider_mean, speed_arrays, "array<double>"
    ) == [None, None, None, 2.0, 1e308]


def test_total_cost_matches_exact_arithmetic(spark):
    rng = random.Random(2)
    samples = [
        (
            round(rng.uniform(-40, 140), rng.choice([0, 1, 3])),
            rng.choice([0.5, 0.35, 0.33456]),
            rng.randrange(90000),
            n,
        )
        for n in rng.choices([1, 2, 3, 8, 24, 40], k=3000)
    ]
    inputs = [
        (price, rate, total / (100 * count)) for price, rate, total, count in samples
    ]
    expected = [
        round_to_cents(
            exactly(price) * exactly(rate) + Fraction(5 * total, 100 * count)
        )
        for price, rate, total, count in samples
    ]
    assert (
        evaluate_column_function(
            spark, costs.total_cost, inputs, "double", "double", "double"
        )
        == expected
    )


def test_total_cost_uses_full_precision_near_rounding_ties(spark):
    rng = random.Random(3)
    inputs = [
        (100.0, 0.334549999999996, 2.0),
        (0.1 + 0.2, 0.05, 0.0),
        (-1e-300, 1e-300, 0.001),
        (1e-9, 5e6, 0.0),
    ]
    for _ in range(3000):
        price = rng.uniform(-1, 1) * 10.0 ** rng.randint(-6, 8)
        wind, tie = (
            rng.choice([0.0, 2.0, rng.uniform(0.01, 40)]),
            rng.randrange(-999, 99_999) / 100 + 0.005,
        )
        # Choose a rate that puts the total as close to a half-cent rounding tie as double precision allows.
        inputs.append(
            (
                price,
                float((exactly(round(tie, 3)) - 5 * exactly(wind)) / exactly(price)),
                wind,
            )
        )
    expected = [
        round_to_cents(exactly(price) * exactly(rate) + 5 * exactly(wind))
        for price, rate, wind in inputs
    ]
    assert expected[0] == 43.45
    assert (
        evaluate_column_function(
            spark, costs.total_cost, inputs, "double", "double", "double"
        )
        == expected
    )


def test_total_cost_handles_null_and_very_large_inputs(spark):
    cases = {
        (None, 0.3, 2.001): 10.01,
        (60.0, None, 2.0): 10.0,
        (60.0, 0.3, None): 0.0,
        (1e20, 0.5, 1.0): 5e19,
    }
    assert_cases(spark, costs.total_cost, cases, "double", "double", "double")


def test_bands_use_strict_thresholds_and_rank_null_lowest(spark):
    assert_cases(
        spark,
        costs.weather_impact_score,
        {None: 1, 10.0: 1, 10.001: 2, 20.0: 2, 20.001: 3},
        "double",
    )
    assert_cases(
        spark,
        costs.fuel_cost_category,
        {None: "Low", 50.0: "Low", 100.0: "Medium", 100.004: "High"},
        "double",
    )


def test_calendar_has_one_row_per_date(spark):
    days = values(build_calendar(spark, Costing().span))
    assert (len(days), sum(day[-1] for day in days)) == (365, 104)
    assert days[95] == (date(2025, 4, 6), 2025, 4, 6, "Sunday", "April", 2, 1)
    assert (
        build_calendar(spark, DateRange(date(2024, 2, 29), date(2024, 2, 29))).count()
        == 1
    )


def test_rejects_end_date_before_start_date(spark):
    with pytest.raises(ValueError, match="before its start"):
        build_calendar(spark, DateRange(date(2025, 1, 2), date(2025, 1, 1)))
    with pytest.raises(ValueError, match="before its start"):
        Costing(end=date(2024, 1, 1))
