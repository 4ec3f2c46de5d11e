"""Tests for reports and audits on synthetic ties and boundary cases, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests import awkward
from tests.rows import create_arrow_table, utc_datetime, values
from windfare import schemas
from windfare.quality import queries as quality
from windfare.reports import queries as reports

TABLE_SCHEMAS = {
    "weather": schemas.STORED_WEATHER,
    "prices": schemas.STORED_PRICES,
    "rates": schemas.STORED_RATES,
    "messages": schemas.WIND_HOURS,
}


def june_date(day: int) -> date:
    return date(2025, 6, 1) + timedelta(days=day - 1)


def make_reading(timestamp: str, speed: float, zone: int = 1) -> tuple:
    return zone, utc_datetime(timestamp), speed, utc_datetime(timestamp).date()


def rate(timestamp: str, usd_rate: float) -> tuple:
    return "TND", "USD", usd_rate, 0.3, utc_datetime(timestamp)


def make_message(fetched_at: str, event_time: str, **speeds: float) -> tuple:
    return (
        1,
        utc_datetime(fetched_at),
        utc_datetime(event_time),
        [{"provider": name, "speed": speed} for name, speed in speeds.items()],
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows, assigning keys 1, 2, ... in input order. The zones table contains only zone 1."""

    def run_query(query, **rows_by_table: list[tuple]) -> list[tuple]:
        tables = {
            schema.name: create_arrow_table(
                schema,
                [(key, *row) for key, row in enumerate(rows_by_table.get(name, []), 1)],
            )
            for name, schema in TABLE_SCHEMAS.items()
        }
        tables[schemas.SEA_ZONES.name] = create_arrow_table(
            schemas.SEA_ZONES, [(1, "Home Roads", None, 40.0, 7.0, None, None)]
        )
        return values(query(spark, awkward.write(tmp_path, tables)))

    return run_query


def test_forward_fill_uses_first_price_and_last_rate_regardless_of_age(run):
    weather = [make_reading(f"2025-06-0{day}", 2.0) for day in (1, 2, 5)] + [
        make_reading("2025-06-02", 9.0, zone=2)
    ]
    prices = [
        ("RBRTE", date(2024, 12, 31), 70.0),
        ("RBRTE", june_date(2), 60.0),
        ("RBRTE", june_date(2), 61.0),
    ]
    prices += [
        ("RBRTE", None, 5.0),
        ("GAS", june_date(4), 2.0),
        ("RBRTE", june_date(6), 99.0),
    ]
    rates = [
        rate("2025-06-02T23:59", 0.3),
        rate("2025-06-02T23:59", 0.33425),
        rate("2025-06-02T01:00", 0.9),
    ]
    assert run(
        reports.cost_with_carried_quotes, weather=weather, prices=prices, rates=rates
    ) == [
        (1, june_date(1), 70.0, 152, None, None, 10.0),
        (1, june_date(2), 60.0, 0, 0.33425, 0, 30.06),
        (1, june_date(5), 60.0, 3, 0.33425, 3, 30.06),
    ]


def test_cheapest_window_requires_three_quoted_days_and_breaks_ties_by_earliest_date(
    run,
):
    speed_by_day = {
        25: 0.0,
        26: 0.0,
        27: 1.0,
        28: 2.0,
        29: 3.0,
        30: 1.0,
        31: 2.0,
        32: 9.0,
        33: 1.0,
    }
    weather = [
        make_reading(str(june_date(day)), speed) for day, speed in speed_by_day.items()
    ]
    prices = [("RBRTE", june_date(day), 10.0) for day in speed_by_day if day != 26]
    rates = [rate(str(june_date(day)), 0.5) for day in speed_by_day]
    assert run(
        reports.cheapest_sailing_window, weather=weather, prices=prices, rates=rates
    ) == [
        (1, 6, june_date(27), 45.0, 4),
        (1, 7, date(2025, 7, 1), 75.0, 1),
    ]


def test_gaps_up_to_six_hours_are_interpolated_on_the_hour(run):
    readings = [
        ("00:00", 0.0),
        ("00:00", 50.0),
        ("06:00", 6.0),
        ("12:01", 4.0),
        ("13:31", 7.0),
    ]
    filled = run(
        reports.fill_wind_gaps,
        weather=[make_reading(f"2025-06-01T{time}", speed) for time, speed in readings],
    )
    assert [
        (f"{timestamp:%H:%M}", round(speed, 9), is_interpolated)
        for _, timestamp, speed, is_interpolated in filled
    ] == [
        ("00:00", 0.0, False),
        *((f"0{hour}:00", float(hour), True) for hour in range(1, 6)),
        ("06:00", 6.0, False),
        ("12:01", 4.0, False),
        ("13:00", round(4 + 3 * 59 / 90, 9), True),
        ("13:31", 7.0, False),
    ]


def test_spike_must_strictly_exceed_both_thresholds(run):
    speeds_by_day = {
        1: [3.1, 3.1, 3.1, 8.1, 8.11],
        2: [9.0, 9.0, 10.0, 10.0, 11.0, 16.0, 16.01, 9.5, 9.0],
        3: [1.0, 2.0, 3.0, 40.0],
        4: [1.0, 90.0],
    }
    weather = [
        make_reading(f"2025-06-0{day}T0{hour}:00", speed)
        for day, speeds in speeds_by_day.items()
        for hour, speed in enumerate(speeds)
    ]
    spikes = [
        (key, *rest)
        for key, _, _, *rest in run(quality.wind_spike_readings, weather=weather)
    ]
    assert spikes == [(5, 8.11, 3.1, 0.0), (12, 16.01, 10.0, 1.0), (18, 40.0, 2.5, 1.0)]


def test_forecast_errors_group_by_whole_lead_days_and_use_only_earlier_fetches(run):
    event_time = "2025-06-05T12:00"
    fetches = [
        ("2025-06-04T12:00", 13.0),
        ("2025-06-03T12:01", 6.0),
        ("2025-06-04T12:01", 11.0),
        (event_time, 9.0),
    ]
    fetches += [("2025-06-05T12:01", 30.0), ("2025-06-06", 50.0), ("2025-06-06", 10.0)]
    errors = run(
        reports.forecast_error_by_lead,
        messages=[
            make_message(fetched_at, event_time, a=speed)
            for fetched_at, speed in fetches
        ],
    )
    assert errors == [
        (0, 2, 0.0, 1.0, 1.0),
        (1, 2, -0.5, 3.5, pytest.approx(12.5**0.5)),
    ]


def test_missing_hours_are_counted_between_first_and_last_reading(run):
    timestamps = ["01T22:59", "01T23:00", "02T01:30", "02T01:45", "02T05:00"]
    assert run(
        quality.wind_gap_ranges,
        weather=[
            make_reading(f"2025-06-{timestamp}", 1.0, zone=7)
            for timestamp in timestamps
        ],
    ) == [
        (7, utc_datetime("2025-06-02T00:00"), utc_datetime("2025-06-02T00:00"), 1),
        (7, utc_datetime("2025-06-02T02:00"), utc_datetime("2025-06-02T04:00"), 3),
    ]


def test_costliest_days_breaks_ties_by_date(run):
    weather = [
        make_reading(f"2025-06-0{day}", speed)
        for day, speed in enumerate([1.0, 4.0, 2.0, 4.0, 1.0, 3.0], 1)
    ]
    ranked = run(
        reports.costliest_days,
        weather=weather,
        prices=[("RBRTE", june_date(3), 20.0)],
        rates=[rate("2025-06-03", 0.5)],
    )
    assert [
        (rank, day.day, cost, wind_cost) for _, rank, _, day, cost, wind_cost in ranked
    ] == [
        (1, 2, 20.0, 20.0),
        (2, 3, 20.0, 10.0),
        (3, 4, 20.0, 20.0),
        (4, 6, 15.0, 15.0),
        (5, 1, 5.0, 5.0),
    ]


def test_provider_pairs_use_code_point_order_and_constant_series_has_null_correlation(
    run,
):
    messages = [
        make_message("2025-06-01", "2025-06-01", a=1.0, B=4.0, c=2.0),
        make_message("2025-06-01", "2025-06-02", a=3.0, B=2.0, c=2.0),
    ]
    assert run(reports.provider_agreement, messages=messages) == [
        ("B", "a", 2, 1.0, 2.0, pytest.approx(-1.0)),
        ("B", "c", 2, 1.0, 1.0, None),
        ("a", "c", 2, 0.0, 1.0, None),
    ]


def test_cost_drivers_use_only_quoted_days_in_consecutive_months(run):
    inputs_by_day = {
        "05-05": (4, 60, 0.3),
        "05-06": (6, 80, 0.5),
        "06-02": (7, 100, 0.25),
        "08-04": (1, 1, 1),
    }
    weather = [
        make_reading(f"2025-{day}", speed)
        for day, (speed, _, _) in inputs_by_day.items()
    ] + [make_reading("2025-06-03", 30.0)]
    prices = [
        ("RBRTE", utc_datetime(f"2025-{day}").date(), price)
        for day, (_, price, _) in inputs_by_day.items()
    ]
    rates = [
        rate(f"2025-{day}", usd_rate) for day, (_, _, usd_rate) in inputs_by_day.items()
    ] + [rate("2025-06-03", 9.0)]
    # May averages are price 70, rate 0.4 and wind speed 5, giving a cost of 53.
    (drivers,) = run(
        reports.cost_change_drivers, weather=weather, prices=prices, rates=rates
    )
    assert drivers == pytest.approx((1, 6, 60, 12, -15, 10))


def test_scenarios_apply_price_shocks_and_count_only_prices_above_100_as_high(run):
    weather = [
        make_reading("2025-06-02", 2.0),
        make_reading("2025-06-03", 3.0),
        make_reading("2025-06-04", 5.0),
    ]
    prices = [("RBRTE", june_date(2), 125.0), ("RBRTE", june_date(3), 100.0)]
    rates = [rate("2025-06-02", 0.4)]
    expected_by_shock = {-20: (40, 0), 0: (50, 1), 20: (60, 2)}
    assert run(reports.cost_scenarios, weather=weather, prices=prices, rates=rates) == [
        pytest.approx(
            (shock, wind_factor, 6, 3, fuel_cost + 10 * wind_factor, high_price_days)
        )
        for shock, (fuel_cost, high_price_days) in expected_by_shock.items()
        for wind_factor in (4, 5, 6)
    ]


def test_volatility_requires_twenty_returns_and_skips_zero_price_days(run):
    prices = [("GAS", june_date(2 * n), 200.0 if n % 2 else 100.0) for n in range(21)]
    prices += [
        ("GAS", june_date(1), 0.0),
        ("GAS", june_date(1), 500.0),
        ("GAS", june_date(2), 900.0),
    ]
    rows = [row[2:] for row in run(reports.price_volatility, prices=prices)]
    assert len(rows) == 21 and rows[19] == (200.0, 1.0, None, 0.0)
    assert rows[:3] == [
        (100.0, None, None, 0.0),
        (200.0, 1.0, None, 0.0),
        (100.0, -0.5, None, -0.5),
    ]
    # Ten returns of 1 and ten of -0.5 each deviate from the mean by 0.75.
    assert rows[20] == pytest.approx((100.0, -0.5, 0.75 * (20 / 19) ** 0.5, -0.5))


def test_grid_climate_computes_percentiles_from_first_stored_readings(run):
    weather = [
        make_reading(f"2025-06-02T{hour:02}:00", float(hour)) for hour in range(1, 21)
    ]
    weather += [
        make_reading("2025-06-02T01:00", 99.0),
        make_reading("2025-06-03", 99.0, zone=2),
        make_reading("2025-07-01", 10.01),
    ]
    assert run(reports.wind_grid_climate, weather=weather) == [
        (40, 7, june_date(1), 1, 20, 10.5, 10.0, 19.0, 0.5),
        (40, 7, date(2025, 7, 1), 1, 1, 10.01, 10.01, 10.01, 1.0),
    ]


def test_schema_drift_distinguishes_types_and_decodes_escaped_field_names(
    spark, tmp_path
):
    bodies = [
        '{"é": 1, "n": null}',
        '{"\\u00e9":\n2.5}',
        '{"é": "1", "n": []}',
        "{}",
        '{"é": 1',
        "[1]",
        None,
    ]
    fetches = [
        (n, "TND", june_date(n), utc_datetime("2025-06-09"), 500, body)
        for n, body in enumerate(bodies, 1)
    ]
    tables = {
        schema.name: create_arrow_table(schema, [])
        for schema in (schemas.WIND_PAYLOADS, schemas.PRICE_PAYLOADS)
    }
    tables[schemas.RATE_PAYLOADS.name] = create_arrow_table(
        schemas.RATE_PAYLOADS, fetches
    )
    assert values(
        quality.payload_schema_drift(spark, awkward.write(tmp_path, tables))
    ) == [
        ("rates", "n", "array", 1, 0.25, june_date(3), june_date(3)),
        ("rates", "n", "null", 1, 0.25, june_date(1), june_date(1)),
        ("rates", "é", "number", 2, 0.5, june_date(1), june_date(2)),
        ("rates", "é", "string", 1, 0.25, june_date(3), june_date(3)),
    ]
