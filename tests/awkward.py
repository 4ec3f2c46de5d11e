"""Small edge-case input tables covering boundary values, ties, duplicates and malformed records.

All data, including the invalid JSON, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import (
    create_arrow_table,
    utc_datetime,
    make_wind_hour,
    make_rate_payload,
)
from windfare import schemas

ZONES = [
    (1, "Home Roads", "Amber Sea", 40.05, 7.84, None, None),
    (2, None, None, 41.0, 8.99, "GAS", "EUR"),
    (3, " Zéwick ", "unknown", -0.5, -0.5, "rbrte", "TND"),
    (-4, "Far Edge", "amber sea", 0.2, 0.0, "NONE", "XXX"),
    (5, "No Data", "Amber Sea", -90.0, 180.0, None, "EUR"),
]
UNKNOWN_ZONE_ID = 99
DAYS = [date(2024, 12, 30) + timedelta(days=n) for n in range(5)]
DAYS += [date(2025, 5, 27) + timedelta(days=n) for n in range(15)]

_ZONE_IDS = [1, 1, 2, 3, -4, UNKNOWN_ZONE_ID]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "{}",
    "[]",
    "null",
    '"text"',
    "<html>Upstream unavailable</html>",
    '{"hours": [{"time": "2025-06-09T00:00:00Z", "windSpeed": {"a": 1}}',
    '{"hours": [], "response": {"data": []}, "conversion_rates": {}} trailing',
    '{"hours": []}{"hours": []}',
    '[{"hours": [], "response": {"data": []}}]',
    '{"hours": {"time": "x"}, "response": {"data": {}}, "conversion_rates": []}',
    '{"hours": null, "response": [], "conversion_rates": "1", "flag": true, "\\u0066ee": 1.5}',
    '{"Hours": [], "Response": {"data": []}, "fetched_date": "stale"}',
]
_INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "4,5",
    "1d",
    "0x10",
    True,
    [1],
    {"a": 1},
]


def _generate_weather_rows(chance: random.Random) -> list[tuple]:
    rows = []
    for zone_id in _ZONE_IDS:
        timestamp = utc_datetime("2024-12-30T00:00")
        while timestamp < utc_datetime("2025-06-11T00:00"):
            day = (timestamp + timedelta(hours=chance.choice([0, 0, 0, 2, -3]))).date()
            base_speed = [4, 9.5, 12, 21, 24][
                (day.toordinal() // 2 + (zone_id == 3)) % 5
            ]
            for _ in range(chance.choice([1, 1, 1, 2, 3])):
                speed = chance.choice(
                    [round(base_speed + chance.uniform(-3, 3), 2)] * 12
                    + [base_speed, 10, 20, 0, -1.25, 99.99]
                )
                rows.append((zone_id, timestamp, float(speed), day))
            timestamp += timedelta(
                minutes=chance.choice([60] * 14 + [17, 90, 180, 181, 360, 361, 1500])
            )
            if timestamp.date() not in DAYS and timestamp < utc_datetime(
                "2025-05-27T00:00"
            ):
                timestamp = utc_datetime("2025-05-27T00:00")
    # Daily means that fall exactly on a threshold, but miss it in floating-point arithmetic.
    for day, speeds in (
        (date(2025, 3, 1), [9.9, 10.2, 9.9]),
        (date(2025, 3, 2), [19.7, 20.1, 20.1, 20.1]),
    ):
        rows += [
            (1, utc_datetime(f"{day}T0{hour}:00"), speed, day)
            for hour, speed in enumerate(speeds)
        ]
    chance.shuffle(rows)
    return [(3 * n + 1, *row) for n, row in enumerate(rows)]


def _generate_price_rows(chance: random.Random) -> list[tuple]:
    rows = [
        ("RBRTE", None, 70.0),
        ("UNDATED", None, 1.0),
        ("RBRTE", date(2019, 1, 1), 55.0),
    ]
    price_dates = [date(2025, 4, 1) + timedelta(days=n) for n in range(30)] + DAYS
    for day_index, day in enumerate(sorted(price_dates)):
        if day.weekday() < 5 and day != date(2025, 6, 9):
            base_price = chance.choice(
                [64.5, 50, 100, 100.004, 50.005, 83.335, 125, 71.2, 0, -37.625]
            )
            rows += [
                ("RBRTE", day, float(chance.choice([base_price, base_price, 66.1])))
                for _ in range(chance.randint(1, 6))
            ]
        rows += [("GAS", day, round(chance.uniform(1, 3), 3)), ("FLAT", day, 2.5)]
        rows += [(chance.choice(["rbrte", "RBRTE "]), day, 200.0 + day_index)]
    chance.shuffle(rows)
    return [(400_000 * n + 1, *row) for n, row in enumerate(rows)]


def _generate_rate_rows(chance: random.Random) -> list[tuple]:
    rows = [
        ("TND", "USD", 0.3, 0.3, None),
        ("TND", "USD", 0.31, 0.3, utc_datetime("2020-02-29T12:00")),
    ]
    for day in DAYS[1:-2]:
        for _ in range(chance.choice([0, 2, 4, 6])):
            timestamp = utc_datetime(
                f"{day}T{chance.choice(['00:00:00', '12:00:01', '23:59:59.999999'])}"
            )
            usd_rate = chance.choice([0.33456, 0.33455, 0.34, 0.5, 0.0, 3.3])
            base_currency = chance.choice(["TND", "TND", "TND", "EUR", "tnd"])
            rows.append(
                (base_currency, "USD", usd_rate, chance.choice([0.3, 0.0]), timestamp)
            )
    return [(n + 1, *row) for n, row in enumerate(rows)]


def _generate_message_rows(chance: random.Random) -> list[tuple]:
    rows = []
    for record_id in chance.sample(range(-50, 10**12), 500):
        forecast_time = utc_datetime("2025-06-07T00:00") + timedelta(
            hours=3 * chance.randrange(40)
        )
        fetched_at = forecast_time + timedelta(
            hours=chance.choice([-72, -48, -24, -23.5, 0, 1, 48, 49, 100])
        )
        speeds = [
            {
                "provider": chance.choice(["a", "b", "c", "A", "sjø", None]),
                "speed": chance.choice(
                    [round(chance.uniform(5, 25), 2)] * 6
                    + [10.0, 1.005, None, math.nan, math.inf]
                ),
            }
            for _ in range(chance.randrange(5))
        ]
        speeds += chance.choice(
            [[], [], [None], [{"provider": "steady", "speed": 7.0}]]
        )
        row = (
            record_id,
            chance.choice(_ZONE_IDS),
            fetched_at,
            chance.choice([forecast_time] * 20 + [None]),
        )
        rows += [(*row, chance.choice([speeds] * 20 + [None]))] * chance.choice(
            [1, 1, 1, 2]
        )
    chance.shuffle(rows)
    return rows


def _fuzz_number(chance: random.Random, value: float):
    return chance.choice(
        [value] * 8 + [str(value), f" {value} ", chance.choice(_INVALID_NUMBERS)]
    )


def _generate_wind_body(chance: random.Random, day: date) -> dict:
    def generate_forecast(forecast_date: date) -> dict:
        time = f"{forecast_date}T{chance.choice(['00', '06', '23'])}:00:00{chance.choice(['Z', '+00:00', '-02:00'])}"
        providers = chance.sample(["a", "b", "A", "sjø"], 2)
        return make_wind_hour(
            time,
            **{
                name: _fuzz_number(chance, round(chance.uniform(3, 25), 2))
                for name in providers
            },
        )

    hours = [generate_forecast(day + timedelta(days=n // 4)) for n in range(8)]
    malformed_hours = [None, 7, [], {}]
    malformed_hours += [
        make_wind_hour(time, a=1)
        for time in (f"{day}T25:00:00Z", f"{day} 01:00:00", "2025-02-30T00:00:00Z")
    ]
    malformed_hours += [
        make_wind_hour(f"{day}T02:00:00Z"),
        {"time": f"{day}T03:00:00Z", "windSpeed": [4]},
    ]
    malformed_hours += [{"time": 5, "windSpeed": {"a": 1}}]
    hours += chance.sample(malformed_hours, 2) + hours[:1]
    chance.shuffle(hours)
    return {"hours": hours, "meta": {"edition": 2}}


def _generate_price_body(chance: random.Random, day: date) -> dict:
    invalid_periods = ["2025-6-8", "2025-02-30", None, f"{day}T00:00:00Z"]
    data = [
        {
            "period": chance.choice(
                [str(day - timedelta(days=n))] * 8 + invalid_periods
            ),
            "series": chance.choice(["RBRTE", "RBRTE", "GAS", None]),
            "value": _fuzz_number(
                chance, chance.choice([64.5, 100.004, 0, -2.5, 71.25])
            ),
        }
        for n in (0, 0, 1, 2, 3)
    ]
    return {"response": {"total": 5, "data": data + chance.choice([[], [None], ["x"]])}}


def _generate_rate_body(chance: random.Random, day: date) -> dict:
    time_of_day = chance.choice(
        ["00:00:01 +0000"] * 3 + ["23:30:00 -0200", "00:30:00 +0530", "25:00:00 +0000"]
    )
    edge_case_times = [f"Fri, {day.day} {day:%b %Y} {time_of_day}", "unknown", None]
    updated_at = chance.choice(
        [f"Mon, {day:%d %b %Y} {time_of_day}"] * 5 + edge_case_times
    )
    rates = {
        code: _fuzz_number(chance, chance.choice([0.34, 0.33456, 2, 0]))
        for code in ("USD", "EUR", "usd", "QBA")
    }
    epoch_seconds = int(utc_datetime(f"{day}T00:00:01").timestamp())
    fuzzed_epoch = chance.choice(
        [epoch_seconds, str(epoch_seconds), epoch_seconds + 0.5, None]
    )
    return {
        **make_rate_payload(updated_at, **rates),
        "time_last_update_unix": fuzzed_epoch,
    }


def _generate_payload_rows(
    chance: random.Random, sources: list, generate_body
) -> list[tuple]:
    days = [
        DAYS[1],
        DAYS[2],
        date(2025, 6, 2),
        date(2025, 6, 8),
        date(2025, 6, 9),
        date(2025, 6, 9),
        date(2025, 6, 10),
    ]
    fetches = [(chance.choice(sources), chance.choice(days)) for _ in range(60)] + [
        (sources[0], date(2025, 6, 9))
    ] * 14
    rows = []
    for n, (source, day) in enumerate(fetches):
        payload = json.dumps(
            generate_body(chance, day),
            indent=chance.choice([None, 1]),
            ensure_ascii=chance.random() < 0.5,
        )
        delay = timedelta(
            hours=chance.choice([0, 0, 0, 5, 12, 36, 37]) if n < 60 else 0
        )
        status = chance.choice([200] * 8 + [399, 400, None])
        rows.append(
            (
                source,
                day,
                utc_datetime(f"{day}T00:00") + delay,
                status,
                _MALFORMED_PAYLOADS[n] if n < len(_MALFORMED_PAYLOADS) else payload,
            )
        )
    chance.shuffle(rows)
    return [
        (fetch_id, *row)
        for fetch_id, row in zip(chance.sample(range(10**15), len(rows)), rows)
    ]


def generate_tables() -> dict[str, pa.Table]:
    chance = random.Random(7)
    rows_by_schema = {
        schemas.SEA_ZONES: ZONES,
        schemas.STORED_WEATHER: _generate_weather_rows(chance),
        schemas.STORED_PRICES: _generate_price_rows(chance),
        schemas.STORED_RATES: _generate_rate_rows(chance),
        schemas.WIND_HOURS: _generate_message_rows(chance),
        schemas.WIND_PAYLOADS: _generate_payload_rows(
            chance, _ZONE_IDS, _generate_wind_body
        ),
        schemas.PRICE_PAYLOADS: _generate_payload_rows(
            chance, ["RBRTE", "RBRTE", "GAS", "rbrte"], _generate_price_body
        ),
        schemas.RATE_PAYLOADS: _generate_payload_rows(
            chance, ["TND", "TND", "EUR", "tnd"], _generate_rate_body
        ),
    }
    return {
        schema.name: create_arrow_table(schema, rows)
        for schema, rows in rows_by_schema.items()
    }


def write(data_dir: Path, tables: dict[str, pa.Table], part: str = "part-0") -> str:
    """Write one Parquet part file to each table's directory."""
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, data_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(data_dir)
