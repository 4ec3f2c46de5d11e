"""Schemas of the JSON documents and of every table that is read or written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from windfare.costing import DateRange
from windfare.functions.dates import timestamp_in_range, utc_date, date_in_ranges

# Numbers are read as strings and cast individually, so a malformed value does not invalidate the whole document.
WIND_JSON_SCHEMA = (
    "struct<hours: array<struct<time: string, windSpeed: map<string, string>>>>"
)
PRICE_JSON_SCHEMA = "struct<response: struct<data: array<struct<period: string, series: string, value: string>>>>"
RATE_JSON_SCHEMA = "struct<time_last_update_utc: string, conversion_rates: struct<USD: string, EUR: string>>"
ALL_RATES_JSON_SCHEMA = (
    "struct<time_last_update_utc: string, conversion_rates: map<string, string>>"
)
RATE_TIMESTAMP_JSON_SCHEMA = (
    "struct<time_last_update_utc: string, time_last_update_unix: string>"
)
GENERIC_JSON_SCHEMA = "map<string, variant>"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and column types. ``dated_by`` is the date or timestamp column used for partitioning."""

    name: str
    types: Mapping[str, str]
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    @property
    def is_dated_by_day(self) -> bool:
        return self.types.get(self.dated_by) == "date"

    def day(self) -> Column:
        """Return the ``dated_by`` column as a date, using UTC for timestamps and preserving nulls."""
        return F.col(self.dated_by) if self.is_dated_by_day else utc_date(self.dated_by)

    def lies_in(self, date_ranges: Sequence[DateRange]) -> Column:
        """Return a predicate matching rows in any of the date ranges, in a form that can be pushed down to the scan."""
        if self.is_dated_by_day:
            return date_in_ranges(self.dated_by, date_ranges)
        return reduce(
            or_,
            (
                timestamp_in_range(self.dated_by, date_range)
                for date_range in date_ranges
            ),
            F.lit(False),
        )

    def without(self, column: str) -> Table:
        return replace(
            self,
            types={name: dtype for name, dtype in self.types.items() if name != column},
        )

    def named(self, name: str) -> Table:
        return replace(self, name=name)


def table(name: str, /, *, dated_by: str | None = None, **types: str) -> Table:
    return Table(name, types, dated_by)


def _define_payload_table(name: str, **source_columns: str) -> Table:
    return table(
        name,
        fetch_id="bigint",
        **source_columns,
        run_date="date",
        fetched_at="timestamp",
        http_status="int",
        body="string",
    )


WIND_PAYLOADS = _define_payload_table("wind_payloads", zone_id="bigint")
PRICE_PAYLOADS = _define_payload_table("price_payloads", series="string")
RATE_PAYLOADS = _define_payload_table("rate_payloads", home_code="string")

SEA_ZONES = table(
    "sea_zones",
    zone_id="bigint",
    zone_name="string",
    basin="string",
    lat="double",
    lng="double",
    series="string",
    home_code="string",
)
WIND_HOURS = table(
    "wind_hours",
    record_id="bigint",
    zone_id="bigint",
    fetched_at="timestamp",
    reading_time="timestamp",
    speeds="array<struct<provider: string, speed: double>>",
)

DIM_DATE = table(
    "dim_date",
    date_key="date",
    year="int",
    month="int",
    day="int",
    day_of_week="string",
    month_name="string",
    quarter="int",
    is_weekend="int",
)
DIM_WEATHER = table(
    "dim_weather",
    dated_by="reading_date",
    weather_key="bigint",
    zone_id="bigint",
    reading_time="timestamp",
    avg_wind_speed="double",
    reading_date="date",
)
DIM_PRICES = table(
    "dim_brent_prices",
    dated_by="price_date",
    brent_key="bigint",
    series="string",
    price_date="date",
    price="double",
)
DIM_RATES = table(
    "dim_currency_rates",
    dated_by="time_last_update_utc",
    currency_key="bigint",
    home_code="string",
    base_code="string",
    usd_rate="double",
    eur_rate="double",
    time_last_update_utc="timestamp",
)

# Exports of the three dimension tables, as stored in the input directory.
STORED_WEATHER = DIM_WEATHER.named("stored_weather")
STORED_PRICES = DIM_PRICES.named("stored_prices")
STORED_RATES = DIM_RATES.named("stored_rates")

_FACT_TYPES = {
    "date": "date",
    "weather_key": "bigint",
    "brent_key": "bigint",
    "currency_key": "bigint",
    "total_cost_usd": "double",
    "brent_cost_usd": "double",
    "weather_impact_score": "int",
    "fuel_cost_category": "string",
    "currency_exchange_rate": "double",
}
DAILY_FACT = table("fact_daily_cost", **_FACT_TYPES)
ZONE_FACT = table("fact_zone_cost", dated_by="date", zone_id="bigint", **_FACT_TYPES)

# The single-site star schema, with the table and column names that its dashboards expect.
SITE_WEATHER = table(
    "dim_weather",
    dated_by="date",
    weather_key="bigint",
    time="timestamp",
    avg_wind_speed="double",
    date="date",
)
SITE_PRICES = table(
    "dim_brent_prices", brent_key="bigint", period="date", value="double"
)
SITE_RATES = table(
    "dim_currency_rates",
    currency_key="bigint",
    base_code="string",
    usd_rate="double",
    eur_rate="double",
    time_last_update_utc="timestamp",
)

LOAD_LOG = table(
    "load_log",
    feed="string",
    run_date="date",
    payloads="bigint",
    candidates="bigint",
    appended="bigint",
)
KEY_WATERMARKS = table("key_marks", last_key="bigint")
LEDGER = table(
    "ledger",
    entry="bigint",
    run_date="date",
    action="string",
    first_key="bigint",
    last_key="bigint",
)
FACT_WATERMARKS = table(
    "fact_marks",
    entry="bigint",
    basis="string",
    weather_key="bigint",
    brent_key="bigint",
    currency_key="bigint",
)
WEATHER_KEY_MAP = table("weather_key_map", removed_key="bigint", kept_key="bigint")
