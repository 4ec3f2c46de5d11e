"""DuckDB reference queries that give the expected output of each step in tests."""

from windfare.plans import duckdb_sql as jobs
from windfare.sources.duckdb_sql import (
    CALENDAR,
    FACT_COLUMNS,
    LANDED_PRICES,
    LANDED_RATES,
    MESSAGE_SPEEDS,
    MESSAGES,
    PRICE_RECORDS,
    RATE_RECORDS,
    WIND_ELEMENTS,
    WIND_RECORDS,
    select_json_objects,
    select_daily_rates,
    rounded,
    to_utc_date,
    select_daily_wind,
    select_zone_cost_inputs,
)


def _date_attributes(date_col: str) -> str:
    return f"""
    year({date_col})::INT AS year, month({date_col})::INT AS month, day({date_col})::INT AS day, dayname({date_col}) AS day_of_week,
    monthname({date_col}) AS month_name, quarter({date_col})::INT AS quarter, (isodow({date_col}) >= 6)::INT AS is_weekend"""


def _select_reading_date_attributes(columns: str) -> str:
    subquery = f"SELECT *, {_date_attributes('reading_date')} FROM stored_weather"
    return f"SELECT weather_key, reading_date, {columns} FROM ({subquery})"


def _select_fact_with_inputs(columns: str) -> str:
    subquery = f"SELECT zone_id, date, wind, price, rate, {FACT_COLUMNS} FROM ({select_zone_cost_inputs()})"
    return f"SELECT zone_id, date, {columns} FROM ({subquery})"


DATE_SPINE = """
SELECT unnest(generate_series(coalesce(min(reading_date), DATE '2025-01-01'),
                              coalesce(max(reading_date), DATE '2025-12-31'), INTERVAL 1 DAY))::DATE AS date_key
FROM stored_weather"""
DIM_DATE = f"SELECT date_key, {_date_attributes('date_key')} FROM ({DATE_SPINE})"
DATE_PARTS = _select_reading_date_attributes("year, month, day, quarter")
DATE_NAMES = _select_reading_date_attributes("day_of_week, month_name")
WEEKEND_FLAG = _select_reading_date_attributes("is_weekend")
PARSE_ISO_TIMESTAMP = (
    f"SELECT fetch_id, position, time_text, reading_time FROM ({WIND_RECORDS})"
)
PARSE_ISO_DATE = (
    f"SELECT fetch_id, position, time_text, reading_date FROM ({WIND_RECORDS})"
)
PARSE_PERIOD_DATE = (
    f"SELECT fetch_id, position, period_text, price_date FROM ({PRICE_RECORDS})"
)
EPOCH_DATE_CONVERT = f"""
SELECT fetch_id, position, period_text, epoch(price_date)::BIGINT AS epoch_seconds, price_date AS date
FROM ({PRICE_RECORDS})"""
PARSE_RFC2822_TIMESTAMP = (
    f"SELECT fetch_id, time_text, time_last_update_utc FROM ({RATE_RECORDS})"
)
TIMESTAMP_TO_DATE = f"""
SELECT currency_key, time_last_update_utc, {to_utc_date("time_last_update_utc")} AS update_date FROM stored_rates"""

FILTER_RUN_DAY = jobs.run_day_hours_sql(select_json_objects("wind_payloads"))
FILTER_SERIES_RANGE = f"""
SELECT fetch_id, position, series, price_date, price FROM ({LANDED_PRICES})
WHERE series = 'RBRTE' AND price_date >= DATE '2025-01-01'"""
STAMP_FETCHED_DATE = jobs.stamped_rates_sql(select_json_objects("rate_payloads"))
EXPLODE_RECORDS = f"SELECT fetch_id, position, time_text, len(providers)::INT AS providers FROM ({WIND_ELEMENTS})"
DISCOVER_PROVIDERS = f"SELECT DISTINCT * FROM (SELECT zone_id, unnest(providers) AS provider FROM ({WIND_ELEMENTS}))"
PROVIDER_ARRAY = f"""
SELECT fetch_id, position, list_select(speeds, list_grade_up(providers)) AS speeds FROM ({WIND_ELEMENTS})"""
ARRAY_DROP_NULLS = f"SELECT record_id, finite AS speeds FROM ({MESSAGE_SPEEDS})"
ARRAY_SUM = f"""
SELECT record_id, CASE WHEN len(finite) = 0 THEN 0 ELSE list_sum(finite) END AS speed_sum FROM ({MESSAGE_SPEEDS})"""
ARRAY_COUNT = (
    f"SELECT record_id, len(finite)::INT AS speed_count FROM ({MESSAGE_SPEEDS})"
)
PROVIDER_MEAN = f"SELECT record_id, avg_wind_speed FROM ({MESSAGE_SPEEDS})"
PROJECT_NESTED = f"SELECT fetch_id, usd_rate, eur_rate FROM ({RATE_RECORDS})"
CAST_LENIENT = f"""
SELECT fetch_id, position, price, CASE WHEN price IS NULL THEN value_text END AS junk FROM ({PRICE_RECORDS})"""
DROP_INCOMPLETE = f"SELECT fetch_id, position, price_date, price FROM ({LANDED_PRICES})"
TAG_BASE_CURRENCY = f"SELECT fetch_id, home_code, base_code FROM ({LANDED_RATES})"
PROJECT_COLUMNS = "SELECT zone_id, reading_time AS time, avg_wind_speed, reading_date AS date FROM stored_weather"
DISTINCT_ROWS = MESSAGES
ASSIGN_SURROGATE_KEY = f"""
SELECT fetch_id, position,
       (SELECT coalesce(max(brent_key), 0) FROM stored_prices)
           + row_number() OVER (ORDER BY fetch_id, position) AS brent_key
FROM ({LANDED_PRICES})"""
DIM_WEATHER = jobs.keyed_rows_sql("weather")
DIM_BRENT_PRICES = jobs.keyed_rows_sql("prices")
DIM_CURRENCY_RATES = jobs.keyed_rows_sql("rates")

DAILY_WIND_MEAN = f"SELECT zone_id, date, wind FROM ({select_daily_wind()})"
DAILY_WEATHER_KEY = f"SELECT zone_id, date, weather_key FROM ({select_daily_wind()})"
DAILY_RATE_PICK = (
    f"SELECT home_code, date, currency_key, rate FROM ({select_daily_rates()})"
)
JOIN_CALENDAR_WEATHER = f"""
SELECT date, wind, weather_key FROM ({CALENDAR}) LEFT JOIN ({select_daily_wind(zone="")}) USING (date)"""
JOIN_CALENDAR_PRICES = f"""
SELECT date, brent_key, price FROM ({CALENDAR}) LEFT JOIN stored_prices ON date = price_date AND series = 'RBRTE'"""
JOIN_CALENDAR_RATES = f"""
SELECT date, currency_key, rate FROM ({CALENDAR})
LEFT JOIN (SELECT * FROM ({select_daily_rates()}) WHERE home_code = 'TND') USING (date)"""
ROUND_HALF_UP = (
    f"SELECT brent_key, price, {rounded('price', 2)} AS rounded FROM stored_prices"
)
DEFAULT_MISSING_KEYS = _select_fact_with_inputs("weather_key, brent_key, currency_key")
TOTAL_COST = _select_fact_with_inputs("wind, price, rate, total_cost_usd")
BRENT_COST = _select_fact_with_inputs("price, brent_cost_usd")
WEATHER_IMPACT_SCORE = _select_fact_with_inputs("wind, weather_impact_score")
FUEL_COST_CATEGORY = _select_fact_with_inputs("price, fuel_cost_category")
EXCHANGE_RATE = _select_fact_with_inputs("rate, currency_exchange_rate")
FACT_DAILY_COST = jobs.pooled_fact_sql(
    f"({DIM_WEATHER})", f"({DIM_BRENT_PRICES})", f"({DIM_CURRENCY_RATES})"
)

SINK_JSON_LANDING = f"""
SELECT run_date, fetch_id, series, price_date, price FROM ({LANDED_PRICES})
WHERE fetch_id IN (SELECT fetch_id FROM ({jobs.LAST_GOOD_PRICE_FETCHES}))"""
SINK_JDBC_OVERWRITE = jobs.BUILD_ZONE_COST_FACT
SINK_JDBC_APPEND = DIM_BRENT_PRICES
