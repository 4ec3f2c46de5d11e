"""DuckDB reference queries that compute the batch jobs' expected results for tests."""

from windfare.sources.duckdb_sql import (
    CALENDAR,
    COST,
    FACT_COLUMNS,
    DEDUPLICATED_READINGS,
    LANDED_PRICES,
    LANDED_RATES,
    LANDED_WIND,
    MESSAGES,
    try_parse_iso_date,
    select_json_objects,
    select_daily_prices,
    select_daily_rates,
    score,
    to_utc_date,
    select_daily_wind,
    select_zone_cost_inputs,
)

# Per dimension: (stored table, surrogate key, other columns, query for its landed records).
_DIMENSIONS = {
    "weather": (
        "stored_weather",
        "weather_key",
        "zone_id, reading_time, avg_wind_speed, reading_date",
        LANDED_WIND,
    ),
    "prices": (
        "stored_prices",
        "brent_key",
        "series, price_date, price",
        LANDED_PRICES,
    ),
    "rates": (
        "stored_rates",
        "currency_key",
        "home_code, base_code, usd_rate, eur_rate, time_last_update_utc",
        LANDED_RATES,
    ),
}
_NATURAL_KEYS = {
    "weather": "zone_id, reading_time",
    "prices": "series, price_date",
    "rates": "home_code, time_last_update_utc",
}
_TIE_BREAKS = {
    "weather": "avg_wind_speed, reading_date",
    "prices": "price",
    "rates": "usd_rate, eur_rate",
}
_DATE_EXPRESSIONS = {
    "weather": "reading_date",
    "prices": "price_date",
    "rates": to_utc_date("time_last_update_utc"),
}

_HISTORY_FILTERS = {
    "weather": "true",
    "prices": "series = 'RBRTE' AND price_date >= DATE '2025-01-01'",
    "rates": "true",
}
_RUN_DAY_FILTERS = {
    "weather": "reading_date = run_date",
    "prices": "series = 'RBRTE' AND price_date = run_date",
    "rates": "true",
}


def keyed_rows_sql(
    dimension: str, rows: str | None = None, after_stored: bool = False
) -> str:
    """Build a query that assigns consecutive surrogate keys in fetch order."""
    stored_table, key, columns, landed_sql = _DIMENSIONS[dimension]
    key_offset = (
        f"(SELECT coalesce(max({key}), 0) FROM {stored_table})" if after_stored else "0"
    )
    new_key = f"{key_offset} + row_number() OVER (ORDER BY fetch_id, position)"
    return f"SELECT {new_key} AS {key}, {columns} FROM ({rows or landed_sql})"


def _appended_dimension_sql(dimension: str, rows: str | None = None) -> str:
    return f"(SELECT * FROM {_DIMENSIONS[dimension][0]} UNION ALL BY NAME {keyed_rows_sql(dimension, rows, after_stored=True)})"


def _new_rows_sql(dimension: str, condition: str) -> str:
    stored_table, _, _, landed_sql = _DIMENSIONS[dimension]
    natural_key = _NATURAL_KEYS[dimension]
    return f"""
    SELECT * FROM (SELECT * FROM ({landed_sql}) WHERE {condition}) ANTI JOIN {stored_table} USING ({natural_key})
    QUALIFY row_number() OVER (
        PARTITION BY {natural_key} ORDER BY run_date, {_TIE_BREAKS[dimension]}, fetch_id, position) = 1"""


def _revert_sql(dimension: str, run_date: str) -> str:
    """Build a query comparing the rows a backfill appends for ``run_date`` with a backfill that excludes that date."""
    natural_key = _NATURAL_KEYS[dimension]
    measure = _TIE_BREAKS[dimension].split(",")[0]
    source_col, time_col = natural_key.split(", ")
    return f"""
    SELECT '{dimension}' AS dimension, {source_col}::VARCHAR AS source, {time_col}::TIMESTAMPTZ AS row_time,
           gone.{measure} AS old_value, come.{measure} AS new_value
    FROM ({_new_rows_sql(dimension, _RUN_DAY_FILTERS[dimension])}) gone
    LEFT JOIN ({_new_rows_sql(dimension, f"{_RUN_DAY_FILTERS[dimension]} AND run_date <> {run_date}")}) come USING ({natural_key})
    WHERE gone.run_date = {run_date}"""


def pooled_fact_sql(weather: str, prices: str, rates: str) -> str:
    return f"""
    SELECT date, {FACT_COLUMNS} FROM ({CALENDAR})
    LEFT JOIN ({select_daily_wind(weather, zone="")}) USING (date)
    LEFT JOIN (SELECT price_date AS date, brent_key, price FROM {prices} WHERE series = 'RBRTE') USING (date)
    LEFT JOIN (SELECT date, currency_key, rate FROM ({select_daily_rates(rates)}) WHERE home_code = 'TND') USING (date)"""


def _zone_fact_sql(*tables: str) -> str:
    return f"SELECT zone_id, date, {FACT_COLUMNS} FROM ({select_zone_cost_inputs(*tables)})"


def _latest_successful_fetch_sql(table: str, source_col: str) -> str:
    return f"""
    SELECT * FROM ({select_json_objects(table)}) WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY {source_col}, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1"""


def run_day_hours_sql(documents_sql: str) -> str:
    return f"""
    SELECT zone_id, run_date, fetch_id, len(times)::INT AS hour_count, times[1] AS first_time, times[-1] AS last_time
    FROM (
        SELECT *, list_filter(list_transform(json_extract(doc, '$.hours[*]'), lambda h: h->>'$.time'),
                              lambda t: starts_with(t, run_date::VARCHAR)) AS times
        FROM ({documents_sql}))"""


def stamped_rates_sql(documents_sql: str) -> str:
    return f"""
    SELECT home_code, run_date::VARCHAR AS fetched_date, fetch_id,
           doc->>'$.time_last_update_utc' AS time_last_update_utc,
           coalesce(len(json_keys(doc, '$.conversion_rates')), 0)::INT AS quote_count
    FROM ({documents_sql})"""


def _landed_prices_sql(condition: str) -> str:
    return f"""
    SELECT series, run_date, fetch_id, len(periods)::INT AS record_count,
           list_min(periods) AS first_period, list_max(periods) AS last_period
    FROM (
        SELECT *, list_filter(
            list_transform(
                list_filter(json_extract(doc, '$.response.data[*]'),
                            lambda e: coalesce(e->>'$.series', series) = series),
                lambda e: {try_parse_iso_date("(e->>'$.period')")}),
            lambda period: {condition}) AS periods
        FROM ({LAST_GOOD_PRICE_FETCHES}))"""


def _upsert_action_sql(new_value: str, old_value: str) -> str:
    return f"CASE WHEN {old_value} IS NULL THEN 'inserted' WHEN {new_value} <> {old_value} THEN 'updated' ELSE 'unchanged' END AS action"


LAST_GOOD_PRICE_FETCHES = _latest_successful_fetch_sql("price_payloads", "series")

REVERT_DAILY_LOAD = " UNION ALL ".join(
    _revert_sql(dimension, "DATE '2025-06-09'") for dimension in _DIMENSIONS
)

BUILD_DAILY_COST_FACT = pooled_fact_sql(
    "stored_weather", "stored_prices", "stored_rates"
)
BUILD_ZONE_COST_FACT = _zone_fact_sql()
TRANSFORM_ALL_FEEDS = pooled_fact_sql(*map(_appended_dimension_sql, _DIMENSIONS))

# These two loads may assign new keys in any order, so only the existing keys can be compared.
LOAD_HISTORY = _zone_fact_sql(
    *(
        _appended_dimension_sql(name, _new_rows_sql(name, _HISTORY_FILTERS[name]))
        for name in _DIMENSIONS
    )
)
LOAD_DAY = _zone_fact_sql(
    *(
        _appended_dimension_sql(
            name,
            _new_rows_sql(
                name, f"run_date = DATE '2025-06-09' AND {_RUN_DAY_FILTERS[name]}"
            ),
        )
        for name in _DIMENSIONS
    )
)

BACKFILL_DAILY_LOADS = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, run_date, payloads, coalesce(candidates, 0) AS candidates,
           coalesce(appended, 0) AS appended
    FROM (SELECT run_date, count(*) AS payloads FROM {table} GROUP BY ALL)
    LEFT JOIN (SELECT run_date, count(*) AS candidates FROM ({_DIMENSIONS[name][3]})
               WHERE {_RUN_DAY_FILTERS[name]} GROUP BY ALL)
        USING (run_date)
    LEFT JOIN (SELECT run_date, count(*) AS appended FROM ({_new_rows_sql(name, _RUN_DAY_FILTERS[name])}) GROUP BY ALL)
        USING (run_date)"""
    for feed, table, name in (
        ("wind", "wind_payloads", "weather"),
        ("price", "price_payloads", "prices"),
        ("rates", "rate_payloads", "rates"),
    )
)

RESUME_FAILED_LOAD = " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension, row_date, count(*) FILTER (old) AS rows_before, count(*) AS rows_after,
           count(*) AS distinct_keys
    FROM (SELECT {_DATE_EXPRESSIONS[name]} AS row_date, true AS old FROM {stored_table}
          UNION ALL SELECT {_DATE_EXPRESSIONS[name]}, false FROM ({_new_rows_sql(name, _HISTORY_FILTERS[name])}))
    GROUP BY row_date""" for name, (stored_table, *_) in _DIMENSIONS.items())

LOAD_WIND_DIMENSION = (
    f"SELECT fetch_id, {_DIMENSIONS['weather'][2]} FROM ({LANDED_WIND})"
)
LOAD_PRICE_DIMENSION = (
    f"SELECT fetch_id, {_DIMENSIONS['prices'][2]} FROM ({LANDED_PRICES})"
)
LOAD_RATE_DIMENSION = (
    f"SELECT fetch_id, {_DIMENSIONS['rates'][2]} FROM ({LANDED_RATES})"
)

LAND_WIND_RUN_DAY = run_day_hours_sql(
    _latest_successful_fetch_sql("wind_payloads", "zone_id")
)
LAND_STAMPED_RATES = stamped_rates_sql(
    _latest_successful_fetch_sql("rate_payloads", "home_code")
)
LAND_PRICE_RANGE = _landed_prices_sql("period >= DATE '2025-01-01'")
LAND_RUN_DATE = f"""
SELECT * FROM (
    SELECT 'wind' AS feed, zone_id::VARCHAR AS source, run_date, fetch_id, hour_count AS record_count,
           NULL::VARCHAR AS fetched_date
    FROM ({LAND_WIND_RUN_DAY})
    UNION ALL SELECT 'price', series, run_date, fetch_id, record_count, NULL
    FROM ({_landed_prices_sql("period = run_date")})
    UNION ALL SELECT 'rates', home_code, fetched_date::DATE, fetch_id, 1, fetched_date FROM ({LAND_STAMPED_RATES}))
WHERE run_date = DATE '2025-06-09'"""

# The database may generate any keys above the existing ones, so generated keys are null here.
APPEND_WITH_DATABASE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, run, {_DATE_EXPRESSIONS[name]} AS row_date, count(*) AS row_count, count(*) AS distinct_keys,
           sum({_TIE_BREAKS[name].split(",")[0]}) AS measure_sum, min({key}) AS min_key, max({key}) AS max_key
    FROM (SELECT 0 AS run, * FROM {stored_table}
          UNION ALL BY NAME
          SELECT CASE WHEN run_date < DATE '2025-07-01' THEN 1 ELSE 2 END AS run, {columns} FROM ({landed_sql}))
    GROUP BY run, row_date"""
    for name, (stored_table, key, columns, landed_sql) in _DIMENSIONS.items()
)

_FACT_OF_MEASURED_ZONES = f"""
WITH sea_zones AS (SELECT DISTINCT zone_id, NULL AS zone_name, NULL AS basin FROM stored_weather)
{BUILD_ZONE_COST_FACT}"""
PUBLISH_FACT_CHANGES = f"""
SELECT zone_id, date,
       CASE WHEN held.zone_id IS NULL THEN 'inserted' WHEN built.zone_id IS NULL THEN 'deleted' ELSE 'updated' END
           AS action,
       held.total_cost_usd AS old_total_usd, built.total_cost_usd AS new_total_usd
FROM ({_FACT_OF_MEASURED_ZONES}) held FULL JOIN ({LOAD_HISTORY}) built USING (zone_id, date)
WHERE held IS DISTINCT FROM built"""

SYNC_STAR_WITH_DATABASE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, date_trunc('month', {_DATE_EXPRESSIONS[name]})::DATE AS month_start, count(*) AS row_count,
           min({key}) AS min_key, max({key}) AS max_key, sum({_TIE_BREAKS[name].split(",")[0]}) AS measure_sum
    FROM {stored_table} GROUP BY month_start"""
    for name, (stored_table, key, *_) in _DIMENSIONS.items()
)

PUBLISH_SINGLE_SITE = f"""
SELECT fact.*, price_date AS period, price AS value
FROM ({BUILD_DAILY_COST_FACT}) fact LEFT JOIN stored_prices USING (brent_key)"""

APPEND_KEYED_READINGS = f"""
SELECT record_id,
       (SELECT coalesce(max(weather_key), 0) FROM stored_weather)
           + row_number() OVER (ORDER BY record_id) AS weather_key,
       zone_id, reading_time, avg_wind_speed, {to_utc_date("reading_time")} AS reading_date
FROM ({MESSAGES})"""

# Inserted rows may be assigned any unused key, so their keys are null here.
UPSERT_LATEST_WIND = f"""
SELECT zone_id, reading_time, weather_key, coalesce(s.avg_wind_speed, t.avg_wind_speed) AS avg_wind_speed,
       t.avg_wind_speed AS previous_speed, {_upsert_action_sql("s.avg_wind_speed", "t.avg_wind_speed")}
FROM ({DEDUPLICATED_READINGS}) t
FULL JOIN (
    SELECT * FROM ({MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY zone_id, reading_time ORDER BY fetched_at DESC, record_id DESC) = 1
) s USING (zone_id, reading_time)"""

UPSERT_REVISED_PRICES = f"""
SELECT series, price_date, coalesce(s.price, t.price) AS price, t.price AS previous_price,
       {_upsert_action_sql("s.price", "t.price")}
FROM (SELECT series, date AS price_date, price FROM ({select_daily_prices()})) t
FULL JOIN (
    SELECT series, price_date, price FROM ({LANDED_PRICES})
    QUALIFY row_number() OVER (PARTITION BY series, price_date ORDER BY fetched_at DESC, fetch_id DESC, price) = 1
) s USING (series, price_date)"""

REFRESH_CHANGED_FACT_DAYS = f"""
WITH refreshed AS (
    SELECT * FROM stored_weather
    UNION ALL BY NAME
    SELECT zone_id, reading_time, avg_wind_speed, {to_utc_date("reading_time")} AS reading_date
    FROM ({MESSAGES}) ANTI JOIN stored_weather USING (zone_id, reading_time)
    QUALIFY row_number() OVER (PARTITION BY zone_id, reading_time ORDER BY fetched_at, record_id) = 1
),
before AS (SELECT *, coalesce({COST}, 0) AS total FROM ({select_zone_cost_inputs()})),
after AS (SELECT *, {COST} AS total FROM ({select_zone_cost_inputs("refreshed")}))
SELECT zone_id, date, after.readings - coalesce(before.readings, 0) AS new_readings,
       before.total AS old_total_usd, after.total AS new_total_usd,
       {score("before.wind")} AS old_score, {score("after.wind")} AS new_score
FROM before JOIN after USING (zone_id, date) WHERE after.readings > coalesce(before.readings, 0)"""

COMPACT_WEATHER_STORE = f"""
SELECT zone_id, reading_time, weather_key, avg_wind_speed, reading_date, copies, conflicting
FROM ({DEDUPLICATED_READINGS})
JOIN (
    SELECT zone_id, reading_time, count(*) AS copies, count(DISTINCT avg_wind_speed) > 1 AS conflicting
    FROM stored_weather GROUP BY ALL
) USING (zone_id, reading_time)"""

PRICE_REVISION_HISTORY = """
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY series, price_date ORDER BY brent_key) AS starts
    FROM stored_prices WHERE price_date IS NOT NULL
),
versions AS (
    SELECT series, price_date, version, min(price) AS price, min(brent_key) AS from_key, count(*) AS copies
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY series, price_date ORDER BY brent_key)::INT AS version
          FROM marked)
    GROUP BY ALL
)
SELECT series, price_date, version, price, from_key, lead(from_key) OVER later AS next_key, copies,
       lead(from_key) OVER later IS NULL AS is_current
FROM versions WINDOW later AS (PARTITION BY series, price_date ORDER BY version)"""
