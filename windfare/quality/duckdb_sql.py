"""DuckDB reference queries that give the tests the expected results of the quality checks."""

from windfare.plans.duckdb_sql import BUILD_ZONE_COST_FACT, UPSERT_REVISED_PRICES
from windfare.sources.duckdb_sql import (
    FACT_COLUMNS,
    DEDUPLICATED_READINGS,
    LANDED_RATES,
    LANDED_WIND,
    PRICE_RECORDS,
    RATE_RECORDS,
    WIND_ELEMENTS,
    WIND_RECORDS,
    try_parse_rfc2822_timestamp,
    number,
    select_json_objects,
    select_daily_prices,
    select_daily_rates,
    to_utc_date,
    select_zone_cost_inputs,
)

_FEEDS = (
    ("wind", "wind_payloads", "zone_id"),
    ("price", "price_payloads", "series"),
    ("rates", "rate_payloads", "home_code"),
)
_DATA_FIELDS = {
    "wind": ("$.hours", "ARRAY"),
    "price": ("$.response.data", "ARRAY"),
    "rates": ("$.conversion_rates", "OBJECT"),
}

QUARANTINE_BAD_PAYLOADS = " UNION ALL ".join(f"""
    SELECT * FROM (
        SELECT '{feed}' AS feed, fetch_id, run_date,
               CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                    WHEN body IS NULL OR regexp_full_match(body, '[ \\t\\r\\n]*') THEN 'empty_body'
                    WHEN doc IS NULL THEN 'malformed'
                    WHEN json_type(doc, '{_DATA_FIELDS[feed][0]}') IS DISTINCT FROM '{_DATA_FIELDS[feed][1]}' THEN 'missing_data'
               END AS reason
        FROM {table} LEFT JOIN (SELECT fetch_id, doc FROM ({select_json_objects(table)})) USING (fetch_id)
    ) WHERE reason IS NOT NULL""" for feed, table, _ in _FEEDS)

QUARANTINE_BAD_RECORDS = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, fetch_id, position,
           CASE WHEN {time_col} IS NULL THEN 'bad_time' ELSE 'bad_value' END AS reason
    FROM ({records_sql}) WHERE {time_col} IS NULL OR {value_expr} IS NULL"""
    for feed, records_sql, time_col, value_expr in (
        ("wind", WIND_RECORDS, "reading_time", "avg_wind_speed"),
        ("price", PRICE_RECORDS, "price_date", "price"),
        ("rates", RATE_RECORDS, "time_last_update_utc", "usd_rate + eur_rate"),
    )
)

DISCOVER_WIND_PROVIDERS = f"""
SELECT provider, count(*) AS entries, count(speed) AS usable, count(DISTINCT zone_id) AS zones,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM (SELECT zone_id, run_date, unnest(providers) AS provider, unnest(speeds) AS speed FROM ({WIND_ELEMENTS}))
GROUP BY provider"""

PAYLOAD_SCHEMA_DRIFT = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, field,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind) END AS json_type,
           count(*) AS documents, count(*) / (SELECT count(*) FROM ({select_json_objects(table)})) AS share,
           min(run_date) AS first_run_date, max(run_date) AS last_run_date
    FROM (SELECT run_date, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
          FROM ({select_json_objects(table)}))
    GROUP BY 2, 3""" for feed, table, _ in _FEEDS)

AUDIT_SNAPSHOT_CLOCKS = f"""
WITH clocks AS (
    SELECT fetch_id, fetched_at, {try_parse_rfc2822_timestamp("(doc->>'$.time_last_update_utc')")} AS written,
           {number("(doc->>'$.time_last_update_unix')")} AS stated
    FROM ({select_json_objects("rate_payloads")})
)
SELECT fetch_id, epoch(written)::BIGINT AS epoch_seconds, {to_utc_date("written")} AS snapshot_date,
       CASE WHEN stated = floor(stated) THEN {to_utc_date("to_timestamp(stated)")} END AS stated_date,
       CASE WHEN stated = floor(stated) THEN (stated - epoch(written))::BIGINT END AS skew_seconds,
       floor((epoch_us(fetched_at) - epoch_us(written)) / 1000000)::BIGINT AS age_seconds
FROM clocks WHERE written IS NOT NULL"""

FETCH_HEALTH = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, fetch_date, count(*) AS fetches,
           count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed,
           count(*) FILTER (run_date < fetch_date) AS late, count(DISTINCT {source_col}) AS sources,
           count(*) - count(DISTINCT ({source_col}, run_date)) AS repeats,
           count(DISTINCT {source_col}) FILTER ('{feed}' = 'wind' AND calls > 10) AS over_quota
    FROM (SELECT *, {to_utc_date("fetched_at")} AS fetch_date, count(*) OVER (PARTITION BY {source_col}, fetch_date) AS calls
          FROM {table})
    GROUP BY fetch_date""" for feed, table, source_col in _FEEDS)

AUDIT_REPEATED_APPENDS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, source, sum(copies)::BIGINT AS row_count,
           coalesce(sum(copies) FILTER (moment IS NULL), 0)::BIGINT AS undated_rows, count(moment) AS natural_keys,
           row_count - undated_rows - natural_keys AS surplus_rows,
           count(moment) FILTER (variants > 1) AS conflicting_keys,
           coalesce(max(copies) FILTER (moment IS NOT NULL), 0) AS max_copies
    FROM (SELECT {source_col}::VARCHAR AS source, {time_col} AS moment, count(*) AS copies,
                 count(DISTINCT ({value_cols})) AS variants
          FROM stored_{dimension} GROUP BY ALL)
    GROUP BY source"""
    for dimension, source_col, time_col, value_cols in (
        ("weather", "zone_id", "reading_time", "avg_wind_speed"),
        ("prices", "series", "price_date", "price"),
        ("rates", "home_code", "time_last_update_utc", "usd_rate, eur_rate"),
    )
)

AUDIT_FACT_COVERAGE = f"""
SELECT zone_id, month(date)::INT AS month, count(*)::INT AS days, count(wind)::INT AS wind_days,
       count(price)::INT AS price_days, count(rate)::INT AS rate_days, count(wind + price + rate)::INT AS full_days,
       (count(wind) FILTER (price + rate IS NULL))::INT AS wind_only_days,
       (count(*) FILTER (wind IS NULL))::INT AS default_days
FROM ({select_zone_cost_inputs()}) GROUP BY ALL"""

AUDIT_ROWS_MISSING_FROM_FACT = f"""
SELECT dimension,
       CASE WHEN date IS NULL THEN 'undated' WHEN year(date) <> 2025 THEN 'outside_calendar'
            WHEN NOT wanted THEN 'other_source' WHEN NOT picked THEN 'superseded' ELSE 'used' END AS fate,
       count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'weather' AS dimension, reading_date AS date, zone_id IN (SELECT zone_id FROM sea_zones) AS wanted,
           true AS picked
    FROM stored_weather
    UNION ALL
    SELECT 'prices', price_date, series = 'RBRTE', brent_key IN (SELECT brent_key FROM ({select_daily_prices()}))
    FROM stored_prices
    UNION ALL
    SELECT 'rates', {to_utc_date("time_last_update_utc")}, home_code = 'TND',
           currency_key IN (SELECT currency_key FROM ({select_daily_rates()}))
    FROM stored_rates)
GROUP BY ALL"""

RECONCILE_LANDED_WIND = f"""
SELECT zone_id, {to_utc_date("reading_time")} AS utc_date,
       count(*) FILTER (kept IS NULL) AS landed_only, count(*) FILTER (landed IS NULL) AS stored_only,
       count(*) FILTER (landed = kept) AS matching, count(*) FILTER (landed <> kept) AS differing,
       round(max(abs(landed - kept)), 2) AS max_difference
FROM (
    SELECT zone_id, reading_time, avg_wind_speed AS landed FROM ({LANDED_WIND})
    QUALIFY row_number() OVER (PARTITION BY zone_id, reading_time ORDER BY run_date, avg_wind_speed) = 1)
FULL JOIN (SELECT zone_id, reading_time, avg_wind_speed AS kept FROM ({DEDUPLICATED_READINGS})) USING (zone_id, reading_time)
GROUP BY ALL"""

WIND_GAP_RANGES = """
SELECT zone_id, to_timestamp((previous + 1) * 3600) AS gap_start, to_timestamp((hour - 1) * 3600) AS gap_end,
       hour - previous - 1 AS missing_hours
FROM (
    SELECT *, lag(hour) OVER (PARTITION BY zone_id ORDER BY hour) AS previous
    FROM (SELECT DISTINCT zone_id, floor(epoch(reading_time) / 3600)::BIGINT AS hour FROM stored_weather))
WHERE hour - previous > 1"""

WIND_SPIKE_READINGS = """
WITH readings AS (SELECT *, round(avg_wind_speed * 100) AS speed FROM stored_weather),
centred AS (SELECT *, median(speed) OVER (PARTITION BY zone_id, reading_date) AS middle FROM readings),
spread AS (SELECT *, median(abs(speed - middle)) OVER (PARTITION BY zone_id, reading_date) AS mad FROM centred)
SELECT weather_key, zone_id, reading_time, avg_wind_speed, middle / 100 AS day_median, mad / 100 AS day_mad
FROM spread WHERE abs(speed - middle) > 500 AND abs(speed - middle) > 6 * mad"""

WIND_STUCK_DAYS = """
SELECT zone_id, reading_date, count(*) AS readings,
       count(DISTINCT hour(reading_time AT TIME ZONE 'UTC'))::INT AS hours, min(avg_wind_speed) AS stuck_at
FROM stored_weather GROUP BY zone_id, reading_date HAVING count(DISTINCT avg_wind_speed) = 1 AND hours >= 6"""

QUOTE_GAP_RANGES = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, source, date + 1 AS gap_start, resumed - 1 AS gap_end,
           len(list_filter(range(1, resumed - date), lambda n: isodow(date + n::INT) <= {max_iso_weekday}))::INT
               AS missing_days
    FROM (SELECT source, date, lead(date) OVER (PARTITION BY source ORDER BY date) AS resumed FROM (
        SELECT {source_col} AS source, {date_expr} AS date FROM {table} WHERE date IS NOT NULL
        UNION SELECT {source_col}, least(min({date_expr}), DATE '2024-12-31') FROM {table} GROUP BY 1
        UNION SELECT {source_col}, greatest(max({date_expr}), DATE '2026-01-01') FROM {table} GROUP BY 1))
    WHERE missing_days > 0"""
    for dimension, source_col, table, date_expr, max_iso_weekday in (
        ("prices", "series", "stored_prices", "price_date", 5),
        ("rates", "home_code", "stored_rates", to_utc_date("time_last_update_utc"), 7),
    )
)

SLIPPED_RATE_SNAPSHOTS = f"""
WITH closings AS (SELECT * FROM ({select_daily_rates()}) WHERE rate > 0),
judged AS (
    SELECT fetch_id, s.home_code, s.time_last_update_utc, usd_rate, median(rate) AS usual_rate
    FROM ({LANDED_RATES}) s
    LEFT JOIN closings c ON c.home_code = s.home_code AND abs(c.date - {to_utc_date("s.time_last_update_utc")}) <= 15
    GROUP BY ALL
)
SELECT *, if(usual_rate IS NULL, 'unjudged', 'slipped') AS problem
FROM judged WHERE usual_rate IS NULL OR usd_rate / usual_rate NOT BETWEEN 1 / 3 AND 3"""

# Use 0 as a placeholder for the surrogate key of a newly inserted price.
AUDIT_STALE_FACT_DAYS = f"""
WITH merged AS (
    SELECT series, price_date, m.price, coalesce(brent_key, 0) AS brent_key
    FROM ({UPSERT_REVISED_PRICES}) m
    LEFT JOIN (SELECT series, date AS price_date, brent_key FROM ({select_daily_prices()})) USING (series, price_date)
),
held AS ({BUILD_ZONE_COST_FACT}),
due AS (SELECT zone_id, date, {FACT_COLUMNS} FROM ({select_zone_cost_inputs(prices="merged")}))
SELECT zone_id, date, 'outdated' AS problem, held.total_cost_usd AS stored_total_usd,
       changed.total_cost_usd AS due_total_usd
FROM (FROM due EXCEPT FROM held) changed JOIN held USING (zone_id, date)"""
