"""DuckDB reference queries that give the expected final output of each streaming job in tests."""

from windfare.sources.duckdb_sql import (
    LANDED_RATES,
    LANDED_WIND,
    MESSAGES,
    ZONE_DAYS,
    score,
    to_utc_date,
)

_MICROS_PER_HOUR = 3_600_000_000

STREAM_WIND_INGEST = f"SELECT DISTINCT zone_id, reading_time, reading_date, avg_wind_speed FROM ({LANDED_WIND})"

STREAM_COST_FACT = f"""
SELECT zone_id, date, readings, coalesce(brent_key, -1) AS brent_key, coalesce(currency_key, -1) AS currency_key,
       cost AS total_cost_usd, {score("wind")} AS weather_impact_score
FROM ({ZONE_DAYS})"""

STREAM_DAILY_WIND = f"""
SELECT zone_id, {to_utc_date("reading_time")} AS utc_date, count(*) AS records, avg(avg_wind_speed) AS avg_wind,
       max(avg_wind_speed) AS max_wind,
       count(*) FILTER (epoch_us(fetched_at) - epoch_us(reading_time) > {48 * _MICROS_PER_HOUR}) AS late_records
FROM ({MESSAGES}) GROUP BY ALL"""

STREAM_BASIN_WIND_WINDOWS = """
SELECT coalesce(basin, 'unknown') AS basin,
       to_timestamp((floor(epoch(reading_time) / 10800) - back) * 10800) AS window_start,
       count(*) AS readings, avg(avg_wind_speed) AS avg_wind, max(avg_wind_speed) AS max_wind,
       count(*) FILTER (avg_wind_speed > 20) AS severe_readings
FROM (SELECT *, unnest([0, 1]) AS back FROM stored_weather) LEFT JOIN sea_zones USING (zone_id) GROUP BY 1, 2"""

STREAM_LATEST_RATES = f"""
SELECT home_code, fetch_id, usd_rate, eur_rate, time_last_update_utc,
       count(*) OVER (PARTITION BY home_code) AS snapshots
FROM ({LANDED_RATES})
QUALIFY row_number() OVER (PARTITION BY home_code ORDER BY time_last_update_utc DESC, fetch_id DESC) = 1"""

STREAM_GALE_EPISODES = f"""
WITH severe AS (
    SELECT *,
           coalesce(epoch_us(reading_time) - lag(epoch_us(reading_time)) OVER zone > {3 * _MICROS_PER_HOUR}, true)::INT AS starts
    FROM stored_weather WHERE avg_wind_speed > 20 WINDOW zone AS (PARTITION BY zone_id ORDER BY reading_time)
)
SELECT zone_id, min(reading_time) AS first_time, max(reading_time) AS last_time, count(*) AS readings,
       max(avg_wind_speed) AS peak_wind
FROM (SELECT *, sum(starts) OVER (PARTITION BY zone_id ORDER BY reading_time) AS episode FROM severe)
GROUP BY zone_id, episode"""

STREAM_FORECAST_BAND_CHANGES = f"""
SELECT record_id, zone_id, reading_time, fetched_at,
       lag({score("avg_wind_speed")}) OVER (
           PARTITION BY zone_id, reading_time ORDER BY fetched_at, record_id) AS old_score,
       {score("avg_wind_speed")} AS new_score
FROM ({MESSAGES}) QUALIFY old_score <> new_score"""

_FIRST_SUCCESS = "min(fetched_at) FILTER (http_status < 400)"

STREAM_RUN_READINESS = f"""
SELECT zone_id, run_date, wind_at, price_at, rates_at,
       CASE WHEN wind_at IS NOT NULL AND price_at IS NOT NULL AND rates_at IS NOT NULL
            THEN greatest(wind_at, price_at, rates_at) END AS ready_at
FROM (SELECT zone_id, run_date, {_FIRST_SUCCESS} AS wind_at FROM wind_payloads GROUP BY ALL)
LEFT JOIN (SELECT run_date, {_FIRST_SUCCESS} AS price_at FROM price_payloads WHERE series = 'RBRTE' GROUP BY ALL)
    USING (run_date)
LEFT JOIN (SELECT run_date, {_FIRST_SUCCESS} AS rates_at FROM rate_payloads WHERE home_code = 'TND' GROUP BY ALL)
    USING (run_date)"""

STREAM_FEED_SILENCES = f"""
SELECT * FROM (
    SELECT zone_id, fetched_at AS last_heard,
           lead(fetched_at) OVER (PARTITION BY zone_id ORDER BY fetched_at) AS heard_again
    FROM (SELECT DISTINCT zone_id, fetched_at FROM wind_payloads WHERE http_status < 400))
WHERE epoch_us(coalesce(heard_again, (SELECT max(fetched_at) FROM wind_payloads))) - epoch_us(last_heard)
    > {36 * _MICROS_PER_HOUR}"""

# Assumes all messages arrive in a single backlog.
STREAM_CLOSE_WIND_DAYS = f"""
WITH timely AS (
    SELECT *, {to_utc_date("reading_time")} AS utc_date, epoch_us(utc_date::TIMESTAMP) + {72 * _MICROS_PER_HOUR} AS closes_at
    FROM ({MESSAGES}) WHERE epoch_us(fetched_at) < closes_at
), fetch_days AS (
    SELECT {to_utc_date("fetched_at")} AS day, count(*) AS messages, max(fetched_at) AS latest FROM timely GROUP BY ALL
), believed AS (
    FROM fetch_days WHERE 4 * messages >= (SELECT median(messages) FROM fetch_days)
    QUALIFY day - lag(day) OVER (ORDER BY day) <= 14
)
SELECT zone_id, utc_date, count(*) AS records, avg(avg_wind_speed) AS avg_wind, max(avg_wind_speed) AS max_wind
FROM timely WHERE closes_at <= (SELECT epoch_us(max(latest)) FROM believed) GROUP BY ALL"""
