"""DuckDB reference queries that the tests compare the report outputs against."""

from windfare.sources.duckdb_sql import (
    COST,
    DEDUPLICATED_READINGS,
    MESSAGES,
    ZONE_DAYS,
    to_billionths,
    categorize_price,
    try_parse_rfc2822_timestamp,
    number,
    select_json_objects,
    select_daily_prices,
    select_daily_rates,
    score,
    to_utc_date,
    select_daily_wind,
    select_zone_cost_inputs,
)

COST_CALENDAR_ROLLUP = f"""
SELECT (3 - grouping(basin) - grouping(quarter) - grouping(month))::INT AS level, basin, quarter, month,
       count(*) AS zone_days, count(DISTINCT zone_id) AS zones, sum(cost) AS total_cost, avg(cost) AS avg_cost,
       max(cost) AS max_cost
FROM (SELECT zone_id, cost, coalesce(basin, 'unknown') AS basin, quarter(date)::INT AS quarter,
             month(date)::INT AS month
      FROM ({ZONE_DAYS}))
GROUP BY ROLLUP (basin, quarter, month) HAVING count(*) > 0"""

COST_BY_WEEKDAY = f"""
SELECT quarter(date)::INT AS quarter, dayname(date) AS day_of_week, (isodow(date) >= 6)::INT AS is_weekend,
       count(*) AS zone_days, count(price * rate) AS fuel_days, avg(cost) AS avg_cost, avg(wind) AS avg_wind,
       avg(cost) FILTER (price * rate IS NOT NULL) AS avg_fuel_day_cost
FROM ({ZONE_DAYS}) GROUP BY ALL"""

COST_BAND_MATRIX = f"""
SELECT month(date)::INT AS month, {score("wind")} AS weather_impact_score,
       count(*) FILTER (band = 'Low') AS low_days, count(*) FILTER (band = 'Medium') AS medium_days,
       count(*) FILTER (band = 'High') AS high_days, coalesce(sum(cost) FILTER (band = 'Low'), 0) AS low_cost,
       coalesce(sum(cost) FILTER (band = 'Medium'), 0) AS medium_cost,
       coalesce(sum(cost) FILTER (band = 'High'), 0) AS high_cost
FROM (SELECT *, {categorize_price("price")} AS band FROM ({ZONE_DAYS})) GROUP BY ALL"""

COSTLIEST_DAYS = f"""
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY cost DESC, date))::INT AS cost_rank,
       zone_name, date, cost, 5 * wind AS wind_cost
FROM ({ZONE_DAYS}) QUALIFY cost_rank <= 5"""

COST_MOVING_AVERAGES = f"""
SELECT zone_id, date, cost, avg(cost) OVER week AS avg_7d, (count(*) OVER week)::INT AS days_7d,
       avg(cost) OVER month AS avg_30d, (count(*) OVER month)::INT AS days_30d, sum(cost) OVER zone AS year_to_date
FROM ({ZONE_DAYS})
WINDOW zone AS (PARTITION BY zone_id ORDER BY date),
       week AS (PARTITION BY zone_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       month AS (PARTITION BY zone_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)"""

COST_CHANGE_DRIVERS = f"""
WITH months AS (
    SELECT zone_id, month(date)::INT AS month, avg(price) AS p, avg(rate) AS r, avg(wind) AS w
    FROM ({ZONE_DAYS}) WHERE price * rate IS NOT NULL GROUP BY ALL
)
SELECT a.zone_id, a.month, a.p * a.r + 5 * a.w AS typical_cost, (a.p - b.p) * b.r AS price_effect,
       a.p * (a.r - b.r) AS rate_effect, 5 * (a.w - b.w) AS wind_effect
FROM months a JOIN months b ON a.zone_id = b.zone_id AND a.month = b.month + 1"""

_OBSERVED_WIND_DAYS = f"SELECT * FROM ({select_daily_wind()}) JOIN sea_zones USING (zone_id) WHERE year(date) = 2025"

COST_WITH_CARRIED_QUOTES = f"""
SELECT zone_id, d.date, price, (d.date - p.date)::INT AS price_age_days, rate, (d.date - r.date)::INT AS rate_age_days,
       {COST} AS cost
FROM ({_OBSERVED_WIND_DAYS}) d
ASOF LEFT JOIN (SELECT date, price FROM ({select_daily_prices()}) WHERE series = 'RBRTE') p ON d.date >= p.date
ASOF LEFT JOIN (SELECT date, rate FROM ({select_daily_rates()}) WHERE home_code = 'TND') r ON d.date >= r.date"""

COST_WITH_ZONE_SETTINGS = f"""
SELECT zone_id, date, series, home_code, price, rate, {COST} AS cost
FROM (SELECT * REPLACE (coalesce(series, 'RBRTE') AS series, coalesce(home_code, 'TND') AS home_code)
      FROM ({_OBSERVED_WIND_DAYS}))
LEFT JOIN ({select_daily_prices()}) USING (series, date)
LEFT JOIN ({select_daily_rates()}) USING (home_code, date)"""

COST_WITH_NEIGHBOUR_WIND = f"""
WITH days AS (
    SELECT *, floor(lat)::INT AS north, floor(lng)::INT AS east
    FROM ({select_zone_cost_inputs()}) JOIN (SELECT zone_id, lat, lng FROM sea_zones) USING (zone_id)
)
SELECT a.zone_id, a.date, count(*) AS neighbours, avg(b.wind) AS estimated_wind,
       coalesce(min(a.price * a.rate), 0) + 5 * estimated_wind AS estimated_cost
FROM days a JOIN days b ON a.date = b.date AND abs(a.north - b.north) <= 1
WHERE a.wind IS NULL AND b.wind IS NOT NULL AND abs(a.east - b.east) IN (0, 1, 359, 360)
GROUP BY a.zone_id, a.date"""

COST_SCENARIOS = f"""
SELECT price_change_pct, wind_factor, month(date)::INT AS month, count(*) AS zone_days,
       sum(wind_factor * wind + coalesce(price * (100 + price_change_pct) / 100 * rate, 0)) AS total_cost,
       count(*) FILTER ({to_billionths("price")} * (100 + price_change_pct) > 10000000000000) AS high_days
FROM ({ZONE_DAYS}), (VALUES (-20), (0), (20)) AS shocks(price_change_pct),
     (VALUES (4), (5), (6)) AS factors(wind_factor)
GROUP BY ALL"""

CHEAPEST_SAILING_WINDOW = f"""
WITH days AS (SELECT zone_id, date, round(cost * 100) AS cents FROM ({ZONE_DAYS}) WHERE price * rate IS NOT NULL)
SELECT a.zone_id, month(a.date)::INT AS month, a.date AS start_date, (a.cents + b.cents + c.cents) / 100 AS window_cost,
       (count(*) OVER (PARTITION BY a.zone_id, month(a.date)))::INT AS windows
FROM days a
JOIN days b ON b.zone_id = a.zone_id AND b.date = a.date + 1
JOIN days c ON c.zone_id = a.zone_id AND c.date = a.date + 2
QUALIFY row_number() OVER (PARTITION BY a.zone_id, month(a.date) ORDER BY window_cost, a.date) = 1"""

DAILY_WIND_SUMMARY = f"""
SELECT zone_id, reading_date, count(*) AS readings, count(DISTINCT reading_time) AS hours,
       sum(round(avg_wind_speed * 100)) / (100 * count(*)) AS avg_wind, min(avg_wind_speed) AS min_wind,
       max(avg_wind_speed) AS max_wind, min(weather_key) AS weather_key,
       count(DISTINCT reading_time) FILTER (avg_wind_speed > 10) AS hours_above_10,
       count(DISTINCT reading_time) FILTER (avg_wind_speed > 20) AS hours_above_20,
       {score("avg_wind")} AS weather_impact_score
FROM stored_weather GROUP BY zone_id, reading_date"""

ROUGH_WEATHER_SPELLS = f"""
WITH rough AS (
    SELECT *, (lag(date) OVER (PARTITION BY zone_id ORDER BY date) IS DISTINCT FROM date - 1)::INT AS starts
    FROM ({select_daily_wind()}) WHERE cents > 1000 * readings
)
SELECT zone_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       (count(*) FILTER (cents > 2000 * readings))::INT AS severe_days, max(wind) AS peak_wind,
       first(date ORDER BY wind DESC, date) AS peak_date
FROM (SELECT *, sum(starts) OVER (PARTITION BY zone_id ORDER BY date) AS spell FROM rough) GROUP BY zone_id, spell"""

FILL_WIND_GAPS = f"""
WITH pairs AS (
    SELECT zone_id, reading_time, epoch_us(reading_time) AS t0, avg_wind_speed AS w0,
           lead(epoch_us(reading_time)) OVER zone AS t1, lead(avg_wind_speed) OVER zone AS w1
    FROM ({DEDUPLICATED_READINGS}) WINDOW zone AS (PARTITION BY zone_id ORDER BY reading_time)
)
SELECT zone_id, reading_time, w0 AS wind, false AS interpolated FROM pairs
UNION ALL
SELECT zone_id, to_timestamp(t // 1000000), w0 + (w1 - w0) * (t - t0) / (t1 - t0), true
FROM (SELECT *, (floor(t0 / 3600000000)::BIGINT + unnest(range(1, 8))) * 3600000000 AS t
      FROM pairs WHERE t1 - t0 <= 6 * 3600000000)
WHERE t < t1"""

WIND_GRID_CLIMATE = f"""
SELECT floor(lat)::INT AS cell_lat, floor(lng)::INT AS cell_lng, date_trunc('month', reading_date)::DATE AS month_start,
       count(DISTINCT zone_id) AS zones, count(*) AS readings, avg(avg_wind_speed) AS mean_wind,
       list(avg_wind_speed ORDER BY avg_wind_speed)[(count(*) + 1) // 2] AS median_wind,
       list(avg_wind_speed ORDER BY avg_wind_speed)[(95 * count(*) + 99) // 100] AS p95_wind,
       avg((avg_wind_speed > 10)::INT) AS share_above_10
FROM ({DEDUPLICATED_READINGS}) JOIN sea_zones USING (zone_id) GROUP BY 1, 2, 3"""

APPROX_WIND_PERCENTILES = """
SELECT basin, month_start, readings, speeds[(50 * readings + 99) // 100] AS p50,
       speeds[(90 * readings + 99) // 100] AS p90, speeds[(99 * readings + 99) // 100] AS p99
FROM (
    SELECT coalesce(basin, 'unknown') AS basin, date_trunc('month', reading_date)::DATE AS month_start,
           count(*) AS readings, list(avg_wind_speed ORDER BY avg_wind_speed) AS speeds
    FROM stored_weather LEFT JOIN sea_zones USING (zone_id) GROUP BY 1, 2)"""

# The exact counts that the sketches estimate.
DISTINCT_READINGS = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {start} AS period_start, count(*) AS readings, count(DISTINCT zone_id) AS distinct_zones,
           count(DISTINCT (zone_id, reading_time)) AS distinct_hours
    FROM stored_weather GROUP BY period_start"""
    for grain, start in (
        ("day", "reading_date"),
        ("month", "date_trunc('month', reading_date)::DATE"),
        ("all", "NULL::DATE"),
    )
)

PROVIDER_AGREEMENT = """
WITH entries AS (
    SELECT record_id, provider, avg(speed) AS speed
    FROM (SELECT record_id, unnest(speeds, recursive := true) FROM (SELECT DISTINCT * FROM wind_hours))
    WHERE provider IS NOT NULL AND isfinite(speed) GROUP BY ALL
)
SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS records,
       avg(a.speed - b.speed) AS mean_difference, avg(abs(a.speed - b.speed)) AS mean_abs_difference,
       CASE WHEN min(a.speed) < max(a.speed) AND min(b.speed) < max(b.speed)
            THEN corr(a.speed, b.speed) END AS correlation
FROM entries a JOIN entries b ON a.record_id = b.record_id AND a.provider < b.provider GROUP BY 1, 2"""

FORECAST_ERROR_BY_LEAD = f"""
SELECT ((epoch_us(reading_time) - epoch_us(fetched_at)) // 86400000000)::INT AS lead_days, count(*) AS forecasts,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT *, first_value(fetched_at) OVER newest AS final_at,
           avg_wind_speed - first_value(avg_wind_speed) OVER newest AS error
    FROM ({MESSAGES}) WINDOW newest AS (PARTITION BY zone_id, reading_time ORDER BY fetched_at DESC, record_id DESC))
WHERE fetched_at < final_at AND fetched_at <= reading_time GROUP BY 1"""

PRICE_MONTHLY_BARS = f"""
SELECT series, date_trunc('month', date)::DATE AS month_start, first(price ORDER BY date) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY date) AS close_price,
       avg(price) AS avg_price, (count(*) FILTER (price <= 50))::INT AS low_days,
       (count(*) FILTER (price > 50 AND price <= 100))::INT AS medium_days,
       (count(*) FILTER (price > 100))::INT AS high_days
FROM ({select_daily_prices()}) GROUP BY ALL"""

PRICE_VOLATILITY = f"""
SELECT series, date AS price_date, price, daily_return,
       CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END AS volatility_20,
       price / max(price) OVER (PARTITION BY series ORDER BY date) - 1 AS drawdown
FROM (SELECT *, price / lag(price) OVER (PARTITION BY series ORDER BY date) - 1 AS daily_return
      FROM ({select_daily_prices()}) WHERE price > 0)
WINDOW recent AS (PARTITION BY series ORDER BY date ROWS 19 PRECEDING)"""

PRICE_BENCHMARK_CORRELATION = f"""
WITH days AS (SELECT * FROM ({select_daily_prices()}) WHERE price > 0),
returns AS (
    SELECT s.series, s.price / lag(s.price) OVER own - 1 AS y, b.price / lag(b.price) OVER own - 1 AS x
    FROM days s JOIN days b ON s.date = b.date AND b.series = 'RBRTE' AND s.series <> 'RBRTE'
    WINDOW own AS (PARTITION BY s.series ORDER BY s.date)
)
SELECT series, count(*) AS pairs,
       CASE WHEN max(x) - min(x) > 1e-13 AND max(y) - min(y) > 1e-13 THEN corr(y, x) END AS correlation,
       CASE WHEN max(x) - min(x) > 1e-13 THEN regr_slope(y, x) END AS beta
FROM returns WHERE y IS NOT NULL GROUP BY series HAVING count(*) >= 3"""

DAILY_RATE_MOVES = f"""
SELECT home_code, date AS rate_date, currency_key, rate AS usd_rate, snapshots,
       rate / nullif(eur_rate, 0) AS usd_per_eur,
       lag(date) OVER own AS previous_date, rate / nullif(lag(rate) OVER own, 0) - 1 AS change
FROM ({select_daily_rates()})
JOIN (SELECT home_code, {to_utc_date("time_last_update_utc")} AS date, count(DISTINCT time_last_update_utc) AS snapshots
      FROM stored_rates GROUP BY ALL) USING (home_code, date)
WINDOW own AS (PARTITION BY home_code ORDER BY date)"""

DAILY_RATES_ALL_CURRENCIES = f"""
WITH fields AS (
    SELECT home_code, fetch_id, {try_parse_rfc2822_timestamp("(doc->>'$.time_last_update_utc')")} AS quoted_at,
           {number("(doc->>'$.conversion_rates.USD')")} AS dollars,
           unnest(json_keys(doc, '$.conversion_rates')) AS quote_code,
           unnest(json_extract_string(doc, '$.conversion_rates.*')) AS text
    FROM ({select_json_objects("rate_payloads")})
)
SELECT home_code, quote_code, {to_utc_date("quoted_at")} AS rate_date, fetch_id, rate,
       CASE WHEN dollars > 0 THEN dollars / rate END AS usd_per_quote
FROM (SELECT *, {number("text")} AS rate FROM fields) WHERE quoted_at IS NOT NULL AND rate > 0
QUALIFY row_number() OVER (PARTITION BY home_code, quote_code, rate_date ORDER BY quoted_at DESC, fetch_id DESC) = 1"""
