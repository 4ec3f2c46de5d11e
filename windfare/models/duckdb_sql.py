"""DuckDB reference queries used to test the models that have exact results."""

from windfare.sources.duckdb_sql import select_daily_prices, select_daily_wind

STORM_SYSTEMS = f"""
WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY date, cell_lat, cell_lng) AS id
    FROM (SELECT DISTINCT date, floor(lat)::INT AS cell_lat, floor(lng)::INT AS cell_lng
          FROM ({select_daily_wind()}) JOIN sea_zones USING (zone_id) WHERE cents > 2000 * readings)
),
touching AS (
    SELECT a.id AS a, b.id AS b FROM cells a, cells b
    WHERE abs(a.date - b.date) <= 1 AND abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lng - b.cell_lng) <= 1
),
reached(id, origin) AS (
    SELECT id, id FROM cells UNION SELECT b, origin FROM reached JOIN touching ON a = id WHERE origin < b
),
members AS (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
SELECT c.date, c.cell_lat, c.cell_lng, o.date AS origin_date, o.cell_lat AS origin_lat, o.cell_lng AS origin_lng,
       count(*) OVER (PARTITION BY origin) AS storm_size
FROM members JOIN cells c USING (id) JOIN cells o ON o.id = origin"""

_CALIBRATION_CTES = ", ".join(
    f"""
    levels_{n} AS MATERIALIZED (
        SELECT record_id, avg(speed - shift) AS level FROM entries JOIN offsets_{n - 1} USING (provider) GROUP BY ALL),
    offsets_{n} AS MATERIALIZED (
        SELECT provider, avg(speed - level) AS shift FROM entries JOIN levels_{n} USING (record_id) GROUP BY ALL)"""
    for n in range(1, 11)
)

CALIBRATE_PROVIDERS = f"""
WITH entries AS MATERIALIZED (
    SELECT * FROM (SELECT record_id, unnest(speeds, recursive := true) FROM (SELECT DISTINCT * FROM wind_hours))
    WHERE provider IS NOT NULL AND isfinite(speed) QUALIFY count(*) OVER (PARTITION BY record_id) >= 2
),
offsets_0 AS (SELECT DISTINCT provider, 0.0::DOUBLE AS shift FROM entries), {_CALIBRATION_CTES}
SELECT provider, count(*) AS entries, min(shift) AS provider_offset,
       sqrt(avg((speed - level - shift) ^ 2)) AS residual_rmse
FROM entries JOIN levels_10 USING (record_id) JOIN offsets_10 USING (provider) GROUP BY provider"""

SMOOTH_PRICES = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY date) AS step FROM ({select_daily_prices()})
),
walk(series, step, level, trend) AS (
    SELECT series, step, price, 0.0::DOUBLE FROM days WHERE step = 1
    UNION ALL
    SELECT d.series, d.step, 0.3 * price + 0.7 * (level + trend),
           0.1 * (0.3 * price + 0.7 * (level + trend) - level) + 0.9 * trend
    FROM walk w JOIN days d ON d.series = w.series AND d.step = w.step + 1
)
SELECT series, date AS price_date, price, level, level + trend AS next_price FROM days JOIN walk USING (series, step)"""
