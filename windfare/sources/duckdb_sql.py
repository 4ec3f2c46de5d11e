"""DuckDB SQL fragments over the input tables, shared by the reference queries used in tests.

They favour readability over speed and use integer arithmetic wherever a result is rounded.
Each input table is expected as a view of the same name.
"""


def number(text: str) -> str:
    """Return SQL that parses a decimal string as a double, or NULL if it is malformed or not finite."""
    pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def to_billionths(value: str) -> str:
    """Return SQL that converts a double's shortest decimal representation to an integer scaled by 10^9."""
    return f"(({value})::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT"


def divide_half_up(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + ({denominator})) // (2 * ({denominator}))))"


def rounded(value: str, scale: int) -> str:
    return f"({divide_half_up(to_billionths(value), str(10 ** (9 - scale)))}::DOUBLE / {10**scale})"


def to_utc_date(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def try_parse_iso_date(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({text} AS DATE) END"


def try_parse_iso_timestamp(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}:[0-9]{2})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMPTZ) END"


def try_parse_rfc2822_timestamp(text: str) -> str:
    pattern = "[A-Za-z]{3}, [0-9]{1,2} [A-Z][a-z]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
    parsed = f"try_strptime(substr({text}, 6), '%d %b %Y %H:%M:%S %z')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def select_json_objects(table: str) -> str:
    """Return a query for payloads whose body is a JSON object, with the parsed body added as ``doc``."""
    return f"""
    SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM {table})
    WHERE json_type(doc) = 'OBJECT'"""


def explode_json_array(table: str, path: str) -> str:
    """Return a query that explodes the JSON array at ``path`` into one row per ``element``, with its ``position``."""
    return f"""
    SELECT * EXCLUDE (items), unnest(items) AS element, generate_subscripts(items, 1)::INT AS position
    FROM (SELECT * EXCLUDE (doc, body), json_extract(doc, '{path}[*]') AS items FROM ({select_json_objects(table)}))"""


def rounded_list_mean(speeds: str) -> str:
    """Return SQL for the mean of a list of doubles, rounded half-up to 2 decimal places."""
    total = f"list_sum(list_transform({speeds}, lambda s: {to_billionths('s')}))"
    return f"CASE WHEN len({speeds}) > 0 THEN {divide_half_up(total, f'len({speeds}) * 10000000')}::DOUBLE / 100 END"


def score(wind: str) -> str:
    return f"CASE WHEN {wind} > 20 THEN 3 WHEN {wind} > 10 THEN 2 ELSE 1 END"


def categorize_price(price: str) -> str:
    return f"CASE WHEN {price} > 100 THEN 'High' WHEN {price} > 50 THEN 'Medium' ELSE 'Low' END"


WIND_ELEMENTS = f"""
SELECT * EXCLUDE (element), element->>'$.time' AS time_text,
       CASE WHEN json_type(element, '$.windSpeed') = 'OBJECT' THEN json_keys(element, '$.windSpeed') END AS providers,
       list_transform(json_extract_string(element, '$.windSpeed.*'), lambda t: {number("t")}) AS speeds
FROM ({explode_json_array("wind_payloads", "$.hours")})"""

WIND_RECORDS = f"""
SELECT *, {try_parse_iso_timestamp("time_text")} AS reading_time, {try_parse_iso_date("left(time_text, 10)")} AS reading_date,
       {rounded_list_mean("numbers")} AS avg_wind_speed
FROM (SELECT *, list_filter(speeds, lambda s: s IS NOT NULL) AS numbers FROM ({WIND_ELEMENTS}))"""

LANDED_WIND = f"SELECT * FROM ({WIND_RECORDS}) WHERE reading_time IS NOT NULL AND avg_wind_speed IS NOT NULL"

PRICE_RECORDS = f"""
SELECT *, {try_parse_iso_date("period_text")} AS price_date, {number("value_text")} AS price
FROM (
    SELECT * EXCLUDE (series, element), series AS asked_for, coalesce(element->>'$.series', series) AS series,
           element->>'$.period' AS period_text, element->>'$.value' AS value_text
    FROM ({explode_json_array("price_payloads", "$.response.data")}))"""

LANDED_PRICES = f"SELECT * FROM ({PRICE_RECORDS}) WHERE price_date IS NOT NULL AND price IS NOT NULL"

RATE_RECORDS = f"""
SELECT *, 1 AS position, 'USD' AS base_code, {number("usd_text")} AS usd_rate, {number("eur_text")} AS eur_rate,
       {try_parse_rfc2822_timestamp("time_text")} AS time_last_update_utc
FROM (
    SELECT *, doc->>'$.time_last_update_utc' AS time_text,
           doc->>'$.conversion_rates.USD' AS usd_text, doc->>'$.conversion_rates.EUR' AS eur_text
    FROM ({select_json_objects("rate_payloads")}) WHERE json_type(doc, '$.conversion_rates') = 'OBJECT')"""

LANDED_RATES = f"""
SELECT * FROM ({RATE_RECORDS})
WHERE usd_rate IS NOT NULL AND eur_rate IS NOT NULL AND time_last_update_utc IS NOT NULL"""

MESSAGE_SPEEDS = f"""
SELECT *, {rounded_list_mean("finite")} AS avg_wind_speed
FROM (SELECT *, list_filter(list_transform(speeds, lambda e: e.speed), lambda s: isfinite(s)) AS finite
      FROM wind_hours)"""

MESSAGES = f"""
SELECT DISTINCT record_id, zone_id, fetched_at, reading_time, avg_wind_speed
FROM ({MESSAGE_SPEEDS}) WHERE reading_time IS NOT NULL AND avg_wind_speed IS NOT NULL"""

DEDUPLICATED_READINGS = """
SELECT * FROM stored_weather QUALIFY row_number() OVER (PARTITION BY zone_id, reading_time ORDER BY weather_key) = 1"""

CALENDAR = "SELECT (DATE '2025-01-01' + n::INT) AS date FROM range(365) AS days(n)"

# Total cost expression. Requires the columns cents, readings, price and rate.
_FUEL = f"coalesce({to_billionths('price')} * {to_billionths('rate')}, 0)"
_CENT = f"{10**16}::HUGEINT"
COST = f"({divide_half_up(f'{_FUEL} * readings + 5 * cents * {_CENT}', f'readings * {_CENT}')}::DOUBLE / 100)"


def select_daily_wind(weather: str = "stored_weather", zone: str = "zone_id,") -> str:
    return f"""
    SELECT *, cents::DOUBLE / (readings * 100) AS wind FROM (
        SELECT {zone} reading_date AS date, count(*) AS readings, min(weather_key) AS weather_key,
               sum(round(avg_wind_speed * 100)::HUGEINT) AS cents
        FROM {weather} GROUP BY ALL)"""


def select_daily_prices(prices: str = "stored_prices") -> str:
    return f"""
    SELECT series, price_date AS date, brent_key, price FROM {prices} WHERE price_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, price_date ORDER BY brent_key) = 1"""


def select_daily_rates(rates: str = "stored_rates") -> str:
    return f"""
    SELECT home_code, date, currency_key, usd_rate AS rate, eur_rate
    FROM (SELECT *, {to_utc_date("time_last_update_utc")} AS date FROM {rates}) WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY home_code, date ORDER BY time_last_update_utc DESC, currency_key DESC) = 1"""


def select_zone_cost_inputs(
    weather: str = "stored_weather",
    prices: str = "stored_prices",
    rates: str = "stored_rates",
) -> str:
    """Return a query with one row per zone and calendar day, left-joined to its wind, price and exchange rate."""
    return f"""
    SELECT * FROM (SELECT zone_id, zone_name, basin, date FROM sea_zones, ({CALENDAR}))
    LEFT JOIN ({select_daily_wind(weather)}) USING (zone_id, date)
    LEFT JOIN (SELECT date, brent_key, price FROM ({select_daily_prices(prices)}) WHERE series = 'RBRTE') USING (date)
    LEFT JOIN (SELECT date, currency_key, rate FROM ({select_daily_rates(rates)}) WHERE home_code = 'TND') USING (date)"""


ZONE_DAYS = f"SELECT *, {COST} AS cost FROM ({select_zone_cost_inputs()}) WHERE readings IS NOT NULL"

FACT_COLUMNS = f"""
coalesce(weather_key, -1) AS weather_key, coalesce(brent_key, -1) AS brent_key,
coalesce(currency_key, -1) AS currency_key, coalesce({COST}, 0) AS total_cost_usd,
coalesce({rounded("price", 2)}, 0) AS brent_cost_usd, {score("wind")} AS weather_impact_score,
{categorize_price("price")} AS fuel_cost_category, coalesce({rounded("rate", 4)}, 1) AS currency_exchange_rate"""
