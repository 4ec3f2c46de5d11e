"""Cost reports over the days on which a listed zone has readings.

Most take ``daily_costs`` from ``operators.fact.compute_observed_costs``. It has at most one row per zone
and calendar day, which bounds every window here. Months and quarters are numbers, so a report covers one year.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing, DateRange
from windfare.functions.costs import (
    FUEL_CATEGORIES,
    fuel_cost_category,
    weather_impact_score,
)
from windfare.functions.dates import month_start, utc_date, weekday_name, weekend_flag
from windfare.functions.numbers import exact_mean, exact_sum, to_hundredths
from windfare.operators import fact
from windfare.operators.calendar import explode_days
from windfare.operators.dimensions import StarDimensions
from windfare.operators.frames import top_row_per_group
from windfare.operators.skew import salted_join
from windfare.operators.zones import CELL_KEY, basin_or_unknown, get_zone_cells
from windfare.session import checkpoint_dataframe


def _has_fuel() -> Column:
    return F.col("price").isNotNull() & F.col("rate").isNotNull()


def _month() -> Column:
    return F.month("date").alias("month")


def _zone_date_window() -> WindowSpec:
    return Window.partitionBy("zone_id").orderBy(F.unix_date("date"))


def calendar_rollup(daily_costs: DataFrame) -> DataFrame:
    """Roll up costs by basin, quarter and month; ``level`` is the number of columns a row is grouped by."""
    zone_months = daily_costs.groupBy(
        basin_or_unknown().alias("basin"),
        F.quarter("date").alias("quarter"),
        _month(),
        "zone_id",
    ).agg(
        F.count("*").alias("days"),
        F.sum(to_hundredths("cost")).alias("cents"),
        F.max("cost").alias("highest"),
    )
    totals = zone_months.rollup("basin", "quarter", "month").agg(
        (3 - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("days").alias("zone_days"),
        F.count_distinct("zone_id").alias("zones"),
        (F.sum("cents") / 100).alias("total_cost"),
        (F.sum("cents") / (F.sum("days") * 100.0)).alias("avg_cost"),
        F.max("highest").alias("max_cost"),
    )
    return totals.select(
        "level", *(column for column in totals.columns if column != "level")
    )


def summarize_by_weekday(daily_costs: DataFrame) -> DataFrame:
    """Compute mean costs per quarter and weekday, over all days and over those with a fuel cost."""
    return daily_costs.groupBy(
        F.quarter("date").alias("quarter"),
        weekday_name("date").alias("day_of_week"),
        weekend_flag("date").alias("is_weekend"),
    ).agg(
        F.count("*").alias("zone_days"),
        F.count_if(_has_fuel()).alias("fuel_days"),
        exact_mean("cost").alias("avg_cost"),
        F.avg("wind").alias("avg_wind"),
        exact_mean(F.when(_has_fuel(), F.col("cost"))).alias("avg_fuel_day_cost"),
    )


def band_matrix(
    daily_costs: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Count days and sum costs per month and weather impact score, pivoted by fuel category."""
    category = fuel_cost_category(F.col("price"), costing)
    conditions = {name.lower(): category == name for name in FUEL_CATEGORIES}
    day_counts = (
        F.count_if(cond).alias(f"{name}_days") for name, cond in conditions.items()
    )
    cost_sums = (
        exact_sum(F.when(cond, F.col("cost")).otherwise(0.0)).alias(f"{name}_cost")
        for name, cond in conditions.items()
    )
    score = weather_impact_score(F.col("wind"), costing).alias("weather_impact_score")
    return daily_costs.groupBy(_month(), score).agg(*day_counts, *cost_sums)


def top_days_by_cost(
    daily_costs: DataFrame,
    zones: DataFrame,
    top_n: int = 5,
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Return each zone's most expensive days. Zone names are joined after ranking to keep the window input narrow."""
    rank = F.row_number().over(
        Window.partitionBy("zone_id").orderBy(F.desc("cost"), "date")
    )
    top_days = daily_costs.select(
        "zone_id", "date", "cost", "wind", rank.alias("cost_rank")
    ).filter(F.col("cost_rank") <= top_n)
    return top_days.join(zones.select("zone_id", "zone_name"), "zone_id").select(
        "zone_id",
        "cost_rank",
        "zone_name",
        "date",
        "cost",
        (F.col("wind") * costing.wind_factor).alias("wind_cost"),
    )


def moving_averages(
    daily_costs: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute moving averages over calendar days, skipping days without wind readings, and the running total."""
    cents = F.sum(to_hundredths("cost"))
    rolling_columns = []
    for window_size in window_sizes:
        window = _zone_date_window().rangeBetween(1 - window_size, 0)
        day_count = F.count("*").over(window)
        rolling_columns += [
            (cents.over(window) / (day_count * 100)).alias(f"avg_{window_size}d"),
            day_count.cast("int").alias(f"days_{window_size}d"),
        ]
    running_total = (
        cents.over(_zone_date_window().rowsBetween(Window.unboundedPreceding, 0)) / 100
    )
    return daily_costs.select(
        "zone_id", "date", "cost", *rolling_columns, running_total.alias("year_to_date")
    )


def change_breakdown(
    daily_costs: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Decompose the month-over-month change in each zone's typical cost into price, rate and wind effects."""
    drivers = ("price", "rate", "wind")
    monthly = (
        daily_costs.filter(_has_fuel())
        .groupBy("zone_id", month_start("date").alias("date"))
        .agg(*(F.avg(driver).alias(driver) for driver in drivers))
    )
    with_previous = monthly.withColumn(
        "before", F.lag(F.struct("date", *drivers)).over(_zone_date_window())
    )
    price, rate, wind = map(F.col, drivers)
    return with_previous.filter(F.add_months("before.date", 1) == F.col("date")).select(
        "zone_id",
        _month(),
        (price * rate + costing.wind_factor * wind).alias("typical_cost"),
        ((price - F.col("before.price")) * F.col("before.rate")).alias("price_effect"),
        (price * (rate - F.col("before.rate"))).alias("rate_effect"),
        (costing.wind_factor * (wind - F.col("before.wind"))).alias("wind_effect"),
    )


def _forward_fill_quotes(
    quotes: DataFrame, source_column: str, value_column: str, span: DateRange
) -> DataFrame:
    """Forward-fill one source's daily quotes and add their age, returning at most one row per day in ``span``."""
    next_quote_date = F.lead("date", 1, span.last + timedelta(days=1)).over(
        Window.partitionBy(source_column).orderBy("date")
    )
    intervals = quotes.filter(F.col("date") <= span.last).select(
        value_column,
        F.col("date").alias("quoted"),
        F.date_sub(next_quote_date, 1).alias("last"),
    )
    dates = F.sequence(F.greatest("quoted", F.lit(span.first)), "last")
    return (
        intervals.filter(F.col("last") >= span.first)
        .withColumn("date", F.explode(dates))
        .select(
            "date",
            value_column,
            F.date_diff("date", "quoted").alias(f"{value_column}_age_days"),
        )
    )


def with_forward_filled_quotes(
    zones: DataFrame, star: StarDimensions, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Compute costs from forward-filled prices and rates, so weekends and outages still have a fuel cost.

    The as-of lookup is resolved once per calendar day, which reduces it to a plain broadcast join.
    """
    prices = fact.get_first_stored_prices(
        star.prices.filter(F.col("series") == costing.series)
    )
    rates = fact.get_closing_rates(
        star.rates.filter(F.col("home_code") == costing.home_code)
    )
    return (
        fact.get_observed_days(zones, star.weather, costing)
        .join(
            F.broadcast(_forward_fill_quotes(prices, "series", "price", costing.span)),
            "date",
            "left",
        )
        .join(
            F.broadcast(_forward_fill_quotes(rates, "home_code", "rate", costing.span)),
            "date",
            "left",
        )
        .withColumn("cost", fact.day_cost(costing))
        .select(
            *fact.ZONE_DAY_KEY,
            "price",
            "price_age_days",
            "rate",
            "rate_age_days",
            "cost",
        )
    )


def with_zone_settings(
    zones: DataFrame, star: StarDimensions, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Compute costs from each zone's own price series and currency, defaulting to those in ``costing``.

    Most zones use the defaults and share the same join keys each day, so the joins salt those skewed keys.
    """
    zone_settings = zones.fillna(
        {"series": costing.series, "home_code": costing.home_code}
    )
    prices = fact.get_first_stored_prices(
        star.prices.filter(F.col("price_date").between(*costing.span))
    )
    rates = fact.get_closing_rates(
        star.rates.filter(utc_date("time_last_update_utc").between(*costing.span))
    )
    zone_days = checkpoint_dataframe(
        fact.get_observed_days(
            zone_settings.select("zone_id", "series", "home_code"),
            star.weather,
            costing,
        )
    )
    with_prices = salted_join(zone_days, prices, ["series", "date"], "zone_id", "left")
    with_rates = salted_join(
        with_prices, rates, ["home_code", "date"], "zone_id", "left", like=zone_days
    )
    return with_rates.select(
        *fact.ZONE_DAY_KEY,
        "series",
        "home_code",
        "price",
        "rate",
        fact.day_cost(costing).alias("cost"),
    )


def with_neighbour_wind(
    zones: DataFrame, star: StarDimensions, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Estimate costs for zone-days without readings from the mean wind of zones in the same and 8 adjacent cells.

    Zones are pre-aggregated per cell and day to avoid a zone-level self-join. Longitudes wrap around.
    Days on which no neighbour has readings either cannot be estimated and are omitted.
    """
    cells = get_zone_cells(zones).withColumn("cell_lng", F.pmod("cell_lng", F.lit(360)))
    observed = fact.get_observed_days(cells, star.weather, costing)
    cell_days = observed.groupBy(*CELL_KEY, "date").agg(
        F.count("*").alias("neighbours"), F.sum("wind").alias("winds")
    )
    neighbour_cells = F.array(
        *(
            F.struct(
                (F.col("cell_lat") + lat_offset).alias("cell_lat"),
                F.pmod(F.col("cell_lng") + lng_offset, F.lit(360)).alias("cell_lng"),
            )
            for lat_offset, lng_offset in product((-1, 0, 1), repeat=2)
        )
    )
    neighbour_wind = (
        cell_days.select(F.inline(neighbour_cells), "date", "neighbours", "winds")
        .groupBy(*CELL_KEY, "date")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            (F.sum("winds") / F.sum("neighbours")).alias("wind"),
        )
    )
    zone_days = cells.withColumn("date", explode_days(costing.span))
    unobserved = zone_days.join(
        fact.get_calendar_wind(star.weather, costing), fact.ZONE_DAY_KEY, "left_anti"
    )
    estimated = fact.with_quotes(
        unobserved.join(neighbour_wind, [*CELL_KEY, "date"]), star, costing
    )
    cost = F.coalesce(
        F.col("price") * F.col("rate"), F.lit(0.0)
    ) + costing.wind_factor * F.col("wind")
    return estimated.select(
        *fact.ZONE_DAY_KEY,
        "neighbours",
        F.col("wind").alias("estimated_wind"),
        cost.alias("estimated_cost"),
    )


def compute_scenario_costs(
    zones: DataFrame,
    star: StarDimensions,
    price_changes: Sequence[int] = (-20, 0, 20),
    wind_factors: Sequence[int] = (4, 5, 6),
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Compute monthly costs for each combination of percentage price change and wind factor.

    Unrounded cost is linear in wind, so zones are pre-aggregated per date before the scenarios fan out.
    """
    daily_totals = (
        fact.get_observed_days(zones, star.weather, costing)
        .groupBy("date")
        .agg(F.count("*").alias("zones"), F.sum("wind").alias("wind"))
    )
    scenarios = F.array(
        *(
            F.struct(
                F.lit(change).alias("price_change_pct"),
                F.lit(factor).alias("wind_factor"),
            )
            for change, factor in product(price_changes, wind_factors)
        )
    )
    price_pct = 100 + F.col("price_change_pct")
    fuel_cost = F.coalesce(F.col("price") * price_pct / 100 * F.col("rate"), F.lit(0.0))
    is_high_price = F.coalesce(
        F.col("price").try_cast("decimal(30,17)") * price_pct.cast("decimal(6,0)")
        > F.lit(costing.high_price * 100),
        F.col("price") * price_pct > costing.high_price * 100,
    )
    return (
        fact.with_quotes(daily_totals, star, costing)
        .select("*", F.inline(scenarios))
        .groupBy("price_change_pct", "wind_factor", _month())
        .agg(
            F.sum("zones").alias("zone_days"),
            F.sum(
                F.col("wind_factor") * F.col("wind") + F.col("zones") * fuel_cost
            ).alias("total_cost"),
            F.sum(F.when(is_high_price, F.col("zones")).otherwise(0)).alias(
                "high_days"
            ),
        )
    )


def find_cheapest_windows(daily_costs: DataFrame, window_size: int = 3) -> DataFrame:
    """Find the cheapest window of consecutive days with complete cost inputs, per zone and start month."""
    forward_window = _zone_date_window().rangeBetween(0, window_size - 1)
    candidates = daily_costs.filter(_has_fuel()).select(
        "zone_id",
        _month(),
        F.col("date").alias("start_date"),
        (F.sum(to_hundredths("cost")).over(forward_window) / 100).alias("window_cost"),
        F.count("*").over(forward_window).alias("days"),
    )
    cheapest = top_row_per_group(
        candidates.filter(F.col("days") == window_size),
        ["zone_id", "month"],
        ["window_cost", "start_date"],
        F.count("*").cast("int").alias("windows"),
        highest=False,
    )
    return cheapest.select("zone_id", "month", "start_date", "window_cost", "windows")
