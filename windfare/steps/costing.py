"""Steps that derive the fact table's columns from dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING
from windfare.functions import costs
from windfare.operators import fact
from windfare.operators.calendar import build_calendar
from windfare.plans.loads import run_transformation
from windfare.session import new_scratch_dir
from windfare.sources.landing import TableLanding
from windfare.sources.store import ParquetStore
from windfare.sources.tables import Tables


def _days(spark: SparkSession) -> DataFrame:
    return fact.get_calendar_days(
        build_calendar(spark, DEFAULT_COSTING.span), DEFAULT_COSTING
    )


def _select_fact_with_inputs(
    spark: SparkSession, data_dir: str, input_cols: list[str], *output_cols: str
) -> DataFrame:
    """Select columns of the zone fact table, preceded by the unrounded inputs they are derived from."""
    tables = Tables(spark, data_dir)
    df = fact.build_zone_fact_inputs(
        build_calendar(spark, DEFAULT_COSTING.span), tables.zones, tables.star
    )
    return df.select(
        *fact.ZONE_DAY_KEY, *input_cols, *fact.fact_columns(DEFAULT_COSTING)
    ).select(*fact.ZONE_DAY_KEY, *input_cols, *output_cols)


def daily_wind_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded mean wind speed per zone and day."""
    return fact.aggregate_daily_wind(Tables(spark, data_dir).weather).select(
        *fact.ZONE_DAY_KEY, "wind"
    )


def daily_weather_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather key for each zone and day, taken from the first stored reading."""
    return fact.aggregate_daily_wind(Tables(spark, data_dir).weather).select(
        *fact.ZONE_DAY_KEY, "weather_key"
    )


def daily_rate_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate snapshot per currency and day."""
    return fact.get_closing_rates(Tables(spark, data_dir).rates).select(
        "home_code", "date", "currency_key", "rate"
    )


def join_calendar_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each calendar day to its wind speed, pooled across all zones."""
    return fact.with_pooled_wind(
        _days(spark), Tables(spark, data_dir).weather, DEFAULT_COSTING
    )


def join_calendar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each calendar day to all prices stored for that date."""
    return fact.join_all_prices(
        _days(spark), Tables(spark, data_dir).prices, DEFAULT_COSTING
    )


def join_calendar_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each calendar day to its exchange rate, without forward-filling gaps."""
    return fact.with_rate(_days(spark), Tables(spark, data_dir).rates, DEFAULT_COSTING)


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored price alongside the rounded value used in the fact table."""
    rounded = costs.brent_cost(F.col("price")).alias("rounded")
    return Tables(spark, data_dir).prices.select("brent_key", "price", rounded)


def default_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys per zone and day, defaulting to -1 where no dimension row matches."""
    return _select_fact_with_inputs(
        spark, data_dir, [], "weather_key", "brent_key", "currency_key"
    )


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cost per zone and day alongside its wind, price and rate inputs."""
    return _select_fact_with_inputs(
        spark, data_dir, ["wind", "price", "rate"], "total_cost_usd"
    )


def brent_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per zone and day rounded to the cent, defaulting to 0 if missing."""
    return _select_fact_with_inputs(spark, data_dir, ["price"], "brent_cost_usd")


def weather_impact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather impact score per zone and day alongside the wind speed."""
    return _select_fact_with_inputs(spark, data_dir, ["wind"], "weather_impact_score")


def fuel_cost_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel cost category per zone and day alongside the price."""
    return _select_fact_with_inputs(spark, data_dir, ["price"], "fuel_cost_category")


def exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate per zone and day to 4 decimal places, defaulting to 1 if missing."""
    return _select_fact_with_inputs(spark, data_dir, ["rate"], "currency_exchange_rate")


def fact_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pooled fact table from the landed feeds only, by running the transformation on an empty store."""
    return run_transformation(
        TableLanding(spark, data_dir),
        ParquetStore(spark, new_scratch_dir(spark, "store")),
    )
