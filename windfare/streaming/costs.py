"""Incrementally update daily zone costs from the weather, price and rate streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare import schemas
from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.costs import (
    fuel_cost,
    key_or_missing,
    total_cost,
    weather_impact_score,
)
from windfare.functions.dates import timestamp_in_range, utc_date, date_in_ranges
from windfare.functions.numbers import to_hundredths
from windfare.operators.fact import ZONE_DAY_KEY
from windfare.operators.feeds import filter_prices
from windfare.operators.frames import union_by_name
from windfare.schemas import table
from windfare.session import run_concurrently
from windfare.streaming.job import StreamJob
from windfare.streaming.tables import build_idempotent_sums, epoch_week

QUOTES = table(
    "quotes",
    date="date",
    price="struct<brent_key: bigint, price: double>",
    rate="struct<time_last_update_utc: timestamp, currency_key: bigint, usd_rate: double>",
    requoted_in="bigint",
)
LIVE_FACT = table(
    "fact",
    zone_id="bigint",
    date="date",
    readings="bigint",
    brent_key="bigint",
    currency_key="bigint",
    total_cost_usd="double",
    weather_impact_score="int",
    wind_hundredths="double",
    last_batch="bigint",
)

_WIND_COLUMNS = ("readings", "wind_hundredths")


def _build_quote_struct(*fields: str) -> Column:
    return F.when(F.col(fields[0]).isNotNull(), F.struct(*fields))


class LiveCostFact(StreamJob):
    """Maintains costs per zone and observed day, recomputing the days affected by late rows from any feed.

    Each fact row stores the count and sum of its readings, so costs can be recomputed without the raw readings or
    any other state. The quotes table has at most one row per calendar day and is collected and broadcast once per batch.
    """

    inputs = (schemas.STORED_WEATHER, schemas.STORED_PRICES, schemas.STORED_RATES)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: DataFrame,
        costing: Costing = DEFAULT_COSTING,
    ) -> None:
        super().__init__(spark, folder)
        self.zones, self.costing = zones, costing
        self.quotes = self.sink(QUOTES, ["date"])
        self.fact = self.sink(LIVE_FACT, ZONE_DAY_KEY, epoch_week("date"))

    def plan(
        self, weather: DataFrame, prices: DataFrame, rates: DataFrame
    ) -> DataFrame:
        costing = self.costing
        wind_df = weather.filter(date_in_ranges("reading_date", [costing.span])).select(
            "zone_id",
            F.col("reading_date").alias("date"),
            F.lit(1).cast("bigint").alias("readings"),
            to_hundredths("avg_wind_speed").alias("wind_hundredths"),
        )
        price_df = filter_prices(prices, costing.series, costing.span).select(
            F.col("price_date").alias("date"), "brent_key", "price"
        )
        rate_filter = (F.col("home_code") == costing.home_code) & timestamp_in_range(
            "time_last_update_utc", costing.span
        )
        rate_df = rates.filter(rate_filter).select(
            utc_date("time_last_update_utc").alias("date"),
            "time_last_update_utc",
            "currency_key",
            "usd_rate",
        )
        return union_by_name([wind_df, price_df, rate_df])

    def reduced(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate all three feeds in one pass. Only wind rows have a zone, and only rate rows have a timestamp."""
        return batch_df.groupBy(*ZONE_DAY_KEY, "time_last_update_utc").agg(
            F.sum("readings").alias("readings"),
            F.sum("wind_hundredths").alias("wind_hundredths"),
            F.min("brent_key").alias("brent_key"),
            F.min_by("price", "brent_key").alias("price"),
            F.max("currency_key").alias("currency_key"),
            F.max_by("usd_rate", "currency_key").alias("usd_rate"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_arrow = self._days(batch_df, batch_id).toArrow()
        quotes_df = self.spark.createDataFrame(quotes_arrow)
        stale_weeks = sorted(set(quotes_arrow["stale_week"].drop_null().to_pylist()))

        def recompute_costs() -> None:
            sums = build_idempotent_sums(batch_id, *_WIND_COLUMNS)
            wind_df = batch_df.join(self.zones, "zone_id", "left_semi").select(
                *ZONE_DAY_KEY, *_WIND_COLUMNS
            )
            combined_df = union_by_name([self.fact.read(stale_weeks), wind_df])
            self.fact.replace_combined(
                combined_df,
                stale_weeks,
                lambda grouped: self._costed(grouped.agg(*sums), quotes_df),
            )

        def update_quotes() -> None:
            if batch_id in quotes_arrow["requoted_in"].to_pylist():
                self.quotes.replace(quotes_df)

        run_concurrently(self.spark, recompute_costs, update_quotes)

    def _days(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each day's selected quotes, the last batch that changed them, and its week if costs are stale.

        Selects the first stored price and the latest rate, using each struct's leading fields as the sort key.
        Duplicate quotes from refetched history have no effect. A replayed batch identifies its own changes by
        ``requoted_in``, so it does not matter which of the two tables was written before an interruption.
        """
        existing_df = self.quotes.read().withColumns(
            {"held": F.struct("price", "rate")}
        )
        incoming_df = batch_df.select(
            *ZONE_DAY_KEY,
            _build_quote_struct("brent_key", "price").alias("price"),
            _build_quote_struct(
                "time_last_update_utc", "currency_key", "usd_rate"
            ).alias("rate"),
        )
        max_exprs = (
            F.max(name).alias(name)
            for name in ("rate", "held", "requoted_in", "zone_id")
        )
        daily_df = (
            union_by_name([existing_df, incoming_df])
            .groupBy("date")
            .agg(F.min("price").alias("price"), *max_exprs)
        )
        is_unchanged = F.expr("price <=> held.price AND rate <=> held.rate")
        requoted_in = F.when(is_unchanged, F.col("requoted_in")).otherwise(batch_id)
        stale_week = F.when(
            (requoted_in == batch_id) | F.isnotnull("zone_id"), epoch_week("date")
        )
        return daily_df.select(
            "date",
            "price",
            "rate",
            requoted_in.alias("requoted_in"),
            stale_week.alias("stale_week"),
        )

    def _costed(self, daily_wind_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
        price = F.col("price")
        rate = F.col("rate")
        wind = F.col("wind_hundredths") / (F.col("readings") * 100.0)
        flat_quotes_df = quotes_df.select(
            "date", "price.*", "rate.currency_key", F.col("rate.usd_rate").alias("rate")
        )
        return daily_wind_df.join(
            F.broadcast(flat_quotes_df.withColumn("fuel", fuel_cost(price, rate))),
            "date",
            "left",
        ).withColumns(
            {
                "brent_key": key_or_missing(F.col("brent_key")),
                "currency_key": key_or_missing(F.col("currency_key")),
                "total_cost_usd": total_cost(
                    price, rate, wind, self.costing, F.col("fuel")
                ),
                "weather_impact_score": weather_impact_score(wind, self.costing),
            }
        )

    def result(self) -> DataFrame:
        return self.fact.read().drop("wind_hundredths", "last_batch")
