"""Streaming jobs over fetch payloads: latest rates, run readiness and feed gap detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare import schemas
from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.dates import SECONDS_PER_HOUR, MICROS_PER_SECOND
from windfare.operators.documents import is_successful_fetch
from windfare.operators.feeds import extract_rate_snapshots
from windfare.operators.frames import union_by_name, top_row_per_group
from windfare.operators.intervals import aggregate_period_intervals, find_coverage_gaps
from windfare.schemas import table
from windfare.streaming.job import StreamJob
from windfare.streaming.tables import IntervalTable, epoch_week, zone_bucket

RATE_BOARD = table(
    "rate_board",
    home_code="string",
    fetch_id="bigint",
    usd_rate="double",
    eur_rate="double",
    time_last_update_utc="timestamp",
    snapshots="bigint",
)
MARKET_RUNS = table(
    "market_runs", run_date="date", price_at="timestamp", rates_at="timestamp"
)
READINESS = table(
    "readiness",
    zone_id="bigint",
    run_date="date",
    wind_at="timestamp",
    price_at="timestamp",
    rates_at="timestamp",
    ready_at="timestamp",
)
FEED_ACTIVITY = table(
    "heard",
    zone_id="bigint",
    first_time="timestamp",
    last_time="timestamp",
    fetched_at="timestamp",
)
SILENCES = table(
    "silences", zone_id="bigint", last_heard="timestamp", heard_again="timestamp"
)

_ARRIVAL_COLUMNS = ("wind_at", "price_at", "rates_at")


class RateBoard(StreamJob):
    """Maintains the latest snapshot per currency; stale snapshots never overwrite it. State is one row per currency."""

    inputs = (schemas.RATE_PAYLOADS,)
    output_mode = "complete"
    reads_batch_once = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.board = self.sink(RATE_BOARD, ["home_code"])

    def plan(self, rate_payloads: DataFrame) -> DataFrame:
        order_cols = ["time_last_update_utc", "fetch_id", "usd_rate", "eur_rate"]
        snapshot_count = F.count("*").alias("snapshots")
        return top_row_per_group(
            extract_rate_snapshots(rate_payloads),
            ["home_code"],
            order_cols,
            snapshot_count,
            highest=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.replace(batch_df)

    def result(self) -> DataFrame:
        return self.board.read()


class RunReadiness(StreamJob):
    """Tracks when wind, price and rate data first became available for each zone's daily run.

    Prices and rates are shared by all zones, so their arrival times are stored once per run date, and a
    change to either updates all rows for that date.
    """

    inputs = (schemas.WIND_PAYLOADS, schemas.PRICE_PAYLOADS, schemas.RATE_PAYLOADS)

    def __init__(
        self, spark: SparkSession, folder: str, costing: Costing = DEFAULT_COSTING
    ) -> None:
        super().__init__(spark, folder)
        self.costing = costing
        self.market = self.sink(MARKET_RUNS, ["run_date"])
        self.runs = self.sink(
            READINESS, ["zone_id", "run_date"], epoch_week("run_date")
        )

    def plan(self, wind: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
        succeeded_at = F.when(is_successful_fetch(), F.col("fetched_at"))
        fetches_df = union_by_name(
            [
                wind.select("zone_id", "run_date", succeeded_at.alias("wind_at")),
                prices.filter(F.col("series") == self.costing.series).select(
                    "run_date", succeeded_at.alias("price_at")
                ),
                rates.filter(F.col("home_code") == self.costing.home_code).select(
                    "run_date", succeeded_at.alias("rates_at")
                ),
            ]
        )
        return fetches_df.groupBy("zone_id", "run_date").agg(
            *(F.min(name).alias(name) for name in _ARRIVAL_COLUMNS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.market.upsert(batch_df.filter("zone_id IS NULL"))
        weeks = self.runs.parts_of(batch_df)
        runs_df = self.runs.merged(
            batch_df.filter("zone_id IS NOT NULL").select(
                "zone_id", "run_date", "wind_at"
            ),
            weeks,
        )
        is_ready = (
            F.col("wind_at").isNotNull()
            & F.col("price_at").isNotNull()
            & F.col("rates_at").isNotNull()
        )
        joined_df = runs_df.join(self.market.read(), "run_date", "left")
        self.runs.replace(
            joined_df.withColumn(
                "ready_at", F.when(is_ready, F.greatest(*_ARRIVAL_COLUMNS))
            ),
            weeks,
        )

    def result(self) -> DataFrame:
        return self.runs.read()


class FeedSilences(StreamJob):
    """Detects gaps in each zone's successful wind fetches; a late fetch may shorten or remove a gap.

    One table stores closed gaps, and another stores each zone's first and last successful fetch time. A fetch can
    only split the gap it falls into or extend that time range, so no other history is needed. The open gap after
    a zone's last successful fetch is reported once the overall feed is more than ``limit_hours`` past it.
    """

    inputs = (schemas.WIND_PAYLOADS,)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, limit_hours: int = 36) -> None:
        super().__init__(spark, folder)
        self.limit = limit_hours * SECONDS_PER_HOUR
        self.ended = IntervalTable(
            spark,
            folder,
            SILENCES,
            SILENCES.columns[:2],
            ends=("last_heard", "heard_again"),
        )
        self.heard = self.sink(FEED_ACTIVITY, ["zone_id"], zone_bucket())

    def plan(self, wind_payloads: DataFrame) -> DataFrame:
        return wind_payloads.select(
            "zone_id",
            "fetched_at",
            F.when(is_successful_fetch(), F.col("fetched_at")).alias("heard_at"),
        )

    def reduced(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_period_intervals(
            batch_df, "heard_at", self.limit, F.max("fetched_at").alias("fetched_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.heard.parts_of(batch_df)
        interval_cols = ["zone_id", "first_time", "last_time"]
        activity_df = union_by_name([self.heard.read(partitions), batch_df])
        nearby_gaps_df = self.ended.near(batch_df)
        candidate_gaps_df = nearby_gaps_df.join(batch_df, "zone_id", "left_semi")
        intervals_df = (
            activity_df.select(*interval_cols)
            .dropna()
            .join(batch_df.select("zone_id"), "zone_id", "left_semi")
        )
        # Write the gaps first so that a replayed batch still sees the previous activity bounds.
        self.ended.revise(
            candidate_gaps_df,
            find_coverage_gaps(intervals_df, candidate_gaps_df, self.limit).toDF(
                *SILENCES.columns
            ),
        )
        updated_activity_df = activity_df.groupBy("zone_id").agg(
            F.min("first_time"), F.max("last_time"), F.max("fetched_at")
        )
        self.heard.replace(updated_activity_df.toDF(*FEED_ACTIVITY.columns), partitions)

    def result(self) -> DataFrame:
        activity_df = self.heard.read()
        (latest_fetch_micros,) = activity_df.agg(
            F.max(F.unix_micros("fetched_at"))
        ).first()
        inactive_df = activity_df.filter(
            F.unix_micros("last_time") + self.limit * MICROS_PER_SECOND
            < F.lit(latest_fetch_micros)
        )
        return union_by_name(
            [
                self.ended.read(),
                inactive_df.select("zone_id", F.col("last_time").alias("last_heard")),
            ]
        )
