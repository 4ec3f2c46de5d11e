"""Finalize each zone's daily wind aggregates and publish them exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import median
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windfare import schemas
from windfare.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    date_to_epoch_seconds,
    periods_since_epoch,
)
from windfare.operators.frames import union_by_name
from windfare.schemas import table
from windfare.session import checkpoint_dataframe, map_concurrently
from windfare.sources.files import create_literal_df
from windfare.sources.store import ParquetStore
from windfare.streaming.job import StreamJob
from windfare.streaming.tables import BatchFolders, DeduplicatedTable
from windfare.streaming.wind import (
    MESSAGES,
    WIND_DAYS,
    ZONE_UTC_DAY_KEY,
    get_messages_with_utc_date,
    build_daily_wind_aggregates,
)

COUNTED_IDS = table(
    "counted_ids", dated_by="utc_date", record_id="bigint", utc_date="date"
)
FETCH_DAYS = table(
    "fetch_days", day="bigint", messages="bigint", latest="bigint", clock="bigint"
)

_MIN_EPOCH_MICROS = -(2**63)


class FetchDay(NamedTuple):
    """Daily fetch statistics: UTC epoch day, message count and latest fetch time in epoch microseconds."""

    day: int
    messages: int
    latest: int


@dataclass(frozen=True)
class FeedClock:
    """Estimates a feed's progress in fetch time, ignoring outliers with incorrect timestamps.

    A day is *active* once its message count reaches ``quorum`` times the daily median. It is confirmed if another
    active day precedes it by at most ``max_jump_days``, so advancing after a long outage takes two active days.
    """

    quorum: float = 0.25
    max_jump_days: int = 14

    def time(self, days: Sequence[FetchDay]) -> int | None:
        """Return the latest fetch time of the last confirmed day, or None if there is none."""
        min_messages = self.quorum * median(day.messages for day in days) if days else 0
        active_days = sorted(day for day in days if day.messages >= min_messages)
        confirmed_days = (
            day
            for previous, day in pairwise(active_days)
            if day.day - previous.day <= self.max_jump_days
        )
        return max((day.latest for day in confirmed_days), default=None)

    def recent(self, days: Sequence[FetchDay], feed_time: int) -> list[FetchDay]:
        """Return the days to retain for future clock updates."""
        return [
            day
            for day in days
            if day.day
            >= feed_time // (SECONDS_PER_DAY * MICROS_PER_SECOND)
            - 2 * self.max_jump_days
        ]


class ClosingDays(StreamJob):
    """Publishes final aggregates once per zone and day, when the feed's ``clock`` is ``wait_hours`` past the day's end.

    Days close only after the backlog is drained, so the output is independent of batch size and file order.
    Messages fetched after their day's cutoff, or arriving after that day is closed, go to ``late_messages``;
    a watermark would drop them silently. Messages timestamped ahead of the clock do not close any days and
    stay in ``early_messages`` until the feed catches up. Redelivered messages are discarded.

    Only messages for open days are buffered, and Spark keeps no state: messages for a closed day are deduplicated
    against that day's stored IDs. ``batch-N`` directories older than the latest in ``open_messages`` can be deleted.
    """

    inputs = (schemas.WIND_HOURS,)
    output_mode = "append"
    reads_batch_once = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait_hours: int = 48,
        clock: FeedClock = FeedClock(),
    ) -> None:
        super().__init__(spark, folder)
        self.closes_at = (
            date_to_epoch_seconds("utc_date")
            + SECONDS_PER_DAY
            + wait_hours * SECONDS_PER_HOUR
        ) * MICROS_PER_SECOND
        self.clock, self.has_caught_up = clock, False
        self.arrived = BatchFolders(spark, f"{folder}/arrived_messages", MESSAGES)
        self.held = BatchFolders(spark, f"{folder}/open_messages", MESSAGES)
        self.fetch_days = BatchFolders(spark, f"{folder}/{FETCH_DAYS.name}", FETCH_DAYS)
        store = ParquetStore(spark, folder)
        self.closed = DeduplicatedTable(
            store, WIND_DAYS.named("closed_days"), ZONE_UTC_DAY_KEY
        )
        self.counted = DeduplicatedTable(store, COUNTED_IDS, ["record_id"])
        self.late = DeduplicatedTable(
            store, MESSAGES.named("late_messages"), ["record_id"]
        )

    def plan(self, wind_hours: DataFrame) -> DataFrame:
        return get_messages_with_utc_date(wind_hours)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrived.write(batch_df, batch_id)
        if self.has_caught_up:
            self._close_days()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Block until the backlog is processed and finalized. With ``every``, finalize after each later batch too."""
        self.has_caught_up = False
        backlog_query = super().start(*streams)
        backlog_query.awaitTermination()
        self._close_days()
        self.has_caught_up = True
        return super().start(*streams, every=every) if every else backlog_query

    def result(self) -> DataFrame:
        return self.closed.read()

    def late_messages(self) -> DataFrame:
        return self.late.read()

    def open_messages(self) -> DataFrame:
        """Return the messages still buffered after the last finalization."""
        return self.held.read(self.held.committed()[-1:])

    def early_messages(self) -> DataFrame:
        """Return the open messages whose fetch timestamp is ahead of the feed clock."""
        return self.open_messages().filter(
            F.unix_micros("fetched_at") > self._time_at(self.held.committed()[-1:])
        )

    def _close_days(self) -> None:
        """Finalize due days. An interrupted run may have published some, so replay it first with the same batches."""
        last_finalized_id = max(self.held.committed(), default=-1)
        for batch_id in sorted(
            {
                *self.fetch_days.committed(last_finalized_id),
                *self.arrived.committed(last_finalized_id)[-1:],
            }
        ):
            self._close_through(batch_id)

    def _close_through(self, batch_id: int) -> None:
        """Finalize through ``batch_id``. Writing ``fetch_days`` marks the start; writing the open messages commits."""
        previous_ids = self.held.committed()[-1:]
        buffered_df = self.held.read(previous_ids)
        previous_time = self._time_at(previous_ids)
        pending_ids = [
            arrived_id
            for arrived_id in self.arrived.committed(max(previous_ids, default=-1))
            if arrived_id <= batch_id
        ]
        messages_df = checkpoint_dataframe(
            buffered_df.union(self.arrived.read(pending_ids)).distinct()
        )
        is_late = self.closes_at <= F.greatest(
            F.unix_micros("fetched_at"), F.lit(previous_time)
        )
        on_time_df = messages_df.filter(~is_late)

        fetch_counts = _update_fetch_counts(
            self.fetch_days.read(previous_ids), added=on_time_df, taken=buffered_df
        )
        feed_time = max(
            previous_time, self.clock.time(fetch_counts) or _MIN_EPOCH_MICROS
        )
        fetch_day_rows = [
            (*day, feed_time) for day in self.clock.recent(fetch_counts, feed_time)
        ]
        self.fetch_days.write(
            create_literal_df(self.spark, FETCH_DAYS, fetch_day_rows), batch_id
        )

        due_df = on_time_df.filter(self.closes_at <= feed_time)
        writes = [
            (self.late, self.counted.unseen(messages_df.filter(is_late))),
            (self.counted, due_df),
            (
                self.closed,
                due_df.groupBy(*ZONE_UTC_DAY_KEY).agg(*build_daily_wind_aggregates()),
            ),
        ]
        map_concurrently(self.spark, lambda args: DeduplicatedTable.add(*args), writes)
        self.held.write(on_time_df.filter(self.closes_at > feed_time), batch_id)

    def _time_at(self, batch_ids: Sequence[int]) -> int:
        return max(
            (row.clock for row in self.fetch_days.read(batch_ids).take(1)),
            default=_MIN_EPOCH_MICROS,
        )


def _update_fetch_counts(
    counts_df: DataFrame, added: DataFrame, taken: DataFrame
) -> list[FetchDay]:
    """Return the daily message counts plus ``added`` and minus ``taken``. Collects one row per calendar day."""
    day = periods_since_epoch("fetched_at", SECONDS_PER_DAY).alias("day")
    latest = F.unix_micros("fetched_at").alias("latest")
    deltas = (
        df.select(day, F.lit(sign).alias("messages"), latest)
        for df, sign in ((added, 1), (taken, -1))
    )
    totals_df = (
        union_by_name([counts_df, *deltas])
        .groupBy("day")
        .agg(F.sum("messages"), F.max("latest"))
    )
    return [FetchDay(*row) for row in totals_df.collect()]
