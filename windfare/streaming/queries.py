"""Entry points that run each streaming job on a directory of input tables until it has caught up.

``folder`` stores a job's checkpoint and tables. Rerunning with the same folder resumes from the
checkpoint and processes only new files; omitting it starts the job in a new shared scratch
directory. To run a job continuously, instantiate it and call ``start`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windfare.session import new_scratch_dir
from windfare.sources.tables import Tables
from windfare.streaming.closing import ClosingDays
from windfare.streaming.costs import LiveCostFact
from windfare.streaming.fetches import FeedSilences, RateBoard, RunReadiness
from windfare.streaming.job import StreamJob
from windfare.streaming.wind import (
    BandChanges,
    BasinWindows,
    DailyWind,
    GaleEpisodes,
    WindIngest,
)


def _run_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    job_cls: type[StreamJob],
    **job_kwargs,
) -> DataFrame:
    streams = map(Tables(spark, data_dir).stream, job_cls.inputs)
    return job_cls(
        spark, folder or new_scratch_dir(spark, "stream"), **job_kwargs
    ).catch_up(*streams)


def stream_wind_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest wind documents incrementally and deduplicate their readings."""
    return _run_until_caught_up(spark, data_dir, folder, WindIngest)


def stream_cost_fact(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update daily zone costs as wind, prices and rates arrive in any order."""
    return _run_until_caught_up(
        spark, data_dir, folder, LiveCostFact, zones=Tables(spark, data_dir).zones
    )


def stream_daily_wind(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate daily wind per zone, handling duplicate, late and out-of-order messages."""
    return _run_until_caught_up(spark, data_dir, folder, DailyWind)


def stream_basin_wind_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate wind per basin over sliding six-hour windows."""
    return _run_until_caught_up(
        spark, data_dir, folder, BasinWindows, zones=Tables(spark, data_dir).zones
    )


def stream_latest_rates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the latest USD and EUR rates for each currency."""
    return _run_until_caught_up(spark, data_dir, folder, RateBoard)


def stream_gale_episodes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group each zone's severe readings into episodes as they arrive."""
    return _run_until_caught_up(spark, data_dir, folder, GaleEpisodes)


def stream_forecast_band_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert whenever a newer forecast changes an hour's impact band."""
    return _run_until_caught_up(spark, data_dir, folder, BandChanges)


def stream_run_readiness(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report when all three fetches have succeeded for each zone's daily run."""
    return _run_until_caught_up(spark, data_dir, folder, RunReadiness)


def stream_feed_silences(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect gaps in each zone's wind feed and report when it resumed."""
    return _run_until_caught_up(spark, data_dir, folder, FeedSilences)


def stream_close_wind_days(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Finalize each zone's daily wind after two days and route late messages to a separate table."""
    return _run_until_caught_up(spark, data_dir, folder, ClosingDays)
