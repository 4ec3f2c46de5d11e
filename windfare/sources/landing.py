"""Landing zones for fetched responses: payload tables, landed JSON or raw response files.

Every implementation returns the same payload schema for a feed: ``fetch_id``, the requested source,
``run_date``, ``fetched_at``, ``http_status`` and the response text ``body``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from windfare import schemas
from windfare.costing import DEFAULT_COSTING
from windfare.functions.dates import utc_date
from windfare.operators.keys import assign_sequential_keys
from windfare.session import checkpoint_dataframe, task_count
from windfare.sources import files
from windfare.sources.folders import Folders
from windfare.sources.tables import Tables

# Compressed response text is slow to parse for its size, so even this much justifies a separate task.
_MIN_BYTES_PER_TASK = 512 << 10
_BYTES_PER_SPLIT = 128 << 20

# A file with any other extension may be compressed.
_UNCOMPRESSED_FILE_PATTERN = r"(\.json|\.txt|/[^/.]*)$"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Feed:
    """An input feed. ``source`` is the column identifying what was requested; ``spans_lines`` means one document per file."""

    name: str
    table: schemas.Table
    source: str
    default_source: int | str
    spans_lines: bool = False


WIND_FEED = Feed("wind", schemas.WIND_PAYLOADS, "zone_id", 1, spans_lines=True)
PRICE_FEED = Feed("price", schemas.PRICE_PAYLOADS, "series", DEFAULT_COSTING.series)
RATE_FEED = Feed("rates", schemas.RATE_PAYLOADS, "home_code", DEFAULT_COSTING.home_code)
FEEDS = (WIND_FEED, PRICE_FEED, RATE_FEED)


class Landing(Protocol):
    def payloads(self, feed: Feed) -> DataFrame:
        """Return all responses for the feed."""


@dataclass(frozen=True)
class FilteredLanding:
    """A view of another landing zone filtered by a condition, for example on run date."""

    landing: Landing
    condition: Column

    def payloads(self, feed: Feed) -> DataFrame:
        return self.landing.payloads(feed).filter(self.condition)


@dataclass(frozen=True)
class TableLanding:
    """A landing zone backed by the Parquet payload tables."""

    spark: SparkSession
    folder: str

    def payloads(self, feed: Feed) -> DataFrame:
        """Read the feed's payload table, repartitioning only if it has fewer input splits than there are cores."""
        tables = Tables(self.spark, self.folder)
        df = tables.read(feed.table)
        num_cores = self.spark.sparkContext.defaultParallelism
        file_count, size_bytes = files.get_file_count_and_size(
            self.spark, tables.path(feed.table)
        )
        num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        has_few_splits = max(file_count, size_bytes // _BYTES_PER_SPLIT) < num_cores
        return (
            df.repartition(num_partitions, "fetch_id")
            if has_few_splits and num_partitions > 1
            else df
        )


@dataclass(frozen=True)
class JsonLanding:
    """A landing zone of JSON Lines files under ``<root>/<feed>/run_date=<date>``, with each document in ``body``.

    Only complete documents are landed, so a malformed line indicates a corrupt file and fails the job. If
    ``only`` is set, just that run date is read, and files in other partitions are not listed.
    """

    spark: SparkSession
    root: str
    only: date | None = None

    def folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def land(
        self, feed: Feed, fetches_df: DataFrame, run_dates: Collection[date | str]
    ) -> None:
        """Overwrite the ``run_dates`` partitions with ``fetches_df``, which may be empty. Other dates are unchanged."""
        df = files.repartition_by_date_range(
            fetches_df.select(*feed.table.columns), "run_date", "fetch_id"
        )
        self._run_dates(feed).replace(df, "run_date", run_dates)

    def payloads(self, feed: Feed) -> DataFrame:
        path = (
            f"{self.folder(feed)}/run_date={self.only}"
            if self.only
            else self.folder(feed)
        )
        reader = self.spark.read.schema(feed.table.ddl).options(
            basePath=self.folder(feed), mode="FAILFAST"
        )
        scan_df = (
            reader.json(path)
            if files.exists(self.spark, path)
            else files.create_empty_df(self.spark, feed.table)
        )
        landed_df = self._run_dates(feed).completed(scan_df).select(*feed.table.columns)
        return (
            landed_df.filter(F.col("run_date") == self.only) if self.only else landed_df
        )

    def _run_dates(self, feed: Feed) -> Folders:
        return Folders(self.spark, self.folder(feed), _save_json)


def filter_landing_by_run_date(landing: Landing, run_date: date) -> Landing:
    """Restrict a landing zone to one run date. For landed JSON, only that date's partition is read."""
    if isinstance(landing, JsonLanding) and not landing.only:
        return replace(landing, only=run_date)
    return FilteredLanding(landing, F.col("run_date") == run_date)


def _save_json(writer: DataFrameWriter, path: str) -> None:
    writer.json(path, ignoreNullFields=False, timestampFormat=_TIMESTAMP_FORMAT)


@dataclass(frozen=True)
class RawFileLanding:
    """A landing zone of raw downloaded responses, with one file, directory or glob pattern per feed.

    A wind file is one document and may span lines; price and rate files hold one document per line.
    Partition directories such as ``zone_id=7`` or ``run_date=2025-06-02`` identify the request. Without
    them, the source falls back to the feed's default, and the run date to ``run_date`` or else the
    file's UTC modification date.

    Fetch IDs are assigned in order of file modification time, file path and line position.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    run_date: date | None = None

    def payloads(self, feed: Feed) -> DataFrame:
        if feed.name not in self.paths:
            return files.create_empty_df(self.spark, feed.table)
        text_df = self._texts(feed)
        modified_at = F.col("_metadata.file_modification_time")
        defaults = {
            feed.source: F.lit(feed.default_source),
            "run_date": (
                F.lit(self.run_date) if self.run_date else utc_date(modified_at)
            ),
        }
        columns = {
            **{
                name: F.col(name) if name in text_df.columns else value
                for name, value in defaults.items()
            },
            "fetched_at": modified_at,
            "http_status": F.lit(200),
            "body": F.col("value"),
        }
        cast_cols = (
            value.cast(feed.table.types[name]).alias(name)
            for name, value in columns.items()
        )
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        # Coalesce to avoid a task per few small files; checkpoint to avoid rereading them to sample the sort's ranges.
        responses_df = checkpoint_dataframe(
            text_df.select(*cast_cols, sort_key.alias("place")).coalesce(
                4 * task_count(self.spark)
            )
        )
        return assign_sequential_keys(
            responses_df, "fetch_id", order_by=["fetched_at", "place"]
        ).rows.select(*feed.table.columns)

    def _texts(self, feed: Feed) -> DataFrame:
        """Read the response text. Uncompressed whole-file documents are read as binary to avoid a per-file codec lookup."""
        if feed.spans_lines:
            binary_df = self._listed(feed, self.spark.read.format("binaryFile"))
            if (
                not binary_df.filter(~F.col("path").rlike(_UNCOMPRESSED_FILE_PATTERN))
                .coalesce(task_count(self.spark))
                .count()
            ):
                return binary_df.withColumn("value", F.col("content").cast("string"))
        return self._listed(
            feed, self.spark.read.format("text").option("wholetext", feed.spans_lines)
        )

    def _listed(self, feed: Feed, reader: DataFrameReader) -> DataFrame:
        """Load the feed's files, listing them again only if Spark infers the wrong type for a partition column."""
        with files.listing_in_few_tasks(self.spark):
            inferred_df = reader.load(self.paths[feed.name])
            types = {
                name: (inferred, feed.table.types.get(name, inferred))
                for name, inferred in inferred_df.dtypes
            }
            if all(
                inferred == declared or (inferred, declared) == ("int", "bigint")
                for inferred, declared in types.values()
            ):
                return inferred_df
            # An explicit schema prevents a partition such as series=007 from being read as the number 7.
            ddl_fields = (
                f"`{name}` {declared}"
                for name, (_, declared) in types.items()
                if declared != "void"
            )
            return reader.schema(", ".join(ddl_fields)).load(self.paths[feed.name])
