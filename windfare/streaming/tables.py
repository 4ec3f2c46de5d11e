"""Sink tables that support idempotent micro-batch writes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from windfare.functions.dates import SECONDS_PER_DAY, periods_since_epoch
from windfare.operators.frames import get_covering_spans, union_by_name
from windfare.schemas import Table
from windfare.session import cached, task_count
from windfare.sources import files
from windfare.sources.folders import Folders
from windfare.sources.store import ParquetStore

NUM_ZONE_BUCKETS = 64

_WEEK = 7 * SECONDS_PER_DAY
_NUM_LENGTH_BUCKETS = 100


def epoch_week(date_col: Column | str) -> Column:
    return F.floor(F.unix_date(date_col) / 7)


def zone_bucket() -> Column:
    return F.pmod(F.xxhash64("zone_id"), F.lit(NUM_ZONE_BUCKETS))


def build_idempotent_sums(batch_id: int, *columns: str) -> list[Column]:
    """Build aggregates that add a batch to the stored totals and record its ID in ``last_batch``.

    Stored rows that already have this batch ID are unchanged, so a replayed batch is not double-counted.
    """

    def build_sum(name: str) -> Column:
        stored_sum = F.sum(F.when(F.isnotnull("last_batch"), F.col(name)))
        return (
            F.when(F.max("last_batch") == batch_id, stored_sum)
            .otherwise(F.sum(name))
            .alias(name)
        )

    return [
        *map(build_sum, columns),
        F.max(F.coalesce("last_batch", F.lit(batch_id))).alias("last_batch"),
    ]


@dataclass(frozen=True, eq=False)
class SinkTable:
    """A plain Parquet table partitioned by ``part``, where each batch overwrites only the affected partitions.

    ``part`` must derive from the key and have low cardinality, as its values are collected. Omit it for small tables.
    """

    spark: SparkSession
    folder: str
    table: Table
    key: Sequence[str]
    part: Column | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.table.name}"

    @property
    def folders(self) -> Folders:
        return Folders(self.spark, self.path)

    def parts_of(self, df: DataFrame) -> list[int]:
        return (
            [0]
            if self.part is None
            else [
                partition for (partition,) in df.select(self.part).distinct().collect()
            ]
        )

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return files.create_empty_df(self.spark, self.table)
        df = self.folders.completed(
            self.spark.read.schema(f"{self.table.ddl}, part bigint").parquet(self.path)
        )
        return (
            df if partitions is None else df.filter(F.col("part").isin(partitions))
        ).drop("part")

    def merged(self, df: DataFrame, partitions: Sequence[int]) -> DataFrame:
        """Union ``df`` with the stored rows in ``partitions`` that have other keys, keeping the columns of ``df``."""
        return (
            self.read(partitions)
            .join(df, list(self.key), "left_anti")
            .select(*df.columns)
            .union(df)
        )

    def replace(self, df: DataFrame, partitions: Sequence[int] = (0,)) -> None:
        """Atomically overwrite ``partitions`` with ``df``. If there are few, each is written by multiple tasks."""
        if partitions:
            self._write(
                self._placed(df.select(*self.table.columns), partitions), partitions
            )

    def replace_combined(
        self,
        df: DataFrame,
        partitions: Sequence[int],
        aggregate: Callable[[GroupedData], DataFrame],
    ) -> None:
        """Like ``replace``, but first ``aggregate`` the few rows per key into one. Both steps share one shuffle."""
        if partitions:
            self._write(
                aggregate(
                    self._placed(df, partitions).groupBy("part", "share", *self.key)
                ),
                partitions,
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Expects one row per key."""
        partitions = self.parts_of(df)
        self.replace(
            self.merged(df.select(*self.table.columns), partitions), partitions
        )

    def _placed(self, df: DataFrame, partitions: Sequence[int]) -> DataFrame:
        """Add the partition column ``part`` and the salt column ``share``, then repartition for writing."""
        if self.part is None:
            return df.withColumns({"part": F.lit(0), "share": F.lit(0)}).hint(
                "rebalance"
            )
        num_tasks = task_count(self.spark)
        salt = F.pmod(
            F.xxhash64(*self.key), F.lit(max(2 * num_tasks // len(partitions), 1))
        )
        return df.withColumns({"part": self.part, "share": salt}).repartition(
            num_tasks, "part", "share"
        )

    def _write(self, partitioned_df: DataFrame, partitions: Sequence[int]) -> None:
        self.folders.replace(
            partitioned_df.select(*self.table.columns, "part"), "part", partitions
        )


@dataclass(frozen=True, eq=False)
class IntervalTable(SinkTable):
    """A sink for intervals bounded by the timestamp columns in ``ends``, partitioned by end week and length bucket.

    Length buckets grow in powers of two, so a partition value bounds how early its intervals can start. A batch reads
    only partitions that may contain nearby intervals, and a growing interval moves on without rewriting older ones.
    """

    ends: tuple[str, str] = field(default=("first_time", "last_time"), kw_only=True)

    def __post_init__(self) -> None:
        start_week, end_week = (periods_since_epoch(name, _WEEK) for name in self.ends)
        length_bucket = F.when(
            end_week > start_week, F.length(F.bin(end_week - start_week))
        ).otherwise(0)
        object.__setattr__(self, "part", end_week * _NUM_LENGTH_BUCKETS + length_bucket)

    def near(self, intervals_df: DataFrame, gap_seconds: int = 0) -> DataFrame:
        """Return candidates for ``revise``: a superset of the rows within ``gap_seconds`` of any given interval."""
        self.folders.finish()
        start_week = F.floor((F.unix_seconds("first_time") - gap_seconds) / _WEEK)
        end_week = F.floor((F.unix_seconds("last_time") + gap_seconds) / _WEEK)
        weeks = sorted(
            week
            for (week,) in intervals_df.select(
                F.explode(F.sequence(start_week, end_week))
            )
            .distinct()
            .collect()
        )

        def may_overlap(partition: int) -> bool:
            week, length_bucket = divmod(partition, _NUM_LENGTH_BUCKETS)
            return bisect_left(weeks, week + 1 - 2**length_bucket) < bisect_left(
                weeks, week + 1
            )

        return self.read(
            list(filter(may_overlap, map(int, self.folders.values("part"))))
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, rewriting only the partitions where they differ."""
        columns = self.table.columns
        signed_df = union_by_name(
            df.select(*columns, F.lit(sign).alias("change"))
            for df, sign in ((old_df, -1), (new_df, 1))
        )
        with cached(
            signed_df.groupBy(*columns)
            .agg(F.sum("change").alias("change"))
            .filter("change <> 0")
        ) as changes_df:
            partitions = self.parts_of(changes_df)
            unchanged_df = self.read(partitions).join(
                changes_df, list(self.key), "left_anti"
            )
            self.replace(
                union_by_name([unchanged_df, changes_df.filter("change > 0")]),
                partitions,
            )


@dataclass(frozen=True)
class BatchFolders:
    """A Parquet table with one directory per micro-batch. A replayed batch overwrites only its own directory."""

    spark: SparkSession
    root: str
    table: Table

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.table.columns).write.mode("overwrite").parquet(
            f"{self.root}/batch-{batch_id}"
        )

    def committed(self, after: int = -1) -> list[int]:
        """Return the committed batch IDs greater than ``after``, in ascending order."""
        dir_names = files.list_dirs_with_marker(self.spark, f"{self.root}/batch-*")
        batch_ids = (int(name.removeprefix("batch-")) for name in dir_names)
        return sorted(batch_id for batch_id in batch_ids if batch_id > after)

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return files.create_empty_df(self.spark, self.table)
        return self.spark.read.schema(self.table.ddl).parquet(
            *(f"{self.root}/batch-{batch_id}" for batch_id in batch_ids)
        )


@dataclass(frozen=True)
class DeduplicatedTable:
    """An append-only table with a date column, deduplicated by key.

    Each batch is checked against the stored rows for its own dates, so rows can arrive arbitrarily late.
    """

    store: ParquetStore
    table: Table
    key: Sequence[str]

    def read(self) -> DataFrame:
        return self.store.read(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not already in the table."""
        if not files.exists(self.store.spark, self.store.folder(self.table)):
            return df
        return df.join(
            self.store.read(self.table, get_covering_spans(df, self.table.dated_by)),
            list(self.key),
            "left_anti",
        )

    def add(self, df: DataFrame) -> None:
        """Append the distinct rows whose key is not already in the table."""
        self.store.append(self.table, self.unseen(df.distinct()))
