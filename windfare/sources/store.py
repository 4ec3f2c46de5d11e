"""Storage for the star schema: the interface that jobs write through and its Parquet implementation."""

from __future__ import annotations

import re
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from windfare.costing import Costing, DateRange
from windfare.functions.dates import month_start, date_in_ranges
from windfare.operators.dimensions import (
    DIMENSIONS,
    PRICES,
    RATES,
    WEATHER,
    StarDimensions,
)
from windfare.operators.frames import filter_by_values, union_by_name
from windfare.schemas import Table
from windfare.session import new_scratch_dir, estimate_partition_count
from windfare.sources import files
from windfare.sources.folders import (
    Folders,
    format_partition_value,
    collect_partition_values,
)
from windfare.sources.tables import Tables

_MONTH_PARTITION_COLUMN = "month_start"
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


class Store(Protocol):
    """A set of named tables with one writer at a time. A table that has never been written reads as empty."""

    spark: SparkSession

    def read(
        self,
        table: Table,
        date_ranges: Sequence[DateRange] | None = None,
        only: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a table. ``date_ranges`` filters on the ``dated_by`` column, and ``only`` on exact string values."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without validation."""

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table that can be rebuilt from other tables."""

    def rewrite(self, table: Table, df: DataFrame, by_day: bool = False) -> None:
        """Atomically replace a table with rows derived from its current contents."""

    def replace_rows(
        self, table: Table, df: DataFrame, key_cols: Sequence[str]
    ) -> None:
        """Upsert ``df`` on ``key_cols``. The date associated with a key must never change."""

    def exchange_rows(
        self,
        table: Table,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        key_cols: Sequence[str],
    ) -> None:
        """Atomically delete rows previously written to this store and insert new ones."""


def read_star(store: Store) -> StarDimensions:
    return StarDimensions(*(store.read(dimension.table) for dimension in DIMENSIONS))


def read_star_for_costing(
    store: Store, costing: Costing, wind_ranges: Sequence[DateRange] | None = None
) -> StarDimensions:
    """Read the dimensions for a costing's dates, series and currency. ``wind_ranges`` overrides the dates for wind."""
    return StarDimensions(
        store.read(
            WEATHER.table, [costing.span] if wind_ranges is None else wind_ranges
        ),
        store.read(PRICES.table, [costing.span], {"series": costing.series}),
        store.read(RATES.table, [costing.span], {"home_code": costing.home_code}),
    )


@dataclass(frozen=True)
class ParquetStore:
    """Plain Parquet tables under ``root``.

    Dated tables are partitioned by month, or by their date column if ``by_day`` is set. ``opening`` maps
    table names to read-only seed data, so a store can continue from an export without copying it.
    A rewrite creates a new version (``<table>_v1``, ``<table>_v2`` and so on) that takes effect once it is
    committed; earlier versions are never read again and may be expired. Individual partitions are
    overwritten through a journal, so an interrupted write never loses stored rows.
    """

    spark: SparkSession
    root: str
    opening: Mapping[str, str] = field(default_factory=dict)
    by_day: bool = False

    def folder(self, table: Table) -> str:
        """Return the directory of the table's current version."""
        return self._edition_folder(table, self._edition(table))

    def read(
        self,
        table: Table,
        date_ranges: Sequence[DateRange] | None = None,
        only: Mapping[str, str] | None = None,
    ) -> DataFrame:
        version = self._edition(table)
        table_dir = self._edition_folder(table, version)
        scans = (
            [self._files(table, self.opening[table.name])]
            if version == 0 and table.name in self.opening
            else []
        )
        scans += (
            [self._own_rows(table, table_dir)]
            if files.exists(self.spark, table_dir)
            else []
        )
        filtered_dfs = [self._narrowed(table, df, date_ranges) for df in scans]
        return (
            filter_by_values(union_by_name(filtered_dfs), only)
            if filtered_dfs
            else files.create_empty_df(self.spark, table)
        )

    def append(self, table: Table, df: DataFrame) -> None:
        table_dir = self.folder(table)
        Folders(self.spark, table_dir).finish()
        # Spark ignores data files next to partition directories, so an unpartitioned table must stay unpartitioned.
        target_table = (
            replace(table, dated_by=None)
            if files.has_glob_match(self.spark, f"{table_dir}/*.parquet")
            else table
        )
        writer = self._writer(target_table, df, self._has_day_folders(table, table_dir))
        # Hadoop commits all completed task output it finds under the application attempt ID. A random
        # ID prevents this append from publishing output left behind by a killed application.
        writer.option(_ATTEMPT_SETTING, secrets.randbelow(2**31)).mode(
            "append"
        ).parquet(table_dir)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        if table.name in self.opening:
            self.rewrite(table, df)
            return
        writer = self._writer(table, df, self.by_day).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.folder(table))

    def rewrite(self, table: Table, df: DataFrame, by_day: bool = False) -> None:
        version = self._edition(table)
        by_day = by_day or self._has_day_folders(
            table, self._edition_folder(table, version)
        )
        num_partitions = estimate_partition_count(df) if by_day else None
        writer = self._writer(table, df, by_day, num_partitions).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self._edition_folder(table, version + 1))

    def replace_rows(
        self, table: Table, df: DataFrame, key_cols: Sequence[str]
    ) -> None:
        self.exchange_rows(table, df, df, key_cols)

    def exchange_rows(
        self,
        table: Table,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        key_cols: Sequence[str],
    ) -> None:
        """Apply deletes and inserts, rewriting only the affected partitions, or the whole table if unpartitioned."""

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                deletes_df.select(*key_cols), list(key_cols), "left_anti"
            )
            return union_by_name(
                df.select(*table.columns) for df in (unchanged_df, inserts_df)
            )

        table_dir = self.folder(table)
        if table.dated_by is None or files.has_glob_match(
            self.spark, f"{table_dir}/*.parquet"
        ):
            self.rewrite(table, apply_changes(self.read(table)))
        elif not files.exists(self.spark, table_dir):
            self.append(table, inserts_df)
        else:
            by_day = self._has_day_folders(table, table_dir)
            date_expr = table.day()
            partition_col, partition_expr = (
                (table.dated_by, date_expr)
                if by_day
                else (_MONTH_PARTITION_COLUMN, month_start(date_expr))
            )
            partitions = collect_partition_values(
                deletes_df.select(table.dated_by).union(
                    inserts_df.select(table.dated_by)
                ),
                partition_expr,
            )
            existing_df = self._own_rows(table, table_dir)
            existing_df = existing_df.filter(
                format_partition_value(
                    F.col(partition_col)
                    if partition_col in existing_df.columns
                    else partition_expr
                ).isin(partitions)
            )
            Folders(self.spark, table_dir).replace(
                self._arranged(table, apply_changes(existing_df), by_day),
                partition_col,
                partitions,
            )

    def _edition_folder(self, table: Table, version: int) -> str:
        return (
            f"{self.root}/{table.name}_v{version}"
            if version
            else f"{self.root}/{table.name}"
        )

    def _edition(self, table: Table) -> int:
        matches = (
            re.fullmatch(rf"{table.name}_v(\d+)", name)
            for name in files.list_child_names(self.spark, self.root)
        )
        versions_desc = sorted(
            (int(match[1]) for match in matches if match), reverse=True
        )
        return next(
            (
                n
                for n in versions_desc
                if files.is_committed(self.spark, self._edition_folder(table, n))
            ),
            0,
        )

    def _has_day_folders(self, table: Table, table_dir: str) -> bool:
        """Return whether the table is partitioned by day. An existing table keeps its original partitioning."""
        if not table.is_dated_by_day or files.has_glob_match(
            self.spark, f"{table_dir}/{_MONTH_PARTITION_COLUMN}=*"
        ):
            return False
        return self.by_day or files.has_glob_match(
            self.spark, f"{table_dir}/{table.dated_by}=*"
        )

    def _files(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(path)

    def _own_rows(self, table: Table, table_dir: str) -> DataFrame:
        df = self._files(table, table_dir)
        return Folders(self.spark, table_dir).completed(df) if table.dated_by else df

    @staticmethod
    def _narrowed(
        table: Table, df: DataFrame, date_ranges: Sequence[DateRange] | None
    ) -> DataFrame:
        if date_ranges is not None:
            df = df.filter(table.lies_in(date_ranges))
            if _MONTH_PARTITION_COLUMN in df.columns:
                df = df.filter(
                    date_in_ranges(
                        _MONTH_PARTITION_COLUMN,
                        [
                            DateRange(start.replace(day=1), end)
                            for start, end in date_ranges
                        ],
                    )
                )
        return df.select(*table.columns)

    def _writer(
        self,
        table: Table,
        df: DataFrame,
        by_day: bool,
        num_partitions: int | None = None,
    ) -> DataFrameWriter:
        df = df.select(*table.columns)
        if table.dated_by is None:
            return df.write
        by_day = by_day and table.is_dated_by_day
        return self._arranged(table, df, by_day, num_partitions).write.partitionBy(
            table.dated_by if by_day else _MONTH_PARTITION_COLUMN
        )

    @staticmethod
    def _arranged(
        table: Table, df: DataFrame, by_day: bool, num_partitions: int | None = None
    ) -> DataFrame:
        """Repartition for writing. The rebalance hint produces few files per month but still splits a large month."""
        if by_day:
            return files.repartition_by_date_range(
                df, table.dated_by, table.columns[0], num_partitions
            )
        rebalanced_df = df.withColumn(
            _MONTH_PARTITION_COLUMN, month_start(table.day())
        ).hint("rebalance", _MONTH_PARTITION_COLUMN)
        return rebalanced_df.sortWithinPartitions(
            _MONTH_PARTITION_COLUMN, table.dated_by
        )


def create_scratch_store(tables: Tables, by_day: bool = False) -> ParquetStore:
    """Create a store in the shared scratch directory, seeded with the exported dimensions."""
    return ParquetStore(
        tables.spark,
        new_scratch_dir(tables.spark, "store"),
        tables.dimension_paths,
        by_day,
    )
