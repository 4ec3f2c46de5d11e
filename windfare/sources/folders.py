"""Crash-safe overwrite of selected partitions of a table.

Spark overwrites a partition by deleting its directory and renaming the new one into place, and it cannot truncate
a partition. New data is therefore staged in a write-ahead *journal* inside the table directory, with a manifest of
the partitions it replaces. Once the manifest exists, readers get those partitions from the journal, and if the run
is interrupted, the next writer completes the overwrite from it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windfare.sources import files

# Spark's readers skip names that start with an underscore.
JOURNAL_DIR = "_replacing"
_MANIFEST, _FINISHED = "_MANIFEST", "_FINISHED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_partition_value(value: Column) -> Column:
    """Format a date or integer as it appears in a partition directory name."""
    return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))


def collect_partition_values(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct partition values in ``df``. Collects one row per value to the driver."""
    return [
        value
        for (value,) in df.select(format_partition_value(partition_expr))
        .distinct()
        .collect()
    ]


@dataclass(frozen=True)
class _Journal:
    path: str
    column: str
    values: list[str]
    schema: dict

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(self.path)


@dataclass(frozen=True)
class Folders:
    """The ``<column>=<value>`` partitions under ``path``. Assumes a single writer; ``save`` sets the file format."""

    spark: SparkSession
    path: str
    save: Callable[[DataFrameWriter, str], None] = lambda writer, path: writer.parquet(
        path
    )

    def values(self, partition_col: str) -> set[str]:
        """Return the existing partition values, plus those that a pending overwrite will create."""
        return self._listed(self.path, partition_col).union(
            *(journal.values for journal in self._unfinished())
        )

    def completed(self, df: DataFrame) -> DataFrame:
        """Return the table scan ``df``, with the partitions of any pending overwrite read from its journal."""
        for journal in self._unfinished():
            if journal.column in df.columns:
                df = df.filter(
                    ~format_partition_value(F.col(journal.column)).isin(journal.values)
                )
            cast_cols = (F.col(field.name).cast(field.dataType) for field in df.schema)
            df = df.union(journal.rows(self.spark).select(*cast_cols))
        return df

    def replace(
        self, df: DataFrame, partition_col: str, values: Collection[object]
    ) -> None:
        """Overwrite the given partitions with ``df``, truncating any for which it has no rows.

        ``df`` may be derived from the partitions it replaces. If none of them exists yet, no data can be lost,
        so the journal is skipped and the rows are written only once.
        """
        self.finish()
        partitions = sorted(map(str, values))
        if self._listed(self.path, partition_col).isdisjoint(partitions):
            self._overwrite(df, partition_col)
            return
        journal = _Journal(
            f"{self.path}/{JOURNAL_DIR}/{uuid.uuid4().hex}",
            partition_col,
            partitions,
            df.schema.jsonValue(),
        )
        df.write.partitionBy(partition_col).parquet(journal.path)
        files.write_text(
            self.spark,
            f"{journal.path}/{_MANIFEST}",
            json.dumps([partition_col, partitions, journal.schema]),
        )
        self._publish(journal)
        # Delete the manifest first so that a partially deleted journal is never published.
        for cleanup_path in (f"{journal.path}/{_MANIFEST}", journal.path):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    def finish(self) -> None:
        """Complete any interrupted overwrite. Must run before every write; the journal is kept and marked finished."""
        for journal in self._unfinished():
            self._publish(journal)
            files.write_text(self.spark, f"{journal.path}/{_FINISHED}", "")

    def _publish(self, journal: _Journal) -> None:
        staged_df = journal.rows(self.spark)
        self._overwrite(staged_df, journal.column)
        for value in set(journal.values) - self._listed(journal.path, journal.column):
            empty_df = staged_df.drop(journal.column).limit(0)
            self.save(
                empty_df.write.mode("overwrite"),
                f"{self.path}/{journal.column}={value}",
            )

    def _overwrite(self, df: DataFrame, partition_col: str) -> None:
        writer = df.write.partitionBy(partition_col).mode("overwrite")
        self.save(writer.option("partitionOverwriteMode", "dynamic"), self.path)

    def _listed(self, path: str, partition_col: str) -> set[str]:
        name_parts = (
            name.partition("=") for name in files.list_child_names(self.spark, path)
        )
        return {value for name, _, value in name_parts if name == partition_col}

    def _unfinished(self) -> list[_Journal]:
        root = f"{self.path}/{JOURNAL_DIR}"
        started, finished = (
            files.list_dirs_with_marker(self.spark, f"{root}/*", marker)
            for marker in (_MANIFEST, _FINISHED)
        )
        paths = (f"{root}/{name}" for name in started if name not in finished)
        return [
            _Journal(
                path, *json.loads(files.read_text(self.spark, f"{path}/{_MANIFEST}"))
            )
            for path in paths
        ]
