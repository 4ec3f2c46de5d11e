"""Helpers for accessing the Hadoop FileSystem API and writing result tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.functions.values import constant_array
from windfare.schemas import Table
from windfare.session import task_count

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_LOCK = Lock()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_dirs_with_marker(
    spark: SparkSession, pattern: str, marker: str = "_SUCCESS"
) -> list[str]:
    """Return the names of matching directories that contain ``marker``, which defaults to the commit marker."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{pattern}/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(hadoop_path) or ()
    ]


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the parallelism of file listing.

    By default Spark runs one task per directory, up to 10,000, and task startup takes longer than the listing itself.
    """
    with _LISTING_LOCK:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_SETTING)
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING,
            min(int(original_parallelism), task_count(spark)),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_SETTING, original_parallelism)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file by writing to a temporary path and renaming it once complete."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under the path and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in table.types.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def create_literal_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    """Create a single-partition DataFrame from numeric, date and string literals, without a Python worker."""
    records = constant_array(
        [dict(zip(table.columns, row, strict=True)) for row in rows],
        f"struct<{table.ddl}>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def repartition_by_date_range(
    df: DataFrame, date_col: str, split_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition for a date-partitioned write, giving each task a similarly sized range of consecutive days.

    Many small days are written in parallel, and a large day is split across tasks by ``split_col``.
    """
    return df.repartitionByRange(
        num_partitions or task_count(df.sparkSession), date_col, split_col
    )


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
