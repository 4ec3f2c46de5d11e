"""DataFrame helpers for the corpus operators: run Python on size-limited batches and materialize results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from windfare.operators.keys import assign_sequential_keys
from windfare.session import new_scratch_dir, distribute_package

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_BATCH = 1 << 16


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless the session already sets a limit."""
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        F.col(_quote_identifier(name))
        for name in rows.columns
        if name.lower() not in excluded
    ]


def applied_to(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``transform`` to ``input_cols`` only, and return the same columns as ``rows``.

    The remaining columns pass through in a single struct, so columns added by the transform cannot overwrite them.
    """
    result = transform(
        rows.select(
            *input_cols, F.struct(*columns_except(rows, input_cols)).alias("hidden")
        )
    )
    return result.select(
        *(
            name if name in input_cols else f"hidden.{_quote_identifier(name)}"
            for name in rows.columns
        )
    )


def with_computed_columns(
    rows: DataFrame,
    function: Callable[..., tuple],
    input_cols: Sequence[Column],
    output_schema: str,
) -> DataFrame:
    """Add the columns declared in ``output_schema`` by applying ``function`` to each row's ``input_cols``.

    Only the input columns are sent to Python, in Arrow batches. Existing columns with the same names are
    replaced. The ``inline`` generator prevents a downstream filter from evaluating the UDF a second time.
    """
    configure_python_workers(rows.sparkSession)
    spark_schema = DataType.fromDDL(output_schema)
    arrow_type = to_arrow_type(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                function(*row)
                for row in zip(*(column.to_pylist() for column in columns))
            ],
            arrow_type,
        )

    computed = F.arrow_udf(apply, spark_schema)(*input_cols)
    return rows.select(
        *columns_except(rows, spark_schema.names), F.inline(F.array(computed))
    )


def map_partitions(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``function`` as tuples, without buffering the full input or output."""
    configure_python_workers(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches):
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_batch in iter_row_batches(function(input_rows)):
            yield pa.record_batch(
                list(map(list, zip(*output_batch))), schema=arrow_schema
            )

    return rows.mapInArrow(apply, spark_schema)


def map_sorted(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Repartition by ``key``, sort each partition by ``key`` and ``order``, then apply ``map_partitions``.

    Set ``tasks`` to fix the partition count for small but compute-heavy inputs; Spark sizes partitions by bytes alone.
    """
    partitioned = rows.repartition(tasks, *key) if tasks else rows.repartition(*key)
    return map_partitions(
        partitioned.sortWithinPartitions(*key, *order), function, schema
    )


def iter_row_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield rows in batches limited by approximate byte size and row count."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if hasattr(value, "__len__"))
        if size >= BATCH_BYTES or len(batch) >= _ROWS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as Parquet and read them back.

    The result is compressed, supports pruning and survives executor loss. The upstream shuffle files are
    no longer needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(rows.sparkSession, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def with_row_index(rows: DataFrame, output_col: str = "position") -> DataFrame:
    """Add or replace ``output_col`` with a contiguous, zero-based row index in the table's write order.

    Spark may read files in any order, but file names and per-file row indexes recover the write order without
    a shuffle. Rows that are not read directly from Parquet files are numbered in their current order.
    """
    row_struct = F.struct(*columns_except(rows, [output_col])).alias("row")
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed = rows.select(
            row_struct,
            metadata.file_path.alias("file"),
            metadata.row_index.alias("index"),
        )
    except AnalysisException:
        return assign_sequential_keys(
            rows.select(row_struct), output_col, after=-1
        ).rows.select("row.*", output_col)
    # Part numbers can exceed five digits, so sort by name length first. This window has only one row per file.
    offset = F.sum("count").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "count"
    )
    file_offsets = (
        indexed.groupBy("file")
        .agg((F.max("index") + 1).alias("count"))
        .select("file", offset.alias("first"))
    )
    joined = indexed.join(materialize(file_offsets, "file-order"), "file")
    return joined.select("row.*", (F.col("first") + F.col("index")).alias(output_col))
