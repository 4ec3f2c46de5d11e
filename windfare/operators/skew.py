"""Skew-aware joins and window operations for data dominated by a few hot keys.

Most jobs aggregate before shuffling and need no skew handling. These helpers are for the few that
must keep every row. A sketch detects hot keys in one scan; it affects only partitioning, never
results. Without hot keys the standard plan is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windfare.session import checkpoint_dataframe, task_count, estimate_partition_count

# The sketch is guaranteed to detect any key with at least 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SKETCH_SIZE = 4096
_FEWEST_HOT_ROWS = 1000
_HOT_SHARE_OF_TASK = 0.5


def hot_key_threshold(
    spark: SparkSession, total: int, tasks: int | None = None
) -> float:
    """Return the row count at which a key is hot: half of one task's share of ``total``, with a fixed minimum."""
    return max(
        _HOT_SHARE_OF_TASK * total / (tasks or task_count(spark)), _FEWEST_HOT_ROWS
    )


def detect_hot_keys(
    df: DataFrame, key: Sequence[str], tasks: int | None = None
) -> Column | None:
    """Return a predicate matching keys that reach ``hot_key_threshold``, or ``None`` if there are none."""
    key_hash = F.xxhash64(*key)
    sketch = F.call_function(
        "approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS), F.lit(_SKETCH_SIZE)
    )
    frequent_items, total = (
        df.coalesce(task_count(df.sparkSession)).agg(sketch, F.count("*")).first()
    )
    threshold = hot_key_threshold(df.sparkSession, total, tasks)
    hot_hashes = [item for item, count in frequent_items if count >= threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def reduce_by_key(
    df: DataFrame, key: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation on a high-cardinality key, with bounded memory per task.

    Map-side aggregation saves little on such keys and makes each task hold all of its decompressed input.
    A large table is therefore first repartitioned by key across as many tasks as it needs; only hot keys are
    aggregated before the shuffle. The result keeps that partitioning, so a join on the key has the same parallelism.
    """
    tasks = estimate_partition_count(df)
    is_hot = detect_hot_keys(df, key, tasks) if tasks else None
    if is_hot is None:
        return agg_fn(_repartition_by_key(df, key, tasks))
    non_hot_df = agg_fn(_repartition_by_key(df.filter(~is_hot), key, tasks))
    return _repartition_by_key(
        non_hot_df.unionByName(agg_fn(df.filter(is_hot))), key, tasks
    )


def _repartition_by_key(
    df: DataFrame, key: Sequence[str], tasks: int | None
) -> DataFrame:
    return df.repartition(tasks, *key) if tasks else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join against a lookup table with one row per key.

    Hot keys are salted with a hash of ``salt_by``, and their lookup rows are replicated for each salt.
    ``like`` is an optional DataFrame for hot key detection, with roughly the same keys as ``df`` but cheaper
    to scan. ``tasks`` overrides the session's shuffle partition count for the join.
    """
    return salted_join_with_hot_keys(
        df,
        lookup_df,
        key,
        salt_by,
        detect_hot_keys(df if like is None else like, key, tasks),
        how,
        tasks,
    )


def salted_join_with_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    is_hot: Column | None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run the same join as ``salted_join`` with a precomputed hot key predicate."""
    if is_hot is None:
        return _repartition_by_key(df, key, tasks).join(
            _repartition_by_key(lookup_df, key, tasks), list(key), how
        )
    max_salt = (4 << (tasks or task_count(df.sparkSession)).bit_length()) - 1
    salt_mask = F.when(is_hot, max_salt).otherwise(0)
    salted_df = df.withColumn("salt", F.hash(salt_by).bitwiseAND(salt_mask))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_mask))
    )
    join_key = [*key, "salt"]
    return (
        _repartition_by_key(salted_df, join_key, tasks)
        .join(_repartition_by_key(replicated_df, join_key, tasks), join_key, how)
        .drop("salt")
    )


def split_hot_groups(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot rows and hot rows (or ``None``), the latter with a ``chunk`` ID ordered by ``order_by``.

    Chunks are roughly equal in size regardless of how the ``order_by`` values are distributed. They are
    checkpointed, so downstream steps and retries all see the same chunk boundaries.
    """
    is_hot = detect_hot_keys(df, key)
    if is_hot is None:
        return df, None
    hot_df = df.filter(is_hot).repartitionByRange(
        4 * task_count(df.sparkSession), *key, *order_by
    )
    return df.filter(~is_hot), checkpoint_dataframe(
        hot_df.withColumn("chunk", F.spark_partition_id())
    )


def with_lag(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the previous row's ``value`` within each group, without shuffling a hot group into one task.

    For hot groups the lag is computed within each chunk; only each chunk's first and last rows
    are shuffled again to resolve the lag across chunk boundaries.
    """
    non_hot_df, hot_df = split_hot_groups(df, key, order_by)
    group_lag = F.lag(value).over(Window.partitionBy(*key).orderBy(*order_by))
    if hot_df is None:
        return non_hot_df.withColumn(name, group_lag)

    chunk_window = Window.partitionBy(*key, "chunk").orderBy(*order_by)
    flagged_df = hot_df.withColumns(
        {
            name: F.lag(value).over(chunk_window),
            "opens": F.lag(F.lit(False), 1, True).over(chunk_window),
            "closes": F.lead(F.lit(False), 1, True).over(chunk_window),
        }
    )
    chunk_starts_df = (
        flagged_df.filter("opens OR closes").withColumn(name, group_lag).filter("opens")
    )
    lagged_hot_df = (
        flagged_df.filter("NOT opens")
        .unionByName(chunk_starts_df)
        .drop("chunk", "opens", "closes")
    )
    return non_hot_df.withColumn(name, group_lag).unionByName(lagged_hot_df)
