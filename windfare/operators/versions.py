"""Build a version history from repeated price appends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.operators.dimensions import PRICES
from windfare.operators.skew import split_hot_groups

_NATURAL_KEY = PRICES.natural_key
_CHUNK_KEY = [*_NATURAL_KEY, "chunk"]


def build_price_versions(prices: DataFrame) -> DataFrame:
    """Return one version per run of consecutive equal prices for each series and date, in surrogate key order."""
    non_hot_df, hot_df = split_hot_groups(
        prices.filter(F.col("price_date").isNotNull()), _NATURAL_KEY, ["brent_key"]
    )
    versions_df = _build_unchunked_versions(non_hot_df)
    return (
        versions_df
        if hot_df is None
        else versions_df.unionByName(_build_chunked_versions(hot_df))
    )


def _find_run_starts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the first row of each ``run``, with its row number (``place``) and its group's row count (``size``)."""
    window = Window.partitionBy(*group_cols).orderBy("brent_key")
    numbered_df = df.withColumns(
        {
            "place": F.row_number().over(window),
            "size": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "starts": ~F.lag("price").over(window).eqNullSafe(F.col("price")),
        }
    )
    return numbered_df.filter("starts").withColumn("run", F.row_number().over(window))


def _build_unchunked_versions(df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_NATURAL_KEY).orderBy("brent_key")
    next_key = F.lead("brent_key").over(window)
    return _find_run_starts(df, _NATURAL_KEY).select(
        *_NATURAL_KEY,
        F.col("run").alias("version"),
        "price",
        F.col("brent_key").alias("from_key"),
        next_key.alias("next_key"),
        (
            F.coalesce(F.lead("place").over(window), F.col("size") + 1) - F.col("place")
        ).alias("copies"),
        next_key.isNull().alias("is_current"),
    )


def _build_chunked_versions(df: DataFrame) -> DataFrame:
    """Build price versions for dates with too many rows for one task.

    Runs are detected per chunk. One summary row per chunk is enough to merge runs across chunk
    boundaries and assign version numbers.
    """
    runs_df = _find_run_starts(df, _CHUNK_KEY)

    def build_run_start(key_col: str, position_col: str) -> Column:
        return F.struct(
            F.col(key_col).alias("key"),
            (F.col("rows_before") + F.col(position_col)).alias("row"),
        )

    is_second_run = F.col("run") == 2
    chunk_summary_df = runs_df.groupBy(*_CHUNK_KEY).agg(
        F.max("size").alias("size"),
        F.count("*").alias("runs"),
        F.min_by("price", "run").alias("first_price"),
        F.max_by("price", "run").alias("last_price"),
        F.min("brent_key").alias("first_key"),
        F.min("place").alias("first_place"),
        F.max(F.when(is_second_run, F.col("brent_key"))).alias("second_key"),
        F.max(F.when(is_second_run, F.col("place"))).alias("second_place"),
    )
    group_window = Window.partitionBy(*_NATURAL_KEY).orderBy("chunk")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(*_NATURAL_KEY)
        .orderBy(F.desc("chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continued = F.col("continued")
    first_version_start = F.when(
        continued == 0, build_run_start("first_key", "first_place")
    ).when(F.col("runs") > 1, build_run_start("second_key", "second_place"))
    boundaries_df = chunk_summary_df.withColumns(
        {
            "continued": F.lag("last_price")
            .over(group_window)
            .eqNullSafe(F.col("first_price"))
            .cast("int"),
            "rows_before": F.coalesce(F.sum("size").over(preceding_window), F.lit(0)),
            "rows_in_all": F.sum("size").over(Window.partitionBy(*_NATURAL_KEY)),
        }
    ).select(
        *_CHUNK_KEY,
        "continued",
        "rows_before",
        "rows_in_all",
        F.coalesce(
            F.sum(F.col("runs") - continued).over(preceding_window), F.lit(0)
        ).alias("versions_before"),
        F.last(first_version_start, ignorenulls=True)
        .over(following_window)
        .alias("later_start"),
    )

    versions_df = runs_df.join(boundaries_df, _CHUNK_KEY).filter(
        F.col("run") > continued
    )
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("brent_key")
    next_version_start = F.coalesce(
        F.lead(build_run_start("brent_key", "place")).over(chunk_window), "later_start"
    )
    return versions_df.withColumn("following", next_version_start).select(
        *_NATURAL_KEY,
        (F.col("versions_before") + F.col("run") - continued)
        .cast("int")
        .alias("version"),
        "price",
        F.col("brent_key").alias("from_key"),
        F.col("following.key").alias("next_key"),
        (
            F.coalesce("following.row", F.col("rows_in_all") + 1)
            - F.col("rows_before")
            - F.col("place")
        ).alias("copies"),
        F.col("following").isNull().alias("is_current"),
    )
