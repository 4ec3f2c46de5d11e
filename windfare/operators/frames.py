"""General-purpose DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.costing import DateRange
from windfare.functions.dates import SECONDS_PER_DAY, EPOCH, month_start, utc_date

_MAX_SPANS = 48


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_by_values(df: DataFrame, values: Mapping[str, object] | None) -> DataFrame:
    """Keep the rows whose columns equal the given values."""
    return reduce(
        lambda acc, name: acc.filter(F.col(name) == values[name]), values or (), df
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row even if a later step filters on them.

    Spark pushes a filter below a projection by copying the projected expression into it, but
    never below a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def top_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
    highest: bool,
) -> DataFrame:
    """Return the highest or lowest row of each group, comparing the ``order_by`` columns in order.

    Only the keys, those columns and any ``extra_aggs`` are returned. Partial aggregation reduces each
    group to one row per task before the shuffle, so a hot key costs no more than any other.
    """
    top_row = (F.max if highest else F.min)(F.struct(*order_by)).alias("best")
    aggregated_df = df.groupBy(*keys).agg(top_row, *extra_aggs)
    return aggregated_df.select(
        *keys, "best.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def get_covering_spans(df: DataFrame, date_col: Column | str) -> list[DateRange]:
    """Return a short list of date ranges covering every date in ``df``, for pruning another table's scan."""
    return [
        DateRange(EPOCH + timedelta(first), EPOCH + timedelta(last))
        for first, last in _collect_day_ranges(df, date_col)
    ]


def build_date_pruning_filter(df: DataFrame, time_col: str) -> Column:
    """Build a pushdown predicate that matches at least the dates or timestamps in ``df[time_col]``."""
    is_date = dict(df.dtypes)[time_col] == "date"

    def start_of_day(epoch_day: int) -> Column:
        return (
            F.date_from_unix_date(F.lit(epoch_day))
            if is_date
            else F.timestamp_seconds(F.lit(epoch_day * SECONDS_PER_DAY))
        )

    ranges = _collect_day_ranges(df, time_col if is_date else utc_date(time_col))
    predicates = (
        (F.col(time_col) >= start_of_day(first))
        & (F.col(time_col) < start_of_day(last + 1))
        for first, last in ranges
    )
    return reduce(or_, predicates, F.lit(False))


def _collect_day_ranges(df: DataFrame, date_col: Column | str) -> list[tuple[int, int]]:
    """Return inclusive ranges in days since the epoch. Only one row per month is collected."""
    epoch_day = F.unix_date(date_col)
    monthly_bounds_df = df.groupBy(month_start(date_col)).agg(
        F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
    )
    ranges: list[tuple[int, int]] = []
    for first, last in sorted(
        monthly_bounds_df.select("first", "last").dropna().collect()
    ):
        is_contiguous = ranges and ranges[-1][1] + 1 == first
        ranges.append((ranges.pop()[0] if is_contiguous else first, last))
    return ranges if len(ranges) <= _MAX_SPANS else [(ranges[0][0], ranges[-1][1])]
