"""Append rows to a dimension with new surrogate keys.

Each dimension has a small table of high-water marks: keys up to a mark are already allocated. The
marks prevent reuse of keys deleted by a rewrite and let a load avoid scanning every stored key. Daily
loads record their keys in the dimension's ledger instead, which also provides high-water marks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare.operators.dimensions import Dimension
from windfare.operators.frames import union_by_name
from windfare.operators.keys import KeyedRows, assign_sequential_keys
from windfare.plans.fact_marks import FactMark
from windfare.schemas import Table
from windfare.sources.files import create_literal_df
from windfare.sources.store import Store


def last_key(store: Store, dimension: Dimension) -> int:
    """Return the largest surrogate key ever allocated, or 0 if there is none.

    Rows above the high-water mark still count, such as those from a load that failed before updating it.
    File statistics let the scan skip all other rows.
    """
    high_water_mark = (
        read_high_water_mark(store, dimension.marks, dimension.ledger) or 0
    )
    above_mark_df = store.read(dimension.table).filter(
        F.col(dimension.key) > high_water_mark
    )
    return above_mark_df.agg(F.max(dimension.key)).first()[0] or high_water_mark


def assign_surrogate_keys(
    store: Store, dimension: Dimension, df: DataFrame, order_by: Sequence[str] = ()
) -> KeyedRows:
    return assign_sequential_keys(
        df, dimension.key, last_key(store, dimension), order_by
    )


def assign_keys_by_run_date(
    store: Store, dimension: Dimension, df: DataFrame
) -> tuple[DataFrame, dict[date, range]]:
    """Return the rows with new surrogate keys, and the contiguous key range assigned to each ``run_date``."""
    keyed_df = assign_surrogate_keys(
        store, dimension, df, ["run_date", *dimension.natural_key]
    ).rows
    key_bounds = (
        keyed_df.groupBy("run_date")
        .agg(F.min(dimension.key), F.max(dimension.key))
        .collect()
    )
    return keyed_df, {
        run_date: range(min_key, max_key + 1)
        for run_date, min_key, max_key in key_bounds
    }


def append_keyed(store: Store, dimension: Dimension, keyed_rows: KeyedRows) -> None:
    """Append rows that already have keys and advance the high-water mark. Empty input writes nothing."""
    if keyed_rows.keys:
        store.append(dimension.table, keyed_rows.rows)
        write_high_water_mark(store, dimension.marks, keyed_rows.keys[-1])


def append_rows(
    store: Store, dimension: Dimension, df: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Append the rows with consecutive keys, without checking for duplicates, and return the keyed rows."""
    keyed_rows = assign_surrogate_keys(store, dimension, df, order_by)
    append_keyed(store, dimension, keyed_rows)
    return keyed_rows.rows


def rewrite_dimension(
    store: Store,
    dimension: Dimension,
    df: DataFrame,
    max_key: int,
    by_day: bool = False,
) -> None:
    """Overwrite the dimension, first recording ``max_key`` as the high-water mark."""
    write_high_water_mark(store, dimension.marks, max_key)
    FactMark.read(store).withdraw()
    store.rewrite(dimension.table, df, by_day)


def read_high_water_mark(store: Store, *mark_tables: Table) -> int | None:
    return (
        union_by_name(store.read(table).select("last_key") for table in mark_tables)
        .agg(F.max("last_key"))
        .first()[0]
    )


def write_high_water_mark(store: Store, mark_table: Table, key: int) -> None:
    store.append(mark_table, create_literal_df(store.spark, mark_table, [(key,)]))
