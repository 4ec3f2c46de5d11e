"""Helpers for comparing Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "sea_zones",
    "wind_payloads",
    "price_payloads",
    "rate_payloads",
    "wind_hours",
    "stored_weather",
    "stored_prices",
    "stored_rates",
)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return conn.sql(sql).to_arrow_table()


def _plain(table: pa.Table) -> list[tuple]:
    """Return rows in a deterministic order, with dates and timestamps cast to integers."""
    columns = [
        (
            pc.cast(
                column, pa.int64() if pa.types.is_timestamp(column.type) else pa.int32()
            )
            if pa.types.is_temporal(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [(row[i] is None, _sort_key(row[i])) for i in sort_indices],
    )


def _sort_key(value):
    return repr(value) if isinstance(value, list) else 0 if value is None else value


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _describe_type(field: pa.Field) -> str:
    if pa.types.is_timestamp(field.type):
        return "timestamp"
    return (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    schemas = [
        [(field.name, _describe_type(field)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_plain(actual), _plain(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
