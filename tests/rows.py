"""Helpers for building small test DataFrames and API payloads."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.schemas import Table, table
from windfare.sources.landing import Feed

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<struct<provider: string, speed: double>>": pa.list_(
        pa.struct({"provider": pa.string(), "speed": pa.float64()})
    ),
}


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(table_def: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table_def.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, table_def: Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_def, rows))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def evaluate_column_function(
    spark: SparkSession, function, inputs: list, *dtypes: str
) -> list:
    """Apply a column function to each input value or argument tuple and return the results in input order."""
    table_def = table(
        "inputs", place="int", **{f"input_{n}": dtype for n, dtype in enumerate(dtypes)}
    )
    df = create_df(
        spark,
        table_def,
        [(n, *(row if len(dtypes) > 1 else [row])) for n, row in enumerate(inputs)],
    )
    result_col = function(*map(F.col, table_def.columns[1:])).alias("result")
    return [result for _, result in values(df.select("place", result_col))]


def payloads(
    spark: SparkSession,
    feed: Feed,
    bodies: Iterable,
    run_date: date = date(2025, 6, 2),
    first_id: int = 1,
) -> DataFrame:
    """Create a DataFrame of HTTP 200 responses from the feed's default source.

    Bodies other than strings and None are serialized as JSON.
    """
    texts = (
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    )
    fetched_at = utc_datetime(f"{run_date}T00:05")
    rows = [
        (n, feed.default_source, run_date, fetched_at, 200, text)
        for n, text in enumerate(texts, first_id)
    ]
    return create_df(spark, feed.table, rows)


def make_wind_hour(time: str, **speeds) -> dict:
    return {"time": time, "windSpeed": speeds}


def make_price_payload(*records: tuple) -> dict:
    return {
        "response": {
            "data": [
                {"period": period, "series": "RBRTE", "value": value}
                for period, value in records
            ]
        }
    }


def make_rate_payload(time: str, **rates) -> dict:
    return {"time_last_update_utc": time, "conversion_rates": rates}


@dataclass
class FakeLanding:
    """Fake landing zone backed by DataFrames keyed by feed name. Other feeds return an empty DataFrame."""

    spark: SparkSession
    feeds: dict[str, DataFrame]

    def payloads(self, feed: Feed) -> DataFrame:
        return (
            self.feeds[feed.name]
            if feed.name in self.feeds
            else create_df(self.spark, feed.table, [])
        )
