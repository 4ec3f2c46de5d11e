"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.costing import DateRange
from windfare.functions.dates import month_name, weekday_name, weekend_flag


def build_date_spine(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Generate one ``date_key`` per day. Offsets are in days, not seconds, so DST changes cannot skip a date."""
    if date_range.last < date_range.first:
        raise ValueError(
            f"the calendar ends on {date_range.last}, before its start on {date_range.first}"
        )
    offsets = spark.range(
        0, (date_range.last - date_range.first).days + 1, numPartitions=1
    )
    return offsets.select(
        F.date_add(F.lit(date_range.first), F.col("id").cast("int")).alias("date_key")
    )


def explode_days(date_range: DateRange) -> Column:
    """Return a generator expression that emits one row per day in the range."""
    return F.explode(F.sequence(F.lit(date_range.first), F.lit(date_range.last)))


def calendar_columns(date_col: Column | str) -> dict[str, Column]:
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "day_of_week": weekday_name(date_col),
        "month_name": month_name(date_col),
        "quarter": F.quarter(date_col),
        "is_weekend": weekend_flag(date_col),
    }


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    return build_date_spine(spark, date_range).withColumns(calendar_columns("date_key"))
