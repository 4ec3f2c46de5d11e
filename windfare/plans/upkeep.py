"""Incremental store maintenance: late-arriving readings, upserts and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.dates import utc_date, date_in_ranges
from windfare.operators.dimensions import (
    PRICES,
    WEATHER,
    Dimension,
    deduplicate_by_natural_key,
    unseen,
)
from windfare.operators.fact import (
    ZONE_DAY_KEY,
    aggregate_daily_wind,
    fact_columns,
    with_quotes,
)
from windfare.operators.feeds import extract_daily_prices, filter_valid_messages
from windfare.operators.frames import (
    build_date_pruning_filter,
    get_covering_spans,
    top_row_per_group,
)
from windfare.operators.keys import assign_sequential_keys
from windfare.operators.skew import salted_join
from windfare.plans.appends import (
    append_keyed,
    append_rows,
    last_key,
    read_high_water_mark,
    write_high_water_mark,
    rewrite_dimension,
    assign_surrogate_keys,
)
from windfare.plans.fact_marks import FactMark
from windfare.schemas import DIM_WEATHER, WEATHER_KEY_MAP, ZONE_FACT
from windfare.session import checkpoint_dataframe, estimate_partition_count
from windfare.sources.store import Store, read_star_for_costing

_FETCH_ORDER = ["fetched_at", "record_id", "avg_wind_speed"]


def _with_reading_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("reading_date", utc_date("reading_time"))


def append_messages(store: Store, wind_hours: DataFrame) -> DataFrame:
    """Append distinct valid hourly messages, assigning surrogate keys in ``record_id`` order."""
    messages = _with_reading_date(
        filter_valid_messages(wind_hours).drop("fetched_at").distinct()
    )
    return append_rows(store, WEATHER, messages, order_by=["record_id"]).select(
        "record_id", *DIM_WEATHER.columns
    )


def merge_latest_wind(store: Store, wind_hours: DataFrame) -> DataFrame:
    """Upsert the latest forecast for each zone and hour into the weather dimension."""
    latest_readings = top_row_per_group(
        filter_valid_messages(wind_hours),
        WEATHER.natural_key,
        _FETCH_ORDER,
        highest=True,
    )
    return _merge(store, WEATHER, _with_reading_date(latest_readings))


def merge_revised_prices(store: Store, payloads: DataFrame) -> DataFrame:
    """Upsert the most recently fetched price for each series and date into the price dimension."""
    # If a response contains the same date twice, break the tie in favour of the lower price.
    prices = extract_daily_prices(payloads).withColumn("cheapness", -F.col("price"))
    latest_prices = top_row_per_group(
        prices,
        PRICES.natural_key,
        ["fetched_at", "fetch_id", "cheapness", "price"],
        highest=True,
    )
    return _merge(store, PRICES, latest_prices)


def _merge(store: Store, dimension: Dimension, source: DataFrame) -> DataFrame:
    """Upsert one row per natural key and return the new table with ``previous`` and ``action`` columns.

    The first merge after an append rewrites the dimension to deduplicate it. Until the next append,
    merges compare only the dates in the source and rewrite only the partitions that change.
    """
    last_used_key = last_key(store, dimension)
    measure = dimension.attributes[0]
    is_incremental = read_high_water_mark(store, dimension.merge_marks) == last_used_key
    source = checkpoint_dataframe(source) if is_incremental else source
    pruning_filter = (
        build_date_pruning_filter(source, dimension.moment)
        if is_incremental
        else F.lit(True)
    )
    compared = checkpoint_dataframe(
        _join_on_natural_key(
            store.read(dimension.table).filter(pruning_filter), source, dimension
        )
    )
    inserted = assign_sequential_keys(
        compared.filter("action = 'inserted'"), dimension.key, last_used_key
    )
    merged = compared.filter("action != 'inserted'").unionByName(inserted.rows)
    high_water_mark = last_used_key + len(inserted.keys)

    if not is_incremental:
        rewrite_dimension(store, dimension, merged, high_water_mark)
    elif not (changed := merged.filter("action != 'unchanged'")).isEmpty():
        write_high_water_mark(store, dimension.marks, high_water_mark)
        FactMark.read(store).withdraw()
        store.replace_rows(dimension.table, changed, [dimension.key])
    write_high_water_mark(store, dimension.merge_marks, high_water_mark)
    unaffected = store.read(dimension.table).filter(~pruning_filter)
    return merged.unionByName(
        unaffected.withColumns(
            {"previous": F.col(measure), "action": F.lit("unchanged")}
        )
    )


def _join_on_natural_key(
    stored: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Full outer join stored and source rows. Both are grouped by the natural key, so no extra shuffle is needed."""
    measure, *other_attributes = dimension.attributes
    target = deduplicate_by_natural_key(stored, dimension).withColumnRenamed(
        measure, "previous"
    )
    new_columns = (F.col(name).alias(f"new_{name}") for name in dimension.attributes)
    incoming = source.select(*dimension.natural_key, *new_columns)
    previous = F.col("previous")
    new = F.col(f"new_{measure}")
    return target.join(incoming, dimension.natural_key, "full").select(
        dimension.key,
        *dimension.natural_key,
        F.coalesce(new, previous).alias(measure),
        *(F.coalesce(name, f"new_{name}").alias(name) for name in other_attributes),
        previous,
        F.when(previous.isNull(), "inserted")
        .when(new != previous, "updated")
        .otherwise("unchanged")
        .alias("action"),
    )


def compact_weather(store: Store) -> DataFrame:
    """Deduplicate the weather dimension and partition it by day, keeping the first row per zone and timestamp.

    The mapping from removed to retained keys is written first, so every removed key stays traceable.
    """
    weather = store.read(DIM_WEATHER)
    has_conflict = (F.min("avg_wind_speed") != F.max("avg_wind_speed")).alias(
        "conflicting"
    )
    deduplicated = checkpoint_dataframe(
        deduplicate_by_natural_key(
            weather, WEATHER, F.count("*").alias("copies"), has_conflict
        )
    )
    duplicate_keys = deduplicated.filter("copies > 1").select(
        *WEATHER.natural_key, F.col("weather_key").alias("kept_key")
    )
    key_map = (
        salted_join(
            weather,
            duplicate_keys,
            WEATHER.natural_key,
            "weather_key",
            tasks=estimate_partition_count(weather),
        )
        .filter("weather_key != kept_key")
        .select(F.col("weather_key").alias("removed_key"), "kept_key")
    )
    store.append(
        WEATHER_KEY_MAP,
        key_map.join(store.read(WEATHER_KEY_MAP), "removed_key", "left_anti"),
    )
    rewrite_dimension(
        store, WEATHER, deduplicated, last_key(store, WEATHER), by_day=True
    )
    return deduplicated


def refresh_fact(
    store: Store, wind_hours: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Append new hourly readings, recompute only the affected zone-days and return their old and new values.

    The fact is written before the readings: if the job stops in between, the next run still treats
    the readings as new and reprocesses them, whereas the reverse order would leave the fact stale.
    """
    earliest_readings = top_row_per_group(
        filter_valid_messages(wind_hours),
        WEATHER.natural_key,
        _FETCH_ORDER,
        highest=False,
    )
    existing = store.read(DIM_WEATHER).filter(
        build_date_pruning_filter(wind_hours, "reading_time")
    )
    keyed = assign_surrogate_keys(
        store, WEATHER, _with_reading_date(unseen(earliest_readings, existing, WEATHER))
    )
    new_readings = keyed.rows.select(*DIM_WEATHER.columns)
    spans = get_covering_spans(
        new_readings.filter(date_in_ranges("reading_date", [costing.span])),
        "reading_date",
    )

    star = read_star_for_costing(store, costing, spans)
    readings = star.weather.withColumn("is_new", F.lit(False)).union(
        new_readings.withColumn("is_new", F.lit(True))
    )
    affected_days = aggregate_daily_wind(
        readings, F.count_if("is_new").alias("new_readings")
    ).filter("new_readings > 0")
    previous_fact = store.read(ZONE_FACT, spans).select(
        *ZONE_DAY_KEY,
        F.col("total_cost_usd").alias("old_total_usd"),
        F.col("weather_impact_score").alias("old_score"),
    )
    updated_fact = checkpoint_dataframe(
        with_quotes(
            affected_days.join(previous_fact, ZONE_DAY_KEY), star, costing
        ).select(
            *ZONE_DAY_KEY,
            "new_readings",
            "old_total_usd",
            "old_score",
            *fact_columns(costing),
        )
    )
    store.replace_rows(ZONE_FACT, updated_fact, ZONE_DAY_KEY)
    append_keyed(store, WEATHER, keyed)
    return updated_fact.select(
        *ZONE_DAY_KEY,
        "new_readings",
        "old_total_usd",
        F.col("total_cost_usd").alias("new_total_usd"),
        "old_score",
        F.col("weather_impact_score").alias("new_score"),
    )
