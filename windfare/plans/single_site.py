"""The single-site star schema: tables with no zone, price series or currency column.

Databases set up for a single location use this schema, as do the dashboards that read them.
``import_site_tables`` imports their history and ``publish`` keeps them up to date; both preserve surrogate keys.
``append_landed_records`` needs no store: it appends directly to such a database, which generates the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare import schemas
from windfare.costing import DEFAULT_COSTING, Costing
from windfare.operators.calendar import build_calendar
from windfare.operators.dimensions import (
    DIMENSIONS,
    PRICES,
    RATES,
    WEATHER,
    Dimension,
    StarDimensions,
)
from windfare.operators.fact import build_daily_fact
from windfare.operators.frames import filter_by_values
from windfare.plans.appends import last_key
from windfare.plans.loads import (
    FEED_BY_DIMENSION,
    extract_valid_records,
    write_calendar,
)
from windfare.session import map_concurrently
from windfare.sources.database import DatabaseStore
from windfare.sources.landing import Landing
from windfare.sources.store import Store, read_star_for_costing

SITE_TABLES = {
    WEATHER: schemas.SITE_WEATHER,
    PRICES: schemas.SITE_PRICES,
    RATES: schemas.SITE_RATES,
}

# Columns that are named differently in the single-site schema.
_TO_SITE_COLUMNS = {
    "reading_time": "time",
    "reading_date": "date",
    "price_date": "period",
    "price": "value",
}
_FROM_SITE_COLUMNS = {
    site_col: store_col for store_col, site_col in _TO_SITE_COLUMNS.items()
}


def publish(
    store: Store,
    target: Store,
    costing: Costing = DEFAULT_COSTING,
    fact_table: str = schemas.DAILY_FACT.name,
    only_new: bool = False,
) -> DataFrame:
    """Write the target's five tables, combining all zones and using the series and currency from ``costing``.

    With ``only_new``, only dimension rows with keys above the target's maximum are appended, which is sufficient
    unless a merge or compaction has changed earlier rows. The fact is written last, after the rows
    it references, and is returned.
    """

    def publish_dimension(dimension: Dimension) -> None:
        site_table = SITE_TABLES[dimension]
        df = store.read(dimension.table, only=_source_filter(dimension, costing))
        if only_new:
            (max_published_key,) = (
                target.read(site_table).agg(F.max(dimension.key)).na.fill(0).first()
            )
            target.append(
                site_table,
                df.filter(F.col(dimension.key) > max_published_key).withColumnsRenamed(
                    _TO_SITE_COLUMNS
                ),
            )
        else:
            target.overwrite(site_table, df.withColumnsRenamed(_TO_SITE_COLUMNS))

    map_concurrently(store.spark, publish_dimension, DIMENSIONS)
    return _write_fact(
        target, read_star_for_costing(store, costing), costing, fact_table
    )


def append_landed_records(
    landing: Landing,
    site_store: DatabaseStore,
    costing: Costing = DEFAULT_COSTING,
    fact_table: str = schemas.DAILY_FACT.name,
) -> DataFrame:
    """Append the landed records in fetch order, without deduplicating, to tables with database-generated keys.

    The three dimension tables must exist, each with an identity column as its key. The fact is then
    rebuilt from their full contents and returned.
    """
    if missing_tables := [
        site_table.name
        for site_table in SITE_TABLES.values()
        if not site_store.has(site_table)
    ]:
        raise ValueError(
            f"create {', '.join(missing_tables)} first, with an identity column as the key"
        )

    def append_dimension(dimension: Dimension) -> None:
        records = extract_valid_records(
            landing.payloads(FEED_BY_DIMENSION[dimension]), dimension, costing
        )
        sorted_records = filter_by_values(
            records, _source_filter(dimension, costing)
        ).orderBy("fetch_id", "position")
        site_store.append(
            SITE_TABLES[dimension].without(dimension.key),
            sorted_records.withColumnsRenamed(_TO_SITE_COLUMNS),
        )

    map_concurrently(site_store.spark, append_dimension, DIMENSIONS)
    star = StarDimensions(
        *(_as_dimension(site_store, dimension, 0, costing) for dimension in DIMENSIONS)
    )
    return _write_fact(site_store, star, costing, fact_table)


def import_site_tables(
    site_store: Store, store: Store, zone_id: int, costing: Costing = DEFAULT_COSTING
) -> None:
    """Seed a new store from single-site tables, as the history of one zone, series and currency."""
    if any(last_key(store, dimension) for dimension in DIMENSIONS):
        raise ValueError(
            "the store has given out keys already, and the adopted ones could collide with them"
        )

    def import_dimension(dimension: Dimension) -> None:
        store.append(
            dimension.table, _as_dimension(site_store, dimension, zone_id, costing)
        )

    map_concurrently(store.spark, import_dimension, DIMENSIONS)


def _source_filter(dimension: Dimension, costing: Costing) -> dict[str, str]:
    """Return the filter for a site's single price series or currency. Wind is unfiltered, as a site combines all zones."""
    return {
        PRICES: {"series": costing.series},
        RATES: {"home_code": costing.home_code},
    }.get(dimension, {})


def _as_dimension(
    site_store: Store, dimension: Dimension, zone_id: int, costing: Costing
) -> DataFrame:
    source_value = F.lit(
        _source_filter(dimension, costing).get(dimension.source, zone_id)
    )
    df = site_store.read(SITE_TABLES[dimension]).withColumnsRenamed(_FROM_SITE_COLUMNS)
    return df.withColumn(
        dimension.source, source_value.cast(dimension.table.types[dimension.source])
    )


def _write_fact(
    site_store: Store, star: StarDimensions, costing: Costing, fact_table: str
) -> DataFrame:
    site_table = schemas.DAILY_FACT.named(fact_table)
    write_calendar(site_store, costing)
    site_store.overwrite(
        site_table,
        build_daily_fact(build_calendar(site_store.spark, costing.span), star, costing),
    )
    return site_store.read(site_table)
