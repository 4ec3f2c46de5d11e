"""Load landed responses into the dimensions, then build a fact table from the dimensions.

``run_transformation`` appends without deduplicating. The history load, the daily load and the
backfill append only natural keys that are not stored yet. They check only against the stored rows,
so they are idempotent and can be rerun after a failure at any point.

Those three rebuild the zone fact from the full history. With ``incremental`` they produce the same fact
by recomputing only the days that have changed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing, DateRange
from windfare.functions.dates import timestamp_in_range, date_in_ranges
from windfare.operators import feeds
from windfare.operators.calendar import build_calendar
from windfare.operators.dimensions import (
    DIMENSIONS,
    PRICES,
    RATES,
    WEATHER,
    Dimension,
    first_offered,
    unseen,
)
from windfare.operators.fact import ZONE_DAY_KEY, build_daily_fact, build_zone_fact
from windfare.operators.frames import (
    build_date_pruning_filter,
    get_covering_spans,
    union_by_name,
)
from windfare.operators.keys import KeyedRows, assign_sequential_keys
from windfare.operators.skew import reduce_by_key
from windfare.plans.appends import (
    append_keyed,
    append_rows,
    assign_keys_by_run_date,
    last_key,
)
from windfare.plans.fact_marks import FactMark, basis_of
from windfare.plans.ledger import Ledger
from windfare.schemas import DAILY_FACT, DIM_DATE, LOAD_LOG, ZONE_FACT
from windfare.session import run_concurrently, checkpoint_dataframe, task_count
from windfare.sources.landing import (
    PRICE_FEED,
    RATE_FEED,
    WIND_FEED,
    Landing,
    filter_landing_by_run_date,
)
from windfare.sources.store import Store, read_star_for_costing

FEED_BY_DIMENSION = {WEATHER: WIND_FEED, PRICES: PRICE_FEED, RATES: RATE_FEED}


def extract_valid_records(
    payloads: DataFrame, dimension: Dimension, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Extract the valid records from the dimension's feed, with their fetch ID and position in the payload."""
    if dimension is WEATHER:
        records = feeds.extract_wind_readings(payloads)
    elif dimension is PRICES:
        records = feeds.extract_daily_prices(payloads)
    else:
        records = feeds.extract_rate_snapshots(payloads, costing.base_code)
    return records.select(
        "fetch_id",
        "position",
        "run_date",
        *dimension.natural_key,
        *dimension.attributes,
    )


def write_calendar(store: Store, costing: Costing = DEFAULT_COSTING) -> None:
    store.overwrite(DIM_DATE, build_calendar(store.spark, costing.span))


def rebuild_daily_fact(store: Store, costing: Costing = DEFAULT_COSTING) -> DataFrame:
    """Rebuild and return the daily fact across all zones from the stored calendar and dimensions."""
    store.overwrite(
        DAILY_FACT,
        build_daily_fact(
            store.read(DIM_DATE), read_star_for_costing(store, costing), costing
        ),
    )
    return store.read(DAILY_FACT)


def rebuild_zone_fact(
    store: Store, zones: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Rebuild and return the zone fact from the stored calendar and dimensions."""
    FactMark.read(store).withdraw()
    store.overwrite(
        ZONE_FACT,
        build_zone_fact(
            store.read(DIM_DATE), zones, read_star_for_costing(store, costing), costing
        ),
    )
    return store.read(ZONE_FACT)


def update_zone_fact(
    store: Store, zones: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Like ``rebuild_zone_fact``, but recompute only the days with rows appended by any job since the last update.

    Falls back to a full rebuild on the first run, when the zones or costing change, and after a merge, a compaction
    or a non-incremental rebuild. Otherwise, nothing is written if there are no new rows.
    """
    state_lookups = [partial(FactMark.read, store), partial(basis_of, zones, costing)]
    watermark, basis, *last_key_values = run_concurrently(
        store.spark,
        *state_lookups,
        *(partial(last_key, store, dim) for dim in DIMENSIONS),
    )
    last_keys = dict(zip(DIMENSIONS, last_key_values))
    if watermark.basis != basis:
        rebuild_zone_fact(store, zones, costing)
        watermark = FactMark.read(store)
    elif changed_dims := [
        dim for dim in DIMENSIONS if last_keys[dim] > watermark.keys[dim]
    ]:
        star = read_star_for_costing(store, costing)
        affected_dates = (
            star[dim]
            .filter(F.col(dim.key) > watermark.keys[dim])
            .select(dim.day().alias("date"))
            for dim in changed_dims
        )
        _recompute_costs(
            store,
            zones,
            get_covering_spans(union_by_name(affected_dates), "date"),
            costing,
        )
    watermark.move_to(basis, last_keys)
    return store.read(ZONE_FACT)


def write_zone_fact(
    store: Store, zones: DataFrame, costing: Costing, incremental: bool
) -> DataFrame:
    return (update_zone_fact if incremental else rebuild_zone_fact)(
        store, zones, costing
    )


def _recompute_costs(
    store: Store, zones: DataFrame, spans: list[DateRange], costing: Costing
) -> None:
    if spans:
        scoped_costing = replace(costing, start=spans[0].first, end=spans[-1].last)
        affected_dates = store.read(DIM_DATE).filter(date_in_ranges("date_key", spans))
        recomputed_fact = build_zone_fact(
            affected_dates,
            zones,
            read_star_for_costing(store, scoped_costing, spans),
            scoped_costing,
        )
        store.replace_rows(
            ZONE_FACT, checkpoint_dataframe(recomputed_fact), ZONE_DAY_KEY
        )


def append_feed(
    landing: Landing,
    store: Store,
    dimension: Dimension,
    costing: Costing = DEFAULT_COSTING,
    in_fetch_order: bool = False,
) -> DataFrame:
    """Append every valid record of a feed, including duplicates, and return the new rows."""
    payloads = landing.payloads(FEED_BY_DIMENSION[dimension])
    if in_fetch_order:
        # Parsing preserves payload order, so only the payloads need sorting.
        payloads = payloads.repartitionByRange(
            task_count(store.spark), "fetch_id"
        ).sortWithinPartitions("fetch_id")
    return append_rows(
        store,
        dimension,
        extract_valid_records(payloads, dimension, costing).drop("run_date"),
    )


def run_transformation(
    landing: Landing, store: Store, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Append all three feeds without deduplicating, assigning keys in fetch order, and rebuild the daily fact."""
    _write_dimensions(
        store,
        costing,
        lambda dim: append_feed(landing, store, dim, costing, in_fetch_order=True),
    )
    return rebuild_daily_fact(store, costing)


def append_history(
    landing: Landing,
    store: Store,
    dimension: Dimension,
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Run the history load for one dimension and return the appended rows."""
    records = _extract_relevant_records(
        landing.payloads(FEED_BY_DIMENSION[dimension]), dimension, costing
    )
    if dimension is PRICES:
        records = records.filter(dimension.day() >= costing.start)
    keyed = _assign_keys(
        store,
        dimension,
        lambda: _find_new_records(
            store, dimension, _materialize_records(records), costing
        ),
    )
    append_keyed(store, dimension, keyed)
    return keyed.rows


def run_history_load(
    landing: Landing,
    store: Store,
    zones: DataFrame,
    costing: Costing = DEFAULT_COSTING,
    incremental: bool = False,
) -> DataFrame:
    """Append all landed records not yet stored (prices only from the calendar's start) and rebuild the zone fact.

    Existing rows take precedence over incoming records, so revised values are ignored.
    """
    _write_dimensions(
        store, costing, lambda dim: append_history(landing, store, dim, costing)
    )
    return write_zone_fact(store, zones, costing, incremental)


def run_daily_load(
    landing: Landing,
    store: Store,
    zones: DataFrame,
    run_date: date,
    costing: Costing = DEFAULT_COSTING,
    incremental: bool = False,
) -> DataFrame:
    """Append the new records one run fetched for its own date, and rebuild the zone fact from the full history."""

    def append_day(dimension: Dimension) -> None:
        payloads = filter_landing_by_run_date(landing, run_date).payloads(
            FEED_BY_DIMENSION[dimension]
        )
        records = extract_run_day_records(payloads, dimension, costing)
        keyed = _assign_keys(
            store,
            dimension,
            lambda: _find_new_records(store, dimension, records, costing, run_date),
        )
        Ledger.read(store, dimension).note_loads({run_date: keyed.keys})
        if keyed.keys:
            store.append(dimension.table, keyed.rows)

    _write_dimensions(store, costing, append_day)
    return write_zone_fact(store, zones, costing, incremental)


def run_backfill(
    landing: Landing,
    store: Store,
    zones: DataFrame,
    costing: Costing = DEFAULT_COSTING,
    incremental: bool = False,
) -> DataFrame:
    """Run the daily load for every landed run date and return the new load log entries.

    Loading dates in ascending order takes each natural key from the earliest run date that contains it,
    so a single pass over all dates is equivalent to one load per date.
    """

    def backfill_dimension(dimension: Dimension) -> DataFrame:
        feed = FEED_BY_DIMENSION[dimension]
        payloads = landing.payloads(feed)
        candidates = _materialize_records(
            extract_run_day_records(payloads, dimension, costing)
        )
        new_rows, keys_by_date = assign_keys_by_run_date(
            store, dimension, _find_new_records(store, dimension, candidates, costing)
        )
        empty_keys_by_date = {
            run_date: range(0)
            for (run_date,) in payloads.select("run_date").distinct().collect()
        }
        Ledger.read(store, dimension).note_loads(empty_keys_by_date | keys_by_date)
        if keys_by_date:
            store.append(dimension.table, new_rows)
        stages = {"payloads": payloads, "candidates": candidates, "appended": new_rows}
        return union_by_name(
            df.select(
                F.lit(feed.name).alias("feed"), "run_date", F.lit(stage).alias("stage")
            )
            for stage, df in stages.items()
        )

    stage_rows = union_by_name(_write_dimensions(store, costing, backfill_dimension))
    counts = (
        F.count_if(F.col("stage") == stage).alias(stage)
        for stage in ("payloads", "candidates", "appended")
    )
    load_log = checkpoint_dataframe(stage_rows.groupBy("feed", "run_date").agg(*counts))
    store.append(LOAD_LOG, load_log)
    write_zone_fact(store, zones, costing, incremental)
    return load_log


def extract_run_day_records(
    payloads: DataFrame, dimension: Dimension, costing: Costing
) -> DataFrame:
    """Extract the records for a daily load: wind and prices dated on their run date, and all rate snapshots."""
    records = _extract_relevant_records(payloads, dimension, costing)
    return (
        records
        if dimension is RATES
        else records.filter(dimension.day() == F.col("run_date"))
    )


def _extract_relevant_records(
    payloads: DataFrame, dimension: Dimension, costing: Costing
) -> DataFrame:
    """Extract the valid records, restricting prices to ``costing.series``."""
    if dimension is not PRICES:
        return extract_valid_records(payloads, dimension, costing)
    return extract_valid_records(
        payloads.filter(feeds.may_contain_series(costing.series)), PRICES
    ).filter(F.col("series") == costing.series)


def _write_dimensions[R](
    store: Store, costing: Costing, append_dimension: Callable[[Dimension], R]
) -> list[R]:
    """Write the calendar and the three feed dimensions concurrently, since they are independent."""
    append_jobs = (partial(append_dimension, dim) for dim in DIMENSIONS)
    return run_concurrently(
        store.spark, *append_jobs, partial(write_calendar, store, costing)
    )[:-1]


def _materialize_records(records: DataFrame) -> DataFrame:
    return checkpoint_dataframe(records.drop("fetch_id", "position"))


def _assign_keys(
    store: Store, dimension: Dimension, get_new_rows: Callable[[], DataFrame]
) -> KeyedRows:
    """Assign surrogate keys to the new rows, looking up the store's last key while the rows are computed."""
    jobs = lambda: assign_sequential_keys(get_new_rows(), dimension.key), partial(
        last_key, store, dimension
    )
    keyed, key_offset = run_concurrently(store.spark, *jobs)
    return keyed.raised(dimension.key, key_offset)


def _find_new_records(
    store: Store,
    dimension: Dimension,
    records: DataFrame,
    costing: Costing,
    run_date: date | None = None,
) -> DataFrame:
    """Return one record per natural key not yet stored, comparing only against stored rows on the incoming dates.

    Wind and price records for one ``run_date`` fall within a day of it, so their dates are known without a scan.
    Records for all run dates arrive checkpointed, and are distributed across tasks according to their row count.
    """
    if run_date is None or dimension is RATES:
        date_filter = build_date_pruning_filter(records, dimension.moment)
    elif dimension is PRICES:
        date_filter = F.col(dimension.moment) == run_date
    else:
        date_filter = timestamp_in_range(
            dimension.moment,
            DateRange(run_date - timedelta(1), run_date + timedelta(1)),
        )
    existing_rows = store.read(
        dimension.table,
        only={"series": costing.series} if dimension is PRICES else None,
    )
    deduplicate = partial(first_offered, dimension=dimension)
    candidates = (
        deduplicate(records)
        if run_date
        else reduce_by_key(records, dimension.natural_key, deduplicate)
    )
    return unseen(candidates, existing_rows.filter(date_filter), dimension)
