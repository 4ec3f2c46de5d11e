"""Revert one daily load from the star schema after later loads have run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing, DateRange
from windfare.functions.dates import date_to_epoch_seconds, date_in_ranges
from windfare.operators.changes import ACTION, UPDATED, row_changes
from windfare.operators.dimensions import (
    DIMENSIONS,
    PRICES,
    WEATHER,
    Dimension,
    StarDimensions,
    first_offered,
    unseen,
)
from windfare.operators.fact import ZONE_DAY_KEY, build_zone_fact
from windfare.operators.frames import (
    build_date_pruning_filter,
    get_covering_spans,
    union_by_name,
)
from windfare.plans.appends import assign_keys_by_run_date
from windfare.plans.ledger import Ledger
from windfare.plans.loads import FEED_BY_DIMENSION, extract_run_day_records
from windfare.schemas import DIM_DATE, ZONE_FACT
from windfare.session import checkpoint_dataframe, map_concurrently
from windfare.sources.landing import Landing
from windfare.sources.store import Store, read_star_for_costing

# Maximum days between two runs that can contain the same natural key. A run loads prices for its own date and hours
# with that local date, at UTC offsets of up to 18 hours either way. Rate snapshots can be any age, so have no limit.
_KEY_CONFLICT_WINDOW_DAYS = {WEATHER: 2, PRICES: 0}


def revert_load(
    landing: Landing,
    store: Store,
    zones: DataFrame,
    run_date: date,
    costing: Costing = DEFAULT_COSTING,
) -> DataFrame:
    """Restore the dimensions and zone fact as if the run date had never been loaded, apart from new surrogate keys.

    Rows appended for that date by daily loads or a backfill are removed. If other loaded dates had records with the
    same natural key that were skipped, the one that now takes precedence is appended. All other rows keep their keys,
    and only the affected days are recomputed. Returns each removed row's ``dimension``, ``source``, ``row_time`` and
    ``old_value``, and the ``new_value`` of its replacement, if any.

    Reverting is idempotent, and an interrupted revert can be completed by rerunning it: the fact is written first,
    while the rows that identify the affected days still exist. The landed data is not modified, so land the
    date again before a later load or backfill reloads it.
    """
    reversals = map_concurrently(
        store.spark,
        lambda dim: _plan_reversal(landing, store, dim, run_date, costing),
        DIMENSIONS,
    )
    reversals_by_dim = dict(zip(DIMENSIONS, reversals))
    _correct_fact(store, zones, reversals_by_dim, costing)
    map_concurrently(
        store.spark, lambda reversal: reversal.carry_out(store, run_date), reversals
    )
    return union_by_name(reversal.report() for reversal in reversals)


@dataclass(frozen=True)
class _Reversal:
    """Planned changes to one dimension. ``removed`` and ``added`` are checkpointed, so they stay valid after the writes."""

    dimension: Dimension
    is_removed: Column
    removed: DataFrame
    added: DataFrame

    def applied_to(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.is_removed).unionByName(self.added)

    def days(self) -> DataFrame:
        return self.removed.unionByName(self.added).select(
            self.dimension.day().alias("date")
        )

    def carry_out(self, store: Store, run_date: date) -> None:
        if not self.removed.isEmpty():
            store.exchange_rows(
                self.dimension.table, self.removed, self.added, [self.dimension.key]
            )
        Ledger.read(store, self.dimension).note_revert(run_date)

    def report(self) -> DataFrame:
        dim = self.dimension
        measure = F.col(self.dimension.measures[0])
        is_date = dim.table.types[dim.moment] == "date"
        replacements = self.added.select(*dim.natural_key, measure.alias("new_value"))
        return self.removed.join(replacements, dim.natural_key, "left").select(
            F.lit(dim.label).alias("dimension"),
            F.col(dim.source).cast("string").alias("source"),
            (
                F.timestamp_seconds(date_to_epoch_seconds(dim.moment))
                if is_date
                else F.col(dim.moment)
            ).alias("row_time"),
            measure.alias("old_value"),
            "new_value",
        )


def _plan_reversal(
    landing: Landing,
    store: Store,
    dimension: Dimension,
    run_date: date,
    costing: Costing,
) -> _Reversal:
    """Find the rows to remove and add, and record the new keys under their own run dates so they can be reverted too."""
    ledger = Ledger.read(store, dimension)
    existing_rows = store.read(dimension.table)
    key_filters = (
        F.col(dimension.key).between(key_range[0], key_range[-1])
        for key_range in ledger.loads.get(run_date, ())
    )
    is_removed = reduce(or_, key_filters, F.lit(False))
    window_days = _KEY_CONFLICT_WINDOW_DAYS.get(dimension)
    run_date_spans = None if window_days is None else [DateRange(run_date, run_date)]
    removed = checkpoint_dataframe(
        store.read(dimension.table, run_date_spans).filter(is_removed)
    )
    candidate_dates = [
        day
        for day in ledger.loads
        if day != run_date
        and (window_days is None or abs(day - run_date).days <= window_days)
    ]
    if not candidate_dates or removed.isEmpty():
        return _Reversal(dimension, is_removed, removed, removed.limit(0))

    payloads = landing.payloads(FEED_BY_DIMENSION[dimension]).filter(
        F.col("run_date").isin(candidate_dates)
    )
    candidates = first_offered(
        extract_run_day_records(payloads, dimension, costing), dimension
    )
    rows_to_replace = unseen(
        removed,
        existing_rows.filter(
            ~is_removed & build_date_pruning_filter(removed, dimension.moment)
        ),
        dimension,
    )
    added, keys_by_date = assign_keys_by_run_date(
        store,
        dimension,
        candidates.join(rows_to_replace, dimension.natural_key, "left_semi"),
    )
    ledger.note_loads(keys_by_date)
    return _Reversal(
        dimension, is_removed, removed, added.select(*dimension.table.columns)
    )


def _correct_fact(
    store: Store,
    zones: DataFrame,
    reversals_by_dim: Mapping[Dimension, _Reversal],
    costing: Costing,
) -> None:
    """Recompute the affected days with the pending reversals applied to the dimensions, and write the changed rows."""
    affected_dates = union_by_name(
        reversal.days() for reversal in reversals_by_dim.values()
    )
    if not (
        spans := get_covering_spans(
            affected_dates.filter(date_in_ranges("date", [costing.span])), "date"
        )
    ):
        return
    current_star = read_star_for_costing(store, costing, spans)
    reverted_star = StarDimensions(
        *(reversals_by_dim[dim].applied_to(current_star[dim]) for dim in DIMENSIONS)
    )
    recomputed_fact = build_zone_fact(
        store.read(DIM_DATE), zones, reverted_star, costing
    ).filter(date_in_ranges("date", spans))
    changed_rows = checkpoint_dataframe(
        row_changes(store.read(ZONE_FACT, spans), recomputed_fact, ZONE_DAY_KEY).filter(
            F.col(ACTION) == UPDATED
        )
    )
    store.replace_rows(ZONE_FACT, changed_rows, ZONE_DAY_KEY)
