"""Track which daily load appended which rows of a dimension.

A load's new surrogate keys are consecutive, so one ledger entry covers them. The entry is written before the rows:
if the load fails in between, the entry refers to keys that no row has and that are never reused.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from windfare.operators.dimensions import Dimension
from windfare.sources.files import create_literal_df
from windfare.sources.store import Store

_LOADED, _REVERTED = "loaded", "reverted"


@dataclass(frozen=True)
class Ledger:
    """A snapshot of a dimension's ledger. ``loads`` maps each loaded, non-reverted run date to its key ranges."""

    store: Store
    dimension: Dimension
    loads: Mapping[date, list[range]]
    last_entry: int

    @classmethod
    def read(cls, store: Store, dimension: Dimension) -> Ledger:
        """Read the ledger. It grows by one row per daily load regardless of load size, so it is safe to collect."""
        loads, entry_id = {}, 0
        for entry_id, run_date, action, first_key, last_key in sorted(
            store.read(dimension.ledger).collect()
        ):
            if action == _REVERTED:
                loads.pop(run_date, None)
            else:
                loads.setdefault(run_date, []).extend(
                    [] if first_key is None else [range(first_key, last_key + 1)]
                )
        return cls(store, dimension, loads, entry_id)

    def note_loads(self, keys_by_date: Mapping[date, range]) -> None:
        """Record each date's key range. A date with no new keys is recorded once: a revert may need its skipped records."""
        self._write(
            (
                run_date,
                _LOADED,
                *((key_range[0], key_range[-1]) if key_range else (None, None)),
            )
            for run_date, key_range in keys_by_date.items()
            if key_range or run_date not in self.loads
        )

    def note_revert(self, run_date: date) -> None:
        self._write(
            [(run_date, _REVERTED, None, None)] if run_date in self.loads else []
        )

    def _write(self, entries: Iterable[tuple]) -> None:
        if rows := [(self.last_entry + 1, *entry) for entry in entries]:
            self.store.append(
                self.dimension.ledger,
                create_literal_df(self.store.spark, self.dimension.ledger, rows),
            )
