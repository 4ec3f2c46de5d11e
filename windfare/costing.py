"""Configuration for the daily cost calculation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple


class DateRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date


@dataclass(frozen=True)
class Costing:
    """Date range, market quotes and thresholds used by the cost formula.

    The daily cost is ``price * rate + wind_factor * wind``, where the price comes from ``series`` and
    the rate is USD per unit of ``home_code``. The thresholds bucket wind speeds (m/s) into impact scores
    and prices (USD) into fuel categories; a value equal to a threshold falls in the lower band.
    """

    start: date = date(2025, 1, 1)
    end: date = date(2025, 12, 31)
    series: str = "RBRTE"
    home_code: str = "TND"
    base_code: str = "USD"
    wind_factor: float = 5
    rough_wind: float = 10
    severe_wind: float = 20
    medium_price: float = 50
    high_price: float = 100

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the calendar ends on {self.end}, before its start on {self.start}"
            )
        if self.severe_wind < self.rough_wind or self.high_price < self.medium_price:
            raise ValueError("band bounds must be in ascending order")

    @property
    def span(self) -> DateRange:
        return DateRange(self.start, self.end)


DEFAULT_COSTING = Costing()
