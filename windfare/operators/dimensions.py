"""Key definitions and deduplication rules for the three feed dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare import schemas
from windfare.operators.frames import top_row_per_group
from windfare.operators.skew import reduce_by_key


@dataclass(frozen=True)
class Dimension:
    """``key`` is the surrogate key; ``source`` and ``moment`` form the natural key."""

    label: str
    table: schemas.Table
    key: str
    source: str
    moment: str
    measures: tuple[str, ...]

    @property
    def natural_key(self) -> list[str]:
        return [self.source, self.moment]

    @property
    def attributes(self) -> list[str]:
        """All non-key columns, measures first."""
        keys_and_measures = {self.key, *self.natural_key, *self.measures}
        return [
            *self.measures,
            *(
                column
                for column in self.table.columns
                if column not in keys_and_measures
            ),
        ]

    @property
    def marks(self) -> schemas.Table:
        """The watermark table that tracks this dimension's allocated surrogate keys."""
        return schemas.KEY_WATERMARKS.named(f"{self.key}_marks")

    @property
    def merge_marks(self) -> schemas.Table:
        """The table of surrogate key watermarks at which this dimension last had unique natural keys."""
        return schemas.KEY_WATERMARKS.named(f"{self.key}_merge_marks")

    @property
    def ledger(self) -> schemas.Table:
        """The table that records the surrogate keys allocated to each daily load of this dimension."""
        return schemas.LEDGER.named(f"{self.key}_ledger")

    def day(self) -> Column:
        """Return a row's calendar date, or null if it is undated."""
        return self.table.day()


WEATHER = Dimension(
    "weather",
    schemas.DIM_WEATHER,
    "weather_key",
    "zone_id",
    "reading_time",
    ("avg_wind_speed",),
)
PRICES = Dimension(
    "prices", schemas.DIM_PRICES, "brent_key", "series", "price_date", ("price",)
)
RATES = Dimension(
    "rates",
    schemas.DIM_RATES,
    "currency_key",
    "home_code",
    "time_last_update_utc",
    ("usd_rate", "eur_rate"),
)
DIMENSIONS = (WEATHER, PRICES, RATES)


@dataclass(frozen=True)
class StarDimensions:
    """The DataFrames of the three feed dimensions."""

    weather: DataFrame
    prices: DataFrame
    rates: DataFrame

    def __getitem__(self, dimension: Dimension) -> DataFrame:
        return getattr(self, dimension.label)


def deduplicate_by_natural_key(
    df: DataFrame, dimension: Dimension, *extra_aggs: Column, few_keys: bool = False
) -> DataFrame:
    """Keep the row with the smallest surrogate key for each natural key, dropping undated rows.

    Runs a count to size the tasks, unless the caller sets ``few_keys`` to indicate low key cardinality.
    """
    attribute_aggs = [
        F.min_by(column, dimension.key).alias(column) for column in dimension.attributes
    ]
    dated_rows = df.filter(F.col(dimension.moment).isNotNull())

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*dimension.natural_key).agg(
            F.min(dimension.key).alias(dimension.key), *attribute_aggs, *extra_aggs
        )

    return (
        deduplicate(dated_rows)
        if few_keys
        else reduce_by_key(dated_rows, dimension.natural_key, deduplicate)
    )


def first_offered(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the record with the earliest run date per natural key, breaking ties by smallest attribute values."""
    return top_row_per_group(
        records,
        dimension.natural_key,
        ["run_date", *dimension.attributes],
        highest=False,
    )


def unseen(records: DataFrame, existing: DataFrame, dimension: Dimension) -> DataFrame:
    """Return records whose natural key is not in ``existing``. Existing keys are deduplicated before the anti join."""
    join_keys = dimension.natural_key
    return records.join(
        reduce_by_key(existing.select(*join_keys), join_keys, lambda df: df.distinct()),
        join_keys,
        "left_anti",
    )
