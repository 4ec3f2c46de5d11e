"""Gap and outlier detection for prices and exchange rates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.dates import utc_date
from windfare.operators.dimensions import PRICES, RATES, Dimension, StarDimensions
from windfare.operators.fact import get_closing_rates
from windfare.operators.feeds import extract_rate_snapshots
from windfare.operators.frames import union_by_name
from windfare.operators.skew import salted_join
from windfare.session import checkpoint_dataframe


def _weekdays_before(day: Column) -> Column:
    """Count the weekdays from the Monday before the Unix epoch up to, but not including, ``day``."""
    elapsed_days = F.unix_date(day) + 3
    return 5 * F.floor(elapsed_days / 7) + F.least(
        F.pmod(elapsed_days, F.lit(7)), F.lit(5)
    )


def find_gap_ranges(
    star: StarDimensions, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Return each source's missing date ranges, including leading and trailing gaps in the calendar.

    Prices are expected on weekdays and rates daily. A source with only null dates is missing the whole calendar.
    """

    def find_gaps(
        dimension: Dimension, expected_days_before: Callable[[Column], Column]
    ) -> DataFrame:
        source_dates = star[dimension].select(
            F.col(dimension.source).alias("source"), dimension.day().alias("date")
        )
        distinct_dates = source_dates.distinct()
        lower_bound = F.date_sub(F.lit(costing.start), 1)
        upper_bound = F.date_add(F.lit(costing.end), 1)
        bounds = distinct_dates.groupBy("source").agg(
            F.array(
                F.least(F.min("date"), lower_bound),
                F.greatest(F.max("date"), upper_bound),
            )
        )
        next_date = F.lead("date").over(Window.partitionBy("source").orderBy("date"))
        gap_start = F.date_add("date", 1)
        gap_end_exclusive = F.col("resumed")
        return (
            distinct_dates.union(
                bounds.toDF("source", "edges").select("source", F.explode("edges"))
            )
            .filter(F.col("date").isNotNull())
            .withColumn("resumed", next_date)
            .select(
                F.lit(dimension.label).alias("dimension"),
                "source",
                gap_start.alias("gap_start"),
                F.date_sub(gap_end_exclusive, 1).alias("gap_end"),
                (
                    expected_days_before(gap_end_exclusive)
                    - expected_days_before(gap_start)
                )
                .cast("int")
                .alias("missing_days"),
            )
        )

    return union_by_name(
        [find_gaps(PRICES, _weekdays_before), find_gaps(RATES, F.unix_date)]
    ).filter(F.col("missing_days") > 0)


def find_outlier_snapshots(
    rate_payloads: DataFrame,
    rates: DataFrame,
    max_ratio: float = 3,
    window_days: int = 15,
) -> DataFrame:
    """Return landed snapshots whose USD rate differs from the baseline by more than a factor of ``max_ratio``.

    A load would accept them silently, and one misplaced decimal point changes every zone's fuel
    component tenfold. The baseline is the median of the stored closing rates within ``window_days`` either
    side of the snapshot date. Snapshots with no baseline are labelled ``unjudged`` instead of ``slipped``.
    """
    window_dates = F.explode(
        F.sequence(F.date_sub("date", window_days), F.date_add("date", window_days))
    ).alias("day")
    closing_rates = (
        get_closing_rates(rates)
        .filter("rate > 0")
        .select("home_code", window_dates, "rate")
    )
    baseline_rates = closing_rates.groupBy("home_code", "day").agg(
        F.median("rate").alias("usual_rate")
    )
    snapshots = extract_rate_snapshots(rate_payloads).select(
        "fetch_id", *RATES.natural_key, "usd_rate"
    )
    dated_snapshots = checkpoint_dataframe(
        snapshots.withColumn("day", utc_date("time_last_update_utc"))
    )
    joined = salted_join(
        dated_snapshots, baseline_rates, ["home_code", "day"], "fetch_id", "left"
    )
    ratio = F.col("usd_rate") / F.col("usual_rate")
    problem = F.when(ratio.isNull(), "unjudged").when(
        ~ratio.between(1 / max_ratio, max_ratio), "slipped"
    )
    return joined.select(
        *snapshots.columns, "usual_rate", problem.alias("problem")
    ).filter("problem IS NOT NULL")
