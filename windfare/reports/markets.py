"""Reports on oil prices and exchange rates.

Each report first reduces a series or currency to one row per day, so its windows are bounded by the
length of the history and not by how often that history was appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windfare import schemas
from windfare.costing import DEFAULT_COSTING, Costing
from windfare.functions.costs import FUEL_CATEGORIES, fuel_cost_category
from windfare.functions.dates import month_start, parse_mail_moment, utc_date
from windfare.functions.numbers import correlation, parse_number, has_variance
from windfare.operators.dimensions import PRICES, RATES, deduplicate_by_natural_key
from windfare.operators.documents import parse_documents
from windfare.operators.frames import top_row_per_group, with_columns_evaluated_once


def _series_date_window() -> WindowSpec:
    return Window.partitionBy("series").orderBy("price_date")


def _get_positive_prices(prices: DataFrame) -> DataFrame:
    return (
        deduplicate_by_natural_key(prices, PRICES)
        .drop("brent_key")
        .filter(F.col("price") > 0)
    )


def compute_monthly_bars(
    prices: DataFrame, costing: Costing = DEFAULT_COSTING
) -> DataFrame:
    """Compute open, high, low, close and mean prices per series and month, with day counts by fuel category."""
    category = fuel_cost_category(F.col("price"), costing)
    return (
        deduplicate_by_natural_key(prices, PRICES)
        .groupBy("series", month_start("price_date").alias("month_start"))
        .agg(
            F.min_by("price", "price_date").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "price_date").alias("close_price"),
            F.avg("price").alias("avg_price"),
            *(
                F.count_if(category == name).cast("int").alias(f"{name.lower()}_days")
                for name in FUEL_CATEGORIES
            ),
        )
    )


def compute_volatility(prices: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute daily returns, their rolling standard deviation, and the drawdown from the running peak."""
    price = F.col("price")
    returns = _get_positive_prices(prices).withColumn(
        "daily_return", price / F.lag(price).over(_series_date_window()) - 1
    )
    trailing_window = _series_date_window().rowsBetween(1 - window_size, 0)
    has_full_window = F.row_number().over(_series_date_window()) > window_size
    running_peak = F.max(price).over(
        _series_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return returns.withColumns(
        {
            f"volatility_{window_size}": F.when(
                has_full_window, F.stddev_samp("daily_return").over(trailing_window)
            ),
            "drawdown": price / running_peak - 1,
        }
    )


def compute_benchmark_correlation(
    prices: DataFrame, benchmark: str = DEFAULT_COSTING.series, min_pairs: int = 3
) -> DataFrame:
    """Compute correlation and beta of each series' returns against the benchmark's, over their common dates."""
    is_benchmark = F.col("series") == benchmark
    benchmark_prices = _get_positive_prices(prices.filter(is_benchmark)).select(
        "price_date", F.col("price").alias("mark")
    )
    aligned_prices = _get_positive_prices(prices.filter(~is_benchmark)).join(
        benchmark_prices, "price_date"
    )
    # Growth factors give the same statistics as returns, and keep the zero-variance check relative.
    series_growth, benchmark_growth = (
        F.col(name) / F.lag(name).over(_series_date_window())
        for name in ("price", "mark")
    )
    growth = aligned_prices.select(
        "series", series_growth.alias("own"), benchmark_growth.alias("marked")
    ).filter(F.col("own").isNotNull())
    slope = F.try_divide(F.covar_pop("own", "marked"), F.var_pop("marked"))
    return (
        growth.groupBy("series")
        .agg(
            F.count("*").alias("pairs"),
            correlation("own", "marked").alias("correlation"),
            F.when(has_variance("marked"), slope).alias("beta"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def compute_rate_changes(rates: DataFrame) -> DataFrame:
    """Return each currency's closing rate per UTC day, its change from the prior close and its implied euro price."""
    snapshot_columns = ("currency_key", "usd_rate", "eur_rate")
    snapshots = (
        rates.filter(F.col(RATES.moment).isNotNull())
        .groupBy(*RATES.natural_key)
        .agg(
            *(
                F.max_by(column, "currency_key").alias(column)
                for column in snapshot_columns
            )
        )
    )
    closing_rates = snapshots.groupBy("home_code", RATES.day().alias("rate_date")).agg(
        *(F.max_by(column, RATES.moment).alias(column) for column in snapshot_columns),
        F.count("*").alias("snapshots"),
    )
    currency_window = Window.partitionBy("home_code").orderBy("rate_date")
    return closing_rates.select(
        "home_code",
        "rate_date",
        "currency_key",
        "usd_rate",
        "snapshots",
        F.try_divide("usd_rate", "eur_rate").alias("usd_per_eur"),
        F.lag("rate_date").over(currency_window).alias("previous_date"),
        (F.try_divide("usd_rate", F.lag("usd_rate").over(currency_window)) - 1).alias(
            "change"
        ),
    )


def extract_daily_currency_rates(rate_payloads: DataFrame) -> DataFrame:
    """Extract the latest positive rate per base currency, quote currency and UTC day."""
    usd_rate = parse_number(F.try_element_at("document.conversion_rates", F.lit("USD")))
    documents = with_columns_evaluated_once(
        parse_documents(rate_payloads, schemas.ALL_RATES_JSON_SCHEMA),
        quoted_at=parse_mail_moment(F.col("document.time_last_update_utc")),
        dollars=F.when(usd_rate > 0, usd_rate),
    ).filter(F.col("quoted_at").isNotNull())
    quotes = documents.select(
        "home_code",
        utc_date("quoted_at").alias("rate_date"),
        "quoted_at",
        "fetch_id",
        "dollars",
        F.explode("document.conversion_rates").alias("quote_code", "text"),
    )
    valid_quotes = with_columns_evaluated_once(
        quotes, rate=parse_number(F.col("text"))
    ).filter(F.col("rate") > 0)
    key_columns = ["home_code", "quote_code", "rate_date"]
    latest = top_row_per_group(
        valid_quotes,
        key_columns,
        ["quoted_at", "fetch_id", "rate", "dollars"],
        highest=True,
    )
    return latest.select(
        *key_columns,
        "fetch_id",
        "rate",
        (F.col("dollars") / F.col("rate")).alias("usd_per_quote"),
    )
