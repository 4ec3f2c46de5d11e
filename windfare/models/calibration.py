"""Estimate each wind provider's systematic offset, controlling for which providers reported together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.functions.wind import speed_sum
from windfare.reports.forecasts import get_multi_provider_messages
from windfare.session import checkpoint_dataframe


def _entry_weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("entries")) / F.sum("entries")


def estimate_provider_offsets(
    wind_hours: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate provider offsets by alternately updating the message levels and the offsets.

    A message's level is its raw mean minus the mean offset of its providers. That correction is the
    same for all messages with the same panel of providers, so the messages are aggregated once into
    a mean and variance per panel and provider, and the iterations run on that summary.
    """
    messages = get_multi_provider_messages(wind_hours).select(
        F.col("entries.provider").alias("panel"),
        (speed_sum(F.col("entries.speed")) / F.array_size("entries")).alias(
            "plain_mean"
        ),
        "entries",
    )
    deviation = F.col("speed") - F.col("plain_mean")
    summary = checkpoint_dataframe(
        messages.select("panel", "plain_mean", F.inline("entries"))
        .groupBy("panel", "provider")
        .agg(
            F.count("*").alias("entries"),
            F.avg(deviation).alias("deviation"),
            F.var_pop(deviation).alias("variance"),
        )
    )

    panel_window = Window.partitionBy("panel")
    correction = F.sum(F.col("provider_offset") * F.col("entries")).over(
        panel_window
    ) / F.sum("entries").over(panel_window)
    residuals = summary.withColumn("excess", F.col("deviation"))
    for _ in range(num_iterations - 1):
        offsets = residuals.groupBy("provider").agg(
            _entry_weighted_mean(F.col("excess")).alias("provider_offset")
        )
        residuals = summary.join(offsets, "provider").withColumn(
            "excess", F.col("deviation") + correction
        )

    offset = _entry_weighted_mean(F.col("excess"))
    mean_square = _entry_weighted_mean(
        F.col("variance") + F.col("excess") * F.col("excess")
    )
    return residuals.groupBy("provider").agg(
        F.sum("entries").alias("entries"),
        offset.alias("provider_offset"),
        F.sqrt(F.greatest(mean_square - offset * offset, F.lit(0.0))).alias(
            "residual_rmse"
        ),
    )
