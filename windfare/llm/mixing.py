"""Mix data sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.llm.expressions import uniform
from windfare.llm.frames import columns_except, with_computed_columns
from windfare.operators.skew import salted_join
from windfare.session import checkpoint_dataframe

# Broadcast threshold: the maximum total number of entries in the per-source CDF tables.
_MOST_BROADCAST_NUMBERS = 1_000_000
# The tail probability beyond this many standard deviations is below the resolution of a uniform draw.
_TAIL_DEVIATIONS = 10


def poisson_table(rate: float) -> tuple[int, list[float]]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count."""
    if rate <= 0:
        return 0, [1.0]
    half_width = _TAIL_DEVIATIONS * (math.sqrt(rate) + 1)
    counts = range(
        max(0, math.floor(rate - half_width)), math.ceil(rate + half_width) + 1
    )
    cdf = list(
        accumulate(
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in counts
        )
    )
    return counts.start, [value / cdf[-1] for value in cdf]


def poisson_count(draw: Column, min_count: Column, cdf: Column) -> Column:
    """Invert a ``poisson_table`` CDF: return the smallest count whose cumulative probability exceeds ``draw``."""
    return min_count + F.size(F.filter(cdf, lambda probability: probability <= draw))


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    other_weight: float = 0.0,
) -> DataFrame:
    """Return each source's ``size`` and the repetition ``rate`` needed to reach its target proportion of the mix.

    A document's size is its length in UTF-8 bytes plus one for the separator. The mix is ``epochs`` times the
    corpus size. ``weights`` are normalized over the sources present in ``docs``, and unlisted sources get
    ``other_weight``. Without ``weights``, each source is weighted by ``size ** (1 / temperature)``,
    which upsamples small sources. Null is treated as a separate source.
    """
    values = epochs, other_weight, *(weights or {}).values()
    if temperature <= 0 or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "temperature must be positive, and epochs and weights must not be negative"
        )
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights, other_weight)
    )
    sources_df = checkpoint_dataframe(
        docs.groupBy("source").agg(size.alias("size")).withColumn("weight", weight)
    )
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    bytes_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    return sources_df.select(
        "source",
        "size",
        (F.col("weight") * bytes_per_weight / F.col("size")).alias("rate"),
    )


def _lookup_source_weight(
    weights: Mapping[str | None, float], default: float
) -> Column:
    map_args = [
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    source_weight = (
        F.try_element_at(F.create_map(*map_args), F.col("source"))
        if map_args
        else F.lit(None)
    )
    return F.when(F.isnull("source"), float(weights.get(None, default))).otherwise(
        F.coalesce(source_weight, F.lit(float(default)))
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    other_weight: float = 0.0,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and return the copies in a global random order.

    The mean is the source's rate from ``compute_repetition_rates``. Sampling hashes the seed, ``doc_id`` and
    text, so it is independent of partitioning and rows with the same values get the same count. Null, empty
    and very long texts are sampled like any other, without truncation. All columns are preserved, and ``copy``
    (0-based) and ``shuffle_key`` (the sort key) are added or overwritten. Empty input returns an empty DataFrame.
    """
    rates_df = compute_repetition_rates(
        docs, weights, temperature, epochs, other_weight
    )
    cdf_tables_df = with_computed_columns(
        rates_df,
        poisson_table,
        [F.col("rate")],
        "least int, distribution array<double>",
    )
    # Wrapping the join key in a struct makes the join null-safe, so the null source also matches its rate.
    cdf_tables_df = checkpoint_dataframe(
        cdf_tables_df.select(F.struct("source").alias("key"), "least", "distribution")
    )
    keyed_df = docs.select(
        F.struct(*columns_except(docs, ["copy", "shuffle_key"])).alias("row"),
        F.struct("source").alias("key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity"),
    )
    if (
        cdf_tables_df.agg(F.sum(F.size("distribution"))).first()[0] or 0
    ) <= _MOST_BROADCAST_NUMBERS:
        joined_df = keyed_df.join(F.broadcast(cdf_tables_df), "key")
    else:
        joined_df = salted_join(keyed_df, cdf_tables_df, ["key"], "identity")

    num_copies = poisson_count(
        uniform("identity"), F.col("least"), F.col("distribution")
    )
    copies_df = joined_df.select(
        "row",
        "identity",
        F.posexplode(F.array_repeat(F.lit(True), num_copies)).alias("copy", "unused"),
    )
    return copies_df.select(
        "row.*", "copy", F.xxhash64("identity", "copy").alias("shuffle_key")
    ).orderBy("shuffle_key")
