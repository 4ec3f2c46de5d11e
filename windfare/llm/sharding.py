"""Sharding by weighted rendezvous hashing, implemented entirely with built-in Spark functions.

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's weight, and the
key is assigned to the lowest-scoring shard. Shards therefore receive keys in proportion to their weights. Scores
are independent of other shards, so adding, removing or reweighting a shard only moves records into or out of it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.functions.values import constant_array, bind_once
from windfare.llm.expressions import uniform
from windfare.llm.frames import columns_except, materialize

_ARRIVALS = 128


@dataclass(frozen=True)
class LargeShardSet:
    """Supports thousands of ``shards`` with a few hashes per key, given fixed bounds on shard ids and weights.

    Uses rejection sampling: each attempt picks an id below ``capacity`` and accepts it with probability
    weight / ``max_weight``. The key distribution and rebalancing guarantees match those of scoring every shard,
    although individual assignments differ.

    Choose bounds with headroom, because changing them reassigns nearly every key. The expected number of hashes
    per key is ``capacity * max_weight`` divided by the total weight. Once that ratio exceeds about 20, a growing
    fraction of keys falls back to one hash per shard.
    """

    shards: int | Mapping[int, float]
    capacity: int
    max_weight: float = 1.0

    def first_arrival(self, key_hash: Column) -> Column:
        """Return the first shard accepted by rejection sampling, or null if every attempt is rejected."""
        acceptance_probs = [0.0] * self.capacity
        for candidate in _get_candidate_shards(self.shards):
            if not (
                0 <= candidate["shard"] < self.capacity
                and candidate["weight"] <= self.max_weight < math.inf
            ):
                raise ValueError(
                    "shards must be numbered from 0 to below the capacity, and weigh at most max_weight"
                )
            acceptance_probs[candidate["shard"]] = candidate["weight"] / self.max_weight

        def sample_shard(acc: Column, attempt: Column) -> Column:
            sample = uniform(key_hash, attempt) * self.capacity
            shard = sample.cast("int")
            return F.coalesce(
                acc,
                F.when(
                    sample - shard
                    < F.get(constant_array(acceptance_probs, "double"), shard),
                    shard,
                ),
            )

        # Use negative attempt numbers so these hashes are independent of the per-shard hashes.
        return F.aggregate(
            F.sequence(F.lit(-1), F.lit(-_ARRIVALS)),
            F.lit(None).cast("int"),
            sample_shard,
        )


# A count of equally weighted shards (ids from 0), a mapping of shard id to weight, or either in a LargeShardSet.
type Shards = int | Mapping[int, float] | LargeShardSet


def select_shard(key: Column | str, shards: Shards, seed: int = 0) -> Column:
    """Return the shard for a key. This costs one hash per shard unless ``shards`` is a ``LargeShardSet``.

    Keys are hashed as strings, so 7 and "7" map to the same shard and widening an id column preserves assignments.
    Null is a valid key. Shards with weight 0 receive no keys, and ties are broken by the smaller shard id.
    """
    is_large_set = isinstance(shards, LargeShardSet)
    candidates = constant_array(
        _get_candidate_shards(shards.shards if is_large_set else shards),
        "struct<shard: int, weight: double>",
    )
    key_string = (F.col(key) if isinstance(key, str) else key).cast("string")

    def choose_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            score = -F.log1p(-uniform(key_hash, candidate.shard)) / candidate.weight
            return F.struct(score.alias("wait"), candidate.shard.alias("shard"))

        best_shard = F.array_min(F.transform(candidates, score_shard)).shard
        # The exponential distribution is memoryless, so falling back to fresh per-shard scores introduces no bias.
        return (
            F.coalesce(shards.first_arrival(key_hash), best_shard)
            if is_large_set
            else best_shard
        )

    return bind_once(F.xxhash64(F.lit(seed), key_string), choose_shard)


def assign_shards(
    df: DataFrame, shards: Shards, key: Column | str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    ``shard`` depends only on the key and the shard configuration; use the text as the key to co-locate identical
    texts. Slots are ordered by a hash of the whole row, which shuffles each shard independently of input partitioning.

    All rows are preserved, regardless of nulls or text length. Rows with the same key, including null, share a
    shard and get distinct slots. Identical rows get adjacent slots. Empty input returns no rows.
    """
    row = F.struct(*columns_except(df, ["shard", "slot"]))
    sharded_df = df.select(
        row.alias("row"), select_shard(key, shards, seed).alias("shard")
    )
    # JSON makes any column type hashable. The input partition id lets large groups of identical rows span tasks.
    keyed_df = sharded_df.withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), _serialize_row("row")),
            "origin": F.spark_partition_id(),
        }
    )
    sorted_df = keyed_df.orderBy("shard", "draw", "origin").select(
        "row",
        "shard",
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("place"),
    )
    indexed_df = materialize(sorted_df, "shards")
    # Runs are contiguous, so the broadcast table has fewer rows than the shard count plus the sorted partition count.
    with_offsets_df = indexed_df.join(
        F.broadcast(_compute_run_offsets(indexed_df)), ["shard", "run"]
    )
    return with_offsets_df.select(
        "row.*", "shard", (F.col("place") + F.col("shift")).alias("slot")
    )


def find_moved_rows(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: Column | str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows reassigned by resharding, adding or replacing the columns ``from_shard`` and ``to_shard``."""
    shard_columns = {
        "from_shard": select_shard(key, old_shards, seed),
        "to_shard": select_shard(key, new_shards, seed),
    }
    return df.withColumns(shard_columns).filter("from_shard <> to_shard")


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Shards,
    key: Column | str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Write ``assign_shards`` output to a new Parquet table partitioned by shard, and return ``rows`` per shard.

    Large shards are written by multiple tasks. Each file is sorted by ``slot``.
    """
    sharded_df = assign_shards(df, shards, key, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    written_df = df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
    return written_df.groupBy("shard").agg(F.count("*").alias("rows"))


def _get_candidate_shards(shards: int | Mapping[int, float]) -> list[dict]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and at least one shard needs a positive one"
        )
    return [
        {"shard": shard, "weight": float(weight)}
        for shard, weight in weights.items()
        if weight
    ]


def _serialize_row(column_name: str) -> Column:
    return F.to_json(
        column_name,
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )


def _compute_run_offsets(indexed_df: DataFrame) -> DataFrame:
    """Compute the offset from ``place`` to ``slot`` for each run (the rows of one shard in one partition)."""
    runs_df = indexed_df.groupBy("shard", "run").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    preceding_row_count = F.sum("size").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("size")
    return runs_df.select(
        "shard", "run", (preceding_row_count - F.col("first")).alias("shift")
    )
