"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare.operators.skew import hot_key_threshold, salted_join_with_hot_keys
from windfare.session import checkpoint_dataframe


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``component``, the smallest ID it can reach.

    The iteration count is logarithmic in the component diameter. Each iteration is checkpointed, and none
    collects a node's neighbours into one task. Self-loops and edges with a null endpoint are ignored.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = checkpoint_dataframe(edges.filter("high > low").distinct())
    min_hub_degree = hot_key_threshold(edge_list.sparkSession, edges.count())
    while (hubs := _find_hubs_unless_converged(edges, min_hub_degree)) is not None:
        edges = checkpoint_dataframe(_small_star(_large_star(edges, hubs), hubs))
    return edges.toDF("node", "component")


def _find_hubs_unless_converged(edges: DataFrame, min_hub_degree: float) -> list | None:
    """Return the high-degree nodes, or ``None`` once every non-root node has one parent and no children.

    The edge count never grows between iterations, so there are at most four hubs per task.
    """
    endpoints = edges.select(
        F.inline(
            F.expr("array(struct(high AS node, 1 AS up), struct(low AS node, 0 AS up))")
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("parents"), F.count("*").alias("degree")
    )
    hub = F.when(F.col("degree") >= min_hub_degree, F.col("node"))
    num_unconverged, hubs = degrees.agg(
        F.count_if(F.expr("parents > 0 AND degree > 1")), F.collect_list(hub)
    ).first()
    return hubs if num_unconverged else None


def _large_star(edges: DataFrame, hubs: list) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    joined = salted_join_with_hot_keys(
        edges,
        parents,
        ["low"],
        "high",
        F.col("low").isin(hubs) if hubs else None,
        "left",
    )
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, hubs: list) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join_with_hot_keys(
        edges, parents, ["high"], "low", F.col("high").isin(hubs) if hubs else None
    )
    return joined.select(child, "parent").toDF("high", "low").distinct()
