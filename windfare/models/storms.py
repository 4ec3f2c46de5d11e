"""Storm detection using connected components of severe wind across grid cells and days."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.costing import DEFAULT_COSTING, Costing
from windfare.operators.components import connected_components
from windfare.operators.fact import aggregate_daily_wind
from windfare.operators.skew import salted_join
from windfare.operators.zones import get_zone_cells
from windfare.session import checkpoint_dataframe

# Each cell-day is packed into one integer that sorts by date, latitude and longitude. Each coordinate
# takes ten bits and is offset, so moving to a neighbour never carries into the next bit field.
_COORDINATE_BITS = 10
_COORDINATE_OFFSET = 256
_NEIGHBOUR_OFFSETS = [
    (day << 2 * _COORDINATE_BITS) + (lat << _COORDINATE_BITS) + lng
    for day, lat, lng in product((-1, 0, 1), repeat=3)
]


def _decode_day(node_col: str) -> Column:
    return F.shiftright(node_col, 2 * _COORDINATE_BITS)


def _decode_coordinate(node_col: str, shift: int) -> Column:
    return (
        F.shiftright(node_col, shift).bitwiseAND((1 << _COORDINATE_BITS) - 1)
        - _COORDINATE_OFFSET
    )


def _decode_node(node_col: str, *aliases: str) -> list[Column]:
    lat, lng = (_decode_coordinate(node_col, shift) for shift in (_COORDINATE_BITS, 0))
    values = (
        F.date_from_unix_date(_decode_day(node_col).cast("int")),
        lat.cast("int"),
        lng.cast("int"),
    )
    return [value.alias(name) for value, name in zip(values, aliases)]


def find_storm_cells(
    weather: DataFrame,
    zones: DataFrame,
    costing: Costing = DEFAULT_COSTING,
    tile_days: int = 64,
    tile_degrees: int = 32,
) -> DataFrame:
    """Return each cell-day with severe wind, along with its storm's origin (first cell-day) and size.

    Local components (patches) are found within tiles of days, latitude and longitude, which bounds memory per task.
    Cell-days on a tile's lower boundary are replicated to the preceding tiles as halo nodes, so any adjacent pair shares
    a tile without building an edge list. Connected components then merges patches across tiles via the few halo nodes.
    """
    severe_days = (
        aggregate_daily_wind(weather)
        .filter(F.col("wind") > costing.severe_wind)
        .join(get_zone_cells(zones), "zone_id")
    )
    node_id = (
        F.shiftleft(F.unix_date("date").cast("bigint"), 2 * _COORDINATE_BITS)
        + F.shiftleft(F.col("cell_lat") + _COORDINATE_OFFSET, _COORDINATE_BITS)
        + (F.col("cell_lng") + _COORDINATE_OFFSET)
    )
    patches = checkpoint_dataframe(
        _find_tile_components(
            _assign_tiles(
                severe_days.select(node_id.alias("node")).distinct(),
                tile_days,
                tile_degrees,
            )
        )
    )
    owned_nodes = patches.filter("NOT is_guest").select("node", "patch")
    halo_nodes = patches.filter("is_guest")
    cross_tile_edges = (
        halo_nodes.select("node", F.col("patch").alias("host"))
        .join(owned_nodes, "node")
        .select("host", "patch")
    )
    origins = connected_components(cross_tile_edges).toDF("patch", "origin")

    # A patch spans at most a few tiles but a storm is unbounded, so aggregate and join by patch to avoid skew.
    patch_sizes = owned_nodes.groupBy("patch").count().join(origins, "patch", "left")
    patch_sizes = patch_sizes.withColumn("origin", F.coalesce("origin", "patch"))
    storm_sizes = patch_sizes.groupBy("origin").agg(F.sum("count").alias("storm_size"))
    return owned_nodes.join(
        salted_join(patch_sizes, storm_sizes, ["origin"], "patch", like=origins),
        "patch",
    ).select(
        *_decode_node("node", "date", "cell_lat", "cell_lng"),
        *_decode_node("origin", "origin_date", "origin_lat", "origin_lng"),
        "storm_size",
    )


def _assign_tiles(nodes: DataFrame, tile_days: int, tile_degrees: int) -> DataFrame:
    """Assign each node to its ``tile``, with halo copies (``is_guest``) in tiles one step back along any axes."""
    axes = [
        (_decode_day("node"), tile_days),
        *(
            (_decode_coordinate("node", shift), tile_degrees)
            for shift in (_COORDINATE_BITS, 0)
        ),
    ]
    owner_tile = F.array(*(F.floor(value / size) for value, size in axes))
    for axis, (value, size) in enumerate(axes):
        nodes = nodes.withColumn(
            f"axis_{axis}",
            F.explode(F.sequence(F.floor((value - 1) / size), owner_tile[axis])),
        )
    tile = F.array(*nodes.columns[1:])
    return nodes.select(
        tile.alias("tile"), "node", (tile != owner_tile).alias("is_guest")
    )


def _find_tile_components(tiled_nodes: DataFrame) -> DataFrame:
    """Label each node with its ``patch``: the smallest node ID in its connected component within the tile."""

    def label_components(tile: pa.Table) -> pa.Table:
        tile = tile.select(["node", "is_guest"]).sort_by("node")
        nodes = tile["node"].to_numpy()
        neighbours = nodes[:, None] + [
            offset for offset in _NEIGHBOUR_OFFSETS if offset > 0
        ]
        indices = np.searchsorted(nodes[:-1], neighbours)
        is_present = nodes[indices] == neighbours
        edges = np.column_stack([is_present.nonzero()[0], indices[is_present]])
        parents = np.arange(len(nodes))
        while len(edges):
            np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
            while not np.array_equal(parents, parents[parents]):
                parents = parents[parents]
            edges = parents[edges]
            edges = edges[edges[:, 0] != edges[:, 1]]
        return tile.append_column("patch", pa.array(nodes[parents]))

    return tiled_nodes.groupBy("tile").applyInArrow(
        label_components, "node bigint, is_guest boolean, patch bigint"
    )
