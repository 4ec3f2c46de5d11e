"""Exact Jaccard similarity join on word shingles, using size-banded tiles and bitmap signatures.

1. Prefix filtering: count shingles across the corpus and sort each document's shingles rarest first.
   Two documents that meet the threshold must share a shingle in their *prefixes*. Most documents
   have only unique shingles in their prefix and are pruned here.
2. Tiling: deduplicate identical sets. For each prefix shingle and size band, assign the documents containing
   it to the *tile* keyed by their minimum id, so that even a long document belongs to few tiles.
3. Bitmap filtering: within a tile, the popcount of two XORed bitmaps gives an upper bound on the overlap.
   Sorted shingle arrays are intersected only for pairs that pass the filter and are not yet connected.
4. Skew handling: hash-partition each oversized tile into blocks with two different salts, which connects a large
   cluster of near duplicates in linear time. Members outside the largest component must still be compared with
   all others. That step replicates only bitmaps; a shingle array is sent only to blocks with a candidate match.

``find_similarity_groups`` finds only the edges needed for connected components. ``similarity_join`` returns every
matching pair of distinct sets, so it considers all pairs within a tile.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from windfare.llm.expressions import hash_bucket, to_utf8_bytes
from windfare.llm.frames import (
    map_sorted,
    columns_except,
    configure_python_workers,
    materialize,
    with_computed_columns,
)
from windfare.operators.components import connected_components
from windfare.operators.frames import top_row_per_group
from windfare.operators.skew import salted_join
from windfare.session import checkpoint_dataframe, task_count

_TEXT_BYTES_PER_BLOCK = 6 << 20
_SHINGLES_PER_TILE = 1 << 21
# Above this many blocks, each (block, shard) row holds too few token counts to justify the per-row overhead.
_MOST_DIRECT_BLOCKS = 1 << 14
# A block's bitmaps take at most 0.5 MB, about 1/30 the size of its shingles.
_BLOCKS_PER_PANEL = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_TOKEN_COUNTS_SCHEMA = "shard long, block long, tokens binary, counts binary"
_RARITIES_SCHEMA = "block long, shard long, rarities binary"
_SETS_SCHEMA = (
    "doc_id long, size long, digest binary, prefix array<long>, shingles binary"
)
_PAIRS_SCHEMA = "left_id long, right_id long, similarity double"
_TILE_ASSIGNMENTS_SCHEMA = (
    "hub long, band int, row long, column long, doc_id long, label long, side int"
)
_TILE_KEYS = ["hub", "band"]


class SimilarityJoinResult(NamedTuple):
    """Similarity join output, where each equivalence class of identical sets is represented by its minimum id.

    ``pairs`` has ``left_id`` < ``right_id`` and their ``similarity``. ``members`` has one row per document:
    ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number of other documents it matches.
    """

    pairs: DataFrame
    members: DataFrame


class _CellMember(NamedTuple):
    block: int
    doc_id: int
    label: int
    rank: int | None
    size: int
    bitmap: bytes


def compute_shingle_hashes(data: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    words = data.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for offset in range(width):
        shingles = (
            shingles + hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 29
    shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first]


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct n-grams of
    ``shingle_words`` words, or the whole sequence if it is shorter; shingles are compared by 64-bit hash.
    Two documents match when their Jaccard similarity is at least ``threshold``. The grouping is exact: no match
    that would merge two components is missed, and redundant matches are not emitted.

    Null, empty and blank texts have an empty set and match nothing. Rows with the same id share a component,
    and rows with a null id are not matched and get a null component. Other columns are ignored.
    Texts are never truncated, and empty input produces empty output. ``block_rows`` controls task size and
    does not affect the result.
    """
    join = _JaccardJoin(shingle_words, Fraction(str(threshold)), block_rows)
    sets = materialize(join.prefixed_sets(docs), "shingle-sets")
    components = join.components(sets.where("size(prefix) > 0 AND doc_id IS NOT NULL"))
    return _with_component_label(
        sets.select("doc_id", F.col("size").alias("n_shingles")),
        components,
        "doc_id",
        "component_id",
    )


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 2048,
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct sets (see ``find_similarity_groups``) and each document's equivalence class.

    Exact duplicates are never expanded into pairs. A cluster of near duplicates does produce a quadratic number of
    pairs, spread over bounded tasks; for deduplication, ``find_similarity_groups`` avoids enumerating them.

    Null, empty and blank texts each form a singleton class with no matches. For duplicate ids, the row with the
    largest set is used. Rows with a null id are dropped, and other columns are ignored.
    """
    join = _JaccardJoin(shingle_words, Fraction(str(threshold)), block_rows)
    all_sets = join.prefixed_sets(docs.where("doc_id IS NOT NULL"))
    largest_sets = top_row_per_group(
        all_sets, ["doc_id"], ["size", "digest", "prefix", "shingles"], highest=True
    )
    sets = materialize(largest_sets, "shingle-sets")
    distinct_sets, canonical_ids = join.classes(sets.where("size(prefix) > 0"))
    pairs = materialize(join.pairs(distinct_sets), "similar-pairs")

    members = sets.select("doc_id", F.col("size").alias("n_shingles")).join(
        canonical_ids, "doc_id", "left"
    )
    members = checkpoint_dataframe(
        members.withColumn("class_id", F.coalesce("original", "doc_id")).drop(
            "original"
        )
    )
    class_sizes = members.groupBy(F.col("class_id").alias("partner")).count()
    edges = pairs.selectExpr(
        "stack(2, left_id, right_id, right_id, left_id) AS (class_id, partner)"
    )
    neighbor_sizes = salted_join(edges, class_sizes, ["partner"], "class_id").select(
        "class_id", "count"
    )
    link_counts = (
        neighbor_sizes.union(class_sizes)
        .groupBy("class_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return SimilarityJoinResult(
        pairs,
        salted_join(members, link_counts, ["class_id"], "doc_id").select(
            *members.columns, "n_links"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the minimum ``doc_id`` of each group from ``find_similarity_groups``, deduplicating rows on id and text."""
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
    is_duplicate = F.expr("component_id < doc_id")
    grouped_by_id = find_similarity_groups(docs, shingle_words, threshold).groupBy(key)
    flagged_ids = grouped_by_id.agg(
        (F.count_if(is_duplicate) > 0).alias("is_later"), F.count("*").alias("rows")
    )
    flagged_ids = materialize(flagged_ids.where("is_later OR rows > 1"), "duplicates")
    rows = docs.select(key, F.struct(*columns_except(docs, [])).alias("row"))
    deduplicated = rows.join(flagged_ids, "key", "anti")
    # Any remaining duplicates share an id, so compare text only for repeated ids.
    if not (repeated_ids := flagged_ids.where("NOT is_later")).isEmpty():
        repeated_id_rows = rows.join(repeated_ids, "key", "semi").withColumn(
            "text", F.col("row.text")
        )
        deduplicated = deduplicated.union(
            repeated_id_rows.dropDuplicates(["key", "text"]).drop("text")
        )
    return deduplicated.select("row.*")


def _with_component_label(
    df: DataFrame, components: DataFrame, node_col: str, name: str
) -> DataFrame:
    labelled = salted_join(
        df, components.withColumnRenamed("node", node_col), [node_col], "doc_id", "left"
    )
    return labelled.withColumn(name, F.coalesce("component", node_col)).drop(
        "component"
    )


def _pack_token_counts(
    block: int,
    tokens: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    token_type: type,
) -> pa.Table:
    """Pack sorted shingle hashes and their counts into one row per shard, sharding on the high bits."""
    shard_ids, offsets = np.unique((tokens >> 32) * num_shards >> 32, return_index=True)
    columns = (tokens.astype(token_type), np.minimum(counts, 255).astype(np.uint8))
    parts = (
        pa.array(
            [part.tobytes() for part in np.split(column, offsets)[1:]], pa.binary()
        )
        for column in columns
    )
    names = ["shard", "block", "tokens", "counts"]
    return pa.table(
        [shard_ids.astype(np.int64), np.full(len(shard_ids), block), *parts], names
    )


def _sum_token_counts(
    token_counts: pa.Table, token_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, their total counts, and the inverse index from input tokens to distinct tokens."""
    tokens = np.frombuffer(b"".join(token_counts["tokens"].to_pylist()), token_type)
    distinct, inverse = np.unique(tokens, return_inverse=True)
    return (
        distinct,
        np.bincount(
            inverse,
            np.frombuffer(b"".join(token_counts["counts"].to_pylist()), np.uint8),
        ),
        inverse,
    )


def _pack_rarities(token_counts: pa.Table, rarities: np.ndarray) -> pa.Table:
    parts = np.split(
        rarities,
        np.cumsum([len(counts) for counts in token_counts["counts"].to_pylist()])[:-1],
    )
    names = ["block", "shard", "rarities"]
    return pa.table(
        [
            token_counts["block"],
            token_counts["shard"],
            [part.tobytes() for part in parts],
        ],
        names,
    )


def _unpack_rarities(packed_rarities: pa.Table) -> np.ndarray:
    """Return the rarities of all of a block's tokens, in sorted token order."""
    return np.frombuffer(
        b"".join(packed_rarities.sort_by("shard")["rarities"].to_pylist()), np.uint8
    )


def _compute_rarities(token_counts: DataFrame) -> DataFrame:
    """Compute each token's rarity (the bit length of its corpus-wide count), preserving each block's token order."""

    def compute_shard_rarities(shard: pa.Table) -> pa.Table:
        _, totals, inverse = _sum_token_counts(shard, np.uint32)
        return _pack_rarities(shard, np.frexp(totals)[1].astype(np.uint8)[inverse])

    return token_counts.groupBy("shard").applyInArrow(
        compute_shard_rarities, _RARITIES_SCHEMA
    )


def _compute_rarities_two_stage(token_counts: DataFrame, fan_in: int) -> DataFrame:
    """Run ``_compute_rarities`` after pre-aggregating each coarse shard of ``fan_in`` blocks into an intermediate block."""
    grouped_counts = token_counts.withColumn(
        "relay", F.col("block") - F.col("block") % fan_in + F.col("shard")
    ).groupBy("relay")

    def merge_counts(counts: pa.Table) -> pa.Table:
        return _pack_token_counts(
            counts["relay"][0].as_py(),
            *_sum_token_counts(counts, np.uint64)[:2],
            fan_in * fan_in,
            np.uint32,
        )

    def scatter_rarities(counts: pa.Table, packed_rarities: pa.Table) -> pa.Table:
        return _pack_rarities(
            counts,
            _unpack_rarities(packed_rarities)[_sum_token_counts(counts, np.uint64)[2]],
        )

    rarities = _compute_rarities(
        grouped_counts.applyInArrow(merge_counts, _TOKEN_COUNTS_SCHEMA)
    )
    return grouped_counts.cogroup(rarities.groupBy("block")).applyInArrow(
        scatter_rarities, _RARITIES_SCHEMA
    )


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    threshold: Fraction
    block_rows: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must lie above 0 and up to 1"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a set of this size to match, which is also the minimum size of a matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def prefixed_sets(self, docs: DataFrame) -> DataFrame:
        """Return each document's non-unique prefix shingles and, if it has any, its full shingle set.

        Each block of documents shuffles every distinct shingle once, as 32 bits within a shard, and receives a
        one-byte rarity. Hash collisions only inflate frequencies; the ordering stays consistent across documents.
        """
        configure_python_workers(docs.sparkSession)
        texts = docs.select(
            F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
        )
        total_bytes = texts.agg(F.sum(F.length("data") + 64)).first()[0] or 0
        num_blocks = max(
            total_bytes // _TEXT_BYTES_PER_BLOCK,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        blocks = texts.withColumn(
            "block", hash_bucket(num_blocks, "doc_id", "data")
        ).groupBy("block")
        set_schema = to_arrow_schema(DataType.fromDDL(_SETS_SCHEMA))
        is_single_stage = num_blocks <= _MOST_DIRECT_BLOCKS
        num_shards, token_type = (
            (num_blocks, np.uint32)
            if is_single_stage
            else (math.isqrt(num_blocks) + 1, np.uint64)
        )

        def count_tokens(block: pa.Table) -> pa.Table:
            tokens, counts = np.unique(
                np.concatenate(self._sets_of(block)), return_counts=True, sorted=True
            )
            return _pack_token_counts(
                block["block"][0].as_py(), tokens, counts, num_shards, token_type
            )

        def compute_prefixes(block: pa.Table, packed_rarities: pa.Table) -> pa.Table:
            sets = self._sets_of(block)
            _, inverse = np.unique(np.concatenate(sets), return_inverse=True)
            set_rarities = np.split(
                _unpack_rarities(packed_rarities)[inverse],
                np.cumsum([len(shingles) for shingles in sets])[:-1],
            )
            columns = zip(*map(self._described, sets, set_rarities))
            return pa.table([block["doc_id"], *map(list, columns)], schema=set_schema)

        token_counts = blocks.applyInArrow(count_tokens, _TOKEN_COUNTS_SCHEMA)
        rarities = (
            _compute_rarities(token_counts)
            if is_single_stage
            else _compute_rarities_two_stage(token_counts, num_shards)
        )
        return blocks.cogroup(rarities.groupBy("block")).applyInArrow(
            compute_prefixes, _SETS_SCHEMA
        )

    def _sets_of(self, block: pa.Table) -> list[np.ndarray]:
        return [
            compute_shingle_hashes(data, self.shingle_words)
            for data in block["data"].to_pylist()
        ]

    def _described(self, shingles: np.ndarray, rarities: np.ndarray) -> tuple:
        size = len(shingles)
        prefix_indices = np.argsort(rarities, kind="stable")[
            : size - self.least_overlap(size) + 1
        ]
        shared_prefix = shingles[prefix_indices[rarities[prefix_indices] > 1]].view(
            np.int64
        )
        if not len(shared_prefix):
            return size, None, shared_prefix, None
        return size, xxh3_128_digest(shingles), shared_prefix, shingles.tobytes()

    def classes(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the distinct sets keyed by minimum id, and a mapping from each document to that id (``original``)."""
        first_aggs = [
            F.first(name).alias(name) for name in ("size", "prefix", "shingles")
        ]
        distinct_sets = materialize(
            sets.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *first_aggs),
            "distinct-sets",
        )
        canonical_ids = distinct_sets.select(
            "digest", F.col("doc_id").alias("original")
        )
        return distinct_sets, salted_join(
            sets.select("digest", "doc_id"), canonical_ids, ["digest"], "doc_id"
        ).drop("digest")

    def pairs(self, distinct_sets: DataFrame) -> DataFrame:
        """Return all matching pairs, deduplicated because two sets can share more than one tile."""
        members = self._tile_members(distinct_sets).selectExpr(
            "*", "doc_id AS label", "doc_id AS rank", "blocks AS rows"
        )
        return self._in_cells(
            self._hopeful_places(members, distinct_sets),
            distinct_sets,
            self._similar,
            _PAIRS_SCHEMA,
        ).distinct()

    def components(self, sets: DataFrame) -> DataFrame:
        """Return each ``node`` connected to a smaller id, with the minimum connected id as its ``component``."""
        distinct_sets, canonical_ids = self.classes(sets)
        members = self._tile_members(distinct_sets)

        salt = F.explode(F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int")))
        assignments = members.withColumn("row", salt).withColumns(
            {
                "column": hash_bucket(F.col("blocks"), "doc_id", "row"),
                "label": F.col("doc_id"),
                "side": F.lit(None),
            }
        )
        components = connected_components(
            self._links(assignments, distinct_sets).union(canonical_ids)
        )
        oversized_tiles = members.where("blocks > 1")
        if oversized_tiles.isEmpty():
            return components
        new_edges = checkpoint_dataframe(
            self._links(
                self._hopeful_places(
                    self._stragglers(oversized_tiles, components), distinct_sets
                ),
                distinct_sets,
            )
        )
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges))
        )

    def _tile_members(self, distinct_sets: DataFrame) -> DataFrame:
        """Assign each set to tiles in its own power-of-two size band and in any lower band that could contain a match."""

        def get_band(size: Column) -> Column:
            return F.length(F.bin(size)) - 1

        min_match_size = F.expr(
            f"(size * {self.threshold.numerator} - 1) div {self.threshold.denominator} + 1"
        )
        banded = distinct_sets.withColumn(
            "band",
            F.explode(F.sequence(get_band(min_match_size), get_band(F.col("size")))),
        )
        postings = banded.select("doc_id", "band", F.explode("prefix").alias("shingle"))
        id_ranges = postings.groupBy("shingle", "band").agg(
            F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
        )
        members = salted_join(
            postings, id_ranges.where("hub < last"), ["shingle", "band"], "doc_id"
        )
        members = materialize(
            members.select(*_TILE_KEYS, "doc_id").distinct(), "tile-members"
        )
        block_counts = members.groupBy(*_TILE_KEYS).agg(
            self._blocks_for(F.count("*")).alias("blocks")
        )
        return checkpoint_dataframe(
            salted_join(members, block_counts, _TILE_KEYS, "doc_id")
        )

    def _blocks_for(self, row_count: Column) -> Column:
        max_rows = F.greatest(
            _SHINGLES_PER_TILE / F.pow(2, F.col("band") + 1), F.lit(2)
        )
        return F.ceil(row_count / F.least(max_rows, F.lit(self.block_rows)))

    def _stragglers(
        self, oversized_tiles: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return the members of tiles spanning multiple components. ``rank`` is null for a tile's largest component."""
        members = checkpoint_dataframe(
            _with_component_label(oversized_tiles, components, "doc_id", "label")
        )
        component_sizes = (
            members.groupBy(*_TILE_KEYS, "label").count().groupBy(*_TILE_KEYS)
        )
        num_probe_blocks = self._blocks_for(F.sum("count") - F.max("count")).alias(
            "rows"
        )
        tiles = component_sizes.agg(
            F.max(F.struct("count", "label")).label.alias("largest"), num_probe_blocks
        ).where("rows > 0")
        return salted_join(members, tiles, _TILE_KEYS, "doc_id").withColumn(
            "rank", F.nullif("label", "largest")
        )

    def _hopeful_places(
        self, members: DataFrame, distinct_sets: DataFrame
    ) -> DataFrame:
        """Assign each member to the cells where it has a candidate match that passes the bitmap filter.

        A tile is a grid: ranked members are hashed into its ``rows`` (side 0, probe) and compared with members of
        higher or null rank in its ``blocks`` (side 1, build). Bitmaps are small, so each task handles a whole panel
        (sub-grid). Until panels are full, their count is capped by task parallelism, keeping replication constant.
        """
        panels_per_axis = math.isqrt(task_count(members.sparkSession) - 1) + 1

        def count_panels(count_col: str) -> Column:
            return F.greatest(
                F.ceil(F.col(count_col) / _BLOCKS_PER_PANEL),
                F.least(count_col, F.lit(panels_per_axis)),
            )

        def assign_panel(
            panel_row: Column, panel_column: Column, side: int, block: Column
        ) -> Column:
            return F.struct(
                panel_row.alias("down"),
                panel_column.alias("across"),
                F.lit(side).alias("side"),
                block.alias("block"),
            )

        row, column = (
            hash_bucket(F.col(count_col), "doc_id") for count_col in ("rows", "blocks")
        )
        panel_rows, panel_columns = (
            F.sequence(F.lit(0), count_panels(count_col) - 1)
            for count_col in ("rows", "blocks")
        )
        probe_panels = F.transform(
            panel_columns,
            lambda panel_column: assign_panel(
                row % count_panels("rows"), panel_column, 0, row
            ),
        )
        build_panels = F.transform(
            panel_rows,
            lambda panel_row: assign_panel(
                panel_row, column % count_panels("blocks"), 1, column
            ),
        )
        assignments = F.inline(
            F.when(F.isnull("rank"), build_panels).otherwise(
                F.concat(probe_panels, build_panels)
            )
        )

        def compute_signature(shingles: bytes, band: int) -> tuple[bytes]:
            return (_build_bitmap(np.frombuffer(shingles, np.uint64), band).tobytes(),)

        with_shingles = members.join(
            distinct_sets.select("doc_id", "size", "shingles"), "doc_id"
        )
        with_bitmaps = with_computed_columns(
            with_shingles,
            compute_signature,
            [F.col("shingles"), F.col("band")],
            "bitmap binary",
        )
        replicated = with_bitmaps.select(
            *_TILE_KEYS, assignments, "doc_id", "label", "rank", "size", "bitmap"
        )
        key = [*_TILE_KEYS, "down", "across"]
        order = ["side", F.asc_nulls_last("rank")]
        return map_sorted(
            replicated,
            key,
            order,
            self._sieve,
            _TILE_ASSIGNMENTS_SCHEMA,
            panels_per_axis * panels_per_axis,
        )

    def _sieve(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for (hub, band, *_), members in groupby(rows, lambda row: row[:4]):
            sides = [
                [_CellMember(*row[5:]) for row in side]
                for _, side in groupby(members, lambda row: row[4])
            ]
            if len(sides) == 2:
                yield from (
                    (hub, band, *assignment) for assignment in self._sieve_panel(*sides)
                )

    def _sieve_panel(
        self, probe_side: Sequence[_CellMember], build_side: Sequence[_CellMember]
    ) -> Iterator[tuple]:
        ranks = np.array(
            [member.rank for member in build_side if member.rank is not None], np.int64
        )
        columns, sizes = np.array(
            [(member.block, member.size) for member in build_side]
        ).T
        build_bitmaps = (
            np.frombuffer(b"".join(member.bitmap for member in build_side), np.uint64)
            .reshape(len(build_side), -1)
            .T.copy()
        )
        candidate_masks = defaultdict(lambda: np.zeros(len(build_side), bool))
        for member in probe_side:
            start = ranks.searchsorted(member.rank, "right")
            probe_bitmap = np.frombuffer(member.bitmap, np.uint64)
            hamming_distances = np.bitwise_count(
                build_bitmaps[:, start:] ^ probe_bitmap[:, None]
            ).sum(axis=0, dtype=np.int32)
            candidates = start + np.flatnonzero(
                self._may_link(member.size, sizes[start:], hamming_distances)
            )
            candidate_masks[member.block][candidates] = True
            for column in np.unique(columns[candidates]).tolist():
                yield member.block, column, member.doc_id, member.label, 0
        for row, is_candidate in candidate_masks.items():
            yield from (
                (row, member.block, member.doc_id, member.label, 1)
                for member in compress(build_side, is_candidate)
            )

    def _links(self, assignments: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        return self._in_cells(
            assignments, distinct_sets, self._connecting, "node long, component long"
        )

    def _in_cells(
        self,
        assignments: DataFrame,
        distinct_sets: DataFrame,
        compare: Callable[[_TileCell], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        key = [*_TILE_KEYS, "row", "column"]
        with_shingles = assignments.join(distinct_sets, "doc_id").select(
            *key, "label", F.col("side").cast("int"), "shingles"
        )

        def compare_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
            for (_, band, *_), members in groupby(rows, lambda row: row[: len(key)]):
                yield from compare(
                    _TileCell(band, *zip(*(row[len(key) :] for row in members)))
                )

        return map_sorted(with_shingles, key, ["label"], compare_cells, schema)

    def _connecting(self, cell: _TileCell) -> set[tuple[int, int]]:
        """Return a minimal set of edges connecting all similar sets, skipping pairs that are already connected."""
        components = np.array(cell.labels)
        for index, others in cell.meetings():
            candidates = self._hopeful(
                cell, index, others[components[others] != components[index]]
            )
            while len(candidates):
                other, candidates = candidates[0], candidates[1:]
                if self._is_enough(
                    cell.overlap(index, other), cell.sizes[index] + cell.sizes[other]
                ):
                    low, high = sorted((components[index], components[other]))
                    components[components == high] = low
                    candidates = candidates[components[candidates] != low]
        return {
            (label, component)
            for label, component in zip(cell.labels, components.tolist())
            if label != component
        }

    def _similar(self, cell: _TileCell) -> Iterator[tuple[int, int, float]]:
        labels = np.array(cell.labels)
        for index, others in cell.meetings():
            for other in self._hopeful(
                cell, index, others[labels[others] > labels[index]]
            ):
                overlap = cell.overlap(index, other)
                total_size = int(cell.sizes[index] + cell.sizes[other])
                if self._is_enough(overlap, total_size):
                    yield cell.labels[index], cell.labels[other], overlap / (
                        total_size - overlap
                    )

    def _hopeful(self, cell: _TileCell, index: int, others: np.ndarray) -> np.ndarray:
        """Return the indices in ``others`` that pass the bitmap filter, ordered by ascending Hamming distance."""
        hamming_distances = np.bitwise_count(
            cell.bitmaps[others] ^ cell.bitmaps[index]
        ).sum(axis=1, dtype=np.int64)
        is_candidate = self._may_link(
            cell.sizes[index], cell.sizes[others], hamming_distances
        )
        return others[is_candidate][
            np.argsort(hamming_distances[is_candidate], kind="stable")
        ]

    def _may_link(
        self, size: int, other_sizes: np.ndarray, hamming_distances: np.ndarray
    ) -> np.ndarray:
        """Check the overlap's upper bound against the threshold. Each differing bit implies an unshared shingle."""
        total_sizes = other_sizes + size
        return self._is_enough(
            np.minimum(
                (total_sizes - hamming_distances) >> 1, np.minimum(other_sizes, size)
            ),
            total_sizes,
        )

    def _is_enough(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )


class _TileCell:
    """The shingle sets and bitmaps of one block of a tile, or of two blocks as sides 0 and 1."""

    def __init__(
        self,
        band: int,
        labels: Sequence[int],
        sides: Sequence[int | None],
        packed_sets: Sequence[bytes],
    ) -> None:
        self.labels, self.sides = labels, sides
        self.sets = [np.frombuffer(shingles, np.uint64) for shingles in packed_sets]
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.bitmaps = np.array(
            [_build_bitmap(shingles, band) for shingles in self.sets]
        )

    def meetings(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(index, others)`` to compare: side 0 against side 1 or, without sides, each set against earlier sets."""
        others = np.flatnonzero([side != 0 for side in self.sides])
        return (
            (index, others[:index] if side is None else others)
            for index, side in enumerate(self.sides)
            if side != 1
        )

    def overlap(self, index: int, other: int) -> int:
        left, right = self.sets[index], self.sets[other]
        return int(
            np.count_nonzero(
                right[np.minimum(right.searchsorted(left), len(right) - 1)] == left
            )
        )


def _build_bitmap(shingles: np.ndarray, band: int) -> np.ndarray:
    """Build a bitmap signature by toggling the bit that each shingle hashes to."""
    num_bits = max(4 << band, 64)
    counts = np.bincount((shingles & (num_bits - 1)).view(np.int64), minlength=num_bits)
    return np.packbits(counts & 1).view(np.uint64)
