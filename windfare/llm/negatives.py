"""Exact hard-negative mining with Fagin's threshold algorithm.

Vectors are quantized to integers and partitioned into blocks. Each task sorts a block by every dimension and
queries it with a shard of the anchors. A query reads each list in descending order if the anchor's component is
positive, or ascending if it is negative, and computes the full score of each row it sees. The values at the
current depth give an upper bound on the score of any unseen row, so the search stops once that threshold is
strictly below the k-th score in each of the anchor's score windows.

The search runs twice: for positives, with one unbounded window over rows with the anchor's label, and for
negatives, with one window per positive over all other labels. Spark merges the per-block top-k results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.llm.expressions import hash_bucket
from windfare.llm.frames import map_partitions, materialize, with_computed_columns
from windfare.operators.frames import top_row_per_group
from windfare.operators.skew import salted_join
from windfare.session import checkpoint_dataframe, task_count

_SCORE_LIMIT = 1 << 62
_INITIAL_DEPTH = 4
_MIN_ROWS_PER_BLOCK = 256

_CELL_KEYS = ["pool", "block", "share"]
_HITS_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)


class SearchResult(NamedTuple):
    """The top-k row indices and scores for each window, and the number of rows scored."""

    best: list[tuple[np.ndarray, np.ndarray]]
    scored: int


class SortedLists:
    """A per-dimension sorted index of integer vectors, storing all descending lists before the ascending ones."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self.lists = np.vstack([ascending[:, ::-1], ascending])

    def search(
        self,
        anchor: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
        exclude_mask: np.ndarray,
    ) -> SearchResult:
        """Return the top ``k`` rows in each score window (bounds inclusive), breaking ties by lowest row index.

        Rows set in ``exclude_mask`` are skipped. The depth quadruples between threshold checks. The search
        finishes by scoring all unseen rows directly once that is cheaper than reading further into the lists.
        """
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.array([0])
        list_indices = dimensions + len(anchor) * (anchor[dimensions] < 0)
        top_k = _WindowedTopK(windows, k)
        unseen = ~exclude_mask
        depth = 0
        num_scored = 0
        num_unseen = np.count_nonzero(unseen)
        threshold = math.inf
        # An unseen row could score exactly the threshold and win the tie-break, so keep searching on equality.
        while num_unseen and top_k.floor <= threshold:
            next_depth = max(4 * depth, _INITIAL_DEPTH)
            if depth and num_unseen <= next_depth - depth:
                rows = np.flatnonzero(unseen)
            else:
                batch = self.lists[list_indices, depth:next_depth].astype(np.intp)
                prev_unseen = unseen.copy()
                unseen[batch.ravel()] = False
                rows = np.flatnonzero(prev_unseen ^ unseen)
                threshold = int(
                    self.vectors[batch[:, -1], dimensions] @ anchor[dimensions]
                )
            top_k.offer(
                rows, np.einsum("ij,j->i", self.vectors.take(rows, axis=0), anchor)
            )
            depth = next_depth
            num_scored = num_scored + len(rows)
            num_unseen = num_unseen - len(rows)
        return SearchResult(top_k.best(), num_scored)


class _WindowedTopK:
    """Tracks the top ``k`` rows for multiple score windows, each a contiguous slice of one shared ranking.

    ``floor`` is the lowest score that any window still accepts. A window's cutoff is its k-th score, or its
    lower bound while it has fewer than ``k`` rows.
    """

    def __init__(self, windows: Sequence[tuple[int, int]], k: int) -> None:
        self.k, (self.lows, self.highs) = (
            k,
            np.array(windows, np.int64).reshape(-1, 2).T,
        )
        self._rank(np.empty(0, np.int64), np.empty(0, np.int64))

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        if len(eligible := np.flatnonzero(scores >= self.floor)):
            self._rank(
                np.concatenate([self.rows, rows[eligible]]),
                np.concatenate([self.scores, scores[eligible]]),
            )

    def best(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(self.rows[mask], self.scores[mask]) for mask in self.members]

    def _rank(self, rows: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort([rows, -scores])
        negated_scores = -scores[order]
        positions = np.arange(len(order))
        starts = negated_scores.searchsorted(-self.highs)
        ends = np.minimum(
            negated_scores.searchsorted(-self.lows, "right"), starts + self.k
        )
        cutoffs = self.lows.copy()
        is_full = ends - starts == self.k
        cutoffs[is_full] = -negated_scores[ends[is_full] - 1]
        self.floor = int(
            cutoffs.min(initial=_SCORE_LIMIT, where=self.lows <= self.highs)
        )
        window_masks = (starts[:, None] <= positions) & (positions < ends[:, None])
        in_top_k = window_masks.any(axis=0)
        self.rows, self.scores, self.members = (
            rows[order[in_top_k]],
            -negated_scores[in_top_k],
            window_masks[:, in_top_k],
        )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[float, float] = (0.5, 0.95),
    scale: float = 256,
    block_values: int = 1 << 22,
    anchors_per_task: int = 1 << 14,
) -> DataFrame:
    """Mine training triplets from (``vec_id``, ``embedding``, ``label``) rows. Results match brute-force search exactly.

    Each component x is quantized to floor(``scale`` * x), and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, then ascending ``vec_id``. An anchor's positives are the top
    ``positives`` other rows with the same label. Each positive is paired with the top ``negatives`` rows with other
    labels that score within ``band`` times the positive's score (bounds inclusive). This selects negatives similar
    enough to be hard while excluding those that are probably mislabelled.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. If fewer rows qualify, all are returned. A positive scoring below zero has an empty band.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the one with the largest label and vector.
    Other columns are ignored, and empty input returns an empty DataFrame. Raises ``ValueError`` if a score could
    exceed 62 bits. ``block_values`` and ``anchors_per_task`` control task size and do not affect the result.
    """
    if (
        min(positives, negatives, block_values, anchors_per_task) < 1
        or not 0 <= band[0] <= band[1] <= 1
    ):
        raise ValueError(
            "counts and sizes must be positive, and the band must rise within 0 and 1"
        )
    valid_df = _filter_valid_vectors(vectors, is_anchor)
    codec = _VectorCodec.fitting(valid_df, scale)
    deduped_df = top_row_per_group(
        valid_df,
        ["vec_id"],
        ["label", "embedding"],
        F.max("is_anchor").alias("is_anchor"),
        highest=True,
    )
    packed_df = with_computed_columns(
        deduped_df, codec.pack, [F.col("embedding")], "vector binary"
    )
    quantized_df = materialize(
        packed_df.select(
            "vec_id", F.col("label").cast("string"), "vector", "is_anchor"
        ),
        "integer-vectors",
    )
    grid = _PartitionGrid(
        codec,
        max(block_values // codec.width, 1),
        anchors_per_task,
        task_count(vectors.sparkSession),
    )

    null_pairs = F.lit(None).cast("array<struct<id: long, score: long>>")
    label_pools_df = quantized_df.withColumns(
        {"pool": F.col("label"), "pairs": null_pairs}
    )
    positives_df = grid.search(
        label_pools_df, label_pools_df.filter("is_anchor"), positives, None
    )
    pairs_df = positives_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("pairs")
    )

    global_pool_df = label_pools_df.withColumn("pool", F.lit(""))
    anchors_df = materialize(
        global_pool_df.filter("is_anchor").drop("pairs").join(pairs_df, "vec_id"),
        "positives",
    )
    negatives_df = grid.search(
        global_pool_df,
        anchors_df,
        negatives,
        tuple(Fraction(str(bound)) for bound in band),
    )
    return negatives_df.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _filter_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_df.filter(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)


@dataclass(frozen=True)
class _VectorCodec:
    """Serializes vectors as ``width`` integers of the smallest dtype that fits, upcasting only for scoring."""

    scale: float
    width: int
    stored_as: np.dtype
    scored_as: np.dtype

    @classmethod
    def fitting(cls, df: DataFrame, scale: float) -> _VectorCodec:
        max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
        stat_cols = F.size("embedding"), max_abs, F.when(F.col("is_anchor"), max_abs)
        width, *magnitudes = (
            value or 1 for value in df.agg(*map(F.max, stat_cols)).first()
        )
        max_component, max_anchor_component = (
            math.ceil(min(magnitude * abs(scale), _SCORE_LIMIT)) + 1
            for magnitude in magnitudes
        )
        if (max_score := width * max_component * max_anchor_component) >= _SCORE_LIMIT:
            raise ValueError(
                f"with a component of size {magnitudes[0]} scores could overflow; choose a smaller scale"
            )
        return cls(
            scale,
            width,
            np.min_scalar_type(-max_component),
            np.min_scalar_type(-max_score),
        )

    def pack(self, embedding: list[float]) -> tuple[bytes]:
        vector = np.zeros(self.width, self.stored_as)
        vector[: len(embedding)] = np.floor(np.multiply(embedding, self.scale))
        return (vector.tobytes(),)

    def unpack(self, packed: bytes) -> np.ndarray:
        return (
            np.frombuffer(packed, self.stored_as)
            .reshape(-1, self.width)
            .astype(self.scored_as)
        )


@dataclass(frozen=True)
class _PartitionGrid:
    """Pairs every candidate block with every anchor shard in each ``pool``, so skewed labels cannot overload a task."""

    code: _VectorCodec
    block_rows: int
    anchors_per_task: int
    tasks: int

    def search(
        self,
        candidates_df: DataFrame,
        anchors_df: DataFrame,
        k: int,
        band: tuple[Fraction, Fraction] | None,
    ) -> DataFrame:
        """Return the top ``k`` candidates per anchor or, with a ``band``, the top ``k`` negatives per entry in ``pairs``."""
        combined_df = candidates_df.withColumn("is_anchor", F.lit(False)).unionByName(
            anchors_df
        )
        with_counts_df = salted_join(
            combined_df, self._cuts(combined_df), ["pool"], "vec_id"
        )

        def assign_buckets(count_col: str, is_single_bucket: Column) -> Column:
            hashed_bucket = F.array(hash_bucket(F.col(count_col), "vec_id"))
            return F.explode(
                F.when(is_single_bucket, hashed_bucket).otherwise(
                    F.sequence(F.lit(0), F.col(count_col) - 1)
                )
            )

        bucketed_df = with_counts_df.withColumn(
            "block", assign_buckets("blocks", ~F.col("is_anchor"))
        )
        bucketed_df = bucketed_df.withColumn(
            "share", assign_buckets("shares", F.col("is_anchor"))
        )
        # Assign each pool's cells to tasks round-robin; hashing would give some tasks several cells and others none.
        cell_index = (
            hash_bucket(self.tasks, "pool")
            + F.col("block") * F.col("shares")
            + F.col("share")
        )
        partitioned_df = bucketed_df.repartitionById(
            self.tasks, (cell_index % self.tasks).cast("int")
        )
        sort_cols = [*_CELL_KEYS, "is_anchor", "vec_id"]
        sorted_df = partitioned_df.select(
            *sort_cols, "label", "vector", "pairs"
        ).sortWithinPartitions(*sort_cols)
        hits_df = map_partitions(sorted_df, partial(self._scan, k, band), _HITS_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "positive_id").orderBy(
                F.desc("score"), "vec_id"
            )
        )
        return hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)

    def _cuts(self, combined_df: DataFrame) -> DataFrame:
        """Return the number of candidate ``blocks`` and anchor shards (``shares``) for each pool that has anchors.

        Each pool gets enough blocks for each to fit in memory and for the pool to use its proportion of the tasks.
        """
        count_exprs = F.count_if(~F.col("is_anchor")).alias("rows"), F.count_if(
            "is_anchor"
        ).alias("anchors")
        pool_sizes_df = checkpoint_dataframe(
            combined_df.groupBy("pool").agg(*count_exprs).filter("anchors > 0")
        )
        total_rows = pool_sizes_df.agg(F.sum("rows")).first()[0] or 0
        block_rows = min(
            self.block_rows,
            max(math.ceil(total_rows / self.tasks), _MIN_ROWS_PER_BLOCK),
        )
        num_blocks = F.ceil(F.col("rows") / block_rows)
        num_shards = F.ceil(F.col("anchors") / self.anchors_per_task)
        return pool_sizes_df.select(
            "pool", num_blocks.alias("blocks"), num_shards.alias("shares")
        )

    def _scan(
        self, k: int, band: tuple[Fraction, Fraction] | None, rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        """Index each cell's candidate block in memory and query it with the cell's anchors, one at a time.

        Within a cell, candidates must come before anchors and be sorted by id.
        """
        loaded_cell = None
        for (*cell, is_anchor), group in groupby(rows, lambda row: row[:4]):
            if not is_anchor:
                loaded_cell = cell
                block = _VectorBlock(self.code, *zip(*(row[4:7] for row in group)))
            elif cell == loaded_cell:
                for row in group:
                    yield from block.hits(*row[4:], k, band)


class _VectorBlock:
    def __init__(
        self,
        codec: _VectorCodec,
        ids: Sequence[int],
        labels: Sequence[str],
        vectors: Sequence[bytes],
    ) -> None:
        self.code, self.ids = codec, np.array(ids)
        self.label_numbers = {label: index for index, label in enumerate(labels)}
        self.labels = np.array([self.label_numbers[label] for label in labels])
        self.lists = SortedLists(codec.unpack(b"".join(vectors)))

    def hits(
        self,
        anchor_id: int,
        label: str,
        vector: bytes,
        pairs: list | None,
        k: int,
        band: tuple | None,
    ) -> Iterator[tuple]:
        if band is None:
            positives, windows, exclude_mask = (
                [(None, None)],
                [(-_SCORE_LIMIT, _SCORE_LIMIT)],
                self.ids == anchor_id,
            )
        else:
            positives = [(pair["id"], pair["score"]) for pair in pairs]
            windows = [
                (math.ceil(band[0] * score), math.floor(band[1] * score))
                for _, score in positives
            ]
            exclude_mask = self.labels == self.label_numbers.get(label, -1)
        result = self.lists.search(
            self.code.unpack(vector)[0], windows, k, exclude_mask
        )
        for positive, (rows, scores) in zip(positives, result.best):
            yield from (
                (anchor_id, *positive, *hit)
                for hit in zip(self.ids[rows].tolist(), scores.tolist())
            )
