"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with early pruning.

After a random rotation, the fraction of a squared distance in the first m of d dimensions follows a
Beta(m/2, (d - m)/2) distribution. Distances are accumulated one block of dimensions at a time, and candidates
unlikely to beat a query's k-th best score are pruned. Most are pruned early; the rest are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfare.functions.values import constant_array
from windfare.llm.expressions import hash_bucket, uniform
from windfare.llm.frames import map_partitions, materialize
from windfare.operators.frames import union_by_name
from windfare.session import task_count

_DEFAULT_SAMPLE_ROWS = 20_000
_SAMPLE_ROWS_PER_LIST = 16
_MIN_ROWS_PER_CELL = 256
_KMEANS_ITERATIONS = 8
_FIRST_BLOCK, _BLOCK = 32, 16
_ROWS_PER_STEP = 512
_ROWS_PER_SLAB = 256
_CALIBRATION_QUERIES = 256
_INITIAL_PROBE_FRACTION = 0.1
_ROUNDING_TOLERANCE = 1e-9

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"
_ROUTED_SCHEMA = "bundle int, id long, vector binary, lists array<int>, floor double"


@dataclass(frozen=True)
class IndexMetadata:
    """Index metadata broadcast to tasks. The number of centroids is bounded by the training sample size."""

    centroids: np.ndarray
    rotation: np.ndarray
    list_sizes: np.ndarray
    k: int
    probes: int
    significance: float
    cell_rows: int

    @cached_property
    def bundles(self) -> np.ndarray:
        """The bundle id of each list. Small lists are packed into one cell; a large list gets its own multi-cell bundle."""
        start_cells = (np.cumsum(self.list_sizes) - self.list_sizes) // self.cell_rows
        return np.cumsum(
            [0, *((np.diff(start_cells) > 0) | (self.list_sizes[1:] >= self.cell_rows))]
        )

    def lists_by_nearness(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-queries @ self.centroids.T, axis=1, kind="stable")


@dataclass(frozen=True)
class InvertedLists:
    """The index for one dimensionality. ``rows`` materializes ``vec_id``, ``list`` and ``vector`` (packed doubles)."""

    rows: DataFrame
    layout: IndexMetadata


# The inner product is undefined for vectors of different lengths, so each dimensionality is indexed separately.
type Index = Mapping[int, InvertedLists]


def build_index(
    vectors_df: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    sample_rows: int = 500_000,
    significance: float = 0.002,
    cell_rows: int = 8192,
    seed: int = 0,
) -> Index:
    """Build an index over the valid (``vec_id``, ``embedding``) rows for top-``k`` search.

    The number of lists is the square root of the row count. Centroids are trained on a sample of 20,000 rows or
    16 per list, whichever is larger, capped at ``sample_rows``. Up to 256 sampled rows are held out, and their
    exact neighbours, found by brute force over all rows, calibrate the probe count to reach ``target_recall``.
    ``significance`` is the probability that a single test prunes a true neighbour. Each task receives about
    ``cell_rows`` vectors and queries.

    Rows are skipped if the id or vector is null, or the vector is zero or has a null or non-finite component.
    Other columns are ignored. Empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    index = {}
    for dimensions, count in valid_df.groupBy(F.size("embedding")).count().collect():
        same_dim_df = valid_df.filter(F.size("embedding") == dimensions)
        sample_size = min(
            max(_DEFAULT_SAMPLE_ROWS, _SAMPLE_ROWS_PER_LIST * math.isqrt(count)),
            sample_rows,
        )
        sample_key = uniform(F.lit(seed), "vec_id", "embedding")
        ids, points = _collect_arrays(
            same_dim_df.filter(sample_key < sample_size / count)
            .orderBy(sample_key)
            .limit(sample_size),
            dimensions,
        )

        # Hold out the calibration queries: training the centroids on them would overestimate recall.
        holdout_size = min(_CALIBRATION_QUERIES, len(points) // 4)
        centroids = _fit_centroids(points[holdout_size:], math.isqrt(count))
        indexed_df, list_sizes = _listed(same_dim_df, centroids)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        )
        rows_per_cell = min(
            max(count // task_count(vectors_df.sparkSession), _MIN_ROWS_PER_CELL),
            cell_rows,
        )
        ivf = InvertedLists(
            indexed_df,
            IndexMetadata(
                centroids,
                rotation,
                list_sizes,
                k,
                len(centroids),
                significance,
                rows_per_cell,
            ),
        )
        index[dimensions] = _calibrate_probes(
            ivf, ids[:holdout_size], points[:holdout_size], target_recall
        )
    return index


def search(index: Index, queries_df: DataFrame) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the approximate top ``k`` of each valid query.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller
    ``vec_id``. Candidates must have the query's dimensionality and a different id; if there are fewer than ``k``,
    all are returned. Queries are deduplicated by id, keeping the smallest vector. Indexed rows are not deduplicated.

    The first pass probes each query's nearest lists. Its k-th score becomes the minimum score for the remaining
    lists, so the second pass prunes effectively from the start and returns mostly true neighbours.
    """
    deduplicated_df = materialize(
        _deduplicate_queries(queries_df).toDF("query_id", "embedding"), "queries"
    )
    result_dfs = []
    for dimensions, ivf in index.items():
        same_dim_df = deduplicated_df.filter(F.size("embedding") == dimensions)
        k = ivf.layout.k
        first_pass_df = materialize(
            _probe_lists(
                ivf, same_dim_df.withColumn("floor", F.lit(-math.inf)), scouting=True
            ),
            "scouted",
        )
        min_scores_df = first_pass_df.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        bounded_queries_df = same_dim_df.join(min_scores_df, "query_id", "left").fillna(
            {"floor": -math.inf}
        )
        result_dfs.append(
            _ranked(
                first_pass_df.unionByName(
                    _probe_lists(ivf, bounded_queries_df, scouting=False)
                ),
                k,
            )
        )
    return (
        union_by_name(result_dfs)
        if result_dfs
        else queries_df.sparkSession.createDataFrame([], _RANKED_SCHEMA)
    )


def measure_recall(
    index: Index, queries_df: DataFrame, sample_rows: int = 1000
) -> float:
    """Measure recall against a brute-force search of all rows, using at most ``sample_rows`` queries."""
    sample_df, ground_truth = (
        materialize(
            _deduplicate_queries(queries_df)
            .orderBy(uniform("vec_id"))
            .limit(sample_rows),
            "recall-queries",
        ),
        [],
    )
    for dimensions, ivf in index.items():
        ground_truth += _brute_force_search(
            ivf,
            *_collect_arrays(
                sample_df.filter(F.size("embedding") == dimensions), dimensions
            ),
        ).collect()
    retrieved = {
        (row.query_id, row.vec_id) for row in search(index, sample_df).collect()
    }
    return (
        sum((row.query_id, row.vec_id) in retrieved for row in ground_truth)
        / len(ground_truth)
        if ground_truth
        else 1.0
    )


def _deduplicate_queries(queries_df: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _collect_arrays(
    sample_df: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    table = sample_df.toArrow()
    points = np.array(table["embedding"].combine_chunks().flatten(), np.float64)
    return table["vec_id"].to_numpy(), points.reshape(-1, dimensions)


def _listed(
    vectors_df: DataFrame, centroids: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    assigned_df = map_partitions(
        vectors_df,
        partial(_assign_to_centroids, centroids),
        "vec_id long, list int, vector binary",
    )
    indexed_df = materialize(assigned_df, "vector-index")
    list_sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in indexed_df.groupBy("list").count().collect():
        list_sizes[list_id] = size
    return indexed_df, list_sizes


def _calibrate_probes(
    ivf: InvertedLists, ids: np.ndarray, queries: np.ndarray, target_recall: float
) -> InvertedLists:
    list_ranks = np.argsort(ivf.layout.lists_by_nearness(queries), axis=1)
    required_probes = [
        list_ranks[row.query, row.list] + 1
        for row in _brute_force_search(ivf, ids, queries).collect()
    ]
    probes = (
        int(np.quantile(required_probes, target_recall, method="higher"))
        if required_probes
        else ivf.layout.probes
    )
    return InvertedLists(ivf.rows, replace(ivf.layout, probes=probes))


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_df.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run spherical k-means, initialized from the first points of an already shuffled sample."""
    if not len(points):
        return np.ones((1, points.shape[1]))
    points = _l2_normalize(points)
    centroids = points[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.split(points, range(_ROWS_PER_STEP, len(points), _ROWS_PER_STEP))
        sums = centroids * 1e-6
        np.add.at(
            sums,
            np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches]),
            points,
        )
        centroids = _l2_normalize(sums)
    return centroids


def _assign_to_centroids(
    centroids: np.ndarray, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for batch in batched(rows, _ROWS_PER_STEP):
        ids, embeddings = zip(*batch)
        points = np.array(embeddings)
        yield from zip(
            ids,
            (points @ centroids.T).argmax(axis=1).tolist(),
            (point.tobytes() for point in points),
        )


def _unpack_vectors(vectors: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def _ranked(candidates_df: DataFrame, k: int, query: str = "query_id") -> DataFrame:
    """Return the top ``k`` candidates per query. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(query).orderBy(F.desc("score"), "vec_id")
    )
    other_columns = [
        name for name in candidates_df.columns if name not in ("query_id", "rank")
    ]
    return candidates_df.select("query_id", rank.alias("rank"), *other_columns).filter(
        F.col("rank") <= k
    )


def _brute_force_search(
    ivf: InvertedLists, query_ids: np.ndarray, queries: np.ndarray
) -> DataFrame:
    """Return the exact nearest neighbours and their list ids for a bounded set of queries."""
    k = ivf.layout.k

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scores = np.empty((len(queries), 0))
        labels = np.empty((len(queries), 0, 2), np.int64)
        for batch in batched(rows, 4 * _ROWS_PER_STEP):
            ids, list_ids, vectors = zip(*batch)
            batch_scores = np.where(
                query_ids[:, None] == ids, -np.inf, queries @ _unpack_vectors(vectors).T
            )
            scores = np.hstack([scores, batch_scores])
            labels = np.hstack(
                [
                    labels,
                    np.broadcast_to(
                        np.column_stack([ids, list_ids]), (*batch_scores.shape, 2)
                    ),
                ]
            )
            top_k_idx = np.lexsort([labels[..., 0], -scores])[:, :k]
            scores = np.take_along_axis(scores, top_k_idx, 1)
            labels = np.take_along_axis(labels, top_k_idx[..., None], 1)
        for query_idx, rank in zip(*np.nonzero(scores > -np.inf)):
            yield int(query_ids[query_idx]), int(query_idx), *labels[
                query_idx, rank
            ].tolist(), float(scores[query_idx, rank])

    schema = "query_id long, query int, vec_id long, list int, score double"
    return _ranked(map_partitions(ivf.rows, search_partition, schema), k, "query")


def _probe_lists(
    ivf: InvertedLists, queries_df: DataFrame, scouting: bool
) -> DataFrame:
    """Route each query to the bundles containing its lists. A task loads one cell at a time and streams its queries.

    Each bundle's vectors and queries are hash-bucketed separately, and every pair of buckets forms a cell.
    This avoids task skew from both large lists and frequently probed ones.
    """
    metadata = ivf.layout
    spark = queries_df.sparkSession
    metadata_bc = spark.sparkContext.broadcast(metadata)
    routed_df = queries_df.mapInArrow(
        lambda batches: _route_queries(metadata_bc.value, scouting, batches),
        _ROUTED_SCHEMA,
    )
    vector_buckets = (
        np.maximum(
            np.bincount(metadata.bundles, metadata.list_sizes) / metadata.cell_rows, 1
        )
        .round()
        .astype(int)
    )
    query_buckets = np.zeros_like(vector_buckets)
    for bundle, query_count in routed_df.groupBy("bundle").count().collect():
        query_buckets[bundle] = math.ceil(query_count / metadata.cell_rows)

    def lookup(values: np.ndarray, key: str = "bundle") -> Column:
        return F.get(constant_array(values.tolist(), "int"), key)

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    cell_offset, grid_width, grid_height = map(
        lookup,
        (
            np.cumsum(vector_buckets * query_buckets) - vector_buckets * query_buckets,
            query_buckets,
            vector_buckets,
        ),
    )
    vectors_df = ivf.rows.withColumn("bundle", lookup(metadata.bundles, "list")).filter(
        grid_width > 0
    )
    vectors_df = vectors_df.withColumn("share", explode_range(grid_width)).select(
        (
            cell_offset
            + hash_bucket(grid_height, "vec_id", "vector") * grid_width
            + F.col("share")
        )
        .cast("int")
        .alias("cell"),
        F.lit(False).alias("is_query"),
        "vec_id",
        "vector",
        F.array("list").alias("lists"),
        F.lit(None).cast("double").alias("floor"),
    )
    cell = (
        cell_offset + F.col("slice") * grid_width + hash_bucket(grid_width, "id")
    ).cast("int")
    cell_queries_df = routed_df.withColumn("slice", explode_range(grid_height)).select(
        cell, F.lit(True), "id", "vector", "lists", "floor"
    )
    cells_df = (
        vectors_df.union(cell_queries_df)
        .repartitionById(task_count(spark), "cell")
        .sortWithinPartitions("cell", "is_query")
    )
    return _ranked(
        map_partitions(
            cells_df, lambda rows: _scan(metadata_bc.value, rows), _CANDIDATES_SCHEMA
        ),
        metadata.k,
    )


def _route_queries(
    metadata: IndexMetadata, scouting: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, bundle) pair, with the lists to probe in that bundle."""
    chunks = (
        batch.slice(start, _ROWS_PER_STEP)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_STEP)
    )
    for chunk in chunks:
        points = np.array(chunk["embedding"].flatten()).reshape(len(chunk), -1)
        query_idx, list_ids = np.nonzero(
            _select_probe_lists(metadata, scouting, points)
        )
        bundle_ids = metadata.bundles[list_ids]
        offsets = np.flatnonzero(
            np.diff(query_idx * len(metadata.bundles) + bundle_ids, prepend=-1)
        )
        probe_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(list_ids)).astype(np.int32),
            list_ids.astype(np.int32),
        )
        columns = (
            chunk["query_id"],
            pa.array([point.tobytes() for point in points]),
            chunk["floor"],
        )
        ids, vectors, min_scores = (
            column.take(query_idx[offsets]) for column in columns
        )
        names = ["bundle", "id", "vector", "lists", "floor"]
        yield pa.record_batch(
            [
                bundle_ids[offsets].astype(np.int32),
                ids,
                vectors,
                probe_lists,
                min_scores,
            ],
            names,
        )


def _select_probe_lists(
    metadata: IndexMetadata, scouting: bool, points: np.ndarray
) -> np.ndarray:
    """Return each query's probe mask. The first pass uses 10% of the probes, or more if needed to cover 2 * k rows."""
    order = metadata.lists_by_nearness(points)
    ranks = np.arange(len(metadata.centroids))
    min_probes = (np.cumsum(metadata.list_sizes[order], axis=1) <= 2 * metadata.k).sum(
        axis=1, keepdims=True
    ) + 1
    in_first_pass = ranks < np.maximum(
        min_probes, math.ceil(_INITIAL_PROBE_FRACTION * metadata.probes)
    )
    probe_mask = np.empty(order.shape, bool)
    np.put_along_axis(
        probe_mask,
        order,
        in_first_pass if scouting else ~in_first_pass & (ranks < metadata.probes),
        axis=1,
    )
    return probe_mask & (metadata.list_sizes > 0)


def compute_pruning_thresholds(
    dimensions: int, significance: float
) -> list[tuple[int, float]]:
    """Return each column block's end offset and the upper quantile of the squared-distance fraction up to it."""
    grid = np.linspace(0, 1, 20_001)[1:-1]
    thresholds = []
    for block_end in range(_FIRST_BLOCK, dimensions - 1, _BLOCK):
        log_density = (block_end / 2 - 1) * np.log(grid) + (
            (dimensions - block_end) / 2 - 1
        ) * np.log1p(-grid)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds.append(
            (
                block_end,
                float(
                    grid[
                        np.searchsorted(
                            cumulative_mass, (1 - significance) * cumulative_mass[-1]
                        )
                    ]
                ),
            )
        )
    return [*thresholds, (dimensions, 1.0)]


class _RotatedVectors:
    """Vectors with their rotated form in contiguous column blocks."""

    def __init__(
        self, rows: Sequence[tuple], rotation: np.ndarray, ends: Sequence[int]
    ) -> None:
        _, _, ids, vectors, self.lists, self.floors = zip(*rows)
        self.ids = np.array(ids)
        self.original = _unpack_vectors(vectors)
        self.blocks = [
            np.ascontiguousarray(block)
            for block in np.hsplit(self.original @ rotation, ends[:-1])
        ]
        self.squares, self.first_squares = (
            np.einsum("ij,ij->i", x, x) for x in (self.original, self.blocks[0])
        )


def _scan(metadata: IndexMetadata, rows: Iterator[tuple]) -> Iterator[tuple]:
    block_ends, thresholds = zip(
        *compute_pruning_thresholds(metadata.rotation.shape[0], metadata.significance)
    )
    loaded_cell, cell_vectors = None, None
    for (cell, is_query), group in groupby(rows, lambda row: row[:2]):
        if not is_query:
            loaded_cell = cell
            cell_vectors = _RotatedVectors(
                sorted(group, key=lambda row: row[4]), metadata.rotation, block_ends
            )
        elif cell == loaded_cell:
            for batch in batched(group, 2 * _ROWS_PER_STEP):
                yield from _scan_cell(
                    cell_vectors,
                    _RotatedVectors(batch, metadata.rotation, block_ends),
                    thresholds,
                    metadata,
                )


def _scan_cell(
    held: _RotatedVectors,
    queries: _RotatedVectors,
    thresholds: Sequence[float],
    metadata: IndexMetadata,
) -> Iterator[tuple]:
    is_probed = np.zeros((len(metadata.centroids), len(queries.ids)), bool)
    for query_idx, probe_lists in enumerate(queries.lists):
        is_probed[probe_lists, query_idx] = True
    min_scores = np.array(queries.floors)
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    list_ids, offsets, sizes = np.unique(
        np.ravel(held.lists), return_index=True, return_counts=True
    )
    for list_id, offset, size in zip(list_ids, offsets, sizes):
        active_queries = np.flatnonzero(is_probed[list_id])
        for start in range(
            offset, offset + size if len(active_queries) else offset, _ROWS_PER_SLAB
        ):
            candidate_idx = np.arange(start, min(start + _ROWS_PER_SLAB, offset + size))
            query_idx, row_idx = _prune_candidates(
                queries, active_queries, min_scores, held, candidate_idx, thresholds
            )
            scores = np.cumsum(
                queries.original[query_idx] * held.original[row_idx], axis=1
            )[:, -1]
            is_match = (scores >= min_scores[query_idx]) & (
                queries.ids[query_idx] != held.ids[row_idx]
            )
            if is_match.any():
                matches = (
                    query_idx[is_match],
                    held.ids[row_idx[is_match]],
                    scores[is_match],
                )
                top_k = _keep_top_k(
                    *map(np.concatenate, zip(top_k, matches)), metadata.k, min_scores
                )
    return zip(queries.ids[top_k[0]].tolist(), top_k[1].tolist(), top_k[2].tolist())


def _prune_candidates(
    queries: _RotatedVectors,
    active_queries: np.ndarray,
    min_scores: np.ndarray,
    held: _RotatedVectors,
    candidate_idx: np.ndarray,
    thresholds: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return unpruned (query, row) indices. Reaching score s requires a squared distance <= |q|^2 + |x|^2 - 2s."""
    squared_norm_sums = (
        queries.squares[active_queries, None] + held.squares[candidate_idx]
    )
    limits = (
        squared_norm_sums * (1 + _ROUNDING_TOLERANCE)
        - 2 * min_scores[active_queries, None]
    )
    products = queries.blocks[0][active_queries] @ held.blocks[0][candidate_idx].T
    distances = (
        queries.first_squares[active_queries, None]
        + held.first_squares[candidate_idx]
        - 2 * products
    )
    passed = np.nonzero(distances <= thresholds[0] * limits)
    query_idx = active_queries[passed[0]]
    row_idx = candidate_idx[passed[1]]
    distances = distances[passed]
    limits = limits[passed]
    for query_block, candidate_block, threshold in zip(
        queries.blocks[1:], held.blocks[1:], thresholds[1:]
    ):
        diffs = query_block[query_idx] - candidate_block[row_idx]
        distances += np.einsum("ij,ij->i", diffs, diffs)
        passed = distances <= threshold * limits
        query_idx = query_idx[passed]
        row_idx = row_idx[passed]
        distances = distances[passed]
        limits = limits[passed]
    return query_idx, row_idx


def _keep_top_k(
    query: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    min_scores: np.ndarray,
) -> tuple:
    """Keep the top ``k`` candidates per query and update ``min_scores`` in place with the k-th score."""
    order = np.lexsort([ids, -scores, query])
    query = query[order]
    ids = ids[order]
    scores = scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    min_scores[query[rank == k - 1]] = scores[rank == k - 1]
    return query[rank < k], ids[rank < k], scores[rank < k]
