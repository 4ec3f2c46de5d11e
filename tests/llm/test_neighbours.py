from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from windfare.llm import neighbours, queries

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    results: list,
    ids: np.ndarray,
    embeddings: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> float:
    """Return recall@k, asserting that scores are exact and each query's results are complete and sorted."""
    position_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    for query_id in query_ids:
        scores = embeddings @ embeddings[position_by_id[query_id]]
        expected_ids = [
            vec_id for vec_id in ids[np.lexsort([ids, -scores])] if vec_id != query_id
        ][:k]
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == list(range(1, len(expected_ids) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[position_by_id[row.vec_id]] for row in rows], rel=1e-12
        )
        hits += len(set(expected_ids) & {row.vec_id for row in rows})
    assert len(results) == len(query_ids) * min(k, len(ids) - 1)
    return hits / len(results)


def test_recall_on_full_table(spark, large_tables):
    rows = queries.read_table(spark, large_tables, "embeddings").collect()
    ids = np.array([row.vec_id for row in rows])
    embeddings = np.array([row.embedding for row in rows])
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, large_tables).collect(),
            ids,
            embeddings,
            ids[ids % 20 == 0],
            20,
        )
        >= 0.9
    )


def test_recall_on_clustered_vectors_with_varying_norms_across_many_cells(spark):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(30, 96))[
        rng.integers(30, size=3000)
    ] + 0.4 * rng.normal(size=(3000, 96))
    embeddings *= rng.uniform(0.5, 2, (3000, 1))
    vectors_df = spark.createDataFrame(
        list(enumerate(embeddings.tolist())), VECTORS_SCHEMA
    )
    ids = np.arange(3000)
    index = neighbours.build_index(vectors_df, k=10, sample_rows=800, cell_rows=200)
    assert (
        index[96].layout.probes < len(index[96].layout.centroids) / 4
        and index[96].rows.count() == 3000
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    recall = validate_and_compute_recall(
        neighbours.search(index, queries_df).collect(), ids, embeddings, ids[::20], 10
    )
    assert recall >= 0.9 and neighbours.measure_recall(
        index, queries_df
    ) == pytest.approx(recall)


def test_queries_only_match_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(2)
    groups = [
        (np.arange(120), rng.normal(size=(120, 8))),
        (np.arange(120, 200), rng.normal(size=(80, 6))),
    ]
    rows = [
        row
        for ids, embeddings in groups
        for row in zip(ids.tolist(), embeddings.tolist())
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    results = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0")
    ).collect()
    for ids, embeddings in groups:
        assert (
            validate_and_compute_recall(
                [row for row in results if row.query_id in ids],
                ids,
                embeddings,
                ids[::20],
                20,
            )
            >= 0.9
        )


def test_hot_inverted_list_is_split_across_tasks(spark, monkeypatch):
    map_partitions = neighbours.map_partitions
    cell_sizes = []

    def map_partitions_spy(cells_df, *args):
        cell_sizes.extend(
            size for _, size in cells_df.groupBy("cell").count().collect()
        )
        return map_partitions(cells_df, *args)

    vectors_df = spark.createDataFrame(
        [(n, [1.0, 2.0]) for n in range(600)], VECTORS_SCHEMA
    )
    index = neighbours.build_index(vectors_df, k=1, cell_rows=100)
    monkeypatch.setattr(neighbours, "map_partitions", map_partitions_spy)
    assert neighbours.search(index, vectors_df).filter("vec_id = 0").count() == 599
    assert len(cell_sizes) == 36 and max(cell_sizes) < 260


def test_pruning_thresholds_match_target_false_negative_rate():
    squared_components = np.random.default_rng(1).normal(size=(50_000, 64)) ** 2
    for num_dims, threshold in neighbours.compute_pruning_thresholds(64, 0.01)[:-1]:
        assert (
            squared_components[:, :num_dims].sum(axis=1)
            > threshold * squared_components.sum(axis=1)
        ).mean() == pytest.approx(0.01, abs=0.002)


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = spark.createDataFrame(
        [(n, [1.0] * 40 if n % 3 else [-1.0 - n] * 40) for n in range(900)],
        VECTORS_SCHEMA,
    )
    results_df = neighbours.search(
        neighbours.build_index(vectors_df, k=3, cell_rows=64),
        vectors_df.filter("vec_id IN (2, 500)"),
    )
    assert sorted(row[:3] for row in results_df.collect()) == [
        *[(2, 1, 1), (2, 2, 4), (2, 3, 5)],
        *[(500, 1, 1), (500, 2, 2), (500, 3, 4)],
    ]


def test_handles_edge_case_rows(spark):
    unmatchable_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 0.0]),
        (None, [1.0, 1.0]),
        *enumerate(unmatchable_embeddings, 3),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "list", "score"
    )
    results_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id <> 1")
    )
    expected = [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (2, 1, 0, 3.0),
        (2, 2, 0, 3.0),
        (2, 3, 1, -6.0),
    ]
    assert sorted(map(tuple, results_df.collect())) == expected
    assert (
        neighbours.search(
            neighbours.build_index(vectors_df.limit(0)), vectors_df
        ).count()
        == 0
    )
