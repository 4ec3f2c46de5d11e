from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from windfare.llm import negatives
from windfare.llm.negatives import SortedLists, mine_hard_negatives

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triples(rows: list[tuple], every: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triples = []
    for anchor in (vec_id for vec_id in quantized if vec_id % every == 0):
        scores = {
            other: sum(a * b for a, b in zip(quantized[anchor], quantized[other]))
            for other in quantized
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            :5
        ]:
            pos_score = scores[positive]
            hard_negatives = [
                n
                for n in ranked
                if labels[n] != labels[anchor]
                and 50 * pos_score <= 100 * scores[n] <= 95 * pos_score
            ]
            triples += [
                (anchor, positive, rank, n, pos_score, scores[n])
                for rank, n in enumerate(hard_negatives[:3], 1)
            ]
    return sorted(triples)


def collect_mined_triples(vectors_df, every: int, **size_options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                vectors_df, F.col("vec_id") % every == 0, **size_options
            ).collect(),
        )
    )


@pytest.mark.parametrize("spread", [1, 3, 200])
def test_threshold_search_matches_brute_force(spread):
    rng = np.random.default_rng(spread)
    for _ in range(300):
        num_vectors, num_dims, k = (
            rng.integers(1, 200),
            rng.integers(1, 5),
            rng.integers(1, 5),
        )
        anchor, *candidates = rng.integers(
            -spread, spread + 1, (num_vectors + 1, num_dims)
        )
        vectors, excluded = np.array(candidates), rng.random(num_vectors) < 0.3
        scores = vectors @ anchor
        score_ranges = [
            tuple(rng.choice(scores, 2).tolist()) for _ in range(rng.integers(1, 4))
        ]
        for (low, high), (rows, actual_scores) in zip(
            score_ranges,
            SortedLists(vectors).search(anchor, score_ranges, k, excluded).best,
        ):
            in_range = [
                row
                for row in range(num_vectors)
                if not excluded[row] and low <= scores[row] <= high
            ]
            expected = sorted(in_range, key=lambda row: -scores[row])[:k]
            assert (rows.tolist(), actual_scores.tolist()) == (
                expected,
                scores[expected].tolist(),
            )


def test_search_handles_overlapping_empty_and_missing_score_ranges():
    index = SortedLists(np.array([[5], [9], [7], [7], [1]]))
    none_excluded = np.zeros(5, bool)
    result = index.search(
        np.array([1]), [(0, 9), (5, 7), (8, 2), (2, 4), (1, 1)], 2, none_excluded
    )
    assert [rows.tolist() for rows, _ in result.best] == [[1, 2], [2, 3], [], [], [4]]
    assert index.search(np.array([1]), [], 2, none_excluded).best == []
    assert index.search(np.array([1]), [(0, 9)], 2, ~none_excluded).scored == 0


def test_search_stops_early_on_correlated_dimensions_regardless_of_sign():
    rng = np.random.default_rng(0)
    signs = np.array([1, -1] * 8)
    vectors = (
        (rng.normal(size=(20_000, 1)) * 100 + rng.normal(size=(20_000, 16)) * 10)
        * signs
    ).astype(int)
    result = SortedLists(vectors).search(
        signs * 5, [(0, 10**9)], 3, np.zeros(20_000, bool)
    )
    assert (
        result.best[0][0].tolist()
        == np.argsort(-vectors @ signs, kind="stable")[:3].tolist()
    )
    assert result.scored < 100


@pytest.mark.parametrize("sizes", [{}, {"block_values": 200, "anchors_per_task": 7}])
def test_triples_match_brute_force_with_ties_label_skew_and_duplicate_vectors(
    spark, sizes
):
    rng = np.random.default_rng(1)
    embeddings = np.where(
        rng.random((400, 1)) < 0.3, 0.5, rng.integers(-3, 4, (400, 5)) / 4.1
    )
    labels = np.maximum(rng.integers(-6, 12, 400), 0).tolist()
    rows = list(
        zip(rng.permutation(np.arange(-100, 300)).tolist(), embeddings.tolist(), labels)
    )
    expected = brute_force_triples(rows, 10)
    assert (
        len(expected) > 300
        and collect_mined_triples(
            spark.createDataFrame(rows, VECTORS_SCHEMA), 10, **sizes
        )
        == expected
    )


def test_skewed_label_and_its_anchors_are_split_across_cells(spark, monkeypatch):
    map_partitions = negatives.map_partitions
    max_cell_sizes = []

    def map_partitions_spy(cells_df, *args):
        max_cell_sizes.append(
            cells_df.groupBy("pool", "block", "share")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return map_partitions(cells_df, *args)

    monkeypatch.setattr(negatives, "map_partitions", map_partitions_spy)
    vectors_df = spark.range(1200).selectExpr(
        "id AS vec_id", "array(1.0D, 1.0D) AS embedding", "'one' AS label"
    )
    assert (
        collect_mined_triples(vectors_df, 4, block_values=200, anchors_per_task=50)
        == []
    )
    assert len(max_cell_sizes) == 2 and max(max_cell_sizes) < 220


def test_score_range_bounds_are_inclusive(spark):
    scores_and_labels = [
        (1, 0),
        (100, 0),
        (96, 1),
        (95, 1),
        (50, 1),
        (49, 1),
        (0, 0),
        (0, 1),
        (-20, 0),
        (-15, 1),
    ]
    rows = [
        (vec_id, [score / 256], label)
        for vec_id, (score, label) in enumerate(scores_and_labels)
    ]
    expected = [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50), (0, 6, 1, 7, 0, 0)]
    assert (
        collect_mined_triples(spark.createDataFrame(rows, VECTORS_SCHEMA), 50)
        == expected
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [], 0),
        (3, [2.0], 1),
        (4, [0.0, 0.0], 1),
    ]
    valid_rows += [
        (2**62, [1e6, 1.0, 1.0], 1),
        (2**62 + 1, [9e5], 1),
        (2**62 + 3, [8e5], 2),
        (5, [0.0, 2e7], 2),
    ]
    invalid_rows = [
        (10, None, 0),
        (12, [1.0, None], 0),
        (14, [math.nan], 1),
        (16, [-math.inf], 1),
        (18, [2.0], None),
    ]
    duplicate_or_null_id_rows = [valid_rows[0], (3, [1.9], 1), (None, [2.5], 1)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            valid_rows + invalid_rows + duplicate_or_null_id_rows, VECTORS_SCHEMA
        ),
        "is_anchor",
        "pool",
        "score",
    )
    assert collect_mined_triples(vectors_df, 2) == brute_force_triples(valid_rows, 2)
    assert collect_mined_triples(vectors_df.limit(0), 2) == []
    with pytest.raises(ValueError, match="overflow"):
        collect_mined_triples(
            spark.createDataFrame([(0, [1e300], 0)], VECTORS_SCHEMA), 2
        )
