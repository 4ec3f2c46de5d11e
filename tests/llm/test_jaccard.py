from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from windfare.llm import jaccard, queries
from windfare.operators.components import connected_components


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_groups(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple[int, int, int]]:
    shingle_sets = {doc_id: extract_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), groups[doc_id]) for doc_id in shingle_sets
    )


def generate_near_duplicates() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\x0bwords",
        "É a",
        "é a",
        "two\xa0words",
    ]
    for seed, num_words in enumerate([20, 66, 70, 135, 520, 3000]):
        base = generate_text(seed, num_words)
        texts += [
            base,
            base,
            *(
                replace_random_words(base, max(edits * num_words // 130, 1), edits)
                for edits in range(1, 7)
            ),
        ]
    cluster_text, chain_text, numbered_words = (
        generate_text(50, 130),
        generate_text(51, 150),
        [f"w{n}" for n in range(103)],
    )
    texts += [
        replace_random_words(cluster_text, 1 + seed % 4, seed) for seed in range(90)
    ]
    texts += [
        chain_text := replace_random_words(chain_text, 2, seed) for seed in range(25)
    ]
    # These have 100, 85 and 72 four-word shingles: one pair exactly at the threshold and one just below it.
    texts += [" ".join(numbered_words[:count]) for count in (103, 88, 75)]
    texts += [
        f"{generate_text(52, 100)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 130)
    ]
    return list(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"),
    [(4, 85, 2048), (4, 85, 3), (5, 80, 8), (1, 40, 64)],
)
def test_groups_match_brute_force_regardless_of_block_size(
    spark, width, percent, block_rows
):
    rows = generate_near_duplicates()
    groups_df = jaccard.find_similarity_groups(
        create_documents_df(spark, rows), width, percent / 100, block_rows
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(
        rows, width, percent
    )


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_similarity_join_finds_all_pairs_and_collapses_exact_duplicates(
    spark, block_rows
):
    shingle_sets = {
        doc_id: extract_shingles(text, 4)
        for doc_id, text in sorted(generate_near_duplicates())
    }
    class_ids = {
        n: (
            next(m for m in shingle_sets if shingle_sets[m] == shingle_sets[n])
            if shingle_sets[n]
            else n
        )
        for n in shingle_sets
    }
    similar_pairs = {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 85 * len(a | b)
    }
    pairs_df, members_df = jaccard.similarity_join(
        create_documents_df(spark, generate_near_duplicates()), 4, 0.85, block_rows
    )
    expected_pairs = [
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if set(pair) <= set(class_ids.values())
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected_pairs
    expected_members = [
        (
            n,
            len(shingle_sets[n]),
            class_ids[n],
            sum(n in pair for pair in similar_pairs),
        )
        for n in shingle_sets
    ]
    assert sorted(map(tuple, members_df.collect())) == expected_members


def test_multi_stage_counting_gives_same_prefixes_as_direct_counting(
    spark, monkeypatch
):
    def collect_prefixes() -> list:
        sets_df = jaccard._JaccardJoin(4, Fraction(85, 100), 2048).prefixed_sets(
            create_documents_df(spark, generate_near_duplicates())
        )
        return sorted(sets_df.select("doc_id", "prefix").collect())

    direct_prefixes = collect_prefixes()
    monkeypatch.setattr(jaccard, "_TEXT_BYTES_PER_BLOCK", 10_000)
    monkeypatch.setattr(jaccard, "_MOST_DIRECT_BLOCKS", 1)
    assert collect_prefixes() == direct_prefixes


def test_shuffled_rows_scale_linearly_with_templated_pages(spark, monkeypatch):
    def generate_page(seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(f"the field{n} is {rng.choice('ab')}{n}" for n in range(40))

    def map_sorted_spy(df, *args):
        row_counts[-1]["shingles" in df.columns] += df.count()
        return original_map_sorted(df, *args)

    original_map_sorted = jaccard.map_sorted
    row_counts = []
    monkeypatch.setattr(jaccard, "map_sorted", map_sorted_spy)
    monkeypatch.setattr(jaccard, "task_count", lambda spark: 4)
    for num_pages in (500, 1000):
        rows = [(n, generate_page(n)) for n in range(num_pages)] + [
            (num_pages + n, generate_page(n) + " more") for n in range(0, num_pages, 50)
        ]
        row_counts.append(Counter())
        groups_df = jaccard.find_similarity_groups(
            create_documents_df(spark, rows), 4, 0.85, block_rows=32
        )
        assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(
            rows, 4, 85
        )
    assert all(
        row_counts[1][has_shingles] < 2.5 * row_counts[0][has_shingles]
        for has_shingles in (False, True)
    )


def test_long_texts_are_compared_without_truncation(spark):
    long_text = generate_text(1, 120_000)
    rows = [
        (1, long_text),
        (2, replace_random_words(long_text, 1000, 0)),
        (3, f"{long_text[: len(long_text) * 3 // 4]} {generate_text(2, 30_000)}"),
    ]
    assert sorted(
        map(
            tuple,
            jaccard.find_similarity_groups(create_documents_df(spark, rows)).collect(),
        )
    ) == brute_force_groups(rows, 5, 80)


def test_similarity_join_handles_edge_cases(spark):
    text = generate_text(1, 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, "short"),
        (3, text),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "size", "class_id", "count"
    )
    pairs_df, members_df = jaccard.similarity_join(docs)
    assert pairs_df.isEmpty()
    assert sorted(map(tuple, members_df.collect())) == [
        (3, 36, 3, 1),
        (5, 36, 3, 1),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
    ]
    assert all(df.isEmpty() for df in jaccard.similarity_join(docs.limit(0)))


def test_groups_match_brute_force_on_full_table(spark, medium_tables):
    rows = (
        queries.read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        map(tuple, queries.similar_documents(spark, medium_tables).collect())
    ) == brute_force_groups(rows, 4, 85)


def test_grouping_and_deduplication_handle_edge_cases(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (3, text_a),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "size", "block", "component_id"
    )
    groups = {
        (row.doc_id, row.component_id)
        for row in jaccard.find_similarity_groups(docs).collect()
    }
    assert groups == {(None, None), (3, 3), (5, 3), (7, 3), (8, 8), (9, 9)}
    deduped_df = jaccard.drop_near_duplicates(docs.union(docs))
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 3, 8, 9]
    assert jaccard.find_similarity_groups(docs.limit(0)).count() == 0


def test_connected_components_on_long_path_and_high_degree_node(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in range(1000, 4000)),
        (5000, 5000),
        (None, 6000),
    ]
    components = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert components == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1001, 4000), 9000], 1000
    )
