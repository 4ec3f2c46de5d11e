from __future__ import annotations

import math
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import with_conflicting_columns
from windfare.llm import mixing, queries


def create_corpus_df(spark, num_docs: int = 6000):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source"
    )
    return spark.range(num_docs).selectExpr(
        "id AS doc_id", "repeat('x', 9) AS text", source_expr
    )


@pytest.mark.parametrize("rate", [0.0, 0.01, 1.0, 7.5, 2000.0])
def test_inverse_cdf_sampling_matches_poisson_distribution(spark, rate):
    min_count, cdf = mixing.poisson_table(rate)
    count_col = mixing.poisson_count(
        (F.col("id") + 0.5) / 4000,
        F.lit(min_count),
        F.from_json(F.lit(str(cdf)), "array<double>"),
    )
    counts = Counter(row[0] for row in spark.range(4000).select(count_col).collect())
    for k, observed in counts.items():
        probability = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1.0
        )
        assert abs(observed - 4000 * probability) <= 1


def test_mix_matches_source_weights_and_is_globally_shuffled(spark):
    rows = mixing.mix_sources(
        create_corpus_df(spark), {"web": 1, "books": 2, None: 1, "absent": 50}, epochs=2
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 3000, "books": 6000, None: 3000}, rel=0.06
    )
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert Counter(row.source for row in rows[:1200])["books"] == pytest.approx(
        600, rel=0.15
    )
    copies = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row.copy) for row in rows} == {
        (doc_id, n) for doc_id, count in copies.items() for n in range(count)
    }


def test_mixed_documents_match_python_poisson_reference(spark, medium_tables):
    docs = queries.read_table(spark, medium_tables, "documents").collect()
    source_bytes = Counter()
    expected = []
    for doc in docs:
        source_bytes[doc.source] += len(doc.text.encode()) + 1
    weights = {source: queries.SOURCE_WEIGHTS.get(source, 1) for source in source_bytes}
    rates = {
        source: weights[source]
        / sum(weights.values())
        * source_bytes.total()
        / source_bytes[source]
        for source in source_bytes
    }
    for doc in docs:
        # Spark's xxhash64 starts with seed 42 and uses each column's hash as the seed for the next.
        doc_hash = 42
        for value in (
            struct.pack("<i", 0),
            struct.pack("<q", doc.doc_id),
            doc.text.encode(),
        ):
            doc_hash = xxh64_intdigest(value, doc_hash)
        draw = (xxh64_intdigest(struct.pack("<Q", doc_hash), 42) >> 11) / 2**53
        count = 0
        probability = math.exp(-rates[doc.source])
        while (draw := draw - probability) >= 0:
            expected.append((*doc, count))
            count += 1
            probability *= rates[doc.source] / count
    assert max(rates.values()) > 20 * min(rates.values())
    assert sorted(
        row[:-1] for row in queries.mixed_documents(spark, medium_tables).collect()
    ) == sorted(expected)


def test_rates_use_temperature_scaling_and_unweighted_sources_are_excluded(spark):
    rates = {
        row.source: row.rate
        for row in mixing.compute_repetition_rates(
            create_corpus_df(spark, 100)
        ).collect()
    }
    total_weight = sum(map(math.sqrt, (70, 20, 10)))
    assert rates == pytest.approx(
        {
            name: 100 / total_weight / math.sqrt(n)
            for name, n in {"web": 70, "books": 20, None: 10}.items()
        }
    )
    assert {
        row.source
        for row in mixing.mix_sources(
            create_corpus_df(spark, 100), {"books": 1}
        ).collect()
    } == {"books"}


def test_mix_depends_on_seed_but_not_on_query_plan(spark, monkeypatch):
    docs_df = create_corpus_df(spark, 300)
    baseline = mixing.mix_sources(docs_df).collect()
    assert mixing.mix_sources(docs_df, seed=1).collect() != baseline
    monkeypatch.setattr(mixing, "_MOST_BROADCAST_NUMBERS", 0)
    assert mixing.mix_sources(docs_df.repartition(5)).collect() == baseline


def test_handles_edge_case_rows(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "long " * 100_000, "a")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string"),
        "copy",
        "identity",
    )
    mixed_df = mixing.mix_sources(docs_df, temperature=1, epochs=12)
    assert mixed_df.columns == [name for name in docs_df.columns if name != "copy"] + [
        "copy",
        "shuffle_key",
    ]
    counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert set(counts) == {None, 1, 2} and counts[1] % 2 == 0
    assert (
        mixing.mix_sources(docs_df.limit(0)).count()
        == mixing.mix_sources(docs_df, {}).count()
        == 0
    )
    with pytest.raises(ValueError):
        mixing.mix_sources(docs_df, {"a": -1})
