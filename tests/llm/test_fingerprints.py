from __future__ import annotations

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from windfare.llm.fingerprints import MinHash, with_fingerprints


def extract_shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("kept_bits", [1, 4])
@pytest.mark.parametrize("words", [12, 80, 1500])
def test_jaccard_estimate_is_unbiased_regardless_of_empty_bins(spark, words, kept_bits):
    minhash, pairs = MinHash(kept_bits=kept_bits), []
    for seed in range(60):
        shared_prefix = generate_text(seed, words * (5 + seed % 5) // 10)
        pairs.append(
            [
                f"{shared_prefix} {generate_text(offset + seed, words * (5 - seed % 5) // 10)}"
                for offset in (1000, 2000)
            ]
        )
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(minhash.fingerprint(F.col(c)).alias(c) for c in "ab")
    )
    estimates = np.array(
        [
            row[0]
            for row in fingerprints_df.select(
                minhash.likeness(F.col("a"), F.col("b"))
            ).collect()
        ]
    )
    errors = estimates - [
        len(extract_shingles(a) & extract_shingles(b))
        / len(extract_shingles(a) | extract_shingles(b))
        for a, b in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < (
        0.09 if kept_bits == 1 else 0.07
    )


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    words = generate_text(1, 400).split()
    shingles_df = spark.createDataFrame(
        [words[i : i + 5] for i in range(396)], list("abcde")
    )
    hashes = [
        row[0]
        for row in shingles_df.select(
            F.xxhash64(F.lit(0), *map(F.xxhash64, "abcde"))
        ).collect()
    ]
    fingerprint = (
        with_fingerprints(create_documents_df(spark, [(1, " ".join(words))]))
        .first()
        .fingerprint
    )
    for bin_index in {value >> 56 for value in hashes}:
        assert (
            int(fingerprint[bin_index + 128], 16)
            == min(value for value in hashes if value >> 56 == bin_index) & 15
        )


def test_densification_uses_first_non_empty_bin_in_probe_sequence(spark):
    def spark_xxhash64(formats: str, *values: int) -> int:
        """Reproduce Spark's xxhash64: chain the values from seed 42 and return a signed 64-bit result."""
        state = 42
        for fmt, value in zip(formats, values):
            state = xxh64_intdigest(struct.pack(f"<{fmt}", value), state)
        return state - (state >> 63 << 64)

    words = generate_text(1, 30).split()
    shingles_df = spark.createDataFrame(
        [words[i : i + 5] for i in range(26)], list("abcde")
    )
    hashes = [
        row[0]
        for row in shingles_df.select(
            F.xxhash64(F.lit(0), *map(F.xxhash64, "abcde"))
        ).collect()
    ]
    min_hashes = {(value >> 56) + 128: value for value in sorted(hashes, reverse=True)}
    probes_df = spark.range(256).select(
        *(F.pmod(F.hash(F.col("id").cast("int"), F.lit(n)), 256) for n in range(12))
    )
    expected = ""
    for bin_index, probe_sequence in enumerate(probes_df.collect()):
        source_bin = next(
            (i for i in probe_sequence if i in min_hashes),
            min(min_hashes, key=lambda i: spark_xxhash64("ii", bin_index, i)),
        )
        expected += f"{min_hashes.get(bin_index, spark_xxhash64('qi', min_hashes[source_bin], bin_index)) & 15:x}"
    assert (
        with_fingerprints(create_documents_df(spark, [(1, " ".join(words))]))
        .first()
        .fingerprint
        == expected
    )


def test_text_without_spaces_stays_similar_after_single_character_edit(spark):
    text = generate_text(1, 1000, "山 川 海 風 雨 船 港 波 空 雲 ふ ね").replace(
        " ", ""
    )
    minhash = MinHash()
    fingerprints = (
        minhash.fingerprint(F.lit(value))
        for value in (text, f"{text[:1500]}火{text[1501:]}")
    )
    assert spark.range(1).select(minhash.likeness(*fingerprints)).first()[0] > 0.95


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, " WORD\n", generate_text(1, 100_000)]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "fingerprint"
    )
    result_df = with_fingerprints(docs)
    minhash = MinHash()
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert {len(value) for value in fingerprints} == {256}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[5] == fingerprints[-2]
        and len(set(fingerprints)) == len(texts) - 3
    )
    pairs = [
        (fingerprints[3], fingerprints[3]),
        (fingerprints[3], fingerprints[4]),
        (fingerprints[3], None),
    ]
    identical_score, unrelated_score, null_score = (
        spark.range(1)
        .select(*(minhash.likeness(*map(F.lit, pair)) for pair in pairs))
        .first()
    )
    assert identical_score == 1 and 0 <= unrelated_score < 0.06 and null_score is None
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert with_fingerprints(docs.limit(0)).count() == 0
