from __future__ import annotations

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from windfare.llm import bpe, queries


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file()


def make_tiktoken_encoder(tokenizer: bpe.Tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: struct.pack(
        f"<{len(ids := encoding.encode_ordinary(text or ''))}I", *ids
    )


@pytest.fixture(scope="module")
def library(tokenizer):
    return make_tiktoken_encoder(tokenizer)


@given(st.lists(st.tuples(st.integers(0, 69_999), st.integers(0, 5))))
def test_rank_queue_pops_by_rank_then_position(entries):
    queue = bpe.RankQueue(70_000)
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries) and not queue.root


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(max_codepoint=0x52F)
        | st.sampled_from(list(" \n\t'slt\x1c\x85 　海🌊"))
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, text):
    assert tokenizer.encode(text) == library(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_very_long_pre_tokens(tokenizer, library):
    for text in (
        "a" * 30_001,
        " " * 9_000 + "x",
        generate_text(1, 5000).replace(" ", ""),
        "=-" * 5000,
        "7" * 9999,
    ):
        assert tokenizer.encode(text) == library(text)


def test_merge_can_create_lower_rank_pair():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aba": 256,
        b"abab": 257,
        b"ab": 258,
        b"bb": 259,
    }
    custom_tokenizer = bpe.Tokenizer(ranks)
    for text in ("ababab", "abababbb", "babab"):
        assert custom_tokenizer.encode(text) == make_tiktoken_encoder(custom_tokenizer)(
            text
        )


def test_token_digests_match_tiktoken_on_full_table(spark, small_tables, library):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    docs = (
        queries.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(library(text)) // 4,
            sha256_hex(library(text)),
            sha256_hex(text.encode()),
        )
        for doc_id, text in docs
    ]
    assert sorted(
        map(tuple, queries.token_digests(spark, small_tables).collect())
    ) == sorted(expected)


def test_encode_and_decode_handle_edge_cases(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "<|endoftext|>"]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "decoded",
    )
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert [(row.token_ids, row.decoded.decode()) for row in rows] == [
        (library(text), text or "") for text in texts
    ]
    assert bpe.encode(docs.limit(0), tokenizer).count() == 0
    assert (
        bpe.decode(spark.sql("SELECT CAST(NULL AS binary) AS token_ids"), tokenizer)
        .first()
        .decoded
        is None
    )
