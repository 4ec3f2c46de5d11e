from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text
from windfare.llm import queries, suffixes

small_alphabet_bytes = st.lists(st.sampled_from(b"\0ab"), min_size=1, max_size=150).map(
    bytes
)


def brute_force_deduplicate(
    texts: list[str | None], window_size: int, keep_first: bool
) -> list[tuple[bytes, int]]:
    """Remove repeated substrings in corpus order, returning each text's remaining bytes and removed span count."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + window_size])
        for text in encoded_texts
        for pos in range(len(text) - window_size + 1)
    )
    seen, results = set(), []
    for text in encoded_texts:
        is_removed = np.zeros(len(text), bool)
        for pos in range(len(text) - window_size + 1):
            window_hash = hash(text[pos : pos + window_size])
            if counts[window_hash] > 1:
                is_removed[pos : pos + window_size] |= (
                    window_hash in seen or not keep_first
                )
                seen.add(window_hash)
        num_spans = int((np.diff(is_removed.astype(int), prepend=0) == 1).sum())
        results.append(
            (np.frombuffer(text, np.uint8)[~is_removed].tobytes(), num_spans)
        )
    return results


def count_repeated_passage_bytes(texts: list[str]) -> list[int]:
    """Count each text's bytes in spans seen earlier in the corpus that have at least 400 bytes or 51 whole words."""
    word_char = rb"[0-9A-Za-z\x80-\xff]"
    punctuation = rb"[!-/:-@\[-`{-~]"
    seen, totals = set(), []
    for text in map(str.encode, texts):
        is_repeat, total = bytearray(len(text)), 0
        for pos in range(len(text) - 100):
            if (window_hash := hash(text[pos : pos + 101])) in seen:
                is_repeat[pos : pos + 101] = b"x" * 101
            seen.add(window_hash)
        for start, end in (match.span() for match in re.finditer(b"x+", is_repeat)):
            whole_words = text[start:end]
            if re.match(word_char, text[:start][-1:]):
                whole_words = re.sub(
                    rb"\A%b*%b*" % (word_char, punctuation), b"", whole_words
                )
            if re.match(word_char, text[end:]):
                whole_words = re.sub(
                    rb"%b*%b*\Z" % (punctuation, word_char), b"", whole_words
                )
            total += (
                end - start
                if end - start >= 400 or len(whole_words.split()) >= 51
                else 0
            )
        totals.append(total)
    return totals


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 40))
def test_suffix_array_and_longest_previous_factors(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffix_array, _ = suffixes.build_suffix_array(data, depth)
    assert [pos for pos in suffix_array if pos in starts] == sorted(
        starts, key=lambda pos: data[pos : pos + depth]
    )

    def common_prefix_length(left: int, right: int) -> int:
        return len(
            commonprefix([data[left : left + depth], data[right : right + depth]])
        )

    lengths, sources = suffixes.longest_previous_factors(data, starts, depth)
    assert lengths.tolist() == [
        max((common_prefix_length(pos, earlier) for earlier in range(pos)), default=0)
        for pos in starts
    ]
    assert all(
        sources[pos] < pos and common_prefix_length(pos, sources[pos]) == lengths[pos]
        for pos in starts
        if lengths[pos]
    )


def generate_texts_with_repeats() -> list[str | None]:
    passage = generate_text(1, 90)
    base = generate_text(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        "ab" * 900,
        "z" * 400,
        "y" * 401,
        passage[:399],
        generate_text(3, 12_000),
    ]
    texts += [replace_random_words(base, 2, seed) for seed in range(6)]
    texts += [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 5)}"
        for seed in range(10, 40)
    ]
    return [
        *texts,
        generate_text(4, 80) * 2,
        generate_text(3, 12_000)[65_000:66_500],
        passage[:250],
        passage[250:],
    ]
