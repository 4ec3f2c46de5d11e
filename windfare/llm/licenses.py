"""License detection by conditional compression.

A block that compresses better with a license template as the dictionary probably contains that template.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from windfare.llm.expressions import to_utf8_bytes
from windfare.llm.frames import with_computed_columns
from windfare.llm.license_texts import (
    LICENSE_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    SPDX_TAG,
    load_standard_templates,
)
from windfare.llm.wording import TemplateMatch, TokenizedTemplate, TokenizedText

# Short notices need a high compression level to be detected reliably; a faster level is enough for full license texts.
_THOROUGH_LEVEL, _QUICK_LEVEL = 12, 5
_MAX_THOROUGH_STRIDE = 128
# A template becomes a candidate if it saves at least this fraction of the bytes it saves on its own required words.
_MIN_REDUCTION = 0.15
_SPDX_IDENTIFIER = r"\(*[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?\)*"
_SPDX_EXPRESSION = re.compile(
    rf"[ \t]*:[ \t]*({_SPDX_IDENTIFIER}(?:[ \t]+(?:OR|AND|WITH|or|and|with)[ \t]+{_SPDX_IDENTIFIER})*)"
)
_SCAN_RESULT_SCHEMA = (
    "licenses array<string>, needs_review boolean, notices array<struct<"
    "license:string, start:int, end:int, reduction:double, exact:boolean, differences:array<string>>>"
)


class Notice(NamedTuple):
    """A verified template match spanning code points ``start`` to ``end``."""

    license: str
    start: int
    end: int
    reduction: float
    exact: bool
    differences: list[str]


def _join_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(filter(None, words))} ".encode()


def _make_compressor(stride: int, dictionary: bytes = b"") -> zstandard.ZstdCompressor:
    dict_data = (
        zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
        if dictionary
        else None
    )
    level = _THOROUGH_LEVEL if stride <= _MAX_THOROUGH_STRIDE else _QUICK_LEVEL
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=32 * stride, min_match=4
    )
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=parameters)


class _Template:
    """A tokenized license template and its dictionary compressor.

    Blocks start every ``stride`` words and span twice that, so any occurrence fits entirely within one block.
    """

    def __init__(self, name: str, text: str) -> None:
        self.name = name
        self.wording = TokenizedTemplate(text)
        self.stride = 1 << (len(self.wording.words) * 5 // 4).bit_length()
        required_bytes = _join_words(self.wording.required)
        # For a short notice, encoding one extra match costs much of the saving, so the dictionary
        # includes both the full and the required-only form.
        self.compressor = _make_compressor(
            self.stride,
            _join_words(self.wording.words)
            + (b"" if self.wording.is_long else required_bytes),
        )
        self.best_saving = max(
            len(_make_compressor(self.stride).compress(required_bytes))
            - len(self.compressor.compress(required_bytes)),
            1,
        )


class _Candidate(NamedTuple):
    reduction: float
    template: _Template
    block: range


class LicenseScanner:
    """Finds text spans that match a license template, allowing a ``tolerance`` fraction of the words to differ.

    Matching ignores case, punctuation, articles, line breaks and comment markers. ``templates`` use the format
    described in ``license_texts`` and default to its standard templates. Each must contain a keyword from ``cues``.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] | None = None,
        cues: Sequence[str] = LICENSE_KEYWORDS,
        tolerance: float = 0.2,
    ) -> None:
        templates = load_standard_templates() if templates is None else templates
        self.texts = [
            (name, text) for name in sorted(templates) for text in templates[name]
        ]
        self.cues = [keyword.lower() for keyword in cues]
        self.tolerance = tolerance
        for name, text in self.texts:
            if not self._has_cue(" ".join(TokenizedTemplate(text).required)):
                raise ValueError(
                    f"a template of {name} holds none of the cues, so it could never be found"
                )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_plain", "_templates")
        }

    @cached_property
    def _templates(self) -> list[_Template]:
        return sorted(
            (_Template(name, text) for name, text in self.texts),
            key=attrgetter("stride"),
        )

    @cached_property
    def _plain(self) -> dict[int, zstandard.ZstdCompressor]:
        return {
            template.stride: _make_compressor(template.stride)
            for template in self._templates
        }

    def _has_cue(self, lowercase_text: str) -> bool:
        return any(keyword in lowercase_text for keyword in self.cues)

    def scan(self, text: str) -> list[Notice]:
        """Return all license notices in ``text``, ordered by position.

        Full license texts are matched first because they quote shorter notices.
        """
        if not self._has_cue(text.lower()):
            return []
        tokenized, matches = TokenizedText(text), []
        keyword_tokens = set(filter(self._has_cue, set(tokenized.words)))
        keyword_positions = [
            position
            for position, word in enumerate(tokenized.words)
            if word in keyword_tokens
        ]
        for is_long in (True, False):
            templates = [
                template
                for template in self._templates
                if template.wording.is_long == is_long
            ]
            while new_matches := list(
                self._claimed(
                    tokenized, self._ranked(tokenized, keyword_positions, templates)
                )
            ):
                matches += new_matches
        notices = filter(None, (_build_notice(tokenized, *match) for match in matches))
        return sorted(notices, key=attrgetter("start"))

    def _ranked(
        self,
        text: TokenizedText,
        keyword_positions: Sequence[int],
        templates: Sequence[_Template],
    ) -> list[_Candidate]:
        """Compress each block containing an unmatched keyword and rank the candidates by relative size reduction."""
        candidates = []
        for stride, (*stride_templates,) in groupby(templates, attrgetter("stride")):
            last_index = max((len(text.words) - 1) // stride - 1, 0)
            block_indices = {
                min(max(pos // stride - offset, 0), last_index)
                for pos in keyword_positions
                if text.words[pos]
                for offset in (0, 1)
            }
            for block in (
                range(index * stride, (index + 2) * stride)
                for index in sorted(block_indices)
            ):
                words = text.words[block.start : block.stop]
                eligible_templates = [
                    t
                    for t in stride_templates
                    if (1 - self.tolerance) * len(t.wording.required) <= len(words)
                ]
                data = _join_words(words) if eligible_templates else b""
                baseline_size = len(self._plain[stride].compress(data))
                for template in eligible_templates:
                    reduction = (
                        baseline_size - len(template.compressor.compress(data))
                    ) / template.best_saving
                    if reduction >= _MIN_REDUCTION:
                        candidates.append(
                            _Candidate(min(reduction, 1.0), template, block)
                        )
        return sorted(candidates, key=lambda candidate: -candidate.reduction)

    def _claimed(
        self, text: TokenizedText, candidates: Sequence[_Candidate]
    ) -> Iterator[tuple[_Candidate, TemplateMatch]]:
        """Assign each span to its best-matching candidate, then retry that candidate on the rest of its block.

        A better candidate may currently be matched to another span in its block, so every candidate is
        checked against a span before an inexact match is accepted.
        """
        heap, rechecked_spans = [], set()

        def enqueue_match(rank: int, block: range) -> None:
            template = candidates[rank].template
            if match := self._confirmed(text, template.wording, block):
                heapq.heappush(
                    heap, (-match.score, match.distance, template.name, rank, match)
                )

        for rank, candidate in enumerate(candidates):
            enqueue_match(rank, candidate.block)
        while heap:
            *_, rank, match = heap[0]
            span = range(match.start, match.end)
            is_unclaimed = all(text.words[span.start : span.stop])
            if is_unclaimed and match.differences and span not in rechecked_spans:
                rechecked_spans.add(span)
                for other_rank in (
                    other_rank
                    for other_rank, candidate in enumerate(candidates)
                    if span.start in candidate.block
                ):
                    enqueue_match(other_rank, span)
                continue
            heapq.heappop(heap)
            if is_unclaimed:
                text.claim(span.start, span.stop)
                yield candidates[rank], match
            enqueue_match(rank, candidates[rank].block)

    def _confirmed(
        self, text: TokenizedText, template: TokenizedTemplate, block: range
    ) -> TemplateMatch | None:
        max_distance = self.tolerance * len(template.required)
        block_words = set(text.words[block.start : block.stop])
        if sum(word not in block_words for word in template.required) > max_distance:
            return None
        match = template.compare(text, block)
        return match if match and match.distance <= max_distance else None


def _build_notice(
    text: TokenizedText, candidate: _Candidate, match: TemplateMatch
) -> Notice | None:
    name = candidate.template.name
    end_token = match.end
    start = text.spans[match.start][0]
    end = text.spans[end_token - 1][1]
    if name == SPDX_TAG:
        if not (expression := _SPDX_EXPRESSION.match(text.text, end)):
            return None
        name = " ".join(expression[1].split())
        end = expression.end()
        end_token = bisect_left(text.spans, (end, 0))
    added_terms = (
        () if name == ALL_RIGHTS_RESERVED else text.added_terms(match.start, end_token)
    )
    differences = [*match.differences, *(f"-> {words}" for words in added_terms)]
    return Notice(name, start, end, candidate.reduction, not differences, differences)


def get_license_names(notices: Sequence[Notice]) -> list[str]:
    """Return the sorted, distinct license names of the exact matches.

    "All rights reserved" is ignored when a license grant is also present.
    """
    grants = [notice for notice in notices if notice.license != ALL_RIGHTS_RESERVED]
    return sorted({notice.license for notice in grants or notices if notice.exact})


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Scan each document and add ``notices``, ``licenses`` (exact matches only) and ``needs_review`` columns.

    Each notice has its code point range, its size reduction as a fraction of the template's maximum, and its
    differences, formatted as ``template words -> text words``. Differences include the rest of the sentence if it
    qualifies the grant, and neighbouring sentences that restrict use. A notice with differences is excluded from
    ``licenses`` and sets ``needs_review``. Overlaps resolve to the template with the most matching words, with
    ties broken by name.

    Each row is scanned independently, without truncation or a shuffle. Null and empty texts have no notices.
    Existing columns with the output names are overwritten, and empty input returns an empty DataFrame.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        scanner or LicenseScanner()
    )

    def scan_document(data: bytes) -> tuple[list[str], bool, list[Notice]]:
        notices = broadcast_scanner.value.scan(data.decode(errors="replace"))
        return (
            get_license_names(notices),
            not all(notice.exact for notice in notices),
            notices,
        )

    return with_computed_columns(
        docs, scan_document, [to_utf8_bytes("text")], _SCAN_RESULT_SCHEMA
    )
