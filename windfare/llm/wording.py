"""Match text against a license template token by token, and detect additional terms around the match."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

_WORD = re.compile(
    r"non-?(?:infringement|commercial)|[^\W\d_]+|\d+(?:\.\d+)*|(?<=\d)\+", re.IGNORECASE
)
_MARKUP = re.compile(r"(\[\[|\]\]|<[^<>]*>)")
_LIST_MARKER = re.compile(r"\d{1,2}|[a-z]|[ivx]{2,4}")
_SENTENCE_END = re.compile(r"[.!?]\W*\s|\n\W*\n|\*/")

# Stop words that do not help identify a license, and equivalent spellings to normalize.
_STOP_WORDS = {"a", "an", "the", "v", "version"}
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "agplv": "agpl",
    "expressed": "express",
    "gplv": "gpl",
    "https": "http",
    "lgplv": "lgpl",
    "licence": "license",
    "licenced": "licensed",
    "names": "name",
    "noderivs": "noderivatives",
}
_GRANT_VERBS = {"available", "distributed", "provided", "published", "released"}

# Qualifiers negate or limit a grant anywhere in the same sentence; continuations do so directly after it.
_QUALIFIERS = {
    *(
        "but",
        "cannot",
        "except",
        "excluding",
        "formerly",
        "if",
        "neither",
        "never",
        "no",
        "noncommercial",
        "nor",
    ),
    *(
        "not",
        "only",
        "originally",
        "previously",
        "unless",
        "until",
        "was",
        "were",
        "whether",
        "will",
        "would",
    ),
    *("aren", "isn", "wasn", "weren", "won"),
}
_CONTINUATIONS = {"+", "or", "plus", "provided", "subject", "with", *_QUALIFIERS}
_RESTRICTION = re.compile(
    r"\b(?:(?<!was )(?:cannot|not|never) (?:to )?(?:be )?(?:allowed|apply|copied|copy|(?:re)?distributed?|modif\w+"
    r"|permitted|sell|sold|used?\b|for \w+ (?:use|purposes))|prohibited|forbidden|noncommercial|no commercial"
    r"|commons clause|(?:use|used|purposes) only|only be used|shall be used|commercial (?:use|purposes) requires?"
    r"|additional (?:conditions?|restrictions?|terms)|you (?:must|shall))"
)

_PLACEHOLDER = "<>"
_WORDS_PER_PLACEHOLDER = 24
_LONG_TEMPLATE_WORDS = 64
_NEIGHBOURING_SENTENCES = 3
_MAX_SENTENCE_WORDS = 60


class TokenizedText:
    """Normalized tokens and their character spans. Tokens already matched to a notice are masked as empty strings."""

    def __init__(self, text: str) -> None:
        self.text, self.words, self.spans = text, [], []
        for match in _WORD.finditer(text):
            word = match[0].lower().replace("-", "").removesuffix(".0")
            if word == "under" and self.words and self.words[-1] in _GRANT_VERBS:
                self.words[-1] = "licensed"
            if word not in _STOP_WORDS or [*self.words[-1:], word] == [
                "later",
                "version",
            ]:
                self.words.append(_SPELLING_VARIANTS.get(word, word))
                self.spans.append(match.span())

    def claim(self, start: int, end: int) -> None:
        self.words[start:end] = [""] * (end - start)

    def quoted(self, start: int, end: int) -> str:
        excerpt = (
            self.text[self.spans[start][0] : self.spans[end - 1][1]]
            if start < end
            else ""
        )
        return " ".join(excerpt.lower().split())

    def added_terms(self, start: int, end: int) -> Iterator[str]:
        """Yield the rest of the matched sentences if it qualifies the grant, and nearby sentences that restrict use."""
        boundary = self._sentence(start, -1)
        if not _QUALIFIERS.isdisjoint(self.words[boundary:start]):
            yield self.quoted(boundary, start)
        yield from self._restrictions(boundary, -1)
        boundary = self._sentence(end, 1)
        if end < boundary:
            trailing_words = self.words[
                end : end + 1 if "\n" in self._gap(end) else boundary
            ]
            if trailing_words[0] in _CONTINUATIONS or not _QUALIFIERS.isdisjoint(
                trailing_words
            ):
                yield self.quoted(end, boundary)
        yield from self._restrictions(boundary, 1)

    def _restrictions(self, pos: int, step: int) -> Iterator[str]:
        for _ in range(_NEIGHBOURING_SENTENCES):
            if not self._is_free(pos, step):
                return
            boundary = self._sentence(pos + step, step)
            start = min(pos, boundary)
            end = max(pos, boundary)
            pos = boundary
            if _RESTRICTION.search(" ".join(self.words[start:end])):
                yield self.quoted(start, end)

    def _sentence(self, pos: int, step: int) -> int:
        """Scan from token boundary ``pos`` in direction ``step`` to the nearest sentence or notice boundary."""
        for _ in range(_MAX_SENTENCE_WORDS):
            if not self._is_free(pos, step) or self._opens_sentence(pos):
                break
            pos += step
        return pos

    def _is_free(self, pos: int, step: int) -> bool:
        next_index = min(pos, pos + step)
        return 0 <= next_index < len(self.words) and bool(self.words[next_index])

    def _gap(self, pos: int) -> str:
        return self.text[self.spans[pos - 1][1] : self.spans[pos][0]]

    def _opens_sentence(self, pos: int) -> bool:
        """Detect a sentence start: after a terminator or blank line, or at a capitalized line outside all-caps text."""
        gap = self._gap(pos)
        line_start = re.search(r"\n\W*(\w+)", gap + self.text[slice(*self.spans[pos])])
        is_all_caps = (
            line_start
            and line_start[1].isupper()
            and self.text[slice(*self.spans[pos - 1])].isupper()
        )
        return bool(
            _SENTENCE_END.search(gap)
            or line_start
            and line_start[1][0].isupper()
            and not is_all_caps
        )


class TemplateMatch(NamedTuple):
    """The result of matching tokens ``start`` to ``end`` of a text against a template.

    ``distance`` counts missing required tokens and the positions where tokens were inserted; ``score`` is the
    number of matching tokens minus the number missing or inserted.
    """

    start: int
    end: int
    score: int
    distance: int
    differences: list[str]


class TokenizedTemplate:
    """A tokenized license template. Each placeholder is a sentinel token that never matches a text token."""

    def __init__(self, template: str) -> None:
        self.words, self.is_required, depth = [], [], 0
        for part in _MARKUP.split(template):
            depth += (part == "[[") - (part == "]]")
            words = (
                [_PLACEHOLDER]
                if part.startswith("<") and part.endswith(">")
                else TokenizedText(part).words
            )
            self.words += words
            self.is_required += [not depth and word != _PLACEHOLDER for word in words]
        self.is_long = len(self.words) >= _LONG_TEMPLATE_WORDS
        self.required = self._required(0, len(self.words))

    def compare(self, text: TokenizedText, window: range) -> TemplateMatch | None:
        """Return the span that best matches the template, anchored on the longest match within ``window``."""
        size = len(self.words)
        ngram_size = 3 if self.is_long else 1
        anchor = _build_ngram_matcher(
            self.words, text.words[window.start : window.stop], ngram_size
        ).find_longest_match()
        margin = size // 4 + _WORDS_PER_PLACEHOLDER * self.words.count(_PLACEHOLDER) + 1
        aligned = window.start + anchor.b - anchor.a
        offset = max(aligned - margin, 0)
        runs = (
            _find_matching_blocks(
                self.words, text.words[offset : aligned + size + margin], ngram_size
            )
            if anchor.size
            else []
        )
        runs = self._best_stretch(
            [Match(run.a, offset + run.b, run.size) for run in runs], text
        )
        if not runs:
            return None

        start, end = runs[0].b, runs[-1].b + runs[-1].size
        score = sum(run.size for run in runs)
        distance = 0
        differences = []
        for before, after in pairwise([Match(0, start, 0), *runs, Match(size, end, 0)]):
            missing = self._required(before.a + before.size, after.a)
            num_added = self._added(before, after, text)
            if missing or num_added:
                differences.append(
                    f"{' '.join(missing)} -> {text.quoted(before.b + before.size, after.b)}".strip()
                )
                score = score - len(missing) - num_added
                distance = distance + max(len(missing), 1)
        return TemplateMatch(start, end, score, distance, differences)

    def _counts(self, word: str) -> bool:
        """Return whether a token is significant. Clause numbering is ignored in full license texts."""
        return not (self.is_long and _LIST_MARKER.fullmatch(word))

    def _required(self, start: int, end: int) -> list[str]:
        return [
            self.words[i]
            for i in range(start, end)
            if self.is_required[i] and self._counts(self.words[i])
        ]

    def _added(self, before: Match, after: Match, text: TokenizedText) -> int:
        """Count the tokens inserted between two matching runs, unless they fill a placeholder."""
        gap = text.words[before.b + before.size : after.b]
        capacity = _WORDS_PER_PLACEHOLDER * self.words[
            before.a + before.size : after.a
        ].count(_PLACEHOLDER)
        return (
            0
            if len(gap) <= capacity and not _RESTRICTION.search(" ".join(gap))
            else sum(map(self._counts, gap))
        )

    def _best_stretch(self, runs: list[Match], text: TokenizedText) -> list[Match]:
        """Return the consecutive runs with the best score after gap penalties, to exclude distant spurious matches."""
        best_runs, best_score, start, score = [], 0, 0, 0
        for i, run in enumerate(runs):
            score -= self._added(runs[i - 1], run, text) if i else 0
            if i and (score < 0 or not all(text.words[runs[i - 1].b : run.b])):
                start, score = i, 0
            score += run.size
            if score >= best_score:
                best_runs, best_score = runs[start : i + 1], score
        return best_runs


def _build_ngram_matcher(
    left: Sequence[str], right: Sequence[str], ngram_size: int
) -> SequenceMatcher:
    """Build a matcher over word n-grams. Trigrams rarely repeat, so matching them is near-linear on long texts."""
    ngrams = (
        list(zip(*(words[offset:] for offset in range(ngram_size))))
        for words in (left, right)
    )
    return SequenceMatcher(None, *ngrams, autojunk=False)


def _find_matching_blocks(
    left: Sequence[str], right: Sequence[str], ngram_size: int
) -> list[Match]:
    runs, left_end, right_end = [], 0, 0
    for run in _build_ngram_matcher(left, right, ngram_size).get_matching_blocks()[:-1]:
        overlap = max(left_end - run.a, right_end - run.b, 0)
        left_end = run.a + run.size + ngram_size - 1
        right_end = run.b + run.size + ngram_size - 1
        runs.append(Match(run.a + overlap, run.b + overlap, left_end - run.a - overlap))
    return runs
