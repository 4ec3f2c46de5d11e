"""Format multimodal conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare.llm.frames import map_sorted

PARTS_TYPE = "array<struct<type:string, text:string, uri:string, width:int, height:int, seconds:double, pages:int>>"
FORMATTED_SCHEMA = (
    "conv_id long, segment long, piece int, n_turns int, text string, "
    "loss_spans array<struct<start:int, end:int>>, "
    "attachments array<struct<type:string, uri:string, position:int, tokens:long>>, attachment_tokens long"
)
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# Opening and closing turn markers by role. Any other role name is written between [ROLE] and [SAYS].
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _SAYS,
    _END_ROLE,
    "<s>",
)
CONTROL_STRINGS += tuple(PLACEHOLDERS.values())


def _compile_escape_pattern(pattern: str) -> re.Pattern:
    suffixes = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
    return re.compile(rf"([\[<]){pattern}(?=\\*(?:{suffixes}))")


_TO_ESCAPE = _compile_escape_pattern("")
_ESCAPED = _compile_escape_pattern(r"\\")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
_OPENING_MARKER_PATTERN = re.compile(
    "|".join(map(re.escape, [*_ROLE_BY_MARKER, _ROLE]))
)


def escape(text: str) -> str:
    r"""Escape each control string with a backslash: ``[INST]`` becomes ``[\INST]``, which becomes ``[\\INST]``."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass(frozen=True)
class TokenCosts:
    """Settings for how many tokens a model's encoders expand a placeholder to, with defaults for unknown sizes."""

    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 256


class Attachment(NamedTuple):
    type: str
    uri: str | None
    position: int
    tokens: int


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 2**31 else default


class TurnFlattener:
    """Visitor that flattens the parts of consecutive turns into text, loss spans and an attachment list."""

    def __init__(self, costs: TokenCosts, trained_role: str) -> None:
        self.costs = costs
        self.trained_role = trained_role
        self.length = self.turn_count = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self._written: list[str] = []
        self._pending: list[str] = []
        self._is_trained = False

    @property
    def text(self) -> str:
        return "".join(self._written)

    def visit_turn(self, role: str, parts: Iterable[Mapping | None]) -> None:
        opening, closing = ROLE_MARKERS.get(role) or (
            _ROLE + escape(role) + _SAYS,
            _END_ROLE,
        )
        self._is_trained = role == self.trained_role
        self._write(opening)
        for part in filter(None, parts):
            part_type = part["type"] or "text"
            getattr(
                self,
                f"visit_{part_type if part_type == 'text' or part_type in PLACEHOLDERS else 'document'}",
            )(part)
        self._flush_text()
        self._write(closing)
        self.turn_count += 1

    def visit_text(self, part: Mapping) -> None:
        # Buffer adjacent text parts and escape them together, since a control string could span parts.
        self._pending.append(part["text"] or "")

    def visit_image(self, part: Mapping) -> None:
        dimensions = (
            _size_or_default(part[field], self.costs.default_pixels)
            for field in ("width", "height")
        )
        self._attach(
            "image",
            part,
            math.prod(
                math.ceil(pixels / self.costs.patch_pixels) for pixels in dimensions
            ),
        )

    def visit_audio(self, part: Mapping) -> None:
        seconds = _size_or_default(part["seconds"], self.costs.default_seconds)
        self._attach("audio", part, math.ceil(seconds * self.costs.tokens_per_second))

    def visit_document(self, part: Mapping) -> None:
        self._attach(
            "document",
            part,
            _size_or_default(part["pages"], 1) * self.costs.tokens_per_page,
        )

    def _attach(self, part_type: str, part: Mapping, token_count: int) -> None:
        self._flush_text()
        self.attachments.append(
            Attachment(part_type, part["uri"], self.length, token_count)
        )
        self._write(PLACEHOLDERS[part_type])

    def _flush_text(self) -> None:
        text, self._pending = escape("".join(self._pending)), []
        if text and self._is_trained:
            self.loss_spans.append((self.length, self.length + len(text)))
        self._write(text)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.length += len(text)


def format_conversations(
    turns: DataFrame,
    parts: str | None = None,
    costs: TokenCosts = TokenCosts(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``) rows with content in ``text`` or a ``parts`` column of ``PARTS_TYPE``.

    Most conversations produce one row. Long ones are split at turn boundaries into rows ordered by
    ``segment`` and ``piece``, so no single task or row has to hold them in full. ``loss_spans`` contains the
    code point ranges of the trained role's text, excluding markers and placeholders. ``attachments``
    lists the placeholders in order, each with its URI and the number of tokens it expands to.

    Null texts, roles and part lists are treated as empty, and null parts are skipped. Untyped parts are
    treated as text, and unknown types as documents. Rows with a null ``conv_id`` form one conversation.
    Null turns sort last, and rows with a duplicate turn are all kept, ordered by role and content. Other
    columns are ignored, a text is never split or truncated, and empty input returns an empty DataFrame.
    """
    text_part = F.struct(F.lit("text"), F.col("text"), *[F.lit(None)] * 5)
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(
            F.floor(F.col("turn") / turns_per_segment), F.lit(2**63 - 1)
        ).alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        (F.col(parts) if parts else F.array(text_part)).cast(PARTS_TYPE).alias("parts"),
    )

    def build_output_fields(flattener: TurnFlattener) -> tuple:
        attachment_tokens = sum(
            attachment.tokens for attachment in flattener.attachments
        )
        return (
            flattener.turn_count,
            flattener.text,
            flattener.loss_spans,
            flattener.attachments,
            attachment_tokens,
        )

    def format_segments(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, segment_rows in groupby(sorted_rows, lambda row: row[:2]):
            flattener = TurnFlattener(costs, trained_role)
            piece = 0
            for *_, role, content in segment_rows:
                if flattener.length >= piece_chars:
                    yield *key, piece, *build_output_fields(flattener)
                    flattener = TurnFlattener(costs, trained_role)
                    piece = piece + 1
                flattener.visit_turn(role, content or ())
            yield *key, piece, *build_output_fields(flattener)

    return map_sorted(
        rows,
        ["conv_id", "segment"],
        ["turn", "role", "parts"],
        format_segments,
        FORMATTED_SCHEMA,
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in formatted text, leaving placeholders unchanged."""
    pos = 0
    while pos < len(text):
        opening_match = _OPENING_MARKER_PATTERN.match(text, pos)
        if not opening_match:
            raise ValueError(f"no turn opens at character {pos}")
        start = opening_match.end()
        if opening_match[0] == _ROLE:
            role_end = text.index(_SAYS, start)
            role = unescape(text[start:role_end])
            start = role_end + len(_SAYS)
            closing = _END_ROLE
        else:
            role = _ROLE_BY_MARKER[opening_match[0]]
            closing = ROLE_MARKERS[role][1]
        end = text.index(closing, start)
        yield role, unescape(text[start:end])
        pos = end + len(closing)


def extract_loss_text(text: str, loss_spans: Iterable[Mapping]) -> str:
    """Return the concatenated, unescaped text of the loss spans."""
    return "".join(unescape(text[span["start"] : span["end"]]) for span in loss_spans)


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of the parsed turns and the loss text for each conversation.

    Each turn is hashed as its role and content, both newline-terminated. The digests verify that
    formatting is lossless.
    """
    pieces = formatted.select("conv_id", "segment", "piece", "text", "loss_spans")
    return map_sorted(
        pieces, ["conv_id"], ["segment", "piece"], _compute_digests, _DIGESTS_SCHEMA
    )


def _compute_digests(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Hash each conversation's pieces one at a time and in order, since SHA-256 is sequential."""
    for conv_id, conv_pieces in groupby(pieces, lambda piece: piece[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        turn_count = loss_chars = formatted_chars = 0
        for *_, text, loss_spans in conv_pieces:
            for role, content in parse_turns(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                turn_count += 1
            loss_text = extract_loss_text(text, loss_spans)
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        yield conv_id, turn_count, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
