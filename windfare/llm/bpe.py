"""Byte-level BPE tokenization: encode text to token ids using a merge ranks file, and decode them back."""

from __future__ import annotations

import base64
import os
import struct
from heapq import heappop, heappush
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare.llm.expressions import to_utf8_bytes
from windfare.llm.frames import with_computed_columns

# The pre-tokenization pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_LENGTH = 32
_LEAF_BITS = [1 << bit for bit in reversed(range(256))]


class RankQueue:
    """Bucket priority queue of positions, ordered by lowest merge rank and then by leftmost position.

    A two-level bitmap indexes the buckets: 256-bit leaves flag non-empty buckets, and the root flags
    non-empty leaves. Lower ranks map to higher bits, so finding the next rank takes two find-first-set
    operations regardless of queue size.
    """

    __slots__ = ("buckets", "leaves", "root", "root_bits")

    def __init__(self, rank_count: int) -> None:
        self.buckets: list[list[int] | None] = [None] * rank_count
        self.leaves = [0] * ((rank_count >> 8) + 1)
        self.root_bits = [1 << bit for bit in reversed(range(len(self.leaves)))]
        self.root = 0

    def push(self, rank: int, position: int) -> None:
        if bucket := self.buckets[rank]:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        leaves, leaf = self.leaves, rank >> 8
        if not leaves[leaf]:
            self.root |= self.root_bits[leaf]
        leaves[leaf] |= _LEAF_BITS[rank & 255]

    def pop(self) -> tuple[int, int]:
        leaves = self.leaves
        leaf = len(leaves) - self.root.bit_length()
        bit = 256 - leaves[leaf].bit_length()
        rank = leaf << 8 | bit
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            leaves[leaf] ^= _LEAF_BITS[bit]
            if not leaves[leaf]:
                self.root ^= self.root_bits[leaf]
        return rank, position


class Tokenizer:
    """BPE tokenizer that matches tiktoken without special tokens. Ids are packed as little-endian uint32."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self._queue = RankQueue(max(self.tokens) + 1)
        # A worker retains the broadcast tokenizer, including this cache, only while its tasks keep using it.
        self._cache: dict[str, bytes] = {}

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and its rank per line. Defaults to the 50k file in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls(ranks, pattern)

    def encode(self, text: str) -> bytes:
        get_cached = self._cache.get
        encode_piece = self._encode_piece
        return b"".join(
            [
                get_cached(piece) or encode_piece(piece)
                for piece in self.pattern.findall(text, concurrent=False)
            ]
        )

    def decode(self, ids: bytes) -> bytes:
        """Decode packed token ids to bytes. An out-of-vocabulary id raises ``KeyError``."""
        return b"".join(
            map(self.tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids))
        )

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        ids = [self.ranks[data]] if data in self.ranks else self._merge(data)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(data) <= _MAX_CACHED_PIECE_LENGTH:
            # Frequent pre-tokens are cached early, so evict the newest entries.
            for _ in range(
                _MAX_CACHED_PIECES // 8 if len(self._cache) >= _MAX_CACHED_PIECES else 0
            ):
                self._cache.popitem()
            self._cache[piece] = packed
        return packed

    def _merge(self, data: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair until no mergeable pair remains.

        Tokens form a doubly linked list indexed by start offset. ``pair_ranks`` holds the rank of the
        pair currently starting at each position; queue entries that do not match it are stale and skipped.
        """
        size = len(data)
        get_rank = self.ranks.get
        queue = self._queue
        push, pop = queue.push, queue.pop
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size - 1))
        pair_ranks = [get_rank(data[pos : pos + 2]) for pos in range(size - 1)] + [None]
        for pos, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, pos)

        while queue.root:
            rank, pos = pop()
            if pair_ranks[pos] != rank:
                continue
            right_pos = next_pos[pos]
            end = next_pos[pos] = next_pos[right_pos]
            pair_ranks[pos] = pair_ranks[right_pos] = None
            if end < size:
                prev_pos[end] = pos
                pair_ranks[pos] = rank = get_rank(data[pos : next_pos[end]])
                if rank is not None:
                    push(rank, pos)
            if pos:
                left_pos = prev_pos[pos]
                pair_ranks[left_pos] = rank = get_rank(data[left_pos:end])
                if rank is not None:
                    push(rank, left_pos)

        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(data[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add or replace the ``token_ids`` (binary, little-endian uint32) and ``n_tokens`` columns.

    Every row, including duplicates, is encoded without truncation or a shuffle. Null and empty texts
    produce no tokens, invalid UTF-8 is replaced with U+FFFD, and special tokens are treated as plain text.
    Empty input returns an empty DataFrame.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_text(data: bytes) -> tuple[bytes, int]:
        ids = broadcast_tokenizer.value.encode(data.decode(errors="replace"))
        return ids, len(ids) // 4

    return with_computed_columns(
        docs, encode_text, [to_utf8_bytes(text_col)], "token_ids binary, n_tokens long"
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python process per task instead of two."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(data: bytes) -> tuple[bytes, int, bytes]:
        ids = broadcast_tokenizer.value.encode(data.decode(errors="replace"))
        return ids, len(ids) // 4, broadcast_tokenizer.value.decode(ids)

    return with_computed_columns(
        docs,
        encode_and_decode,
        [to_utf8_bytes(text_col)],
        "token_ids binary, n_tokens long, decoded binary",
    )


def decode(
    rows: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the decoded bytes, which may end mid-character. Null ids decode to null."""
    broadcast_tokenizer = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_ids(packed: bytes | None) -> tuple[bytes | None]:
        return (None if packed is None else broadcast_tokenizer.value.decode(packed),)

    return with_computed_columns(rows, decode_ids, [F.col(ids_col)], "decoded binary")
