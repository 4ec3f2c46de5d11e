"""Suffix array and longest previous factor (LPF) array construction for one partition of a corpus."""

from __future__ import annotations

import numpy as np

# Two ranks and a position must fit in one 64-bit sort key.
MAX_INPUT_BYTES = (1 << 21) - 1

RankLevels = list[tuple[int, np.ndarray]]


def build_suffix_array(data: bytes, depth: int) -> tuple[np.ndarray, RankLevels]:
    """Return the suffix positions sorted by their first ``depth`` bytes, then by position, and the rank levels.

    Uses prefix doubling, packing as many ranks as fit into each sort key. Each level holds a prefix length and
    a rank per position, with equal ranks for equal prefixes. Ranks of prefixes that run past the end are undefined.
    """
    size = len(data)
    if size > MAX_INPUT_BYTES:
        raise ValueError(f"one suffix array takes at most {MAX_INPUT_BYTES} bytes")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = np.frombuffer(data + bytes(depth), np.uint8)
    length, rank_bits = 1, 8
    levels = [(length, ranks)]
    while True:
        next_length = min(length * ((64 - position_bits) // rank_bits), depth)
        keys = np.zeros(size, np.uint64)
        for offset in [*range(0, next_length - length, length), next_length - length]:
            keys <<= rank_bits
            keys |= ranks[offset : offset + size]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = (keys & ((1 << position_bits) - 1)).view(np.int64)
        keys >>= position_bits
        ranks = np.zeros(size + depth, np.uint32)
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)
        length = next_length
        rank_bits = max(position_bits, 1)
        levels.append((length, ranks))
        if length == depth:
            return suffix_array, levels


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest preceding smaller element, or -1 if there is none.

    Uses binary lifting over a sparse table of range minima, skipping ranges that contain no smaller value.
    """
    sparse_table = [np.concatenate([[-1], values]).astype(np.int32)]
    while (width := 1 << (len(sparse_table) - 1)) <= len(values):
        next_level = sparse_table[-1].copy()
        np.minimum(
            next_level[width:], sparse_table[-1][:-width], out=next_level[width:]
        )
        sparse_table.append(next_level)
    indices = np.arange(len(values))
    unresolved = np.flatnonzero(sparse_table[0][:-1] >= values)
    positions = unresolved.copy()
    unresolved_values = values[unresolved]
    for level in reversed(range(len(sparse_table))):
        positions -= (sparse_table[level][positions] >= unresolved_values) << level
    indices[unresolved] = positions
    return indices - 1


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, levels: RankLevels
) -> np.ndarray:
    depth, final_ranks = levels[-1]
    lengths = np.full(len(left), depth)
    mismatched = np.flatnonzero(final_ranks[left] != final_ranks[right])
    starts = left[mismatched]
    offsets = right[mismatched] - left[mismatched]
    positions = starts.copy()
    for (length, ranks), (next_length, _) in zip(levels[-2::-1], levels[:0:-1]):
        for _ in range((next_length - 1) // length):
            positions += length * (ranks[positions] == ranks[positions + offsets])
    lengths[mismatched] = positions - starts
    return lengths


def longest_previous_factors(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length, capped at ``depth``, and source of each start's longest match with an earlier start.

    The best match is the nearest earlier suffix on either side in suffix order, i.e. the previous or next smaller
    position. ``starts`` must be ascending, each followed by ``depth`` bytes. Sources are indices into ``starts``.
    """
    suffix_array, levels = build_suffix_array(data, depth)
    index_by_position = np.full(len(data), -1, np.int32)
    index_by_position[starts] = np.arange(len(starts))
    sorted_indices = index_by_position[suffix_array]
    sorted_indices = sorted_indices[sorted_indices >= 0]

    lengths = np.zeros(len(starts), np.int64)
    sources = np.full(len(starts), -1)
    for scan_order in (sorted_indices, sorted_indices[::-1]):
        nearest = previous_smaller(scan_order)
        has_candidate = (nearest >= 0) & (lengths[scan_order] < depth)
        current = scan_order[has_candidate]
        candidates = scan_order[nearest[has_candidate]]
        match_lengths = _common_prefix_lengths(
            starts[current], starts[candidates], levels
        )
        is_longer = match_lengths > lengths[current]
        lengths[current[is_longer]], sources[current[is_longer]] = (
            match_lengths[is_longer],
            candidates[is_longer],
        )
    return lengths, sources
