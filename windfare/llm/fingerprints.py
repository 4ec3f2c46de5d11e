"""Document fingerprinting with one-permutation MinHash, using only built-in Spark functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfare.functions.values import bind_once

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each character is treated as a word.
# The first alternative in the word pattern is only a fast path for plain ASCII words.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
)
_WORD_PATTERN = rf"[!-~]++(?!\S)|[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
_PROBES = 12
_HEX_PER_WORD = 8


@dataclass(frozen=True)
class MinHash:
    """Builds hex-encoded fingerprints of ``2 ** bin_bits`` bins, keeping ``kept_bits`` low-order bits per bin.

    Text is lowercased, split on whitespace and grouped into shingles of ``shingle_words`` words. Text with
    fewer words, or none, produces a single shingle, so null, empty and blank texts share a fingerprint. In
    scripts that are written without spaces, each character counts as a word.
    """

    shingle_words: int = 5
    bin_bits: int = 8
    kept_bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 5 <= self.bin_bits <= 16
            or self.kept_bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "expected a shingle of a word or more, 5 to 16 bin bits and 1, 2, 4, 8 or 16 kept bits"
            )

    @property
    def bins(self) -> int:
        return 1 << self.bin_bits

    @property
    def _bins_per_word(self) -> int:
        return 4 * _HEX_PER_WORD // self.kept_bits

    def fingerprint(self, text: Column) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        hashes = bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), self._shingle_hashes
        )
        minima = bind_once(F.sort_array(hashes), self._bin_minima)
        return bind_once(bind_once(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, returning null if either is null.

        The estimate corrects for chance collisions, which affect one in ``2 ** kept_bits`` unrelated bins.
        """
        low_bit_mask = sum(
            1 << bit for bit in range(0, 4 * _HEX_PER_WORD, self.kept_bits)
        )

        def count_differing_bins(xor_word: Column) -> Column:
            for step in range(self.kept_bits.bit_length() - 1):
                xor_word = xor_word.bitwiseOR(F.shiftright(xor_word, 1 << step))
            return F.bit_count(xor_word.bitwiseAND(low_bit_mask))

        def get_word(fingerprint: Column, index: Column) -> Column:
            return F.conv(
                F.substring(fingerprint, index * _HEX_PER_WORD + 1, _HEX_PER_WORD),
                16,
                10,
            ).cast("long")

        def count_mismatches(pair: Column) -> Column:
            xor_words = F.transform(
                self._word_indices(),
                lambda i: get_word(pair[0], i).bitwiseXOR(get_word(pair[1], i)),
            )
            return F.aggregate(
                xor_words,
                F.lit(0),
                lambda acc, xor_word: acc + count_differing_bins(xor_word),
            )

        estimate = 1 - bind_once(F.array(left, right), count_mismatches) / (
            self.bins * (1 - 0.5**self.kept_bits)
        )
        return bind_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def _word_indices(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins // self._bins_per_word - 1))

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        )
        offsets = range(self.shingle_words)
        return F.transform(
            starts,
            lambda pos: F.xxhash64(
                F.lit(self.seed), *(F.get(word_hashes, pos + i) for i in offsets)
            ),
        )

    def _bin_of(self, value: Column) -> Column:
        """Return the bin index from the hash's high-order bits, so sorted hashes are grouped by bin."""
        return F.shiftright(value, 64 - self.bin_bits).cast("int") + self.bins // 2

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, pos: ~self._bin_of(value).eqNullSafe(
                self._bin_before(sorted_hashes, pos)
            ),
        )

    def _bin_before(self, sorted_hashes: Column, pos: Column) -> Column:
        return self._bin_of(F.get(sorted_hashes, pos - 1))

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own hash probe sequence.

        If all probes miss, fall back to the non-empty bin whose index hashes lowest with the empty bin's
        index. This is as uniform as further probing and is consistent across texts. Copied values are
        rehashed so that their low-order bits are not correlated.
        """

        def pad_with_nulls(value: Column, pos: Column) -> Column:
            gap = (
                self._bin_of(value)
                - F.coalesce(self._bin_before(minima, pos), F.lit(-1))
                - 1
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), gap), F.array(value)
            )

        def get_fill_value(sparse_bins: Column, bin_index: Column) -> Column:
            probes = (
                F.pmod(F.hash(bin_index, F.lit(attempt)), F.lit(self.bins))
                for attempt in range(_PROBES)
            )
            ranks = F.transform(
                minima, lambda value: F.xxhash64(bin_index, self._bin_of(value))
            )
            min_rank_pos = bind_once(
                ranks, lambda values: F.array_position(values, F.array_min(values))
            )
            fallback = F.get(minima, min_rank_pos.cast("int") - 1)
            return F.xxhash64(
                F.coalesce(*(F.get(sparse_bins, probe) for probe in probes), fallback),
                bin_index,
            )

        def fill_empty_bins(sparse_bins: Column) -> Column:
            bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
            return F.transform(
                bin_indices,
                lambda i: F.coalesce(
                    F.get(sparse_bins, i), get_fill_value(sparse_bins, i)
                ),
            )

        return bind_once(
            F.flatten(F.transform(minima, pad_with_nulls)), fill_empty_bins
        )

    def _packed(self, values: Column) -> Column:
        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.kept_bits).bitwiseOR(
                value.bitwiseAND((1 << self.kept_bits) - 1)
            )

        def pack_hex_word(index: Column) -> Column:
            bin_values = F.slice(
                values, index * self._bins_per_word + 1, self._bins_per_word
            )
            return F.lpad(
                F.hex(F.aggregate(bin_values, F.lit(0).cast("long"), append_bits)),
                _HEX_PER_WORD,
                "0",
            )

        return F.lower(
            F.array_join(F.transform(self._word_indices(), pack_hex_word), "")
        )


def with_fingerprints(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add or replace ``output_col`` with a non-null fingerprint of each row's full text.

    Requires no shuffle. Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    return docs.withColumn(output_col, minhash.fingerprint(F.col(text_col)))
