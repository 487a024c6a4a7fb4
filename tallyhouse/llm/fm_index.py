"""A word-level FM-index over one shard of texts (Ferragina and Manzini, 2000).

All operations are vectorized, so phrases are searched and their occurrences located in a single
batch.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.texts import lengths_to_offsets, concat_ranges

NO_WORD = -1
UNKNOWN_WORD = -2


class BitVector:
    """A packed bit vector with a cumulative popcount per machine word for O(1) rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Supports symbol rank queries. The nodes at each level share one bit vector, zeros first."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_offsets = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for shift, level in self._levels:
            positions = _child_positions(level, positions, symbols & (1 << shift) != 0)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level.at(positions)
            symbols = symbols << 1 | bits
            positions = _child_positions(level, positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """Finds phrases in texts encoded as word ``codes``, where text ``i`` starts at ``bounds[i]``.

    Codes must be contiguous integers starting at 0. The index stores the Burrows-Wheeler transform
    in a wavelet tree, and samples the suffix array at every ``sample_every``-th word and at the
    start of each text. A sentinel follows each text, so matches cannot cross text boundaries.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, sample_every: int = 16):
        num_texts = len(bounds) - 1
        suffixes = _suffix_array(
            np.insert(codes + np.int64(num_texts), bounds[1:], np.arange(num_texts))
        )
        symbols = np.insert(codes + np.int32(1), bounds[1:], 0)
        bwt = symbols[suffixes - 1]

        self._rows_before = lengths_to_offsets(np.bincount(symbols))
        self._transform = WaveletTree(bwt, len(self._rows_before) - 1)
        is_sampled = (suffixes % sample_every == 0) | (bwt == 0)
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._text_starts = bounds[:-1] + np.arange(num_texts)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, text index and word offset within the text for every match.

        Each phrase is a row of codes padded with ``NO_WORD``. ``UNKNOWN_WORD`` matches nothing.
        """
        phrase_indices, low, high = self._backward_search(phrases)
        positions = self._locate(concat_ranges(low, high - low))
        text_indices = np.searchsorted(self._text_starts, positions, "right") - 1
        return (
            np.repeat(phrase_indices, high - low),
            text_indices,
            positions - self._text_starts[text_indices],
        )

    def _backward_search(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and their suffix array ranges."""
        candidates = np.flatnonzero((phrases != UNKNOWN_WORD).all(axis=1))
        ranges = np.tile([[0], [self._rows_before[-1]]], len(candidates))
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero(phrases[candidates, column] != NO_WORD)
            symbols = phrases[candidates[active], column] + 1
            ranks = self._transform.rank(symbols, ranges[:, active])
            ranges[:, active] = self._rows_before[symbols] + ranks
            has_match = ranges[0] < ranges[1]
            candidates = candidates[has_match]
            ranges = ranges[:, has_match]
        return candidates, ranges[0], ranges[1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row's suffix position by applying LF-mapping until it hits a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled_rows.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._rows_before[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def _child_positions(
    level: BitVector, positions: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(bits, level.zeros + ones, positions - ones)


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    Each text ends with a unique sentinel, so ties never extend past the end of a text.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        suffix_array[positions] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
