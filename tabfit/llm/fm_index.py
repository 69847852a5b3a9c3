"""An FM-index (Ferragina and Manzini, 2000) over one shard's tokens, with batched pattern search."""

from __future__ import annotations

import numpy as np

from tabfit.llm.tokens import sizes_to_offsets, expand_ranges

SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with zero-bit nodes first (wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        self._leaves = np.zeros(symbols.max() + 1, np.int64)
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((1 << shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1) != 0)
        self._leaves[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for mask, level in self._levels:
            positions = self._descend(level, positions, symbols & mask != 0)
        return positions - self._leaves[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for mask, level in self._levels:
            bits = level.get(positions)
            symbols += mask * bits
            positions = self._descend(level, positions, bits)
        return symbols, positions - self._leaves[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ranks = level.rank(positions)
        return np.where(bits, level.zeros + ranks, positions - ranks)


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every `sample_rate` text positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % sample_rate == 0
        self._smaller = sizes_to_offsets(np.bincount(terminated))
        self._transform = WaveletTree(terminated[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def find(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match. Pattern `i` is `patterns[i, :lengths[i]]`."""
        pattern_idx, rows = expand_ranges(*self._search(patterns, lengths))
        return pattern_idx, self._locate(rows)

    def _search(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each pattern's suffix array range by backward search."""
        alphabet = np.flatnonzero(np.diff(self._smaller))[1:]
        is_valid = np.isin(patterns, alphabet) | (
            np.arange(patterns.shape[1]) >= lengths[:, None]
        )
        low = np.zeros(len(patterns), np.int64)
        high = self._smaller[-1] * is_valid.all(axis=1)
        for offset in reversed(range(patterns.shape[1])):
            active = np.flatnonzero((low < high) & (offset < lengths))
            symbols = patterns[active, offset]
            for bound in (low, high):
                bound[active] = self._smaller[symbols] + self._transform.rank(
                    symbols, bound[active]
                )
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row's text position by following the LF mapping until it reaches a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. `symbols` must end in a unique 0 sentinel."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 8)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_idx = np.argsort(keys)
        order[slots] = suffixes = suffixes[sort_idx]
        is_boundary = np.diff(keys[sort_idx], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
