"""A compressed FM-index with vectorized backward search."""

from collections.abc import Iterable

import numpy as np

from tarn.llm import bwt

_LOW_BIT_MASKS = np.array([2**bit - 1 for bit in range(64)], np.uint64)


class _WaveletLevel:
    """A packed bit vector holding one bit per value, with a precomputed rank per 64-bit word."""

    def __init__(self, bit: int, is_set: np.ndarray):
        padding = np.zeros(64 - len(is_set) % 64, bool)
        self.bit = bit
        self._words = np.packbits(np.append(is_set, padding), bitorder="little").view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self._zeros = len(is_set) - int(popcounts.sum())

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to their offsets in the next level's zero and one partitions."""
        word_idx = positions >> 6
        rank1 = self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )
        return positions - rank1, self._zeros + rank1


def build_wavelet_tree(values: np.ndarray, bits: Iterable[int]) -> list[_WaveletLevel]:
    """Build a wavelet tree level by level, stably partitioning zeros before ones at each level."""
    levels = []
    for bit in bits:
        is_set = values >> bit & 1 == 1
        levels.append(_WaveletLevel(bit, is_set))
        values = np.concatenate([values[~is_set], values[is_set]])
    return levels


class FmIndex:
    """An FM-index over a terminated text, with a small integer owner id per position (``holders``).

    Neither the text nor the suffix array is stored, only two wavelet trees: one over the
    Burrows-Wheeler transform, and one over the owner ids in suffix array order.
    """

    def __init__(self, text: np.ndarray, holders: np.ndarray):
        symbols, suffix_array = bwt.burrows_wheeler_transform(text)
        self._size = len(text)
        self._largest = int(text.max())
        # LSB-first order leaves the symbols sorted, so descending the tree is one LF-mapping step.
        self._symbols = build_wavelet_tree(symbols, range(self._largest.bit_length()))
        msb_first = reversed(range(int(holders.max()).bit_length()))
        self._holders = build_wavelet_tree(holders[suffix_array], msb_first)

    def matching_statistics(
        self,
        query: np.ndarray,
        end_positions: np.ndarray,
        owner_limits: np.ndarray,
        max_length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match ending at each given position of a terminated query sequence.

        Matches are capped at ``max_length``, and only owner ids below ``owner_limits`` count.
        Returns the length and minimum owner id of each match.
        """
        lengths = np.zeros(len(end_positions), np.int64)
        min_owners = np.zeros(len(end_positions), np.int64)
        active = np.arange(len(end_positions))
        owners = min_owners.copy()
        intervals = np.tile([[0], [self._size]], len(end_positions))
        for length in range(max_length):
            symbols = query[end_positions[active] - length]
            prev_sizes = intervals[1] - intervals[0]
            intervals = self._extend(intervals, symbols)
            narrowed = np.flatnonzero(intervals[1] - intervals[0] < prev_sizes)
            owners[narrowed] = self._least_holder(intervals[:, narrowed])
            has_match = (intervals[0] < intervals[1]) & (owners < owner_limits[active])
            has_match &= (symbols > 0) & (symbols <= self._largest)
            active = active[has_match]
            intervals = intervals[:, has_match]
            owners = owners[has_match]
            lengths[active], min_owners[active] = length + 1, owners
        return lengths, min_owners

    def _extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each pattern's suffix array interval after prepending one symbol to it."""
        for level in self._symbols:
            zeros, ones = level.children(intervals)
            intervals = zeros + (ones - zeros) * (symbols >> level.bit & 1)
        return intervals

    def _least_holder(self, intervals: np.ndarray) -> np.ndarray:
        min_owners = np.zeros(intervals.shape[1], np.int64)
        for level in self._holders:
            zeros, ones = level.children(intervals)
            has_no_zero = zeros[0] == zeros[1]
            intervals = zeros + (ones - zeros) * has_no_zero
            min_owners += has_no_zero * (1 << level.bit)
        return min_owners
