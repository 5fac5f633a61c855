"""Build and merge multi-string Burrows-Wheeler transforms (BWTs), following Holt and McMillan.

A text is a concatenation of 0-terminated strings. Each terminator is treated as a distinct symbol
that sorts before all regular symbols, so common prefixes never cross string boundaries.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tarn.llm.arrays import changes, lengths_to_offsets


def add_terminators(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by increasingly long prefixes, packing as many ranks as fit into each sort key.

    A suffix's rank is the first position of its tie group, so suffixes in singleton groups keep
    their rank and are not sorted again (Larsson and Sadakane). When it fits, the suffix's start
    offset goes in the low bits of the key, because ``sort`` is several times faster than ``argsort``.
    """
    terminators = np.flatnonzero(text == 0)
    offset_bits = len(text).bit_length()
    ranks, prefix_len = text + len(terminators), 1
    ranks[terminators] = np.arange(len(terminators))
    suffix_array, positions, tied = (np.arange(len(text)) for _ in range(3))
    while len(tied):
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        can_pack_offset = 2 * rank_bits + offset_bits <= 63
        next_prefix_len = prefix_len * (
            (63 - offset_bits * can_pack_offset) // rank_bits
        )
        keys = ranks.take(tied)
        for lookahead in range(prefix_len, next_prefix_len, prefix_len):
            keys <<= rank_bits
            keys |= ranks[min(lookahead, len(text) - 1) :].take(tied, mode="clip")
        if can_pack_offset:
            keys = np.sort(keys << offset_bits | tied)
            keys, tied = keys >> offset_bits, keys & (1 << offset_bits) - 1
        else:
            sort_order = np.argsort(keys)
            keys, tied = keys[sort_order], tied[sort_order]
        is_group_start = changes(keys)
        suffix_array[positions], ranks[tied] = tied, np.maximum.accumulate(
            positions * is_group_start
        )
        still_tied = np.flatnonzero(~_is_singleton_group(is_group_start))
        positions = positions.take(still_tied)
        tied = tied.take(still_tied)
        prefix_len = next_prefix_len
    return suffix_array


def burrows_wheeler_transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT (the symbol preceding each sorted suffix) and the suffix array."""
    suffix_array = build_suffix_array(text)
    return text[suffix_array - 1], suffix_array


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by the first ``depth`` symbols of their suffixes.

    Returns the merged row indices into the concatenated BWTs, and each row's longest common prefix
    (LCP) length with the previous row, capped at ``depth``. Suffixes are never compared directly.
    Given rows sorted by ``h`` symbols, a stable sort on the preceding symbol orders the suffixes
    that are one symbol longer by ``h + 1`` symbols. Two of these differ within ``h + 1`` symbols if
    they land in different buckets or already differed, and the first pass that separates them gives
    their LCP.

    A row in a singleton interval is in its final position and is excluded from later passes (Egidi
    and Manzini). The remaining rows are only permuted among their own positions, so the total work
    is the sum of the LCP lengths rather than ``depth`` times the row count.
    """
    symbols = np.concatenate(transforms)
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    lf_mapping = np.empty(len(symbols), np.intp)
    first_column = np.empty_like(symbols)
    for start, end in pairwise(lengths_to_offsets([len(bwt) for bwt in transforms])):
        lf_mapping[start + np.argsort(symbols[start:end], kind="stable")] = np.arange(
            start, end
        )
    first_column[lf_mapping] = symbols

    rows = np.argsort(first_column, kind="stable")
    positions = np.arange(len(symbols))
    is_group_start = changes(first_column[rows]) | (first_column[rows] == 0)
    merged = rows.copy()
    lcp = (~is_group_start).astype(np.min_scalar_type(depth))
    for _ in range(1, depth):
        if is_group_start.all():
            break
        is_singleton = _is_singleton_group(is_group_start)
        # Mark finalized rows with the terminator symbol so they sort first and are sliced off below.
        first_column[rows.compress(is_singleton)] = 0
        positions = positions.compress(~is_singleton)
        interval_ids = np.cumsum(is_group_start, dtype=np.int32)
        rows = lf_mapping.take(rows)
        prev_symbols = first_column.take(rows)
        sort_order = np.argsort(prev_symbols, kind="stable")[-len(positions) :]
        merged[positions] = rows = rows.take(sort_order)
        is_group_start = changes(prev_symbols.take(sort_order)) | changes(
            interval_ids.take(sort_order)
        )
        lcp[positions] += ~is_group_start
    return merged, lcp


def _is_singleton_group(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)
