"""Vectorized operations and hashing for ragged arrays, stored as flat values plus offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx, chunk_idx = expand_counts(num_extra_chunks)
        chunk_starts = self.starts[long_words][word_idx] + 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[chunk_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(self.ends[long_words][word_idx] - chunk_starts, 8)
            ]
        )
        hashes[long_words] += segment_sums(
            mix64(chunks ^ mix64(chunk_idx.astype(np.uint64))),
            lengths_to_offsets(num_extra_chunks),
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]

    def as_array(self) -> pa.Array:
        word_bytes = self.data[coverage_mask(len(self.data), self.starts, self.ends)]
        return to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))


class Bytes(NamedTuple):
    """Byte-level counterpart of ``WordSpans`` that treats each byte as a token."""

    data: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.data

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    offsets = offsets.astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists ``offsets[i]:offsets[i + 1]`` into list ``i``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split each text into words on ASCII whitespace (space and control characters 9 to 13)."""
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    is_start = is_word_byte.copy()
    is_end = is_word_byte.copy()
    is_start[1:] &= ~is_word_byte[:-1]
    is_end[:-1] &= ~is_word_byte[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(data))]
    is_start[boundaries], is_end[boundaries - 1] = (
        is_word_byte[boundaries],
        is_word_byte[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        data, starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    offsets = lengths_to_offsets(counts)
    parent_indices = offsets_to_parent_indices(offsets)
    return parent_indices, np.arange(offsets[-1]) - offsets[parent_indices]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    sums = np.zeros(
        len(offsets) - 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=sums.dtype
    )
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal elements and the run offsets."""
    starts = np.flatnonzero(changes(values))
    return values[starts], np.append(starts, len(values))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the half-open intervals."""
    edges = np.concatenate(
        [[0], np.column_stack(merge_intervals(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, in ``log(window_size)`` passes."""
    if len(hashes) < window_size:
        return hashes[:0]
    result, length = hashes, 1
    for bit in f"{window_size:b}"[1:]:
        result = (
            result[:-length] * np.uint64(pow(_GOLDEN, length, 2**64)) + result[length:]
        )
        length *= 2
        if bit == "1":
            result = result[:-1] * np.uint64(_GOLDEN) + hashes[length:]
            length += 1
    return mix64(result)


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and start offset of each window contained in a single sequence."""
    parent_indices, positions = expand_counts(
        np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    return parent_indices, offsets[parent_indices] + positions
