"""Topic-independent statistics that describe a text's writing style."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.llm.arrays import (
    WordSpans,
    changes,
    coverage_mask,
    flatten_bytes,
    mix64,
    offsets_to_parent_indices,
    split_words,
    segment_sums,
    rolling_hashes,
    window_starts,
)
from tarn.llm.batches import map_texts

TEXT_STATISTICS = {
    "n_words": "runs of anything but space and the control characters 9 to 13",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of eight that occur twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_exclamations": "exclamation and question marks",
    "n_stutters": "words that equal the word before them",
}
_REPEAT_WINDOW = 8


def with_statistics(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus the ``TEXT_STATISTICS`` columns.

    All statistics are 0 for a null text. Words and windows are compared by 64-bit hash, and only
    within the same text.
    """
    return map_texts(
        docs,
        text_col,
        _compute_statistics,
        ", ".join(f"{name} long" for name in TEXT_STATISTICS),
        keep,
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    words = split_words(data, offsets)
    hashes = words.hashes()

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def count_chars(characters: bytes) -> np.ndarray:
        return count_bytes(np.isin(np.arange(256), list(characters))[data])

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    repeats_previous = ~changes(hashes) & ~changes(
        offsets_to_parent_indices(words.offsets)
    )
    continuation_bytes = count_bytes(data & 0xC0 == 0x80)
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": count_chars(b"#*$%&|<>"),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": segment_sums(
            _mask_repeated_windows(words, hashes), words.offsets
        ),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": count_bytes(data - np.uint8(ord("A")) < 26),
        "n_digits": count_bytes(data - np.uint8(ord("0")) < 10),
        "n_exclamations": count_chars(b"!?"),
        "n_stutters": segment_sums(repeats_previous, words.offsets),
    }
    return [counts[name] for name in TEXT_STATISTICS]


def _mask_repeated_windows(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    text_indices, starts = window_starts(words.offsets, _REPEAT_WINDOW)
    keys = rolling_hashes(hashes, _REPEAT_WINDOW)[starts] ^ mix64(
        text_indices.astype(np.uint64)
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated_starts = starts[counts[inverse] > 1]
    return coverage_mask(len(hashes), repeated_starts, repeated_starts + _REPEAT_WINDOW)
