"""Remove byte substrings that occur in an earlier document, using merged suffix arrays.

``tarn.llm.repeats`` groups the passages that may duplicate one another. Their suffixes are sorted
in small shards, and the shards' Burrows-Wheeler transforms are merged. In the merged order, rows
whose longest common prefix (LCP) reaches the window width form an interval that holds every
occurrence of one substring.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.llm import bwt
from tarn.llm.arrays import (
    Bytes,
    to_binary_array,
    lengths_to_offsets,
    run_length_encode,
    segment_sums,
    merge_intervals,
    window_starts,
)
from tarn.llm.batches import OutputLayout
from tarn.llm.blocks import BLOCK_BYTES, BlockedCorpus
from tarn.llm.mail import FAN_OUT
from tarn.llm.repeats import (
    HOT_KEY_THRESHOLD,
    SPANS_SCHEMA,
    RepeatSearch,
    mask_to_spans,
)

MIN_REPEAT_BYTES = 50
_SORTED_BYTES = 30_000

SpanFinder = Callable[[pa.Array], list[list[tuple[int, int]]]]


def remove_repeated_bytes(
    docs: DataFrame,
    least_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
    indivisible: SpanFinder | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Deduplicate byte substrings across documents.

    Returns the ``keep`` columns (default: all), ``n_bytes``, the removed ``spans`` and the
    ``remaining`` bytes.

    A byte is removed if it is part of a substring of ``least_bytes`` bytes that also occurs in a
    document with a smaller id. Repeats within a document, or across rows with the same id, are
    therefore kept. Null ids sort last, and null text is treated as empty. With
    ``whole_characters``, a character is removed only if all of its bytes are, so the output is
    valid UTF-8.

    Empty input returns no rows. Each text is loaded in full regardless of length, and needs tens
    of times its size in task memory.

    ``indivisible`` takes an array of texts and returns the byte spans to remove in full if any part
    of them is removed. Passing ``pii.byte_spans`` avoids leaving behind a fragment of an address or
    number that PII detection would no longer recognise.
    """

    def build_output_columns(texts: Bytes, is_repeat: np.ndarray) -> list:
        if whole_characters:
            is_repeat = _align_to_characters(texts.data, is_repeat)
        if indivisible:
            is_repeat = _align_to_spans(texts, is_repeat, indivisible)
        offsets = lengths_to_offsets(segment_sums(~is_repeat, texts.offsets))
        remaining = to_binary_array(texts.data[~is_repeat], offsets)
        return [
            np.diff(texts.offsets),
            mask_to_spans(is_repeat, texts.offsets),
            remaining,
        ]

    layout = OutputLayout(docs, keep, f"n_bytes long, {SPANS_SCHEMA}, remaining binary")
    corpus = BlockedCorpus(
        docs, id_col, text_col, layout.carried(), block_bytes, fan_out
    )
    return RepeatSearch(least_bytes, Bytes, _find_earliest_documents, crowd).run(
        corpus, layout, build_output_columns
    )


def _find_earliest_documents(
    passages: Bytes, first: np.ndarray, _last: np.ndarray, width: int
) -> np.ndarray:
    text = bwt.add_terminators(*passages)
    passage_bounds = passages.offsets + np.arange(len(passages.offsets))
    shard_bounds = passage_bounds[
        run_length_encode(passage_bounds[:-1] // min(_SORTED_BYTES, len(text) // 2))[1]
    ]
    shards = [
        bwt.burrows_wheeler_transform(text[start:end])
        for start, end in pairwise(shard_bounds)
    ]
    merged_rows, lcp = bwt.merge([symbols for symbols, _ in shards], width)
    suffix_array = np.concatenate(
        [start + suffixes for start, (_, suffixes) in zip(shard_bounds, shards)]
    )[merged_rows]

    interval_starts = np.flatnonzero(lcp < width)
    doc_ids = np.repeat(first, np.diff(passage_bounds))
    earliest_ids = np.minimum.reduceat(doc_ids[suffix_array], interval_starts)
    doc_ids[suffix_array] = np.repeat(
        earliest_ids, np.diff(interval_starts, append=len(merged_rows))
    )
    passage_idx, starts = window_starts(passages.offsets, width)
    return doc_ids[starts + passage_idx]


def _align_to_characters(data: np.ndarray, is_repeat: np.ndarray) -> np.ndarray:
    is_continuation = data[1:] & 0xC0 == 0x80
    aligned_mask = is_repeat.copy()
    # A UTF-8 character has at most three continuation bytes.
    for _ in range(3):
        mid_char_splits = np.flatnonzero(
            is_continuation & (aligned_mask[1:] != aligned_mask[:-1])
        )
        aligned_mask[mid_char_splits] = aligned_mask[mid_char_splits + 1] = False
    return aligned_mask


def _align_to_spans(
    texts: Bytes, is_repeat: np.ndarray, find_spans: SpanFinder
) -> np.ndarray:
    affected_rows = np.flatnonzero(segment_sums(is_repeat, texts.offsets))
    aligned_mask = is_repeat.copy()
    spans_by_doc = zip(
        texts.offsets[affected_rows],
        find_spans(to_binary_array(*texts).view(pa.string()).take(affected_rows)),
    )
    spans = [
        (doc_start + start, doc_start + end)
        for doc_start, doc_spans in spans_by_doc
        for start, end in doc_spans
    ]
    for start, end in zip(
        *merge_intervals(*np.array(spans, np.int64).reshape(-1, 2).T)
    ):
        aligned_mask[start:end] = is_repeat[start:end].any()
    return aligned_mask
