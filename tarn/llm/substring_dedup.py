"""Remove word sequences that occur in an earlier document, using FM-indexes.

``tarn.llm.repeats`` routes each document's passages to the shards that may contain duplicates.
Each shard builds a word-level index of its passages and uses backward search to find the length of
the match with an earlier document ending at each word. Matches that reach the threshold are
removed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarn.llm import bwt
from tarn.llm.arrays import (
    WordSpans,
    to_list_array,
    lengths_to_offsets,
    split_words,
    segment_sums,
    window_starts,
)
from tarn.llm.batches import OutputLayout
from tarn.llm.blocks import BLOCK_BYTES, BlockedCorpus
from tarn.llm.fm_index import FmIndex
from tarn.llm.mail import FAN_OUT
from tarn.llm.repeats import (
    HOT_KEY_THRESHOLD,
    NO_DOCUMENT_ID,
    SPANS_SCHEMA,
    RepeatSearch,
    mask_to_spans,
)

MIN_REPEAT_WORDS = 13


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Deduplicate word sequences across documents.

    Returns the ``keep`` columns (default: all), ``n_words``, the removed ``spans`` and the
    ``remaining`` text.

    A word is removed if it is part of a sequence of ``min_words`` words that also occurs in a
    document with a smaller id, ignoring whitespace differences. Repeats within a document, or
    across rows with the same id, are therefore kept. Null ids sort last, and null text has no
    words. Spans are word offsets, and the remaining words are joined with single spaces.

    Empty input returns no rows. Each text is loaded in full regardless of length, and needs tens
    of times its size in task memory.
    """
    layout = OutputLayout(docs, keep, f"n_words long, {SPANS_SCHEMA}, remaining string")
    corpus = BlockedCorpus(
        docs, id_col, text_col, layout.carried(), block_bytes, fan_out
    )
    search = RepeatSearch(min_words, split_words, _find_earliest_documents, crowd)
    return search.run(corpus, layout, _build_output_columns)


def _build_output_columns(words: WordSpans, is_repeat: np.ndarray) -> list:
    offsets = lengths_to_offsets(segment_sums(~is_repeat, words.offsets))
    remaining = pc.binary_join(
        to_list_array(words.as_array().filter(~is_repeat), offsets), b" "
    )
    return [np.diff(words.offsets), mask_to_spans(is_repeat, words.offsets), remaining]


def _find_earliest_documents(
    passages: WordSpans, first: np.ndarray, last: np.ndarray, width: int
) -> np.ndarray:
    word_ids = passages.as_array().dictionary_encode().indices.to_numpy()
    text = bwt.add_terminators(word_ids, passages.offsets)
    doc_ids, doc_ranks = np.unique(first, return_inverse=True)
    index = FmIndex(text, np.repeat(doc_ranks, np.diff(passages.offsets) + 1))
    passage_idx, starts = window_starts(passages.offsets, width)
    rank_limits = np.searchsorted(doc_ids, last)[passage_idx]
    match_lengths, match_ranks = index.matching_statistics(
        text, starts + passage_idx + width - 1, rank_limits, width
    )
    return np.where(match_lengths == width, doc_ids[match_ranks], NO_DOCUMENT_ID)
