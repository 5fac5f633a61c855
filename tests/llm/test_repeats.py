"""Test byte- and word-level substring deduplication against a brute-force n-gram index."""

import os
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarn.llm import bwt
from tarn.llm.arrays import lengths_to_offsets
from tarn.llm.fm_index import FmIndex
from tarn.llm.substring_dedup import remove_repeated_words
from tarn.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import sort_rows, rows_of
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_skewed_corpus,
    make_corpus_with_duplicates,
    split_words,
)

LAYOUT_OPTIONS = [
    {},
    {"block_bytes": 9000, "crowd": 3},
    {"block_bytes": 4000, "fan_out": 3},
]
STRINGS_STRATEGY = st.lists(
    st.lists(st.integers(0, 2), max_size=9), min_size=1, max_size=5
)


def brute_force_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    """Return ``(id, size, removed spans, remaining symbols)`` for each ``(id, symbols)`` row."""
    rank = lambda doc_id: float("inf") if doc_id is None else doc_id
    first_seen = {}
    results = []
    for doc_id, symbols in sorted(rows, key=lambda row: rank(row[0])):
        removed_mask = [False] * len(symbols)
        for start in range(len(symbols) - width + 1):
            if first_seen.setdefault(
                symbols[start : start + width], rank(doc_id)
            ) < rank(doc_id):
                removed_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        results.append(
            (
                doc_id,
                len(symbols),
                spans,
                [s for s, is_removed in zip(symbols, removed_mask) if not is_removed],
            )
        )
    return results


def make_terminated_text(strings: list[list[int]]) -> np.ndarray:
    symbols = np.array([symbol for string in strings for symbol in string], np.int64)
    return bwt.add_terminators(
        symbols, lengths_to_offsets([len(string) for string in strings])
    )


@pytest.mark.parametrize("layout", LAYOUT_OPTIONS)
def test_remove_repeated_bytes_matches_brute_force(frame, as_at_scale, layout):
    rows = make_corpus_with_duplicates()
    expected = brute_force_remove_repeats(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], 50
    )
    result_df = remove_repeated_bytes(
        frame(DOCS_SCHEMA, *rows), keep=["doc_id"], **layout
    )
    assert sum(len(row[2]) for row in expected) > 80
    assert rows_of(result_df) == sort_rows(
        (*row[:3], bytes(row[3])) for row in expected
    )


@pytest.mark.parametrize("layout", LAYOUT_OPTIONS)
def test_remove_repeated_words_matches_brute_force(frame, as_at_scale, layout):
    rows = make_corpus_with_duplicates()
    expected = brute_force_remove_repeats(
        [(doc_id, tuple(split_words(text))) for doc_id, text in rows], 13
    )
    result_df = remove_repeated_words(
        frame(DOCS_SCHEMA, *rows), keep=["doc_id"], **layout
    )
    assert sum(len(row[2]) for row in expected) > 80
    assert rows_of(result_df) == sort_rows(
        (*row[:3], " ".join(row[3])) for row in expected
    )


def test_remove_repeated_bytes_matches_brute_force_on_skewed_corpus(frame, as_at_scale):
    rows = make_skewed_corpus()
    expected = brute_force_remove_repeats(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], 50
    )
    result_df = remove_repeated_bytes(
        frame(DOCS_SCHEMA, *rows), keep=["doc_id"], block_bytes=9000
    )
    assert rows_of(result_df) == sort_rows(
        (*row[:3], bytes(row[3])) for row in expected
    )


def test_matches_do_not_cross_document_boundaries(frame):
    docs_df = frame(
        DOCS_SCHEMA, (1, "abc"), (2, "def"), (3, "abcdef"), (4, "xbcdex"), (5, "cdef")
    )
    result_df = remove_repeated_bytes(docs_df, least_bytes=4)
    remaining = dict(rows_of(result_df, "doc_id", "remaining"))
    assert remaining == {1: b"abc", 2: b"def", 3: b"abcdef", 4: b"xx", 5: b""}


def test_preserves_utf8_character_boundaries_when_enabled(frame):
    docs_df = frame(DOCS_SCHEMA, (1, "ũabcdé"), (2, "éabcdè"))
    unaligned_df, aligned_df = (
        remove_repeated_bytes(docs_df, 4, align).where("doc_id = 2") for align in (0, 1)
    )
    assert rows_of(unaligned_df, "remaining") == [(b"\xc3\xa8",)]
    assert rows_of(aligned_df, "remaining", "spans") == [("éè".encode(), [(2, 6)])]


@given(STRINGS_STRATEGY, st.sampled_from([1, 2**29]))
def test_suffix_array_is_sorted_for_small_and_large_alphabets(strings, spacing):
    text = make_terminated_text(
        [[symbol * spacing for symbol in string] for string in strings]
    )
    sort_keys = [(symbol, 0 if symbol else i) for i, symbol in enumerate(text.tolist())]
    assert bwt.build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: sort_keys[i:]
    )


@given(st.lists(STRINGS_STRATEGY, min_size=1, max_size=3), st.integers(1, 12))
def test_bwt_merge_returns_sorted_suffix_order_and_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        text = make_terminated_text(strings).tolist()
        symbols, starts = bwt.burrows_wheeler_transform(np.array(text))
        transforms.append(symbols)
        suffixes += [text[start : text.index(0, start)][:depth] for start in starts]
    rows, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in rows]
    assert sorted(rows) == list(range(len(suffixes)))
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(p)) for p in zip(merged, merged[1:])),
    ]


@given(
    STRINGS_STRATEGY,
    st.lists(st.integers(0, 4), min_size=1, max_size=12),
    st.integers(0, 5),
)
def test_matching_statistics_return_longest_match_in_earlier_documents(
    strings, query, doc_id_bound
):
    doc_ids = np.repeat(
        np.arange(len(strings)), [len(string) + 1 for string in strings]
    )
    index = FmIndex(make_terminated_text(strings), doc_ids)
    ends = np.arange(len(query))
    bounds = np.full(len(ends), doc_id_bound)
    lengths, min_doc_ids = index.matching_statistics(
        make_terminated_text([query]), ends, bounds, 5
    )
    for end in ends:
        matches = [
            (length, -doc_id)
            for length in range(1, min(end + 1, 5) + 1)
            for doc_id, string in enumerate(strings[:doc_id_bound])
            if bytes(query[end + 1 - length : end + 1]) in bytes(string)
        ]
        assert (lengths[end], -min_doc_ids[end]) == max(matches, default=(0, 0))
