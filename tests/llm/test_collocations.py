"""Tests for phrase counts and collocations against a brute-force reference implementation."""

import random
import re
from collections import Counter

import pytest

from tarn.llm.collocations import (
    build_chunk_dictionary,
    count_phrases,
    mine_collocations,
    rank_collocations,
)
from tarn.llm.parcel_sums import Network
from tests.helpers import sort_rows, rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, prose

TEXTS_SCHEMA = "lang string, text string"


def corpus() -> list[tuple]:
    rng = random.Random(0)
    words = [
        "a",
        "B",
        "new york",
        "New York City",
        "é",
        "É",
        "日",
        "x\ty",
        "c,",
        "d.\n",
        "?",
        "ab",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(150)]
    texts += [prose(1, 80)] * 12 + EDGE_CASE_TEXTS * 3
    return [(rng.choice(["en", None, "und", "", "a b+%\n"]), text) for text in texts]


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def brute_force_collocations(
    rows: list[tuple], max_words: int, min_count: int, top_k: int
) -> list[tuple]:
    counts = count_ngrams(rows, max_words)
    candidates = {
        key: freq for key, freq in counts.items() if freq >= min_count and " " in key[1]
    }
    scored = []
    for (lang, phrase), freq in candidates.items():
        words = phrase.split(" ")
        superphrase_counts = [
            count
            for (other_lang, other), count in candidates.items()
            if other_lang == lang and other != phrase and f" {phrase} " in f" {other} "
        ]
        split_counts = [
            (counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1])
        )
        if 2 * max(superphrase_counts, default=0) < freq:
            score = 10**6 * freq * freq // (left * right)
            scored.append((lang, phrase, freq, left, right, counts[lang, ""], score))
    ranks, result = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return sort_rows(result)


@pytest.mark.parametrize(
    "most_words, trigger_every, bucket_bytes, fan_out",
    [(3, 16, 2**25, 2048), (3, 1, 2**14, 4), (2, 2, 2**15, 2), (4, 3, 2**16, 64)],
)
def test_counts_each_occurrence_exactly_once(
    frame, most_words, trigger_every, bucket_bytes, fan_out
):
    docs = frame(TEXTS_SCHEMA, *corpus())
    counts = count_phrases(
        docs,
        most_words,
        1,
        trigger_every=trigger_every,
        bucket_bytes=bucket_bytes,
        fan_out=fan_out,
    )
    expected = count_ngrams(corpus(), most_words)
    assert rows_of(counts) == sort_rows(
        (*key, count) for key, count in expected.items()
    )


@pytest.mark.parametrize("most_words, least, top", [(3, 10, 2000), (4, 3, 25)])
def test_collocations_match_brute_force(frame, as_at_scale, most_words, least, top):
    result_df = mine_collocations(
        frame(TEXTS_SCHEMA, *corpus()), most_words, least, top=top
    )
    assert rows_of(result_df) == brute_force_collocations(
        corpus(), most_words, least, top
    )


def test_passage_chunks_are_independent_of_offset(frame):
    passage = prose(0, 2000)
    docs = frame(
        TEXTS_SCHEMA,
        *[("en", f"{prose(n, n)} {passage} {prose(-n, 3)}") for n in range(1, 21)],
    )
    chunks = rows_of(build_chunk_dictionary(docs), "chunk", "overlap", "frequency")
    chunk_stats = [
        (len(chunk.split(" ")) - overlap, frequency)
        for chunk, overlap, frequency in chunks
    ]
    assert sum(
        num_words * frequency for num_words, frequency in chunk_stats
    ) == 20 * 2003 + sum(range(21))
    assert (
        sum(num_words for num_words, frequency in chunk_stats if frequency == 20) > 1800
    )


def test_counts_all_phrases_in_multi_megabyte_text(frame):
    docs = frame(TEXTS_SCHEMA, ("en", "to be or not " * 200_000))
    counts = dict(rows_of(count_phrases(docs), "phrase", "count"))
    assert (counts[""], counts["to be or"], counts["not to be"]) == (
        800_000,
        200_000,
        199_999,
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_leftmost_split(frame):
    scale = 10**15
    counts = {"": 9 * scale, "a": 2 * scale, "b": 8 * scale, "c": 3 * scale + 1}
    counts |= {"a b": 2 * scale, "b c": 3 * scale, "a b c": scale + 1}
    rows = [("en", phrase, count) for phrase, count in counts.items()]
    counts_df = frame("lang string, phrase string, count long", *rows)
    assert rows_of(
        rank_collocations(counts_df), "rank", "phrase", "right_count", "score"
    ) == [
        (1, "b c", 3 * scale + 1, 374_999),
        (2, "a b c", 3 * scale, 166_666),
    ]


@pytest.mark.parametrize("buckets", [1, 2048, 2049, 10**7])
def test_buckets_per_task_do_not_exceed_fan_out(buckets):
    fan_out, hops = Network.spanning(buckets, 2048)
    assert fan_out <= 2048 and buckets <= fan_out**hops < 2 * buckets
