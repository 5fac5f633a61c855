"""Test the threshold-based top-k search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tarn.llm import top_k
from tarn.llm.top_k import search_top_k
from tests.helpers import rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def vectors() -> list[tuple]:
    """Return (id, embedding) rows, about a third of which share the same embedding.

    Includes zero, empty, wrong-dimension and invalid vectors.
    """
    rng = random.Random(0)
    embeddings = [[rng.gauss(0, 0.2) for _ in range(9)] for _ in range(200)]
    embeddings += [embeddings[0]] * 100 + [
        [0.0] * 9,
        [],
        embeddings[1][:4],
        embeddings[2] * 2000,
    ]
    embeddings += [None, [1.0, None], [math.nan] * 9, [math.inf, 1.0], [1e308]]
    rng.shuffle(embeddings)
    rows = [(3 * i - 100, vector) for i, vector in enumerate(embeddings)]
    return [*rows, *rows[:20], (None, [1.0] * 9)]


def brute_force_top_k(
    queries: list[tuple], corpus: list[tuple], k: int, skip_own_id: bool
) -> list[tuple]:
    def quantize_valid_vectors(rows: list[tuple]) -> dict[int, list[int]]:
        return {
            vec_id: [math.floor(256 * x) for x in vector]
            for vec_id, vector in rows
            if vec_id is not None and vector is not None
            if all(x is not None and math.isfinite(256 * x) for x in vector)
        }

    results = []
    corpus_vectors = quantize_valid_vectors(corpus)
    for query_id, query_vector in sorted(quantize_valid_vectors(queries).items()):
        scores = [
            (
                -max(
                    -(2**63),
                    min(sum(a * b for a, b in zip(query_vector, vector)), 2**63 - 1),
                ),
                vec_id,
            )
            for vec_id, vector in corpus_vectors.items()
            if vec_id != query_id or not skip_own_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "k, lists, tile_rows, skip_own_id",
    [(5, 2, 2**15, True), (5, 3, 64, True), (1, 1, 100, False), (400, 12, 128, True)],
)
def test_search_matches_brute_force(
    frame, as_at_scale, k, lists, tile_rows, skip_own_id
):
    df = frame(VECTORS_SCHEMA, *vectors())
    result_df = search_top_k(
        df, df, k, skip_own_id=skip_own_id, lists=lists, tile_rows=tile_rows
    )
    assert rows_of(result_df) == brute_force_top_k(vectors(), vectors(), k, skip_own_id)


def test_negative_and_large_scores_are_exact(frame):
    corpus = [(n, [4e6 + n / 256, 3e6]) for n in range(8)] + [
        (8, [1e30, 0.0]),
        (9, [2e30, 1.0]),
    ]
    queries = [(20, [4e6 + 1 / 256, -1.0]), (21, [-1.0, -1.0]), (22, [-1e30, 0.0])]
    result_df = search_top_k(
        frame(VECTORS_SCHEMA, *queries), frame(VECTORS_SCHEMA, *corpus), tile_rows=4
    )
    assert rows_of(result_df) == brute_force_top_k(queries, corpus, 5, True)


def test_empty_input_or_only_self_match_returns_no_rows(frame):
    single_row_df = frame(VECTORS_SCHEMA, (1, [1.0]))
    empty_df = frame(VECTORS_SCHEMA)
    for queries_df, corpus_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert search_top_k(queries_df, corpus_df).collect() == []


def test_threshold_prunes_most_candidates(monkeypatch):
    embeddings = np.random.default_rng(0).normal(0, 0.125, (4000, 64))
    shard = pa.table({"id": np.arange(4000), "vector": embeddings.tolist()})
    (score_lists,) = top_k._score_lists(shard[:100], shard, 256, 2)
    cutoffs = top_k._top_k_from_heads(5, True, score_lists)["score"].to_numpy()[4::5]
    monkeypatch.setattr(top_k, "_resolve", lambda lists, is_seen, *_: is_seen.mean())
    assert (
        top_k._top_k_above_threshold(5, True, score_lists._replace(cutoffs=cutoffs))
        < 0.15
    )
