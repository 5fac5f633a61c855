"""Test shingle- and embedding-based near-duplicate clustering against all-pairs comparison."""

import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarn.llm import embedding_dedup
from tarn.llm.adaptive_prefixes import AdaptiveJoin
from tarn.llm.arrays import lengths_to_offsets
from tarn.llm.components import find_connected_components
from tarn.llm.embedding_dedup import link_embeddings
from tarn.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tarn.llm.quantizer import Quantizer, find_nearest_centroids, sample_size
from tests.helpers import sort_rows, rows_of
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_skewed_corpus,
    make_corpus_with_duplicates,
    least_reachable,
    split_words,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple(split_words((text or "").translate(ASCII_LOWERCASE_TABLE)))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def random_unit_vectors(seed: int, count: int, dim: int = 64) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosines: np.ndarray, seed: int) -> np.ndarray:
    orthogonal = random_unit_vectors(seed, *vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    normalized = vectors.astype(np.float32).astype(float)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(normalized), dtype=bool)


@pytest.mark.parametrize(
    "width, threshold, layout",
    [
        (3, "0.9", {}),
        (3, "0.9", {"block_bytes": 9000, "tile_shingles": 900}),
        (3, "0.9", {"block_bytes": 4000, "fan_out": 3}),
        (5, "0.8", {}),
    ],
)
def test_clusters_match_all_pairs_comparison(
    frame, as_at_scale, width, threshold, layout
):
    rows = make_corpus_with_duplicates() + [
        (1000, "Two words"),
        (1001, "two\tWORDS"),
        (1002, "two"),
    ]
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    sets_with_id = [row for row in shingle_sets if row[0] is not None]
    pairs = combinations(sets_with_id, 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if is_similar(x, y, Fraction(threshold))
    ]
    component_ids = least_reachable(dict(sets_with_id), edges)
    result_df = cluster_near_duplicates(
        frame(DOCS_SCHEMA, *rows), width, float(threshold), **layout
    )
    assert len(edges) > 100
    assert rows_of(result_df) == sort_rows(
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


def test_clusters_all_duplicates_in_skewed_corpus(frame):
    rows = make_skewed_corpus()
    result_df = cluster_near_duplicates(frame(DOCS_SCHEMA, *rows), block_bytes=9000)
    expected = [(doc_id, 1 if doc_id in (5, 9) else doc_id) for doc_id, _ in rows]
    assert rows_of(result_df, "doc_id", "component_id") == sort_rows(expected)


def test_clusters_chain_of_pairs_at_threshold_across_tiles(frame):
    def make_text(start: int, size: int) -> str:
        return " ".join(f"w{i}" for i in range(start, start + size))

    chain = [(100 - step, make_text(step, 19)) for step in range(25)]
    result_df = cluster_near_duplicates(
        frame(DOCS_SCHEMA, *chain, (7, make_text(26, 19))), 1, 0.9, tile_shingles=90
    )
    assert rows_of(result_df, "doc_id", "component_id") == [(7, 7)] + [
        (n, 76) for n in range(76, 101)
    ]


def test_keeps_one_document_per_cluster(frame):
    text = "one two three four five six"
    docs_df = frame(
        DOCS_SCHEMA,
        (2, text),
        (1, text),
        (1, text),
        (3, None),
        (4, None),
        (None, "other"),
    )
    assert rows_of(drop_near_duplicates(docs_df)) == [
        (None, "other"),
        (1, text),
        (3, None),
        (4, None),
    ]


@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=14),
    st.sampled_from(["1/3", "3/5", "9/10", "1"]),
)
def test_adaptive_prefix_join_has_no_false_negatives(sets, threshold):
    tokens = np.array([token for token_set in sets for token in sorted(token_set)])
    labels = np.arange(len(sets))
    pairs = combinations(range(len(sets)), 2)
    AdaptiveJoin(
        tokens, lengths_to_offsets(list(map(len, sets))), Fraction(threshold)
    ).connect(labels)
    edges = [
        (a, b) for a, b in pairs if is_similar(sets[a], sets[b], Fraction(threshold))
    ]
    assert dict(enumerate(labels)) == least_reachable(range(len(sets)), edges)


def test_uses_longer_prefixes_when_they_reduce_candidates():
    rng = np.random.default_rng(0)
    sets = np.sort([rng.choice(3000, 100, replace=False) for _ in range(300)])
    join = AdaptiveJoin(sets.ravel(), np.arange(301) * 100, Fraction(9, 10))
    n_adaptive_candidates = sum(len(join.candidates(probe)) for probe in range(300))
    assert join.matches.min() > 1
    join.matches[:] = 1
    assert n_adaptive_candidates * 20 < sum(
        len(join.candidates(probe)) for probe in range(300)
    )


def test_connected_components_of_long_chain_and_star(frame):
    nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(nodes, nodes[1:]),
        *((500, leaf) for leaf in range(400, 420)),
        (9, 9),
        (None, 7),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 400) for n in [*range(401, 420), 500]
    ]
    assert (
        rows_of(find_connected_components(frame("a long, b long", *edges))) == expected
    )


def test_high_recall_at_threshold_without_false_positives(frame, as_at_scale):
    base = random_unit_vectors(0, 2500)
    vectors = np.vstack(
        [base, rotate_vectors(base, np.linspace(0.89, 0.92, len(base)), 1)]
    )
    result_df = link_embeddings(
        frame(VECTORS_SCHEMA, *enumerate(vectors.tolist())), tile_rows=1500
    )
    _, n_links, component_ids, is_kept = map(np.array, zip(*rows_of(result_df)))
    adjacency = exact_adjacency_matrix(vectors)
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.97 * adjacency.sum()
    assert adjacency[np.flatnonzero(~is_kept), component_ids[~is_kept]].all()


def test_recall_holds_for_vectors_outside_small_training_sample(frame):
    base = random_unit_vectors(6, 3000, 16)
    vectors = np.vstack([base, rotate_vectors(base, np.full(len(base), 0.9005), 7)])
    result_df = link_embeddings(
        frame(VECTORS_SCHEMA, *enumerate(vectors.tolist())), sample_rows=600
    )
    assert (
        sum(row[1] for row in rows_of(result_df))
        >= 0.985 * exact_adjacency_matrix(vectors).sum()
    )


@pytest.mark.parametrize("total", [50_000, 640_000])
def test_held_out_recall_holds_as_list_count_scales_with_table_size(total):
    num_lists = embedding_dedup._choose_num_lists(total)
    quantizer = Quantizer.fit(
        random_unit_vectors(8, sample_size(num_lists)), num_lists, 0.9, 0.99
    )
    base = random_unit_vectors(9, 5000)
    pairs = base, rotate_vectors(base, np.full(len(base), 0.9005), 10)
    left, right = (
        find_nearest_centroids(side, quantizer.centres, quantizer.probes)
        for side in pairs
    )
    assert len(quantizer.centres) == total // 256
    assert ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).mean() >= 0.99


def test_links_high_dimensional_vectors_without_padding_other_vectors(frame):
    high_dim_vector = random_unit_vectors(11, 1, 100_000)
    rows = [
        *random_unit_vectors(12, 2000).tolist(),
        *high_dim_vector.tolist(),
        [1.0] * 300,
        [2.0] * 300,
    ]
    actual = rows_of(link_embeddings(frame(VECTORS_SCHEMA, *enumerate(rows))))
    assert actual[-3:] == [
        (2000, 0, 2000, True),
        (2001, 1, 2001, True),
        (2002, 1, 2001, False),
    ]


def test_dense_cluster_link_counts_are_exact_across_tiles(frame):
    cluster = rotate_vectors(
        np.repeat(random_unit_vectors(2, 1), 300, axis=0), np.linspace(0.94, 1, 300), 3
    )
    vectors = np.vstack(
        [random_unit_vectors(4, 200), cluster, cluster[:20], cluster[:5]]
    )
    adjacency = exact_adjacency_matrix(vectors)
    component_ids = least_reachable(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = link_embeddings(
        frame(VECTORS_SCHEMA, *enumerate(vectors.tolist())), recall=1, tile_rows=100
    )
    assert rows_of(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in sorted(component_ids)
    ]


def test_invalid_vectors_have_no_links(frame):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid = [
        (20, [1e30, 0.0]),
        (21, [1e-30, 1e-31]),
        (21, [1e-30, 1e-31]),
        (22, [1.0, 0.0, 0.0]),
    ]
    result_df = link_embeddings(
        frame(VECTORS_SCHEMA, *enumerate(invalid), *valid, (None, [1.0, 0.0]))
    )
    assert rows_of(result_df) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid))],
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 0, 22, True),
    ]


def test_estimated_distance_error_is_bounded_by_quantization_error():
    vectors = random_unit_vectors(5, 1000, 30)
    quantizer = Quantizer.fit(vectors, 8, 0.9, 0.99)
    probed_lists, codes, errors = quantizer.encode(vectors)
    in_first_list = probed_lists[:, 0] == 0
    estimated = np.sqrt(
        quantizer.squared_distances(vectors, 0, codes[in_first_list]).clip(0)
    )
    exact = np.linalg.norm(vectors[in_first_list, None] - vectors, axis=2)
    assert (np.abs(estimated - exact) <= errors[in_first_list, None] + 1e-3).all()
    assert errors.mean() < 0.35
