"""Exact top-k inner product search using a uniform threshold (after Cao and Wang).

The dimensions are split into ``m`` slices. Each slice gives a query a *list* of partial scores,
which sum to a vector's score. A *tile* pairs a batch of queries with a shard of vectors.

1. Lower bound. Each tile reports the full scores of the top vectors in each of its lists. The
   k-th highest across all tiles is the *cutoff*, a lower bound on the true k-th score.
2. Prune. The cutoffs are sent to all tiles with their batch. A vector that reaches a cutoff has
   a partial score of at least ``cutoff / m`` in some list, so only those vectors are candidates.
3. Rank. The candidates' full scores are computed, and those that reach the cutoff are ranked.

A shard holds all lists for its vectors, so partial scores are never shuffled: a tile emits k
scores per query in the first phase, and only the few that reach the cutoff in the last.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tarn.functions.numbers import is_finite
from tarn.llm import arrays
from tarn.llm.batches import get_column_array, named
from tarn.operators.latest import top_per_key
from tarn.plans.workspace import materialize

K, SCALE, LISTS = 5, 256, 2
TILE_ROWS = 2**15

_LEAST, _GREATEST = -(2**63), 2**63 - 1
_SCORES_AT_ONCE, _SMALLEST_SHARD = 2**19, 1024
_FOUND = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_FOUND_DDL = "query_id long, vec_id long, score long"


class _Matrix(NamedTuple):
    """Vectors sorted by id. The components are integers stored as doubles."""

    ids: np.ndarray
    components: np.ndarray
    cutoffs: np.ndarray | None


class _ScoreLists(NamedTuple):
    """Partial scores for a chunk of a tile's queries, as ``entries[list, query, vector]``."""

    query_ids: np.ndarray
    vector_ids: np.ndarray
    entries: np.ndarray
    cutoffs: np.ndarray | None


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = K,
    scale: int = SCALE,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    lists: int = LISTS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a score is the exact inner
    product of those integers, clamped to the 64-bit range. Ties go to the smaller id, and a query
    with fewer than ``k`` candidates returns them all. With ``skip_own_id``, the vector with the
    query's id is excluded.

    A row is dropped if its id or vector is null, or a scaled component is null or not finite.
    Rows are deduplicated by id, keeping the minimum vector. The shorter of two vectors is
    zero-padded, so an empty one scores 0. Other columns are ignored, and empty input on either
    side returns no rows. Task memory must hold a few copies of ``tile_rows`` vectors.
    """
    if k < 1 or lists < 1:
        raise ValueError("A search needs at least one result and one list")
    query_df, vector_df = (
        _prepare_vectors(rows, id_col, vector_col, scale) for rows in (queries, vectors)
    )
    num_vectors = vector_df.count()
    parallelism = vector_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        -(-num_vectors // tile_rows),
        min(parallelism, num_vectors // _SMALLEST_SHARD),
        1,
    )
    num_batches = max(-(-query_df.count() // tile_rows), 1)
    vector_groups = _assign_tiles(vector_df, "shard", num_shards, "batch", num_batches)

    def run_phase(rows: DataFrame, phase: partial) -> DataFrame:
        def search_tile(batch: pa.Table, shard: pa.Table) -> pa.Table:
            results = map(phase, _score_lists(batch, shard, scale, lists))
            return pa.concat_tables([_FOUND.empty_table(), *results])

        tiles = _assign_tiles(rows, "batch", num_batches, "shard", num_shards).cogroup(
            vector_groups
        )
        order = [desc("score"), "vec_id"]
        return top_per_key(
            tiles.applyInArrow(search_tile, _FOUND_DDL), ["query_id"], order, k
        )

    initial_top_k = run_phase(query_df, partial(_top_k_from_heads, k, skip_own_id))
    cutoffs = initial_top_k.where(col("position") == k).select(
        col("query_id").alias("id"), col("score").alias("cutoff")
    )
    queries_with_cutoffs = materialize(
        query_df.join(cutoffs, "id", "left").fillna({"cutoff": _LEAST})
    )
    top_k = run_phase(
        queries_with_cutoffs, partial(_top_k_above_threshold, k, skip_own_id)
    )
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _prepare_vectors(
    rows: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    projected = rows.select(
        named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")
    )
    all_finite = forall("vector", lambda value: is_finite(value.cast("double") * scale))
    valid_df = projected.where(col("id").isNotNull() & all_finite)
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _assign_tiles(
    rows: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition rows into buckets, replicate them across the other axis and group by tile.

    Hashing by id prevents duplicate vectors from causing skew.
    """
    bucketed = rows.withColumn(
        bucket_col, pmod(xxhash64("id"), lit(num_buckets)).cast("int")
    )
    replicated = bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    return replicated.groupBy("batch", "shard")


def _split_by_magnitude(rows: pa.Table, scale: int) -> Iterator[_Matrix]:
    """Yield one matrix per power-of-two length bucket, to limit the padding of short vectors."""
    rows = rows.sort_by("id")
    magnitudes = np.frexp(get_column_array(rows, "vector").value_lengths().to_numpy())[
        1
    ]
    for magnitude in np.unique(magnitudes):
        bucket = rows.filter(magnitudes == magnitude)
        vectors = get_column_array(bucket, "vector")
        lengths = vectors.value_lengths().to_numpy()
        components = np.zeros((len(lengths), lengths.max()))
        components[arrays.expand_counts(lengths)] = vectors.flatten().to_numpy()
        cutoffs = (
            bucket["cutoff"].to_numpy() if "cutoff" in bucket.column_names else None
        )
        yield _Matrix(bucket["id"].to_numpy(), np.floor(components * scale), cutoffs)


def _score_lists(
    batch: pa.Table, shard: pa.Table, scale: int, lists: int
) -> Iterator[_ScoreLists]:
    for queries, vectors in product(
        _split_by_magnitude(batch, scale), _split_by_magnitude(shard, scale)
    ):
        width = min(queries.components.shape[1], vectors.components.shape[1])
        left, right = _to_exact_operands(
            queries.components[:, :width], vectors.components[:, :width]
        )
        slices = list(pairwise(width * i // lists for i in range(lists + 1)))
        chunk_size = max(_SCORES_AT_ONCE // len(right), 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ):
            entries = np.stack([left[chunk, a:b] @ right[:, a:b].T for a, b in slices])
            cutoffs = None if queries.cutoffs is None else queries.cutoffs[chunk]
            yield _ScoreLists(queries.ids[chunk], vectors.ids, entries, cutoffs)


def _to_exact_operands(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep doubles if every sum fits in 53 bits of precision; otherwise convert to Python ints."""
    max_product = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    if max_product * left.shape[1] < 2**53:
        return left, right
    to_integers = np.frompyfunc(int, 1, 1)
    return to_integers(left), to_integers(right)


def _top_k_from_heads(k: int, skip_own_id: bool, lists: _ScoreLists) -> pa.Table:
    """Return the top ``k`` among each list's highest entries, allowing one extra for a self-match."""
    depth = min(k + skip_own_id, len(lists.vector_ids))
    heads = np.argpartition(lists.entries, -depth, axis=2)[:, :, -depth:]
    is_candidate = np.zeros(lists.entries.shape[1:], bool)
    np.put_along_axis(is_candidate, np.hstack(heads), True, axis=1)
    return _resolve(lists, is_candidate, k, skip_own_id)


def _top_k_above_threshold(k: int, skip_own_id: bool, lists: _ScoreLists) -> pa.Table:
    """Return the top ``k`` among vectors with a partial score at or above the uniform threshold."""
    thresholds = (lists.cutoffs // len(lists.entries)).astype(lists.entries.dtype)
    is_candidate = (lists.entries >= thresholds[:, None]).any(axis=0)
    is_candidate[lists.cutoffs == _LEAST] = True
    return _resolve(lists, is_candidate, k, skip_own_id)


def _resolve(
    lists: _ScoreLists, is_candidate: np.ndarray, k: int, skip_own_id: bool
) -> pa.Table:
    """Sum the candidates' partial scores and keep each query's top ``k`` that reach its cutoff."""
    query_idx, vector_idx = np.nonzero(is_candidate)
    scores = (
        lists.entries[:, query_idx, vector_idx]
        .sum(axis=0)
        .clip(_LEAST, _GREATEST)
        .astype(np.int64)
    )
    is_eligible = (lists.query_ids[query_idx] != lists.vector_ids[vector_idx]) | (
        not skip_own_id
    )
    if lists.cutoffs is not None:
        is_eligible &= scores >= lists.cutoffs[query_idx]
    query_idx = query_idx[is_eligible]
    vector_idx = vector_idx[is_eligible]
    scores = scores[is_eligible]
    order = np.lexsort((vector_idx, ~scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        [
            lists.query_ids[query_idx[top_k]],
            lists.vector_ids[vector_idx[top_k]],
            scores[top_k],
        ],
        _FOUND.names,
    )
