"""Find near-duplicate embeddings by cosine similarity using an IVF-PQ index.

Every distinct vector is both indexed and used as a query. The inverted lists are concatenated and
split into shards, which spreads out skewed lists and packs small ones together. Each shard's
queries are hash-partitioned into lanes, and each (shard, lane) pair forms a tile. Within a tile,
distances are estimated from product quantization (PQ) lookup tables. The estimation error is
bounded by the code's quantization error, so this filter has no false negatives, and the remaining
candidates are verified by exact cosine similarity. Only list probing is approximate. Tiles emit
link counts and component labels rather than pairs.
"""

from collections.abc import Callable
from functools import partial, reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    log2,
    md5,
    pmod,
    size,
    unhex,
    when,
    xxhash64,
)

from tarn.llm import arrays
from tarn.llm.batches import get_column_array, map_column, named, broadcast_per_worker
from tarn.llm.blocks import flatten_list_column
from tarn.llm.components import merge_component_labels, find_connected_components
from tarn.llm.quantizer import Quantizer, find_nearest_centroids, sample_size
from tarn.plans.workspace import materialize

THRESHOLD, RECALL = 0.9, 0.99
SAMPLE_ROWS, TILE_ROWS = 2**18, 8192

_LIST_ROWS = 256
_LISTS_PER_ROOT = 4
_QUERIES_AT_ONCE = 512
# Sample and tile row limits are scaled down for vectors with more dimensions than these.
_SAMPLE_WIDTH, _TILE_WIDTH = 128, 1024
_ROUNDING_TOLERANCE = 1e-4
_MATCH_SCHEMA = "digest binary, first long, links long, label long"
_ENCODED_SCHEMA = (
    "probed array<int>, code binary, error float, homes array<long>, visits array<long>"
)


class _IvfIndex(NamedTuple):
    """IVF layout. List ``i`` spans ``bounds[i]:bounds[i + 1]``; ``lanes`` is a count per shard."""

    quantizer: Quantizer
    bounds: np.ndarray
    lanes: np.ndarray
    tile_rows: int


def link_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (minimum reachable id) and ``kept``.

    Two vectors are linked if their cosine similarity is at least ``threshold``. The quantizer is
    fitted on at most ``sample_rows`` vectors and probes enough lists to reach the target ``recall``
    for pairs exactly at the threshold. Identical vectors are always linked.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked, nor are vectors of different dimensions. Rows with the same id form one node. A row
    with a null id has no links and is kept. Empty input returns no rows.

    Vectors are bucketed by dimension in powers of two and each bucket is indexed separately, so a
    high-dimensional outlier does not inflate memory use for the rest. Samples and tiles hold fewer
    rows at high dimensions.
    """
    row_id = named(id_col).cast("long")
    vector = named(vector_col)
    is_valid = row_id.isNotNull() & _is_finite_nonzero(vector)
    rows = vectors.select(row_id.alias("id"), when(is_valid, vector).alias("vector"))
    rows = rows.withColumn("digest", unhex(md5(col("vector").cast("string"))))
    distinct_vectors = materialize(
        rows.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("first"), count("*").alias("copies"), first("vector"))
        .toDF("digest", "first", "copies", "vector")
    )
    matches = _search_by_dimension(
        distinct_vectors, threshold, recall, sample_rows, tile_rows
    )
    degrees = materialize(
        distinct_vectors.select("digest", "first", (col("copies") - 1).alias("links"))
        .union(matches.select("digest", "first", "links"))
        .groupBy("digest", "first")
        .agg(F.sum("links").alias("n_links"))
    )
    # Use the id as the join key for invalid vectors, so null digests don't skew a single task.
    join_key = coalesce("digest", col("id").cast("string").cast("binary"))
    linked = materialize(
        rows.select("id", join_key.alias("digest")).join(degrees, "digest", "left")
    )
    components = find_connected_components(
        linked.select("id", "first").union(matches.select("first", "label"))
    )
    return linked.join(components, col("id") == col("node"), "left").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _search_by_dimension(
    distinct_vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Return the ``links`` count and ``label`` (minimum reachable id) per tile and vector."""
    spark = distinct_vectors.sparkSession
    dim_bucket = ceil(log2(size("vector")))
    matches = []
    # Safe to collect: there are at most 32 dimension buckets.
    bucket_stats = distinct_vectors.groupBy(dim_bucket).agg(
        count("*").alias("total"), F.max(size("vector"))
    )
    for bucket, num_vectors, dim in bucket_stats.where(col("total") > 1).collect():
        bucket_vectors = distinct_vectors.where(dim_bucket == bucket)
        num_samples = min(
            sample_size(_choose_num_lists(num_vectors)),
            _narrowed(sample_rows, _SAMPLE_WIDTH, dim),
        )
        is_sampled = pmod(xxhash64("digest"), lit(num_vectors)) < num_samples
        sample = (
            bucket_vectors.where(is_sampled)
            .orderBy("digest")
            .limit(num_samples)
            .select("vector")
        )
        unit_vectors = _to_unit_vectors(
            get_column_array(sample.toArrow(), "vector"), dim
        )
        parts = _fit_index(
            unit_vectors,
            num_vectors,
            threshold,
            recall,
            _narrowed(tile_rows, _TILE_WIDTH, dim),
        )
        matches.append(
            _search(
                bucket_vectors,
                broadcast_per_worker(spark, parts, _deserialize_index),
                threshold,
            )
        )
    return (
        reduce(DataFrame.union, matches)
        if matches
        else spark.createDataFrame([], _MATCH_SCHEMA)
    )


def _choose_num_lists(num_vectors: int) -> int:
    """Scale the list count as sqrt(n) for large inputs, balancing list selection and scan cost."""
    return min(num_vectors // _LIST_ROWS, _LISTS_PER_ROOT * isqrt(num_vectors))


def _narrowed(max_rows: int, reference_dim: int, dim: int) -> int:
    return min(max_rows, max(max_rows * reference_dim // dim, 32))


def _search(
    distinct_vectors: DataFrame, index: Callable[[], _IvfIndex], threshold: float
) -> DataFrame:
    encoded = materialize(
        map_column(
            distinct_vectors, col("vector"), partial(_encode, index), _ENCODED_SCHEMA
        )
    )
    common_cols = ["digest", "first", "copies", "vector", "probed"]
    members = encoded.select(
        explode("homes").alias("home"), *common_cols, "code", "error"
    )
    queries = encoded.select(explode("visits").alias("visit"), *common_cols).toDF(
        "visit", *common_cols
    )
    tiles = members.groupBy("home").cogroup(queries.groupBy("visit"))
    return materialize(
        tiles.applyInArrow(partial(_link_tile, index, threshold), _MATCH_SCHEMA)
    )


def _fit_index(
    sample: np.ndarray,
    num_vectors: int,
    threshold: float,
    recall: float,
    tile_rows: int,
) -> tuple:
    """Return ``_IvfIndex`` fields as plain values, estimating list sizes from the sample."""
    quantizer = Quantizer.fit(sample, _choose_num_lists(num_vectors), threshold, recall)
    num_lists = len(quantizer.centres)
    probed = find_nearest_centroids(sample, quantizer.centres, quantizer.probes)
    scale = num_vectors / len(sample)
    list_sizes = np.ceil(np.bincount(probed[:, 0], minlength=num_lists) * scale).astype(
        np.int64
    )
    bounds = arrays.lengths_to_offsets(np.maximum(list_sizes, 1))
    _, shards = _get_probed_shards(probed, bounds, tile_rows)
    queries_per_shard = (
        np.bincount(shards, minlength=-(-bounds[-1] // tile_rows)) * scale
    )
    return (
        tuple(quantizer),
        bounds,
        (queries_per_shard // tile_rows + 1).astype(np.int64),
        tile_rows,
    )


def _deserialize_index(parts: tuple) -> _IvfIndex:
    return _IvfIndex(Quantizer(*parts[0]), *parts[1:])


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[arrays.expand_counts(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    # Rescale first so that squaring very large or small elements doesn't overflow or underflow.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _get_probed_shards(
    probed: np.ndarray, bounds: np.ndarray, tile_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (query, shard) pairs where the shard overlaps a list the query probes."""
    first_shard = bounds[probed.ravel()] // tile_rows
    last_shard = (bounds[probed.ravel() + 1] - 1) // tile_rows
    probe_idx, shard_offset = arrays.expand_counts(last_shard - first_shard + 1)
    pairs = np.unique(
        probe_idx // probed.shape[1] << 32 | first_shard[probe_idx] + shard_offset
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _encode(index: Callable[[], _IvfIndex], vectors: pa.ListArray) -> list:
    quantizer, bounds, lanes, tile_rows = index()
    unit_vectors = _to_unit_vectors(vectors, quantizer.centres.shape[1])
    probed, codes, errors = quantizer.encode(unit_vectors)
    hashes = arrays.mix64(
        arrays.mix64(unit_vectors.view(np.uint64)).sum(axis=1)
    ).astype(np.uint32)
    shard = (bounds[probed[:, 0]] + hashes % np.diff(bounds)[probed[:, 0]]) // tile_rows
    member_idx, lane = arrays.expand_counts(lanes[shard])
    query_idx, probed_shards = _get_probed_shards(probed, bounds, tile_rows)
    query_tiles = probed_shards << 32 | hashes[query_idx] % lanes[probed_shards]
    row_idx = np.arange(len(unit_vectors) + 1)
    return [
        arrays.to_list_array(probed.ravel(), row_idx * probed.shape[1]),
        arrays.to_binary_array(codes.ravel(), row_idx * codes.shape[1]),
        errors,
        arrays.to_list_array(
            shard[member_idx] << 32 | lane, np.searchsorted(member_idx, row_idx)
        ),
        arrays.to_list_array(query_tiles, np.searchsorted(query_idx, row_idx)),
    ]


def _link_tile(
    index: Callable[[], _IvfIndex],
    threshold: float,
    members: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    quantizer = index().quantizer
    common_cols = ["digest", "first", "copies", "vector", "probed"]
    nodes = pa.concat_tables([members.select(common_cols), queries.select(common_cols)])
    vectors = get_column_array(nodes, "vector")
    copies = nodes["copies"].to_numpy()
    unit_vectors = _to_unit_vectors(vectors, quantizer.centres.shape[1])
    dims = vectors.value_lengths().to_numpy()
    probed = flatten_list_column(nodes, "probed").reshape(-1, quantizer.probes)
    rank = pc.rank(nodes["digest"], tiebreaker="dense").to_numpy().astype(np.int64)
    codes = arrays.flatten_bytes(get_column_array(members, "code"))[0].reshape(
        -1, len(quantizer.codebooks)
    )
    max_sq_dist = (
        np.sqrt(2 - 2 * threshold) + members["error"].to_numpy()
    ) ** 2 + _ROUNDING_TOLERANCE
    link_counts = np.zeros(len(rank), np.int64)
    labels = np.arange(len(rank) + 1)

    def link_batch(member_idx: np.ndarray, query_idx: np.ndarray, list_id: int) -> None:
        is_match = (
            quantizer.squared_distances(
                unit_vectors[query_idx], list_id, codes[member_idx]
            )
            <= max_sq_dist[member_idx, None]
        )
        is_match &= rank[member_idx, None] != rank[query_idx]
        row_mask = is_match.any(axis=1)
        col_mask = is_match.any(axis=0)
        member_idx = member_idx[row_mask]
        query_idx = query_idx[col_mask]
        is_match = is_match[row_mask][:, col_mask]
        is_match &= unit_vectors[member_idx] @ unit_vectors[query_idx].T >= threshold
        is_match &= dims[member_idx, None] == dims[query_idx]
        # If both vectors probe each other's list, the pair is found twice, so count it only once.
        query_lists, inverse = np.unique(probed[query_idx, 0], return_inverse=True)
        is_mutual = (probed[member_idx][:, :, None] == query_lists).any(axis=1)[
            :, inverse
        ]
        left, right = np.nonzero(
            is_match & ~(is_mutual & (rank[member_idx, None] < rank[query_idx]))
        )
        left, right = member_idx[left], query_idx[right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        merge_component_labels(labels, rank[left], rank[right])

    member_lists = probed[: members.num_rows, 0]
    for list_id in np.unique(member_lists):
        query_idx = members.num_rows + np.flatnonzero(
            (probed[members.num_rows :] == list_id).any(axis=1)
        )
        for start in range(0, len(query_idx), _QUERIES_AT_ONCE):
            link_batch(
                np.flatnonzero(member_lists == list_id),
                query_idx[start : start + _QUERIES_AT_ONCE],
                list_id,
            )
    min_ids = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, labels[rank], nodes["first"].to_numpy())
    output_cols = {
        "digest": nodes["digest"],
        "first": nodes["first"],
        "links": link_counts,
    }
    return pa.table({**output_cols, "label": min_ids[labels[rank]]}).filter(
        link_counts > 0
    )
