"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Count shingles across the corpus and sort each set by ascending frequency. Similar sets must
   share a shingle in their short prefixes, so prefix filtering prunes most documents up front.
2. Deduplicate identical sets. All sets sharing a prefix shingle are assigned to the *cell* of one
   leader among them, so every similar pair appears together in at least one cell.
3. Split cells into tiles of bounded size and run ``AdaptiveJoin`` on them. It emits a component
   label per set rather than pairs.
4. In cells with multiple tiles, compare the sets not connected to the leader against all other
   tiles.

Cells and tiles are assigned on narrow rows. Each set is shuffled to its tiles as compressed text,
which is a third the size of its shingles, and is recomputed there. Shingles are compared by their
64-bit hashes.
"""

import hashlib
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tarn.llm import arrays, blocks
from tarn.llm.adaptive_prefixes import AdaptiveJoin, min_overlap
from tarn.llm.batches import get_column_array, named
from tarn.llm.blocks import BLOCK_BYTES, BlockedCorpus
from tarn.llm.components import merge_component_labels, find_connected_components
from tarn.llm.mail import FAN_OUT
from tarn.plans.sizing import get_shuffle_partitions
from tarn.plans.workspace import checkpoint, materialize
from tarn.session import temporary_settings

SHINGLE_WORDS, THRESHOLD = 5, 0.8
TILE_SHINGLES = 2**19

_SET_OVERHEAD, _SMALLEST_TILE = 64, 2**13
_SHINGLE_SETS_SCHEMA = "id long, node long, n_shingles long, digest binary, prefix array<long>, packed binary"
_LABELS_SCHEMA = "bin int, node long, id long, label long"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its cluster).

    Two documents are linked if their Jaccard similarity is at least ``threshold``. Only ASCII
    letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    Null or blank text has no shingles and is never linked. Rows with the same id form one node,
    and a row with a null id has no component. Empty input returns no rows. Texts are never
    truncated, so a task needs memory for a few tens of times the size of each text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rational_threshold = Fraction(threshold).limit_denominator(10**6)
    corpus = BlockedCorpus(docs, id_col, text_col, (), block_bytes, fan_out)
    sets = _build_prefix_sets(corpus, shingle_words, rational_threshold)
    candidates = sets.where(col("digest").isNotNull())
    # Keep one representative row per set, keyed by node because ids may not be unique.
    distinct_sets = materialize(
        candidates.groupBy("digest")
        .agg(F.min("id"), F.min("node"), first("prefix"), F.max("n_shingles"))
        .toDF("digest", "first", "node", "prefix", "n_shingles")
    )
    duplicate_edges = candidates.select("digest", "id").join(
        distinct_sets.select("digest", "first"), "digest"
    )
    texts = candidates.select("node", "id", "packed")
    connect_bins = partial(_connect_bins, texts, shingle_words, rational_threshold)
    labels = _connect_cells(_assign_cells(distinct_sets), connect_bins, tile_shingles)
    components = find_connected_components(
        duplicate_edges.select("id", "first").union(labels.select("id", "label"))
    )
    return sets.join(components.toDF("id", "component"), "id", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the lowest-id document of each cluster, deduplicating rows with the same id and text."""
    clusters = cluster_near_duplicates(docs, shingle_words, threshold, id_col, text_col)
    ids_to_drop = clusters.where(named(id_col) != col("component_id")).select(
        named(id_col)
    )
    deduplicated = docs.join(ids_to_drop, id_col, "anti")
    repeated_ids = (
        clusters.groupBy(named(id_col))
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
    )
    return (
        deduplicated
        if repeated_ids.isEmpty()
        else deduplicated.dropDuplicates([id_col, text_col])
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    is_upper = data - np.uint8(ord("A")) < 26
    words = arrays.split_words(data + is_upper * np.uint8(32), offsets)
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    # Pad short texts to one full window, which keeps them distinct from any longer word sequence.
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    text_idx, starts = arrays.window_starts(
        arrays.lengths_to_offsets(word_counts + padding), width
    )
    shingles = arrays.rolling_hashes(hashes, width)[starts]
    for start, end in pairwise(arrays.run_length_encode(text_idx)[1].tolist()):
        shingles[start:end].sort()
    is_first = arrays.changes(shingles) | arrays.changes(text_idx)
    return shingles[is_first], np.searchsorted(
        text_idx[is_first], np.arange(len(texts) + 1)
    )


def _build_prefix_sets(
    corpus: BlockedCorpus, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's set size and, for match candidates, its text and shared prefix shingles."""
    num_blocks = corpus.count

    def compute_prefixes(docs: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        texts = get_column_array(docs, "text")
        compress = zstandard.ZstdCompressor(level=1).compress
        shingles, offsets = compute_shingle_sets(texts, width)
        doc_freqs = blocks.totals(shingles, shingle_counts, num_blocks)
        sizes = np.diff(offsets)
        singleton_counts = arrays.segment_sums(doc_freqs == 1, offsets)
        prefix_lengths = sizes - min_overlap(sizes, threshold) + 1
        is_candidate = (
            (sizes > 0)
            & (singleton_counts < prefix_lengths)
            & docs["id"].is_valid().to_numpy()
        )
        digests, prefixes, compressed_texts = ([None] * len(sizes) for _ in range(3))
        for row in np.flatnonzero(is_candidate):
            row_slice = slice(offsets[row], offsets[row + 1])
            sorted_shingles = shingles[row_slice][
                np.argsort(doc_freqs[row_slice], kind="stable")
            ]
            digests[row] = hashlib.blake2b(sorted_shingles, digest_size=16).digest()
            prefixes[row] = sorted_shingles[
                singleton_counts[row] : prefix_lengths[row]
            ].view(np.int64)
            compressed_texts[row] = compress(texts[row].as_py())
        return pa.table(
            {
                "id": docs["id"],
                "node": blocks.get_global_row_ids(docs),
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "packed": pa.array(compressed_texts, pa.binary()),
            }
        )

    shingle_counts = corpus.tally(
        lambda docs: compute_shingle_sets(get_column_array(docs, "text"), width)[0]
    )
    sets = corpus.on_receipt(shingle_counts, compute_prefixes, _SHINGLE_SETS_SCHEMA)
    # Clean up the upstream shuffles: they are the job's largest and unused after the checkpoint.
    with temporary_settings(sets.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(sets)


def _assign_cells(distinct_sets: DataFrame) -> DataFrame:
    """Assign sets to cells, returning ``leader``, ``node`` and ``weight``.

    The set with the longest prefix is chosen as leader because it covers the most posting lists.
    """
    weight = (col("n_shingles") + _SET_OVERHEAD).alias("weight")
    postings = distinct_sets.select(
        "node", weight, size("prefix").alias("reach"), explode("prefix").alias("token")
    )
    leaders = (
        postings.groupBy("token")
        .agg(
            F.max(struct("reach", "node"))["node"].alias("leader"),
            count("*").alias("sets"),
        )
        .where(col("sets") > 1)
    )
    members = postings.join(materialize(leaders), "token").select(
        "leader", "node", "weight"
    )
    return materialize(members.distinct())


def _connect_cells(
    members: DataFrame, connect_bins: Callable[[DataFrame], DataFrame], max_weight: int
) -> DataFrame:
    """Return ``id``-``label`` edges with the same connectivity as the similar pairs in cells."""

    def count_partitions(cells: DataFrame, count_col: str) -> DataFrame:
        num_partitions = ceil(F.sum("weight") / max_weight).alias(count_col)
        return materialize(cells.groupBy("leader").agg(num_partitions))

    def hash_partition(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def all_partitions(count_col: str) -> Column:
        return sequence(lit(0).cast("long"), col(count_col) - 1)

    # Even a tile within the limit could hold most of the work and become a straggler task.
    avg_partition_weight = _total_weight(members) // get_shuffle_partitions(
        members.sparkSession
    )
    max_weight = min(max_weight, max(avg_partition_weight, _SMALLEST_TILE))
    members_with_counts = members.join(count_partitions(members, "parts"), "leader")
    is_leader = col("node") == col("leader")
    tile = explode(
        when(is_leader, all_partitions("parts")).otherwise(
            array(hash_partition("parts"))
        )
    )
    placed = _assign_bins(members_with_counts.withColumn("tile", tile), max_weight)
    labels = connect_bins(placed.withColumn("seed", col("node")))
    if placed.where(col("parts") > 1).isEmpty():
        return labels

    split_cells = placed.where(col("parts") > 1).join(labels, ["bin", "node"])
    leader_labels = split_cells.where(is_leader).select(
        "leader", "tile", col("label").alias("leading")
    )
    has_leader_label = col("label") == col("leading")
    split_cells = split_cells.where(~is_leader).join(leader_labels, ["leader", "tile"])
    split_cells = materialize(
        split_cells.withColumn(
            "seed", when(has_leader_label, col("leader")).otherwise(col("node"))
        )
    )
    is_unresolved = col("seed") == col("node")
    pending_cells = split_cells.join(
        count_partitions(split_cells.where(is_unresolved), "rests"), "leader"
    )
    queries = pending_cells.where(is_unresolved).withColumns(
        {"i": hash_partition("rests"), "j": explode(all_partitions("parts"))}
    )
    candidates = pending_cells.withColumns(
        {"i": explode(all_partitions("rests")), "j": hash_partition("parts")}
    )
    cross_tiles = _assign_bins(
        queries.union(candidates).withColumn("tile", xxhash64("i", "j")), max_weight
    )
    return labels.union(connect_bins(cross_tiles))


def _assign_bins(tiles: DataFrame, max_weight: int) -> DataFrame:
    """Hash tiles into bins that are each joined as one batch, as most tiles hold only two sets."""
    tiles = materialize(tiles)
    num_bins = max(
        get_shuffle_partitions(tiles.sparkSession),
        2 * _total_weight(tiles) // max_weight,
    )
    return tiles.withColumn(
        "bin", pmod(xxhash64("leader", "tile"), lit(num_bins)).cast("int")
    )


def _total_weight(members: DataFrame) -> int:
    return members.agg(F.sum("weight")).first()[0] or 0


def _connect_bins(
    texts: DataFrame, width: int, threshold: Fraction, placed: DataFrame
) -> DataFrame:
    def label_bin(rows: pa.Table) -> pa.Table:
        return _label_components(rows, width, threshold)

    rows = placed.select("bin", "node", "seed").join(texts, "node")
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows.groupBy("bin").applyInArrow(label_bin, _LABELS_SCHEMA))


def _label_components(rows: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Label each set in a bin with its minimum reachable id. Sets sharing a seed start merged."""
    rows = rows.sort_by([("id", "ascending"), ("node", "ascending")])
    is_first = arrays.changes(rows["node"].to_numpy())
    set_idx = np.cumsum(is_first) - 1
    sets = rows.filter(is_first)
    labels = np.arange(sets.num_rows)
    _, first_row_idx, seed_idx = np.unique(
        rows["seed"].to_numpy(), return_index=True, return_inverse=True
    )
    merge_component_labels(labels, set_idx, set_idx[first_row_idx[seed_idx]])
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(list(map(decompress, sets["packed"].to_pylist())), pa.binary())
    AdaptiveJoin(
        *_rank_shingles_by_frequency(*compute_shingle_sets(texts, width)), threshold
    ).connect(labels)
    return sets.select(["bin", "node", "id"]).append_column(
        "label", sets["id"].take(labels)
    )


def _rank_shingles_by_frequency(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each set as sorted bin-local frequency ranks. Any shared order gives exact results."""
    _, inverse, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    ranks = np.empty_like(doc_freqs)
    ranks[np.argsort(doc_freqs, kind="stable")] = np.arange(len(doc_freqs))
    return (
        np.sort(arrays.offsets_to_parent_indices(offsets) << 32 | ranks[inverse])
        & 0xFFFFFFFF,
        offsets,
    )
