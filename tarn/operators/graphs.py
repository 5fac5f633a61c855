"""Longest-path and shortest-path searches over graphs stored as tables, with no depth limit.

Both are iterative, and each iteration writes only incremental updates.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tarn.operators.joins import lookup_join
from tarn.operators.ordered import BLOCK, split_into_blocks
from tarn.plans.sizing import choose_num_partitions
from tarn.plans.workspace import ChangelogTable, ScratchTable, materialize

BLOCK_ROWS = 2**16
_NODE_KEYS = ["graph", "node"]
_PASSES_PER_DOUBLING = 3
_SHORTCUTS_PER_NODE = 2**12
_SHORTCUTS_PER_STEP = 16


def compute_longest_paths(nodes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute the longest path to each node, by node count (``depth``) and weight (``length``).

    ``nodes`` has a string ``graph`` and integer ``node``, ``weight`` and ``parents``. A parent
    is ignored unless it is a node of the same graph with a smaller ID.

    Graphs are hash-partitioned across all tasks, and large ones are split into sorted blocks.
    Each block is solved locally, and recomputed only if another block improves one of its paths.
    """
    num_partitions = choose_num_partitions(nodes)
    zero = lit(0).cast("long")
    bucket = pmod(xxhash64("graph"), lit(num_partitions))
    blocks = split_into_blocks(
        nodes.select(*_NODE_KEYS, "weight", "parents"),
        [bucket, *_NODE_KEYS],
        block_rows,
    )
    initial_state = {"depth": zero, "length": zero, "outside": col("parents")}
    blocks = blocks.withColumns(
        {BLOCK: col(BLOCK) * num_partitions + bucket, **initial_state}
    )
    path_log = ChangelogTable(_extend_in_blocks(blocks, num_partitions))
    local_paths = path_log.newest
    parent = explode("outside").alias("node")
    cross_block_edges = local_paths.select(
        "graph", col("node").alias("child"), BLOCK, parent
    )
    if cross_block_edges.isEmpty():
        return local_paths.select(*_NODE_KEYS, "weight", "depth", "length")
    candidates_table = ScratchTable()
    stale_blocks_table = ScratchTable()
    while True:
        candidates = (
            lookup_join(
                cross_block_edges,
                path_log.newest.select(*_NODE_KEYS, "depth", "length"),
                _NODE_KEYS,
            )
            .groupBy("graph", col("child").alias("node"), BLOCK)
            .agg(
                F.max("depth").alias("parent_depth"),
                F.max("length").alias("parent_length"),
            )
        )
        candidates = candidates_table.write(candidates)
        current = _merge_node_versions(
            path_log.read().join(candidates.select(BLOCK).distinct(), BLOCK, "semi")
        )
        depth = greatest("depth", col("parent_depth") + 1)
        length = greatest("length", col("parent_length") + col("weight"))
        joined = current.join(candidates.drop(BLOCK), _NODE_KEYS, "left")
        is_improved = (depth > col("depth")) | (length > col("length"))
        stale_blocks = stale_blocks_table.write(
            joined.where(is_improved).select(BLOCK).distinct()
        )
        if stale_blocks.isEmpty():
            return _merge_node_versions(path_log.read()).select(
                *_NODE_KEYS, "weight", "depth", "length"
            )
        updated = joined.withColumns({"depth": depth, "length": length}).join(
            stale_blocks, BLOCK, "semi"
        )
        path_log.add(
            _extend_in_blocks(updated.select(*local_paths.columns), num_partitions)
        )


def find_nearest_sources(edges: DataFrame) -> DataFrame:
    """Find each node's nearest source, given distinct string ``edges`` (``tail``, ``head``).

    A source is a node with no incoming edges. Returns ``node``, ``inputs`` (in-degree), ``hops``
    and ``source``, breaking ties by smallest source. The last two are null for unreachable nodes.

    Each iteration relaxes the outgoing edges of the nodes updated in the previous iteration.
    """
    edges = materialize(edges.select("tail", "head"))
    endpoints = posexplode(array("tail", "head")).alias("is_head", "node")
    in_degrees = materialize(
        edges.select(endpoints).groupBy("node").agg(F.sum("is_head").alias("inputs"))
    )
    edges_by_iteration = _iter_edges_with_shortcuts(_compress_chains(edges, in_degrees))
    initial_path = struct(
        lit(0).cast("long").alias("hops"), col("node").alias("source")
    )
    path_log = ChangelogTable(
        in_degrees.where(col("inputs") == 0).select("node", initial_path.alias("way"))
    )
    extended_path = struct(
        (col("way.hops") + col("hops")).alias("hops"), col("way.source")
    )
    while not path_log.newest.isEmpty():
        out_edges = next(edges_by_iteration).withColumnRenamed("tail", "node")
        candidates = (
            out_edges.join(path_log.newest, "node")
            .select("head", extended_path)
            .toDF("node", "offer")
        )
        current = path_log.read().join(candidates.select("node"), "node", "semi")
        path_log.add(
            candidates.unionByName(current, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("offer").alias("offer"), F.min("way").alias("way"))
            .where(col("way").isNull() | (col("offer") < col("way")))
            .select("node", col("offer").alias("way"))
        )
    shortest_paths = path_log.read().groupBy("node").agg(F.min("way").alias("way"))
    return in_degrees.join(shortest_paths, "node", "left").select(
        "node", "inputs", "way.*"
    )


def _compress_chains(edges: DataFrame, in_degrees: DataFrame) -> DataFrame:
    """Return edges with ``hops``, linking each node of in-degree 1 to the start of its chain.

    Pointer jumping doubles the distance in each iteration, so a million-node chain takes twenty.
    On a cycle that no source reaches, jumping stops once the distance exceeds the graph size.
    """
    chain_nodes = in_degrees.where(col("inputs") == 1).select(col("node").alias("head"))
    weighted_edges = edges.withColumn("hops", lit(1).cast("long"))
    jumps = ChangelogTable(
        weighted_edges.join(chain_nodes, "head", "semi").select("tail", "head", "hops")
    )

    def get_longest_jumps(df: DataFrame) -> DataFrame:
        farthest_tail = max_by("tail", "hops").alias("tail")
        return df.groupBy("head").agg(farthest_tail, F.max("hops").alias("hops"))

    for _ in range(jumps.newest.count().bit_length()):
        upstream_jumps = get_longest_jumps(jumps.read()).toDF("tail", "start", "before")
        hops = col("before") + col("hops")
        extended_jumps = jumps.newest.join(upstream_jumps, "tail").select(
            "start", "head", hops
        )
        if jumps.add(extended_jumps.toDF("tail", "head", "hops")).isEmpty():
            break
    return materialize(
        weighted_edges.join(chain_nodes, "head", "anti").unionByName(
            get_longest_jumps(jumps.read())
        )
    )


def _iter_edges_with_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the edges for each iteration, periodically adding shortcuts that double its reach.

    A shortcut represents a real path, so results are unchanged. Shortcuts are counted before they
    are built: high-degree nodes are skipped, and doubling stops before they far outnumber the edges.
    """
    edges = edges.select("tail", "head", "hops")
    edges_table = ScratchTable()
    intermediates_table = ScratchTable()
    yield from repeat(edges, _PASSES_PER_DOUBLING)
    max_shortcuts = _SHORTCUTS_PER_STEP * edges.count()
    endpoints = posexplode(array("tail", "head")).alias("is_head", "middle")
    shortcut_count = (F.sum("is_head") * F.sum(1 - col("is_head"))).alias("through")
    while True:
        nodes = edges.select(endpoints).groupBy("middle").agg(shortcut_count)
        intermediates = intermediates_table.write(
            nodes.where(col("through").between(1, _SHORTCUTS_PER_NODE))
        )
        if (
            not 0
            < (intermediates.agg(F.sum("through")).first()[0] or 0)
            <= max_shortcuts
        ):
            break
        shortcuts = (
            edges.toDF("tail", "middle", "before")
            .join(intermediates, "middle", "semi")
            .join(edges.toDF("middle", "head", "after"), "middle")
            .select("tail", "head", col("before") + col("after"))
        )
        combined_edges = edges.union(shortcuts).where(col("tail") != col("head"))
        edges = edges_table.write(
            combined_edges.groupBy("tail", "head").agg(F.min("hops").alias("hops"))
        )
        yield from repeat(edges, _PASSES_PER_DOUBLING)
    yield from repeat(edges)


def _merge_node_versions(versions: DataFrame) -> DataFrame:
    """Merge each node's versions by max, as depth and length only grow and the rest is constant."""
    value_cols = [name for name in versions.columns if name not in _NODE_KEYS]
    return versions.groupBy(*_NODE_KEYS).agg(
        *[F.max(name).alias(name) for name in value_cols]
    )


def _extend_in_blocks(blocks: DataFrame, num_partitions: int) -> DataFrame:
    return (
        blocks.repartition(num_partitions, BLOCK)
        .groupBy(BLOCK)
        .applyInArrow(_extend, blocks.schema)
    )


def _extend(block: pa.Table) -> pa.Table:
    """Extend the longest paths within a block, starting from the current depths and lengths.

    ``outside`` is set to the parents that may belong to an earlier block.
    """
    block = block.sort_by([(name, "ascending") for name in _NODE_KEYS])
    columns = {name: block[name].combine_chunks() for name in block.column_names}
    graph_codes = (
        columns["graph"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    nodes = columns["node"].to_numpy()
    weights = columns["weight"].to_numpy()
    child_idx = pc.list_parent_indices(columns["parents"]).to_numpy()
    parent_ids = columns["parents"].flatten().fill_null(nodes.max()).to_numpy()
    is_valid_parent = parent_ids < nodes[child_idx]
    child_idx = child_idx[is_valid_parent]
    parent_ids = parent_ids[is_valid_parent]

    unique_ids = np.unique(nodes)
    packed_keys = graph_codes << 32 | np.searchsorted(unique_ids, nodes)
    parent_idx = np.searchsorted(
        packed_keys,
        graph_codes[child_idx] << 32 | np.searchsorted(unique_ids, parent_ids),
    )
    is_internal = nodes[parent_idx] == parent_ids
    is_external = (graph_codes[child_idx] == 0) & (parent_ids < nodes[0])

    depths = np.maximum(columns["depth"].to_numpy(), 1)
    lengths = np.maximum(columns["length"].to_numpy(), weights)
    for tails, heads in _iter_topological_batches(
        parent_idx[is_internal], child_idx[is_internal], len(nodes)
    ):
        np.maximum.at(depths, heads, depths[tails] + 1)
        np.maximum.at(lengths, heads, lengths[tails] + weights[heads])
    offsets = np.searchsorted(child_idx[is_external], np.arange(len(nodes) + 1))
    external_parents = pa.ListArray.from_arrays(offsets, parent_ids[is_external])
    updated_columns = {"depth": depths, "length": lengths, "outside": external_parents}
    return pa.table(columns | updated_columns, block.schema)


def _iter_topological_batches(
    tails: np.ndarray, heads: np.ndarray, num_nodes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a DAG's edges in batches, with each node's outgoing edges after all its incoming ones."""
    order = np.argsort(tails)
    heads = heads[order]
    offsets = np.searchsorted(tails[order], np.arange(num_nodes + 1))
    in_degrees = np.bincount(heads, minlength=num_nodes)
    frontier = np.flatnonzero(in_degrees == 0)
    while len(frontier):
        out_degrees = offsets[frontier + 1] - offsets[frontier]
        base_offsets = np.repeat(
            offsets[frontier + 1] - np.cumsum(out_degrees), out_degrees
        )
        successors = heads[base_offsets + np.arange(len(base_offsets))]
        yield np.repeat(frontier, out_degrees), successors
        np.subtract.at(in_degrees, successors, 1)
        frontier = np.unique(successors[in_degrees[successors] == 0])
