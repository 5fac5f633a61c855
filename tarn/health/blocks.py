"""Block replication health checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    size,
    struct,
    when,
)

from tarn.functions.numbers import or_zero, sum_or_zero
from tarn.functions.text import is_under_folder
from tarn.operators.joins import lookup_join

LIVE, RETIRING = "LIVE", "RETIRING"
DEFAULT_RACK = "/default-rack"


def filter_live_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where(col("state") == LIVE)


def get_live_replicas(replicas: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct ``(block_id, node_id)`` pairs reported by live nodes."""
    reports_df = replicas.select("block_id", "node_id")
    return lookup_join(
        reports_df, filter_live_nodes(nodes).select("node_id"), ["node_id"], "semi"
    ).distinct()


def with_live_replica_count(
    blocks: DataFrame, replicas: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add a ``live_replicas`` count to each block."""
    live_replicas_df = get_live_replicas(replicas, nodes)
    counts_df = live_replicas_df.groupBy("block_id").agg(
        count("*").alias("live_replicas")
    )
    return blocks.join(counts_df, "block_id", "left").withColumn(
        "live_replicas", or_zero("live_replicas")
    )


def audit_replicas(
    blocks: DataFrame,
    replicas: DataFrame,
    nodes: DataFrame,
    scopes: Sequence[str] = ("/",),
) -> DataFrame:
    """Count missing, under-, fully and over-replicated blocks per scope folder and cluster."""
    # Resolve each block's scopes before the join to avoid shuffling the path column.
    matching_scopes = array(
        *[when(is_under_folder("path", scope), scope) for scope in scopes]
    )
    scoped_df = blocks.select(
        "block_id",
        "cluster_id",
        "target_replicas",
        array_compact(matching_scopes).alias("scopes"),
    ).where(size("scopes") > 0)
    live_count = col("live_replicas")
    target_count = col("target_replicas")
    return (
        with_live_replica_count(scoped_df, replicas, nodes)
        .withColumn("scope", explode("scopes"))
        .groupBy("scope", "cluster_id")
        .agg(
            count("*").alias("blocks"),
            count_if(live_count == 0).alias("missing"),
            count_if((live_count > 0) & (live_count < target_count)).alias(
                "under_target"
            ),
            count_if((live_count > 0) & (live_count == target_count)).alias(
                "on_target"
            ),
            count_if((live_count > 0) & (live_count > target_count)).alias(
                "over_target"
            ),
        )
        .withColumn("under_pct", 100 * col("under_target") / col("blocks"))
    )


def compute_node_loss_exposure(
    blocks: DataFrame, replicas: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count each live node's blocks, and those for which it holds the only live replica."""
    live_replicas_df = get_live_replicas(replicas, nodes)
    block_counts_df = (
        lookup_join(live_replicas_df, blocks.select("block_id"), ["block_id"], "semi")
        .groupBy("node_id")
        .agg(count("*").alias("blocks_held"))
    )
    sole_replica_stats_df = (
        live_replicas_df.groupBy("block_id")
        .agg(count("*").alias("holders"), F.min("node_id").alias("node_id"))
        .where(col("holders") == 1)
        .join(blocks, "block_id")
        .groupBy("node_id")
        .agg(
            count("*").alias("sole_blocks"),
            F.sum("size_bytes").alias("sole_bytes"),
            count_distinct("cluster_id", "path").alias("sole_files"),
        )
    )
    metric_cols = ("blocks_held", "sole_blocks", "sole_bytes", "sole_files")
    return (
        filter_live_nodes(nodes)
        .join(block_counts_df, "node_id", "left")
        .join(sole_replica_stats_df, "node_id", "left")
        .select(
            "node_id",
            "cluster_id",
            "host",
            *[or_zero(name).alias(name) for name in metric_cols]
        )
    )


def reconcile_blocks(blocks: DataFrame, replicas: DataFrame) -> DataFrame:
    """Reconcile the block inventory against the nodes' block reports, with one status per block."""
    report_stats_df = replicas.groupBy("block_id").agg(
        count_distinct("node_id").alias("holders"),
        F.min("replica_bytes").alias("smallest"),
        F.max("replica_bytes").alias("largest"),
        bool_or(col("replica_bytes").isNull()).alias("has_unsized"),
    )
    expected_size = col("size_bytes")
    sizes_match = (
        col("smallest").eqNullSafe(expected_size)
        & col("largest").eqNullSafe(expected_size)
        & (col("has_unsized") == expected_size.isNull())
    )
    status = (
        when(col("listed").isNull(), "orphan")
        .when(col("holders").isNull(), "unreported")
        .when(~sizes_match, "size_mismatch")
        .otherwise("ok")
    )
    return (
        blocks.withColumn("listed", lit(True))
        .join(report_stats_df, "block_id", "full")
        .select(
            "block_id",
            "path",
            or_zero("holders").alias("holders"),
            status.alias("status"),
        )
    )


def get_latest_block_reports(replicas: DataFrame) -> DataFrame:
    """Return the latest report per block and node, with total and distinct report counts."""
    distinct_reports_df = replicas.groupBy(
        "block_id", "node_id", "reported_at", "replica_bytes"
    ).count()
    return (
        distinct_reports_df.groupBy("block_id", "node_id")
        .agg(
            F.max(struct("reported_at", "replica_bytes")).alias("latest"),
            sum_or_zero("count").alias("reports"),
            count("*").alias("distinct_reports"),
        )
        .select("block_id", "node_id", "latest.*", "reports", "distinct_reports")
    )


def find_nodes_without_containers(
    nodes: DataFrame, replicas: DataFrame, containers: DataFrame
) -> DataFrame:
    """Return nodes that report blocks but were never allocated a container."""
    storage_nodes_df = replicas.select("node_id").distinct()
    compute_nodes_df = containers.select("node_id").distinct()
    return (
        nodes.join(storage_nodes_df, "node_id", "semi")
        .join(compute_nodes_df, "node_id", "anti")
        .select("node_id", "cluster_id", "host", "state")
    )


def find_files_to_repair(
    blocks: DataFrame, replicas: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return files with missing or under-replicated blocks, and the re-replication they need.

    A file is 'corrupt' if any block has no live replica to copy from, 'last_copy' if an
    under-replicated block has only one live replica, and 'under_replicated' otherwise.
    """
    live_count = col("live_replicas")
    target_count = col("target_replicas")
    replica_deficit = when(live_count > 0, target_count - live_count)
    state = (
        when(F.min(live_count) == 0, "corrupt")
        .when(F.min(live_count) == 1, "last_copy")
        .otherwise("under_replicated")
    )
    return (
        with_live_replica_count(blocks, replicas, nodes)
        .where((live_count == 0) | (live_count < target_count))
        .groupBy("cluster_id", "path")
        .agg(
            state.alias("state"),
            count_if(live_count == 0).alias("missing_blocks"),
            count_if(live_count > 0).alias("under_replicated_blocks"),
            sum_or_zero(replica_deficit).alias("copies_to_make"),
            sum_or_zero(replica_deficit * col("size_bytes")).alias("bytes_to_copy"),
        )
    )


def compute_rack_loss_exposure(
    blocks: DataFrame, replicas: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count, per cluster and rack, the blocks whose live replicas are all in that rack.

    ``misplaced_blocks`` counts those with multiple replicas, which could have been spread
    across racks. Nodes without a rack are assigned to ``DEFAULT_RACK``.
    """
    rack = coalesce("rack", lit(DEFAULT_RACK)).alias("rack")
    reports_df = replicas.select("block_id", "node_id")
    placements_df = lookup_join(
        reports_df, filter_live_nodes(nodes).select("node_id", rack), ["node_id"]
    )
    has_multiple_replicas = F.min("node_id") < F.max("node_id")
    return (
        placements_df.groupBy("block_id")
        .agg(
            F.min("rack").alias("rack"),
            F.max("rack").alias("last"),
            has_multiple_replicas.alias("many"),
        )
        .where(col("rack") == col("last"))
        .join(blocks, "block_id")
        .groupBy("cluster_id", "rack")
        .agg(
            count("*").alias("blocks"),
            sum_or_zero("size_bytes").alias("bytes"),
            count_if("many").alias("misplaced_blocks"),
        )
    )


def compute_decommission_progress(
    blocks: DataFrame, replicas: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count each decommissioning node's blocks that are still under-replicated on live nodes."""
    retiring_nodes_df = nodes.where(col("state") == RETIRING).select(
        "node_id", "cluster_id", "host"
    )
    reports_df = replicas.select("block_id", "node_id")
    retiring_replicas_df = lookup_join(
        reports_df, retiring_nodes_df.select("node_id"), ["node_id"], "semi"
    ).distinct()
    replica_counts_df = with_live_replica_count(
        blocks.select("block_id", "size_bytes", "target_replicas"), replicas, nodes
    )
    is_under_replicated = col("live_replicas") < greatest("target_replicas", lit(1))
    progress_df = (
        lookup_join(retiring_replicas_df, replica_counts_df, ["block_id"])
        .groupBy("node_id")
        .agg(
            count("*").alias("blocks_held"),
            count_if(is_under_replicated).alias("blocks_waiting"),
            F.sum(when(is_under_replicated, col("size_bytes"))).alias("bytes_waiting"),
        )
    )
    return (
        retiring_nodes_df.join(progress_df, "node_id", "left")
        .fillna(0, ["blocks_held", "blocks_waiting", "bytes_waiting"])
        .withColumn("can_stop", col("blocks_waiting") == 0)
    )
