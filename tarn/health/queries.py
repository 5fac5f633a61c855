"""Entry points that run the storage health jobs on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarn.health import blocks, heartbeats, housekeeping, namespace, reports
from tarn.health.scorecard import build_daily_scorecard
from tarn.plans.workspace import new_scratch_path
from tarn.sources.tables import read_table, read_tables
from tarn.sources.versions import publish

AUDITED_FOLDERS = ("/", "/datasets", "/datasets/cryptodb")
HOUSEKEEPING_AS_OF = datetime(2025, 3, 10)
INVENTORY_TABLES = ("fs_blocks", "block_replicas", "datanodes")


def watch_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live nodes, dead nodes, under-replicated blocks and a status line per capture."""
    captures = read_table(spark, data_dir, "report_captures")
    return reports.write_status(captures, new_scratch_path(spark, "replication_status"))


def cluster_readiness_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when each cluster was out of safe mode with at least one live node."""
    return reports.find_readiness_periods(
        read_table(spark, data_dir, "report_captures")
    )


def replication_backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find under-replication episodes with their peak, end time and recovery rate."""
    return reports.find_backlog_episodes(read_table(spark, data_dir, "report_captures"))


def health_at_container_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each container's cluster was in safe mode when the container started."""
    return reports.get_health_at_start(
        *read_tables(spark, data_dir, "container_allocations", "report_captures")
    )


def replica_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, under-replicated, healthy and over-replicated blocks per audited folder."""
    return blocks.audit_replicas(
        *read_tables(spark, data_dir, *INVENTORY_TABLES), AUDITED_FOLDERS
    )


def node_loss_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each live node, how much data would be lost if it failed."""
    return blocks.compute_node_loss_exposure(
        *read_tables(spark, data_dir, *INVENTORY_TABLES)
    )


def files_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files with missing or under-replicated blocks, with severity and bytes to copy."""
    return blocks.find_files_to_repair(*read_tables(spark, data_dir, *INVENTORY_TABLES))


def rack_loss_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much data would be lost if an entire rack failed."""
    return blocks.compute_rack_loss_exposure(
        *read_tables(spark, data_dir, *INVENTORY_TABLES)
    )


def node_retirement_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each decommissioning node can be stopped and what is left to replicate."""
    return blocks.compute_decommission_progress(
        *read_tables(spark, data_dir, *INVENTORY_TABLES)
    )


def reconcile_blocks_and_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orphaned blocks, unreported blocks and replica size mismatches."""
    return blocks.reconcile_blocks(
        *read_tables(spark, data_dir, "fs_blocks", "block_replicas")
    )


def latest_block_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate block reports, keeping the latest for each block and node."""
    return blocks.get_latest_block_reports(
        read_table(spark, data_dir, "block_replicas")
    )


def storage_only_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that store blocks but never ran a container."""
    return blocks.find_nodes_without_containers(
        *read_tables(
            spark, data_dir, "datanodes", "block_replicas", "container_allocations"
        )
    )


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the files, blocks, and logical and replicated bytes per directory, down to depth 3."""
    return namespace.compute_directory_usage(read_table(spark, data_dir, "fs_blocks"))


def match_storage_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's matching rules and whether to delete, archive, compact or keep it."""
    rules = housekeeping.build_default_rules(spark)
    inventory = read_table(spark, data_dir, "fs_blocks")
    return housekeeping.plan_housekeeping(inventory, rules, HOUSEKEEPING_AS_OF)


def small_file_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compaction candidates: folders with multiple files smaller than the block size."""
    return namespace.find_folders_to_compact(read_table(spark, data_dir, "fs_blocks"))


def block_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cluster's blocks of at most 1 KiB, 32 KiB, 1 MiB, 16 MiB and 128 MiB."""
    return namespace.compute_size_distribution(read_table(spark, data_dir, "fs_blocks"))


def largest_files_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page (rows 51-100) of the largest files across all clusters."""
    page = namespace.largest_files(
        read_table(spark, data_dir, "fs_blocks"), 50, offset=50
    )
    return page.withColumn("position", page["position"].cast("int"))


def sorted_block_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full block inventory, globally sorted and with row numbers."""
    inventory = read_table(spark, data_dir, "fs_blocks")
    return namespace.export_listing(inventory, new_scratch_path(spark, "block_listing"))


def node_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify nodes as live, dead (no heartbeat for over 90 seconds) or never seen."""
    return heartbeats.compute_node_liveness(
        *read_tables(spark, data_dir, "node_heartbeats", "datanodes")
    )


def disk_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's disk usage and whether it exceeds the 99 percent limit."""
    return heartbeats.get_latest_disk_usage(
        read_table(spark, data_dir, "node_heartbeats")
    )


def disk_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes to move off or onto each node to rebalance its cluster."""
    return heartbeats.compute_disk_balance(
        read_table(spark, data_dir, "node_heartbeats")
    )


def disk_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each disk's growth rate and the seconds until it reaches the limit."""
    return heartbeats.forecast_disk_fill(read_table(spark, data_dir, "node_heartbeats"))


def heartbeat_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time gaps, disk growth and transfer load across each node's successive heartbeats."""
    return heartbeats.compute_heartbeat_deltas(
        read_table(spark, data_dir, "node_heartbeats")
    )


def daily_cluster_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish replication backlog, container failures and logged errors per cluster and day."""
    sources = read_tables(
        spark, data_dir, "report_captures", "container_allocations", "log_lines"
    )
    return publish(
        build_daily_scorecard(*sources), new_scratch_path(spark, "scorecard")
    )
