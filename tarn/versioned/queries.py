"""Update, delete, merge and time travel queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tarn.functions.times import timestamp_ntz_lit, utc_now
from tarn.operators.latest import last_per_key
from tarn.plans.workspace import new_scratch_path
from tarn.sources.schemas import SCHEMAS
from tarn.sources.tables import read_table, read_tables
from tarn.sources.versions import AppendTable, SnapshotTable
from tarn.versioned import changelog, constraints, edits, wallets
from tarn.versioned.changelog import ChangeLog
from tarn.versioned.totals import MaterializedTotals

RETENTION_START = datetime(2025, 3, 6)


def merge_wallet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's updates, deletes and inserts to the wallets, ignoring stale changes."""
    wallets_df, feed_df = read_tables(spark, data_dir, "wallets", "wallet_feed")
    table = wallets.create_wallets(wallets_df, new_scratch_path(spark, "wallets"))
    wallets.merge_feed(table, feed_df, new_scratch_path(spark, "unusable_changes"))
    return table.read().drop(wallets.BUCKET_COLUMN)


def merge_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synchronise the wallets with the feed's latest upsert record for each wallet."""
    wallets_df, feed_df = read_tables(spark, data_dir, "wallets", "wallet_feed")
    target_df = wallets_df.withColumn("action", lit(None).cast("string"))
    table = edits.create_table(target_df, new_scratch_path(spark, "wallets"))
    wallets.synchronise(
        table,
        last_per_key(wallets.get_upsert_rows(feed_df), wallets.KEY, ["change_id"]),
    )
    return table.read().select("wallet_id", "asset", "balance", "status", "action")


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze overdrawn wallets at a balance of 0, saving the previous status in ``note``."""
    wallets_df = read_table(spark, data_dir, "wallets")
    table = wallets.create_wallets(wallets_df, new_scratch_path(spark, "wallets"))
    assignments = {"status": lit("frozen"), "note": col("status"), "balance": lit(0)}
    edits.update(table, col("balance") < 0, assignments)
    return table.read().drop(wallets.BUCKET_COLUMN)


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete containers that succeeded before 6 March and return the remaining rows."""
    containers_df = read_table(spark, data_dir, "container_allocations")
    partition_by = {"ended_on": "CAST(ended_at AS date)"}
    table = edits.create_table(
        containers_df, new_scratch_path(spark, "containers"), partition_by
    )
    edits.delete(
        table,
        (col("ended_at") < timestamp_ntz_lit(RETENTION_START))
        & (col("exit_code") == 0),
    )
    return table.read().select("container_id", "app_id", "ended_at", "exit_code")


def enforce_allocation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each container against the scheduler's limits and list any rule violations."""
    table = constraints.write_validated(
        read_table(spark, data_dir, "container_allocations"),
        StructType.fromDDL(SCHEMAS["container_allocations"]),
        constraints.allocation_violations(),
        new_scratch_path(spark, "checked_containers"),
    )
    accepted_df = table.accepted().withColumn("accepted", lit(True))
    quarantined_df = table.quarantined().withColumn("accepted", lit(False))
    return accepted_df.unionByName(quarantined_df).select(
        "container_id", "accepted", "broken_rules"
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's upserts to the wallets, evolving the schema to add change_id and tier."""
    wallets_df, feed_df = read_tables(spark, data_dir, "wallets", "wallet_feed")
    table = AppendTable(spark, new_scratch_path(spark, "wallets"))
    table.append(wallets_df)
    batch_df = (
        wallets.get_upsert_rows(feed_df)
        .drop("op")
        .withColumnRenamed("changed_at", "updated_at")
    )
    table.append(batch_df.distinct(), evolve=True)
    return table.read().select(
        "wallet_id", "change_id", *wallets_df.columns[1:], "tier"
    )


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition catalog as of version 20 and as of the start of 8 March."""
    log = _read_catalog_log(spark, data_dir)
    by_version_df = log.state(version=20).select(lit("version").alias("as_of"), "*")
    by_time_df = log.state(time=datetime(2025, 3, 8)).select(
        lit("time").alias("as_of"), "*"
    )
    return by_version_df.unionByName(by_time_df)


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes to the partition catalog from version 12 to version 36."""
    return _read_catalog_log(spark, data_dir).changes(12, 36)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of the partition catalog with its changes and live row count."""
    return _read_catalog_log(spark, data_dir).history()


def entry_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each state of a catalog entry, for point-in-time joins."""
    return _read_catalog_log(spark, data_dir).validity_periods()


def rollback_to_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll a copy of the catalog's change log back to version 20 and return the appended rows."""
    table = _read_catalog_log(spark, data_dir).save(new_scratch_path(spark, "catalog"))
    new_version = changelog.roll_back(table, 20, utc_now())
    return (
        table.read().where(col(changelog.VERSION) == new_version).drop(changelog.TIME)
    )


def expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's change log with history up to version 30 compacted into one version."""
    compacted_table = (
        _read_catalog_log(spark, data_dir)
        .expire(30)
        .save(new_scratch_path(spark, "catalog"))
    )
    return ChangeLog.open(compacted_table).rows


def refresh_totals_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize totals per warehouse table at version 30, then refresh them incrementally."""
    log = _read_catalog_log(spark, data_dir)
    table = SnapshotTable(spark, new_scratch_path(spark, "totals"))
    totals = MaterializedTotals(table, "table_name", ["row_count", "total_bytes"])
    totals.build(log, 30)
    totals.refresh(log)
    return table.read()


def _read_catalog_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    return ChangeLog(read_table(spark, data_dir, "catalog_history"), ["entry_id"])
