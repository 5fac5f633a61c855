"""Incremental (CDC) and full-sync merges into the wallets table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tarn.functions.columns import holds
from tarn.operators.latest import last_per_key
from tarn.sources.versions import SnapshotTable, publish
from tarn.versioned import edits, merge
from tarn.versioned.changelog import DELETE, UPDATE
from tarn.versioned.merge import MatchType

KEY = ["wallet_id"]
BUCKET_COLUMN = "bucket"
CHANGE_ORDER = ["changed_at", "change_id"]


def create_wallets(df: DataFrame, root: str) -> SnapshotTable:
    """Create the wallets table, hash-partitioned by key so edits rewrite only affected buckets."""
    return edits.create_table(
        df, root, {BUCKET_COLUMN: edits.bucket_expression(df, *KEY)}
    )


def rejection_reason() -> Column:
    """Return the reason a change record is invalid, or null if it is valid."""
    return (
        when(col("wallet_id").isNull(), "no wallet")
        .when(col("changed_at").isNull(), "no time")
        .when(~holds(col("op").isin(UPDATE, DELETE)), "unknown operation")
    )


def get_latest_changes(feed_df: DataFrame) -> DataFrame:
    """Return the latest valid change for each wallet, regardless of arrival order."""
    return last_per_key(feed_df.where(rejection_reason().isNull()), KEY, CHANGE_ORDER)


def get_upsert_rows(feed_df: DataFrame) -> DataFrame:
    """Return the upsert records, which carry a full row for a wallet."""
    return feed_df.where((col("op") == UPDATE) & col("wallet_id").isNotNull())


def merge_feed(
    table: SnapshotTable, feed_df: DataFrame, quarantine_path: str
) -> dict[str, int]:
    """Merge a batch of changes, skipping those older than the target row. Idempotent."""
    invalid_df = feed_df.withColumn("reason", rejection_reason()).where(
        col("reason").isNotNull()
    )
    publish(invalid_df.distinct(), quarantine_path)

    is_fresh = ~holds(col("target.updated_at") > col("source.changed_at"))
    is_delete = col("source.op") == DELETE
    upsert_values = {
        **merge.assign_from_source("wallet_id", "asset", "balance", "status", "note"),
        "updated_at": col("source.changed_at"),
    }
    clauses = [
        merge.delete(MatchType.IN_BOTH, is_fresh & is_delete),
        merge.update(MatchType.IN_BOTH, upsert_values, is_fresh),
        merge.insert(upsert_values, ~is_delete),
    ]
    return merge.merge(table, get_latest_changes(feed_df), KEY, clauses)


def synchronise(table: SnapshotTable, extract_df: DataFrame) -> dict[str, int]:
    """Synchronise the table with a full extract, recording each row's outcome in ``action``.

    Closed wallets are deleted. Wallets missing from the extract are deleted if their balance
    is zero, and marked dormant otherwise.
    """
    is_closed = holds(col("source.status") == "closed")
    update_values = merge.assign_from_source("balance", "status")
    insert_values = {**merge.assign_from_source("wallet_id", "asset"), **update_values}
    clauses = [
        merge.delete(MatchType.IN_BOTH, is_closed),
        merge.update(MatchType.IN_BOTH, {**update_values, "action": lit("updated")}),
        merge.insert({**insert_values, "action": lit("inserted")}, ~is_closed),
        merge.delete(MatchType.IN_TARGET_ONLY, col("target.balance") == 0),
        merge.update(
            MatchType.IN_TARGET_ONLY,
            dict.fromkeys(["status", "action"], lit("dormant")),
        ),
    ]
    return merge.merge(table, extract_df, KEY, clauses)
