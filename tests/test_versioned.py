"""Tests for updates, deletes, merges and change logs on versioned tables."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tarn.functions.times import timestamp_ntz_lit
from tarn.sources.versions import SchemaMismatchError, SnapshotTable
from tarn.versioned import constraints, edits, merge, wallets
from tarn.versioned.changelog import ChangeLog, ExpiredVersionError, roll_back, upsert
from tarn.versioned.merge import MatchType
from tarn.versioned.totals import MaterializedTotals
from tests.helpers import at, list_data_files, rows_of

KEY_VALUE_SCHEMA = "key int, value int"


@pytest.fixture
def table(frame, folder):
    return edits.create_table(
        frame(KEY_VALUE_SCHEMA, (1, 10), (2, None), (None, 30)), f"{folder}/table"
    )


@pytest.fixture
def log(frame):
    changes = [
        (1, 0, "I", "a", 1),
        (2, 0, "I", "a", 2),
        (1, 1, "U", "b", None),
        (3, 1, "D", None, None),
        (2, 2, "D", None, None),
        (4, 2, "I", None, 4),
        (2, 3, "I", "c", 5),
        (1, 3, "U", "b", None),
    ]
    changes_df = frame(
        "id int, commit_version long, op string, name string, size long", *changes
    )
    committed_at = timestamp_ntz_lit(at()) + lit(timedelta(seconds=1)) * col(
        "commit_version"
    )
    return ChangeLog(changes_df.withColumn("committed_at", committed_at), ["id"])


def state(log: ChangeLog, version: int | None = None) -> list[tuple]:
    return rows_of(log.state(version), "id", "name", "size")


def test_update_uses_pre_update_values_and_preserves_previous_version(table):
    swap_assignments = {"key": col("value"), "value": col("key")}
    assert edits.update(table, col("value") < 20, swap_assignments) == 1
    assert rows_of(table.read()) == [(None, 30), (2, None), (10, 1)]
    assert rows_of(table.read(0)) == [(None, 30), (1, 10), (2, None)]
    assert table.notes() == {"operation": "update", "updated": 1}
    with pytest.raises(SchemaMismatchError):
        edits.update(table, lit(True), {"misspelt": lit(1)})


def test_delete_keeps_rows_where_condition_is_null(table):
    assert [edits.delete(table, col("value") > 0) for _ in range(2)] == [2, 0]
    assert rows_of(table.read()) == [(2, None)]
    assert [edits.delete(table, lit(True)) for _ in range(2)] == [1, 0]


def test_concurrent_edits_fail_on_second_commit(table):
    df, commit = edits.begin_edit(table, "slow")
    edits.delete(table, col("key") == 1)
    with pytest.raises(FileExistsError):
        commit(df, dict)
    assert table.read().count() == 2


def test_merge_preserves_table_partitioning(frame, folder):
    table = edits.create_table(
        frame(KEY_VALUE_SCHEMA, (1, 10), (2, 20)), folder, ["value"]
    )
    clauses = [merge.update(MatchType.IN_BOTH, merge.assign_from_source("value"))]
    assert (
        merge.merge(table, frame(KEY_VALUE_SCHEMA, (1, 20)), ["key"], clauses)[
            "updated"
        ]
        == 1
    )
    assert {file.parent.name for file in list_data_files(table.folder(1))} == {
        "value=20"
    }


def test_merge_rewrites_only_partitions_with_matching_keys(frame, folder, as_at_scale):
    schema = "key int, value int, day string"
    rows = [
        (1, 1, "a b"),
        (2, 2, "50%/x"),
        (3, 3, "50%/x"),
        (4, 4, None),
        (None, 5, "c"),
    ]
    table = edits.create_table(frame(schema, *rows), folder, ["day"])
    upsert_clauses = [
        merge.update(MatchType.IN_BOTH, merge.assign_from_source("value")),
        merge.insert(merge.assign_from_source("key", "value", "day")),
    ]

    def merge_and_get_written_rows(
        clauses: list[merge.MergeClause], *source_rows: tuple
    ) -> list[tuple]:
        merge.merge(table, frame(schema, *source_rows), ["key"], clauses)
        written_df = table.spark.read.schema(schema).parquet(
            table.folder(table.latest_version())
        )
        return rows_of(written_df, "key", "value")

    assert merge_and_get_written_rows(upsert_clauses, (2, 20, "c"), (6, 6, "a b")) == [
        (2, 20),
        (3, 3),
        (6, 6),
    ]
    assert merge_and_get_written_rows(upsert_clauses, (None, 7, "c")) == [(None, 7)]
    assert merge_and_get_written_rows(upsert_clauses) == []
    assert (
        merge_and_get_written_rows(
            [merge.delete(MatchType.IN_BOTH)], (4, 0, None), (6, 0, None)
        )
        == []
    )
    expected_rows = [(None, 5), (None, 7), (1, 1), (2, 20), (3, 3)]
    assert rows_of(table.read(), "key", "value") == expected_rows
    assert merge_and_get_written_rows(
        [merge.delete(MatchType.IN_TARGET_ONLY)], (1, 0, None)
    ) == [(1, 1)]
    assert rows_of(table.read()) == [(1, 1, "a b")]
    assert table.read(0).count() == len(rows)


def test_edits_rewrite_only_affected_partitions(frame, folder):
    rows = [(1, "a b"), (2, "50%/x"), (3, "50%/x"), (4, None)]
    table = edits.create_table(frame("key int, day string", *rows), folder, ["day"])
    replacement_df = frame("key int, day string", (2, "a b"))
    assert edits.replace_where(table, col("key") == 2, replacement_df) == 1
    assert len({file.parent for file in list_data_files(table.folder(1))}) == 2
    assert edits.delete(table, col("key").isin(1, 4)) == 2
    assert rows_of(table.read()) == [(2, "a b"), (3, "50%/x")]
    assert rows_of(table.read(1)) == [(1, "a b"), (2, "a b"), (3, "50%/x"), (4, None)]
    assert rows_of(table.read(0)) == rows
    assert list_data_files(table.folder(2)) == []


def test_replace_where_accepts_only_rows_matching_predicate(table, frame):
    predicate = col("key") >= 2
    for invalid_key in (1, None):
        with pytest.raises(ValueError, match="outside"):
            edits.replace_where(
                table, predicate, frame(KEY_VALUE_SCHEMA, (5, 0), (invalid_key, 0))
            )
    assert table.versions() == [0]
    for _ in range(2):
        edits.replace_where(table, predicate, frame(KEY_VALUE_SCHEMA, (5, 0)))
    assert rows_of(table.read()) == [(None, 30), (1, 10), (5, 0)]


def test_merge_applies_first_matching_clause_and_never_matches_null_keys(table, frame):
    clauses = [
        merge.delete(MatchType.IN_BOTH, col("target.value") < col("source.value")),
        merge.update(MatchType.IN_BOTH, merge.assign_from_source("value")),
        merge.insert(merge.assign_from_source("key", "value"), col("source.value") > 0),
        merge.update(MatchType.IN_TARGET_ONLY, {"value": col("target.value") + 1}),
    ]
    source_df = frame(
        KEY_VALUE_SCHEMA, (1, 11), (2, 22), (None, 33), (4, 44), (4, 44), (5, None)
    )
    counts = merge.merge(table, source_df, ["key"], clauses)
    assert counts == {"inserted": 3, "updated": 2, "deleted": 1}
    assert rows_of(table.read()) == [(None, 31), (None, 33), (2, 22), (4, 44), (4, 44)]


def test_ambiguous_merge_fails_without_committing(table, frame):
    with pytest.raises(merge.AmbiguousMergeError):
        merge.merge(
            table,
            frame(KEY_VALUE_SCHEMA, (1, 1), (1, 2)),
            ["key"],
            [merge.delete(MatchType.IN_BOTH)],
        )
    assert table.versions() == [0]


def test_merge_feed_is_idempotent_and_quarantines_invalid_rows_with_reasons(
    spark, frame, folder
):
    rows = [
        {"wallet_id": n, "balance": Decimal(n), "updated_at": at(5)} for n in (1, 2, 3)
    ]
    table = edits.create_table(frame("wallets", *rows), f"{folder}/wallets")
    valid_changes = [
        (1, 1, "U", at(4)),
        (2, 2, "U", at(5)),
        (3, 3, "D", at(6)),
        (4, 9, "D", at()),
    ]
    invalid_changes = [
        (5, None, "U", at()),
        (6, 1, "U", None),
        (7, 1, "u", at(9)),
        (7, 1, "u", at(9)),
    ]
    feed_df = frame("wallet_feed", *valid_changes, *invalid_changes)

    counts = wallets.merge_feed(table, feed_df, f"{folder}/unusable")
    assert counts == {"inserted": 0, "updated": 1, "deleted": 1}
    wallets.merge_feed(table, feed_df, f"{folder}/unusable")
    assert rows_of(table.read(), "wallet_id", "balance") == [(1, 1), (2, None)]
    assert rows_of(
        SnapshotTable(spark, f"{folder}/unusable").read(), "change_id", "reason"
    ) == [
        (5, "no wallet"),
        (6, "no time"),
        (7, "unknown operation"),
    ]


def test_write_validated_rejects_schema_mismatch(frame, folder):
    schema = frame(KEY_VALUE_SCHEMA).schema
    for mismatched_schema in ("key int, value int, extra int", "key string, value int"):
        with pytest.raises(SchemaMismatchError):
            constraints.write_validated(frame(mismatched_schema), schema, {}, folder)


def test_replaying_changes_between_versions_reproduces_later_state(log):
    rows = set(state(log, 0))
    for key, change_type, *values in log.changes(0, 3).collect():
        rows ^= {(key, *values)}
        assert ((key, *values) in rows) == (
            change_type in ("insert", "update_postimage")
        )
    assert rows == set(state(log, 3))
    assert rows_of(log.state(time=at(1))) == rows_of(log.state(1))


def test_upsert_appends_only_input_rows_with_their_operation_type(log, frame, folder):
    table = log.save(folder)
    updates_df = frame(
        "id int, name string, size long", (1, "x", 1), (3, "y", 3), (4, "gone", -1)
    )
    assert upsert(table, updates_df, at(9), is_delete=col("size") < 0) == 4
    appended_rows = rows_of(table.read([1]), "id", "op", "name")
    assert appended_rows == [(1, "U", "x"), (3, "I", "y"), (4, "D", None)]
    assert state(ChangeLog.open(table)) == [(1, "x", 1), (2, "c", 5), (3, "y", 3)]
    with pytest.raises(ValueError, match="only once"):
        upsert(table, updates_df.union(updates_df), at(10))


def test_rollback_restores_version_and_preserves_history(log, folder):
    table = log.save(folder)
    assert roll_back(table, 0, at(9)) == 4
    rolled_back_log = ChangeLog.open(table)
    assert state(rolled_back_log) == state(log, 0)
    assert all(
        state(rolled_back_log, version) == state(log, version) for version in range(4)
    )


def test_expire_retains_later_versions_and_rejects_reads_of_expired_ones(log, folder):
    truncated_log = ChangeLog.open(log.expire(2).save(folder)).expire(2)
    assert all(
        state(truncated_log, version) == state(log, version) for version in (2, 3)
    )
    with pytest.raises(ExpiredVersionError):
        truncated_log.state(1)
    with pytest.raises(ExpiredVersionError):
        truncated_log.state(time=at(1))


def test_incremental_totals_refresh_matches_full_recompute(spark, log, folder):
    totals = MaterializedTotals(SnapshotTable(spark, folder), "name", ["size"])
    totals.build(log, 0)
    assert [totals.refresh(log), totals.refresh(log)] == [True, False]
    assert totals.reflected_version() == 3
    assert rows_of(totals.table.read()) == [(None, 1, 4), ("b", 1, 0), ("c", 1, 5)]


def test_edits_recompute_derived_partition_columns_and_reuse_unaffected_partitions(
    frame, folder
):
    def count_rewritten_partitions() -> int:
        new_files = [
            file
            for file in table.read().inputFiles()
            if f"={table.latest_version()}/b" in file
        ]
        return len({file.rpartition("/")[0] for file in new_files})

    table = wallets.create_wallets(
        frame("wallets", *[(n, "X") for n in range(80)]), f"{folder}/t"
    )
    (bucket_expr,) = table.notes()["derived"].values()
    wallets.merge_feed(
        table, frame("wallet_feed", (1, 5, "U", at(), "Y")), f"{folder}/bad"
    )
    assert count_rewritten_partitions() == 1
    wallets.merge_feed(
        table, frame("wallet_feed", (2, 99, "U", at(), "Y")), f"{folder}/bad"
    )
    assert count_rewritten_partitions() == 1
    edits.update(table, col("wallet_id") == 7, {"wallet_id": lit(100)})
    assert (
        count_rewritten_partitions() <= 2
        and table.read().where(f"bucket <=> {bucket_expr}").count() == 81
    )
    assert rows_of(table.read().where("asset = 'Y'"), "wallet_id") == [(5,), (99,)]
