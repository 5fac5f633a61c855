"""Tests for warehouse bootstrap, backup, restore, table statistics and file layout."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, md5, raise_error, when

from tarn.health.namespace import export_listing, largest_files
from tarn.operators.fingerprint import compute_fingerprint
from tarn.plans.workspace import make_unique_name
from tarn.session import temporary_settings
from tarn.sources.tables import read_table
from tarn.sources.versions import SnapshotTable
from tarn.warehouse import (
    backup,
    bootstrap,
    catalog,
    census,
    hive,
    layout,
    queries,
    reports,
)
from tests.duckdb_check import run_sql
from tests.helpers import at, list_data_files, explain_plan, rows_of

MORNING = datetime(2025, 3, 9, 8)
NOON = datetime(2025, 3, 9, 12)


@pytest.fixture
def database(spark):
    return catalog.create_unique_database(spark, "test")


def make_failing_df(spark):
    """Return a DataFrame whose write fails in one task after others have written their rows."""
    return spark.range(8).where((col("id") < 7) | raise_error("stopped").isNull())


def test_bootstrap_resumes_after_failure_and_is_idempotent(spark, folder):
    db_name = make_unique_name("lake")
    sources = {"a": spark.range(3), "b": spark.range(8)}
    with pytest.raises(Exception, match="stopped"):
        bootstrap.bootstrap_warehouse(
            spark, folder, db_name, {**sources, "b": make_failing_df(spark)}
        )
    assert bootstrap.bootstrap_warehouse(spark, folder, db_name, sources) == [
        ("a", "kept", 3),
        ("b", "created", 8),
    ]
    files = list_data_files(folder)
    rerun_result = bootstrap.bootstrap_warehouse(
        spark, folder, db_name, {"b": spark.range(99)}
    )
    assert rerun_result == [("b", "kept", 8)] and list_data_files(folder) == files
    assert all(Path(folder, zone).is_dir() for zone in bootstrap.ZONES)
    assert catalog.list_tables(spark, db_name) == ["a", "b"]


def test_bootstrap_loads_empty_table_using_existing_partitioning(spark, frame, folder):
    db_name = make_unique_name("lake")
    catalog.create_database(spark, db_name, f"{folder}/it's a lake")
    spark.sql(
        f"CREATE TABLE {db_name}.t (n int, part int) USING parquet PARTITIONED BY (part)"
    )
    sources = {"t": frame("part int, n int", (1, 2))}
    result = bootstrap.bootstrap_warehouse(spark, folder, db_name, sources)
    assert result == [("t", "loaded", 1)] and rows_of(spark.table(f"{db_name}.t")) == [
        (2, 1)
    ]
    assert catalog.partition_columns(spark, f"{db_name}.t") == ["part"]
    files = list_data_files(f"{folder}/it's a lake")
    assert (
        census.collect_table_stats(spark, db_name).first().file_count == len(files) == 1
    )


def test_backup_manifests_match_source_tables_in_every_snapshot(spark, data_dir):
    manifests = queries.backup_warehouse(spark, data_dir).collect()
    assert {row.slot for row in manifests} == {NOON, datetime(2025, 3, 9, 16)}
    assert (
        len(manifests) == 6
        and len({(row.table_name, row.checksum) for row in manifests}) == 3
    )
    for row in manifests:
        source_table = run_sql(f"SELECT * FROM {row.table_name}", data_dir)
        assert (row.row_count, row.column_names) == (
            len(source_table),
            ",".join(source_table.column_names),
        )


def test_restore_ignores_incomplete_backup_until_rerun(spark, database, folder):
    assert backup.restore(spark, folder, database) is None
    backup.back_up(spark, {"t": spark.range(3)}, folder, datetime(2025, 3, 9, 11, 59))
    first_backup_files = list_data_files(folder)
    with pytest.raises(Exception, match="stopped"):
        backup.back_up(
            spark, {"t": spark.range(5), "u": make_failing_df(spark)}, folder, NOON
        )
    assert backup.restore(spark, folder, database) == MORNING
    assert spark.table(f"{database}.t").count() == 3

    backup.back_up(spark, {"t": spark.range(5)}, folder, NOON)
    assert backup.restore(spark, folder, database) == NOON
    assert spark.table(f"{database}.t").count() == 5
    assert list_data_files(backup.snapshot_path(folder, MORNING)) == first_backup_files


def test_restore_preserves_partitioning_and_empty_tables(
    spark, frame, database, folder
):
    df = frame("t timestamp_ntz, tags array<string>, part int", (at(), [None], 1), {})
    catalog.save_table(df, f"{database}.parted", ["part"])
    catalog.save_table(df.limit(0), f"{database}.bare", ["part"])
    backup.back_up_database(spark, database, folder, NOON)
    target_db = catalog.create_unique_database(spark, "test")
    backup.restore(spark, folder, target_db)
    assert rows_of(spark.table(f"{target_db}.parted")) == rows_of(df)
    assert catalog.partition_columns(spark, f"{target_db}.parted") == ["part"]
    assert spark.table(f"{target_db}.bare").isEmpty()


@pytest.mark.parametrize("damage", ["id + 1 AS id", "id AS renamed"])
def test_restore_from_corrupt_snapshot_leaves_live_tables_unchanged(
    spark, database, folder, damage
):
    catalog.save_table(spark.range(2), f"{database}.t")
    backup.back_up(spark, {"t": spark.range(5)}, folder, NOON)
    table_backup_path = str(list_data_files(folder)[0].parent)
    spark.range(5).selectExpr(damage).write.parquet(table_backup_path, mode="overwrite")
    with pytest.raises(backup.CorruptBackupError):
        backup.restore(spark, folder, database)
    assert spark.table(f"{database}.t").count() == 2


def test_table_stats_include_tables_and_exclude_views(spark, frame, database):
    assert census.collect_table_stats(spark, database).isEmpty()
    catalog.save_table(
        frame("a int, b int", (1, 1), (1, 1), (1, 2)), f"{database}.parted", ["b"]
    )
    spark.sql(f"CREATE TABLE {database}.bare (a int) USING parquet")
    spark.sql(f"CREATE VIEW {database}.seen AS SELECT 1 AS a")
    files = list_data_files(spark.catalog.getDatabase(database).locationUri)
    assert rows_of(census.collect_table_stats(spark, database)) == [
        ("bare", 0, 1, 0, 0),
        ("parted", 3, 2, len(files), sum(file.stat().st_size for file in files)),
    ]


def test_route_allows_overlap_creates_empty_tables_and_is_idempotent(spark, database):
    routes = {"low": col("id") < 2, "even": col("id") % 2 == 0, "none": col("id") < 0}
    for _ in range(2):
        tables = catalog.route(spark.range(4), database, routes)
    rows_by_route = {name: rows_of(df) for name, df in tables.items()}
    assert rows_by_route == {"low": [(0,), (1,)], "even": [(0,), (2,)], "none": []}


def test_bucketed_tables_join_and_group_without_shuffle(spark, as_at_scale, data_dir):
    assert "Exchange" not in explain_plan(
        queries.bucketed_order_totals(spark, data_dir)
    )


def test_save_bucketed_avoids_bucketed_scan_for_skewed_bucket(spark, database):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(8_000).select(skewed_key, md5(expr("string(id)")).alias("text"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        saved_df = catalog.save_bucketed(df, f"{database}.t", "key", 8)
        assert "Bucketed: true" not in explain_plan(saved_df.groupBy("key").count())
    assert "Bucketed: true" in explain_plan(
        spark.table(f"{database}.t").groupBy("key").count()
    )
    assert compute_fingerprint(saved_df) == compute_fingerprint(df)


def test_query_parameters_prevent_sql_injection(spark, frame):
    views = {"t": frame("name string", ("a",), ("x' OR '1'='1",))}
    payload = "x' OR '1'='1"
    result_df = reports.run_sql(
        spark, "SELECT name FROM {t} WHERE name = :name", {"name": payload}, views
    )
    assert rows_of(result_df) == [(payload,)]


def test_compaction_preserves_rows_and_splits_only_large_partitions(
    spark, as_at_scale, folder
):
    df = spark.range(6_000).select(
        md5(expr("string(id)")), (col("id") < 60).cast("int")
    )
    df = df.toDF("text", "part").repartition(12)
    df.write.parquet(f"{folder}/small", partitionBy="part")
    target_bytes = (
        sum(file.stat().st_size for file in list_data_files(f"{folder}/small/part=0"))
        // 3
        + 1
    )

    small_files_df = spark.read.parquet(f"{folder}/small")
    compacted_df = layout.compact(
        small_files_df, f"{folder}/big", ["part"], target_bytes
    )
    assert rows_of(compacted_df) == rows_of(df)
    assert rows_of(
        layout.count_files_per_partition(compacted_df, ["part"], "files")
    ) == [(0, 3), (1, 1)]


def test_compacting_versioned_table_writes_new_version(spark, folder):
    table = SnapshotTable(spark, folder)
    table.write(spark.range(100, numPartitions=5))
    assert layout.compact(table.read(), folder, []).count() == 100
    assert [
        len(list_data_files(table.folder(version))) for version in table.versions()
    ] == [5, 1]


def test_z_order_enables_file_skipping_on_either_column(spark, as_at_scale, folder):
    grid_df = spark.range(4096).selectExpr("id", "id % 64 AS x", "id div 64 AS y")
    clustered_df = layout.write_z_ordered(grid_df, ["x", "y"], "id", folder)
    z_values = [
        z
        for file in list_data_files(folder)
        for z in pq.read_table(file)["z_value"].to_pylist()
    ]
    assert len(z_values) == 4096 and z_values == sorted(z_values)
    file_stats_df = layout.compute_file_statistics(clustered_df, ["x", "y"])
    for column in "xy":
        skippable_df = file_stats_df.where(layout.can_skip(column, 0, 8)).select("file")
        assert not skippable_df.isEmpty()
        matching_df = clustered_df.where(col(column) < 8).select(
            col(layout.FILE_PATH_COLUMN).alias("file")
        )
        assert matching_df.join(skippable_df, "file").isEmpty()


def test_exported_listing_is_globally_sorted_across_files(
    spark, as_at_scale, data_dir, folder
):
    blocks_df = read_table(spark, data_dir, "fs_blocks")
    export_listing(blocks_df, folder)
    files = list_data_files(folder)
    positions = [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, blocks_df.count() + 1))


def test_largest_files_paginates_without_gaps_or_overlap(spark, data_dir):
    blocks_df = read_table(spark, data_dir, "fs_blocks")
    paged_rows = [
        row for offset in (0, 7) for row in rows_of(largest_files(blocks_df, 7, offset))
    ]
    assert paged_rows == rows_of(largest_files(blocks_df, 14))
    deep_page_df = largest_files(blocks_df, 7, 7, top_rows=7)
    assert (deep_page_df.dtypes, rows_of(deep_page_df)) == (
        largest_files(blocks_df, 7).dtypes,
        paged_rows[7:],
    )


def test_embedded_hive_catalog_creates_no_files_in_working_directory(spark):
    entries_before = set(Path.cwd().iterdir())
    session = hive.get_hive_session(spark)
    assert session.catalog.databaseExists(
        catalog.create_unique_database(session, "test")
    )
    assert set(Path.cwd().iterdir()) == entries_before


def test_hive_udf_is_dropped_on_context_exit(spark):
    session = hive.get_hive_session(spark)
    with hive.compiled_function(session, hive.MASK_UDF_CLASS) as mask_udf:
        assert session.range(1).select(mask_udf(lit("Ab_7é"))).first()[0] == "Xx_nx"
    assert session.sql("SHOW USER FUNCTIONS").isEmpty()


def test_interrupted_table_swap_leaves_no_orphaned_staging_table(
    spark, database, monkeypatch
):
    original_sql = spark.sql

    def fail_on_rename(query, *args, **kwargs):
        if "RENAME" in query:
            raise InterruptedError
        return original_sql(query, *args, **kwargs)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(spark, "sql", fail_on_rename)
        catalog.replace_table_via_staging(spark.range(2), database, "numbers")
    assert catalog.list_tables(spark, database) == []
    catalog.replace_table_via_staging(spark.range(3), database, "numbers")
    table_names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    assert table_names == ["numbers"]
    assert spark.table(f"{database}.numbers").count() == 3
