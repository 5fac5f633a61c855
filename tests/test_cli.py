"""Test the CLI in-process, using the shared test SparkSession."""

from pathlib import Path

import pytest

from tarn.cli import main
from tarn.plans.workspace import make_unique_name
from tarn.sources.versions import SnapshotTable
from tarn.streaming import state
from tarn.streaming.ingest import status_table
from tarn.versioned.changelog import ChangeLog
from tests.helpers import at, rows_of


@pytest.fixture
def tarn(spark, monkeypatch, capsys):
    monkeypatch.setattr("tarn.cli.build_session", lambda *_: spark)

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    return run_cli


def test_output_option_writes_job_result(spark, tarn, data_dir, folder):
    tarn("--output", folder, "run", "disk_pressure", data_dir)
    assert "over_limit" in SnapshotTable(spark, folder).read().columns


def test_warehouse_start_backup_and_restore(spark, tarn, data_dir, folder):
    source_db = make_unique_name("first")
    restored_db = make_unique_name("second")
    assert "created" in tarn("start", folder, source_db, data_dir, "wallets")
    tarn("backup", source_db, f"{folder}/backups", "--time", "2025-03-09T13:30")
    assert "2025-03-09 12:00:00" in tarn(
        "restore", f"{folder}/backups", folder, restored_db
    )
    assert rows_of(spark.table(f"{restored_db}.wallets")) == rows_of(
        spark.table(f"{source_db}.wallets")
    )
    assert "wallets" in tarn("census", restored_db)


def test_watch_once_prints_and_writes_status(spark, frame, tarn, folder):
    frame("report_captures", (1, 1, at(), "/"), (2, 1, at(), "/a")).write.parquet(
        f"{folder}/in"
    )
    output = tarn("watch", f"{folder}/in", f"{folder}/out", "--once")
    assert (
        output.startswith("cluster 1  [2025-03-09 02:00:00]  live=n/a")
        and output.count("\n") == 1
    )
    assert rows_of(status_table(f"{folder}/out").read(spark), "path") == [("/",)]


def test_sql_binds_tables_and_parameters(tarn, data_dir):
    query = "SELECT lower(r_name) FROM {region} WHERE r_name = :name"
    assert "asia" in tarn("sql", data_dir, query, "--set", "name=ASIA")


def test_promote_records_counts_in_version_history(tarn, data_dir, folder):
    assert "Promotion(lines=" in tarn(
        "promote", f"{data_dir}/landed_trades.parquet", folder
    )
    assert '"superseded"' in tarn("versions", f"{folder}/trades")


def test_as_of_reads_change_log_at_timestamp(frame, tarn, folder):
    changes_df = frame(
        "catalog_history", (1, 0, at(), "I", "early"), (1, 1, at(9), "U", "late")
    )
    ChangeLog(changes_df, ["entry_id"]).save(folder)
    assert "early" in tarn("as-of", folder, "--time", at(8).isoformat())


def test_reports_apply_pagination_and_path_options(tarn, data_dir, folder):
    page = tarn("largest-files", data_dir, "--page-size", "2", "--offset", "70")
    assert "|71 " in page and "|73 " not in page
    assert "|/ " not in tarn("status", data_dir, folder, "--path", "/datasets")


def test_backtest_applies_parameter_grid_and_fee(spark, tarn, data_dir, folder):
    tarn(
        "backtest", data_dir, folder, "--fast", "2", "--slow", "4", "9", "--fee", "0.5"
    )
    results_df = SnapshotTable(spark, f"{folder}/backtests").read()
    assert set(rows_of(results_df, "fast", "slow")) == {(2, 4), (2, 9)}
    assert results_df.where("entries > 0 AND max_drawdown < 0.49").isEmpty()


def test_accepts_custom_housekeeping_rules_and_json_paths(tarn, data_dir, folder):
    Path(folder, "rules.csv").write_text(
        "rule_no,folder,days,size_limit,action\n7,/,0,,inspect\n"
    )
    assert "inspect" in tarn("housekeeping", data_dir, f"{folder}/rules.csv")
    tarn("store-events", data_dir, f"{folder}/events")
    assert "JobFailed" in tarn(
        "paths", f"{folder}/events", '{"ends": {"path": ["Job Result"]}}'
    )


def test_alert_times_out_after_stream_is_marked_complete(spark, frame, tarn, folder):
    frame("report_captures", (1, 1, at(), "/", "Under replicated: 4")).write.parquet(
        f"{folder}/in"
    )
    tarn("complete", f"{folder}/out", at(8).isoformat())
    tarn("alerts", f"{folder}/in", f"{folder}/out", "--once", "--timeout", "7")
    transitions = rows_of(
        state.read_results(spark, f"{folder}/out"), "transition", "changed_at"
    )
    assert transitions == [("opened", at()), ("timed_out", at(7))]
