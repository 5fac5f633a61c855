"""Tests for file formats, versioned tables, partitioned datasets and log readers."""

import gzip
import hashlib
import random
import subprocess
import sys
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from tarn.history.applications import jobs
from tarn.history.tasks import summarise_stage_attempts
from tarn.plans.workspace import get_checkpoint_dir
from tarn.session import temporary_settings
from tarn.sources import formats, log_folders, text_files
from tarn.sources.partitions import PartitionedDataset
from tarn.sources.versions import AppendTable, SchemaMismatchError, SnapshotTable
from tests.helpers import at, list_data_files, explain_plan, rows_of
from tests.rough_tables import EDGE_CASE_TEXTS


@pytest.mark.parametrize("file_format", ["csv", "json", "xml", "orc", "parquet"])
def test_format_round_trip_preserves_values(spark, frame, folder, file_format):
    texts = [*EDGE_CASE_TEXTS, None, "text", '"', ",", "\n", "\u2028"]
    rng = random.Random(4)
    alphabet = [
        '"',
        "'",
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "#",
        "<",
        "&",
        "N",
        "\x85",
        "\ufeff",
    ]
    if file_format != "xml":
        alphabet += ["\x00", "\x01", "\x1a"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(2_000)]
    rows = [
        (text, n, Decimal("-0.00000001"), at(0, n), text)
        for n, text in enumerate(texts)
    ]
    source_df = frame(
        "text string, n int, d decimal(20,8), t timestamp_ntz, last string", *rows
    )
    formats.export_files(source_df, f"{folder}/files", file_format)
    reloaded_df = formats.read_files(
        spark, f"{folder}/files", file_format, source_df.schema
    )
    assert rows_of(reloaded_df) == rows_of(source_df)


def test_malformed_records_are_quarantined_with_raw_text(spark, frame, folder):
    # Synthetic input with two deliberately malformed records.
    Path(folder, "in.csv").write_text("n,text\n1,fine\nx,not a number\n2,too,many\n")
    schema = frame("n int, text string").schema
    table = formats.load_files(
        spark, f"{folder}/in.csv", "csv", schema, f"{folder}/table"
    )
    assert rows_of(table.accepted(), "n", "text") == [(1, "fine")]
    quarantined_rows = rows_of(table.quarantined(), formats.RAW_RECORD_COL)
    assert quarantined_rows == [("2,too,many",), ("x,not a number",)]
    assert table.versions.notes() == {"accepted": 1, "quarantined": 2}


def test_failed_or_rejected_write_preserves_latest_version(spark, folder):
    table = SnapshotTable(spark, folder)
    table.write(spark.range(3))

    def reject_write(_):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        table.write(spark.range(9), review=reject_write)
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).where((col("id") < 8) | raise_error("stopped").isNull())
        )
    assert table.versions() == [0] and table.read().count() == 3
    assert table.write(spark.range(5)) == 1
    assert (table.read(0).count(), table.read().count()) == (3, 5)


def test_time_travel_resolves_version_as_of_timestamp(spark, folder):
    table = SnapshotTable(spark, folder)
    for size in (1, 2):
        table.write(spark.range(size), notes={"size": size})
    first, second = table.history().collect()
    assert (first.version, second.notes) == (0, '{"size": 2}')
    just_before = second.written_at - timedelta(microseconds=1)
    assert (table.version_at(just_before), table.version_at(second.written_at)) == (
        0,
        1,
    )
    with pytest.raises(FileNotFoundError):
        table.version_at(datetime.min)


def test_schema_evolution_is_opt_in_and_preserves_existing_files(spark, frame, folder):
    table = AppendTable(spark, folder)
    table.append(frame("a int, b string", (1, "x")))
    original_files = list_data_files(folder)
    new_column_df = frame("c int, a int", (7, 2))
    with pytest.raises(SchemaMismatchError, match="Unknown columns: c"):
        table.append(new_column_df)
    with pytest.raises(SchemaMismatchError, match="a is string"):
        table.append(frame("a string", ("2",)), evolve=True)
    table.append(new_column_df, evolve=True)
    assert rows_of(table.read()) == [(1, "x", None), (2, None, 7)]
    assert list_data_files(table.folder(0)) == original_files


def test_partition_discovery_pruning_and_dynamic_overwrite(spark, frame, folder):
    monday, tuesday, wednesday = (date(2025, 3, day) for day in (3, 4, 5))
    df = frame("n int, day date", (1, monday), (2, tuesday))
    dataset = PartitionedDataset(spark, folder, df.schema, ["day"])
    dataset.append(df)
    monday_files = list_data_files(f"{folder}/day={monday}")
    frame("n int", (3,)).write.parquet(f"{folder}/day={wednesday}")
    for _ in range(2):
        dataset.replace_partitions(frame("n int, day date", (9, tuesday)))
    assert rows_of(dataset.read()) == [(1, monday), (3, wednesday), (9, tuesday)]
    assert list_data_files(f"{folder}/day={monday}") == monday_files
    monday_df = dataset.read().where(col("day") == monday)
    assert "PartitionFilters: [isnotnull(day" in explain_plan(monday_df)


def test_inventory_selects_files_by_glob_pattern(spark, folder):
    content = "é\n\nlast\n".encode()
    Path(folder, "a b+%41.csv").write_bytes(content)
    Path(folder, "other.CSV").write_bytes(content)
    assert rows_of(text_files.build_file_inventory(spark, f"{folder}/*.csv")) == [
        (
            f"file:{folder}/a b+%41.csv",
            3,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
    ]
    assert text_files.build_file_inventory(spark, f"{folder}/*.txt").isEmpty()


def test_line_numbers_are_continuous_across_file_splits(spark, as_at_scale, folder):
    log_dir = Path(folder, "application_1_0002")
    log_dir.mkdir()
    text = "".join(f"{n}\n" for n in range(1, 2001))
    (log_dir / "stderr").write_text(text)
    (log_dir / "stdout.gz").write_bytes(gzip.compress(text.encode()))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = log_folders.read_text_logs(spark, folder).collect()
    assert len(lines) == 4000 and {row.app_id for row in lines} == {
        "application_1_0002"
    }
    assert all(row.line_no == int(row.line) for row in lines)


def test_parses_event_log_written_by_spark(spark, folder):
    script = (
        "from tarn.session import build_session\n"
        f"settings = {{'spark.eventLog.enabled': 'true', 'spark.eventLog.dir': {folder!r}}}\n"
        "spark = build_session(master='local[2]', settings=settings)\n"
        "spark.range(100, numPartitions=3).collect()\n"
        "spark.stop()"
    )
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, timeout=300
    )
    lines = log_folders.read_event_logs(spark, folder)
    assert rows_of(jobs(lines), "job_id", "result", "stage_count") == [
        (0, "JobSucceeded", 1)
    ]
    assert rows_of(
        summarise_stage_attempts(lines), "stage_id", "tasks", "failed_tasks"
    ) == [(0, 3, 0)]


def test_checkpoint_dir_is_required_on_a_cluster(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=yarn_context, conf={}))
