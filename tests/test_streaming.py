"""Tests for streaming jobs across restarts, crashes, late data and redeliveries."""

import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tarn.functions.times import from_epoch_micros
from tarn.sources.versions import AppendTable
from tarn.streaming import applications, ingest, nodes, wallets, windows
from tarn.streaming.replay import replay
from tarn.streaming.sinks import (
    FAN_IN,
    InsertOnlySink,
    UpsertSink,
    get_covering_batches,
)
from tests.helpers import at, list_data_files, delete_last_commit, rows_of, rows_scanned


class StreamHarness:
    """Appends rows to a streaming job's source and runs the job until they are processed."""

    def __init__(self, spark, frame, folder, table, job, **options):
        self.spark = spark
        self.frame = frame
        self.table = table
        self.job = job
        self.source = f"{folder}/in"
        self.destination = f"{folder}/out"
        self.options = options

    def deliver(self, *rows) -> None:
        self.frame(self.table, *rows).coalesce(1).write.parquet(
            self.source, mode="append"
        )
        self.run()

    def run(self) -> None:
        self.job(
            self.spark, self.source, self.destination, None, **self.options
        ).awaitTermination()

    def crash_before_commit(self) -> None:
        delete_last_commit(self.destination)


@pytest.fixture
def stream(spark, frame, folder):
    return lambda table, job, **options: StreamHarness(
        spark, frame, folder, table, job, **options
    )


def make_heartbeat(node_id: int, sent_at, received_at=None, **extra_fields) -> dict:
    timestamps = {"sent_at": sent_at, "received_at": received_at or sent_at}
    return {"node_id": node_id, "cluster_id": 1, **timestamps, **extra_fields}


def event(line_no: int, event_type: str, fields: dict) -> tuple:
    return (
        "app",
        1,
        line_no,
        json.dumps({"Event": f"SparkListener{event_type}", **fields}),
    )


def to_epoch_millis(seconds: int) -> int:
    return 1741485600000 + seconds * 1000


def test_missing_source_raises_clear_error(spark, folder):
    with pytest.raises(FileNotFoundError, match="no folder .*absent"):
        ingest.watch_path(spark, f"{folder}/absent", f"{folder}/out")


def test_running_query_ingests_only_captures_for_watched_path(spark, frame, folder):
    Path(folder, "in").mkdir()
    query = ingest.watch_path(
        spark, f"{folder}/in", f"{folder}/out", timedelta(seconds=0.2), "/a"
    )
    try:
        for _ in range(2):
            captures = frame("report_captures", (1, 1, at(), "/a"), (2, 1, at(), "/"))
            captures.write.parquet(f"{folder}/in", mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(ingest.status_table(f"{folder}/out").read(spark), "capture_id") == [
        (1,)
    ]


def test_lines_are_stored_exactly_once_despite_redelivery_and_crashes(spark, stream):
    job = stream("landed_trades", ingest.ingest_lines)
    first = ("f", 1, at(), " ")
    second = ("f", 2, at(86_400), "x")
    job.deliver(first, first)
    job.crash_before_commit()
    job.deliver(first, second)
    files_before_rerun = list_data_files(job.destination)
    job.run()
    assert list_data_files(job.destination) == files_before_rerun
    assert rows_of(ingest.raw_zone_table(job.destination).read(spark)) == [
        first,
        second,
    ]


def test_backfill_with_old_modification_times_is_stored_exactly_once(
    spark, frame, stream
):
    job = stream("landed_trades", ingest.ingest_lines)
    recent_row = ("f", 1, at(), "a")
    backfill_row = ("g", 1, at(), "b")
    job.deliver(recent_row)
    frame("landed_trades", backfill_row).coalesce(1).write.parquet(
        f"{job.source}/backfill"
    )
    for file in list_data_files(f"{job.source}/backfill"):
        os.utime(file, (time.time() - 30 * 86_400,) * 2)
    job.run()
    job.run()
    assert rows_of(ingest.raw_zone_table(job.destination).read(spark)) == [
        recent_row,
        backfill_row,
    ]


def test_compaction_limits_directories_read_in_long_running_stream(
    spark, frame, folder
):
    insert_sink = InsertOnlySink(f"{folder}/a", ["n"], "t", 2)
    upsert_sink = UpsertSink(f"{folder}/b", ["n"], 2)
    for batch_id in range(9):
        rows = [(n, at(), batch_id) for n in range(batch_id + 1)]
        batch_df = frame("n int, t timestamp_ntz, batch int", *rows)
        insert_sink.write(batch_df, batch_id)
        upsert_sink.write(
            batch_df.where((col("n") == 0) | (col("n") == batch_id)), batch_id
        )
    assert rows_of(insert_sink.read(spark), "n", "batch") == [(n, n) for n in range(9)]
    assert rows_of(upsert_sink.read(spark), "n", "batch") == [
        (0, 8),
        *[(n, n) for n in range(1, 9)],
    ]
    assert (
        len({Path(file).parent for file in upsert_sink.read(spark).inputFiles()}) == 2
    )
    assert max(len(get_covering_batches(0, end, FAN_IN)) for end in range(2881)) <= 25


def test_heartbeat_deduplication_keeps_first_delivery_regardless_of_delay(
    spark, stream
):
    job = stream("node_heartbeats", ingest.store_heartbeats)
    job.deliver(
        make_heartbeat(1, at(), at(2), transfers=2), make_heartbeat(1, at(), at(1))
    )
    job.deliver(make_heartbeat(1, at(), at(10**7), transfers=3))
    stored_df = ingest.heartbeat_table(job.destination).read(spark)
    assert rows_of(stored_df, "received_at", "transfers") == [(at(1), None)]


def test_batch_is_deduplicated_against_all_versions_with_matching_dates(
    spark, frame, folder
):
    sink = InsertOnlySink(folder, ["n"], "t")
    monday, tuesday = at(), at(86_400)
    batches = [
        [(1, monday)],
        [(2, tuesday)],
        [],
        [(3, monday)],
        [(1, monday), (3, monday)],
    ]
    for batch_id, rows in enumerate(batches):
        sink.write(frame("n int, t timestamp_ntz", *rows), batch_id)
    assert rows_of(sink.read(spark), "n") == [(1,), (2,), (3,)]
    assert AppendTable(spark, folder).read([4]).isEmpty()


def test_upsert_sink_reads_from_latest_compaction_onwards(spark, frame, folder):
    sink = UpsertSink(folder, ["key"], fan_in=2)
    for batch_id, key in enumerate("abacd"):
        sink.write(frame("key string, n int", (key, batch_id)), batch_id)
    assert rows_of(sink.read(spark, 3)) == [("a", 2), ("b", 1), ("c", 3)]
    assert rows_of(sink.read(spark)) == [("a", 2), ("b", 1), ("c", 3), ("d", 4)]
    assert all("version=3" in path for path in sink.read(spark, 3).inputFiles())


def test_rows_scanned_per_batch_stay_constant_as_stream_grows(spark, folder):
    def make_batch(batch_id: int):
        ids_df = spark.range(100 * batch_id, 100 * (batch_id + 1), numPartitions=1)
        return ids_df.withColumn("t", from_epoch_micros("id"))

    insert_sink = InsertOnlySink(f"{folder}/a", ["id"], "t", 2)
    upsert_sink = UpsertSink(f"{folder}/b", ["id"], 2)
    scanned_row_counts = []
    for batch_id in range(11):
        insert_sink.write(make_batch(batch_id), batch_id)
        upsert_sink.write(make_batch(batch_id), batch_id)
        if batch_id in (2, 6, 10):
            overlapping_df = make_batch(batch_id).union(make_batch(batch_id + 1))
            lookups = insert_sink.keys_around(
                overlapping_df, batch_id + 1
            ), upsert_sink.read(spark, batch_id, overlapping_df.drop("t"))
            scanned_row_counts += map(rows_scanned, lookups)
    assert scanned_row_counts == [100] * 6


def test_replayed_batch_is_not_double_counted(spark, stream):
    job = stream("node_heartbeats", windows.track_transfers)
    job.deliver(make_heartbeat(1, at(3600), transfers=1))
    job.crash_before_commit()
    job.deliver(
        make_heartbeat(1, at(3629, 999_999), transfers=3), make_heartbeat(1, at())
    )
    load_df = windows.transfer_load_table(job.destination).read(spark)
    assert rows_of(load_df, "window_start", "deliveries", "mean_transfers") == [
        *[(at(start), 1, None) for start in (-60, -30, 0)],
        *[(at(3600 + start), 2, 2.0) for start in (-60, -30, 0)],
    ]


def test_replay_raises_instead_of_dropping_late_rows(frame):
    request_times = enumerate([at(50_000), at(50_001), at()])
    requests = frame(
        "container_allocations",
        *[{"vcores": n, "requested_at": t} for n, t in request_times],
    )
    with pytest.raises(ValueError, match="Delivery 2 has rows that are later"):
        replay(requests, col("vcores"), windows.total_requests)


def test_late_rows_do_not_update_closed_window(spark, stream):
    job = stream("node_heartbeats", windows.count_until_closed)
    job.deliver(make_heartbeat(1, at(60)), make_heartbeat(1, at()))
    job.crash_before_commit()
    job.deliver(make_heartbeat(1, at(29)), make_heartbeat(1, at(30)))
    job.deliver(make_heartbeat(1, at(1)))
    assert rows_of(windows.read_late_heartbeat_counts(spark, job.destination)) == [
        (at(), 1, 1, 2),
        (at(30), 1, 1, 0),
        (at(60), 1, 1, 0),
    ]


def test_session_extends_across_restart_at_exact_gap_duration(spark, stream):
    def make_request(requested_at, user="u"):
        return {
            "cluster_id": 1,
            "user_name": user,
            "requested_at": requested_at,
            "memory_mb": 1,
        }

    job = stream("container_allocations", windows.follow_sessions)
    job.deliver(
        make_request(at()), make_request(at(1800), "other"), make_request(at(), None)
    )
    job.deliver(
        make_request(at(1800)),
        make_request(at(3600, 1)),
        make_request(at(9000), "other"),
    )
    assert rows_of(windows.read_user_sessions(spark, job.destination)) == [
        (1, "other", at(1800), at(1800), 1, 1),
        (1, "other", at(9000), at(9000), 1, 1),
        (1, "u", at(), at(1800), 2, 2),
        (1, "u", at(3600, 1), at(3600, 1), 1, 1),
    ]


def test_disk_alerts_are_emitted_exactly_once(spark, frame, stream):
    inventory = frame("datanodes", {"node_id": 1, "host": "known"})
    job = stream("node_heartbeats", nodes.raise_disk_alerts, nodes=inventory)
    job.deliver(
        *[
            make_heartbeat(1, at(), used_bytes=used, capacity_bytes=100)
            for used in (99, 100, 100)
        ]
    )
    job.crash_before_commit()
    job.deliver(make_heartbeat(2, at(), used_bytes=2**62, capacity_bytes=2**62))
    alerts = nodes.read_disk_alerts(spark, job.destination)
    assert rows_of(alerts, "node_id", "host") == [(1, "known"), (1, "known"), (2, None)]


def test_node_is_marked_dead_only_after_timeout_is_exceeded(spark, stream):
    job = stream("node_heartbeats", nodes.follow_liveness)
    job.deliver(
        make_heartbeat(1, at(0, 1)),
        make_heartbeat(2, at()),
        make_heartbeat(3, at(90, 1)),
    )
    job.crash_before_commit()
    job.deliver(make_heartbeat(1, at(90, 1)), make_heartbeat(2, at(91)))
    assert rows_of(nodes.read_node_transitions(spark, job.destination)) == [
        (1, at(0, 1), "live"),
        (2, at(), "live"),
        (2, at(90), "dead"),
        (2, at(91), "live"),
        (3, at(90, 1), "live"),
    ]


def test_history_counts_distinct_ids_and_prefers_earliest_line(spark, stream):
    def make_task_end(line_no, task_id):
        return event(line_no, "TaskEnd", {"Task Info": {"Task ID": task_id}})

    job = stream("event_log_lines", applications.refresh_history)
    job.deliver(
        event(5, "ApplicationStart", {"User": "late"}),
        make_task_end(6, 1),
        make_task_end(7, 32_769),
    )
    job.crash_before_commit()
    app_start = event(1, "ApplicationStart", {"User": "u"})
    app_end = event(9, "ApplicationEnd", {})
    job.deliver(app_start, app_end, make_task_end(8, 1))
    history = applications.application_history(job.destination).read(spark)
    assert rows_of(history, "user_name", "completed", "jobs", "tasks") == [
        ("u", True, 0, 2)
    ]


@pytest.mark.parametrize("lateness", [None, timedelta(hours=1)])
def test_job_end_matches_start_regardless_of_arrival_order(spark, stream, lateness):
    def make_job_start(job_id, seconds):
        return event(
            0,
            "JobStart",
            {"Job ID": job_id, "Submission Time": to_epoch_millis(seconds)},
        )

    def make_job_end(job_id, seconds):
        return event(
            0, "JobEnd", {"Job ID": job_id, "Completion Time": to_epoch_millis(seconds)}
        )

    job = stream("event_log_lines", applications.match_job_ends, lateness=lateness)
    job.deliver(
        make_job_start(1, 59),
        make_job_end(2, 70),
        make_job_end(2, 65),
        make_job_start(3, 10),
    )
    job.deliver(
        make_job_end(1, 119),
        make_job_start(2, 65),
        make_job_end(3, 71),
        make_job_end(3, 9),
        make_job_start(1, 59),
    )
    result = applications.job_deadlines(spark, job.destination)
    assert rows_of(result, "job_id", "completed_at", "overdue") == [
        (1, at(119), False),
        (2, at(65), False),
        (3, None, True),
    ]


def test_cdc_writes_one_version_per_batch_and_delete_supersedes_older_updates(
    spark, stream
):
    job = stream("wallet_feed", wallets.apply_changes)
    job.deliver((1, 1, "D", at(5)), (2, 2, "U", at(5)), (3, 3, "U", at(5)))
    job.crash_before_commit()
    job.deliver(
        (4, 1, "U", at(4)), (5, 2, "U", at(5)), (6, 3, "D", at(6)), (7, None, "U", at())
    )
    change_log = wallets.open_wallet_log(spark, job.destination)
    assert AppendTable(spark, f"{job.destination}/log").versions() == [0, 1]
    assert rows_of(change_log.state(0), "wallet_id", "change_id") == [(2, 2), (3, 3)]
    assert rows_of(change_log.state(), "wallet_id", "change_id") == [(2, 5)]
