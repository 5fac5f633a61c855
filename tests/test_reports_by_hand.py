"""Report tests on small synthetic datasets with hand-computed expected results."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tarn.health import blocks, heartbeats
from tarn.history import applications, tasks
from tarn.trades.candles import candles
from tarn.usage import load
from tarn.warehouse.reports import site_sections
from tests.helpers import at, rows_of

HORIZON = at(100)


@pytest.fixture
def storage(frame):
    """Nodes 1 and 2 share a rack, 3 has no rack, 4 and 6 are decommissioning, and 5 is dead."""
    states = ["LIVE", "LIVE", "LIVE", "RETIRING", "DEAD", "RETIRING"]
    racks = ["/r1", "/r1", None, "/r2", "/r2", "/r2"]
    nodes = [
        (n, 1, f"h{n}", rack, state)
        for n, (rack, state) in enumerate(zip(racks, states), 1)
    ]
    files = [("/a", 10, 3), ("/a", 20, 2), ("/b", 40, 3), ("/c", 80, 1), ("/d", 5, 2)]
    replicas = {1: [1, 2, 2, 4], 2: [1, 3, 4], 3: [3, 5], 4: [4], 5: [1, 3]}
    return (
        frame(
            "fs_blocks",
            *[(n, 1, path, 0, *rest) for n, (path, *rest) in enumerate(files, 1)],
        ),
        frame(
            "block_replicas",
            *[(block, node) for block in replicas for node in replicas[block]],
        ),
        frame("datanodes", *nodes),
    )


@pytest.fixture
def cluster(frame):
    """One node with 1,000 MB and 10 vcores, and five containers; the last is never allocated."""

    def make_container(
        container_id, app_id, user, is_master, offsets, memory_mb, vcores=1
    ):
        timestamps = [None if seconds is None else at(seconds) for seconds in offsets]
        return (
            container_id,
            1,
            app_id,
            "spring",
            user,
            is_master,
            1,
            *timestamps,
            memory_mb,
            vcores,
        )

    containers = frame(
        "container_allocations",
        make_container(1, "a", "ann", True, (0, 0, 30), 200),
        make_container(2, "a", "ann", False, (5, 10, 20), 400),
        make_container(3, "b", "bob", True, (8, 20, None), 100, 6),
        make_container(4, "b", "bob", False, (25, 25, 28), 800),
        make_container(5, "c", "bob", False, (90, None, None), 50),
    )
    node = {"node_id": 1, "cluster_id": 1, "memory_mb": 1000, "vcores": 10}
    return containers, frame("datanodes", node), HORIZON


def make_task_end_event(
    app_id: str, task_id: int, host: str, duration_ms: int, failed: bool = False
) -> tuple:
    task_info = {
        "Task ID": task_id,
        "Host": host,
        "Launch Time": 0,
        "Finish Time": duration_ms,
    }
    event = {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": 0,
        "Stage Attempt ID": 0,
        "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success"},
        "Task Info": {**task_info, "Failed": failed},
        "Task Metrics": {"Executor Run Time": duration_ms},
    }
    return app_id, 1, task_id, json.dumps(event)


def test_files_to_repair(storage):
    assert rows_of(blocks.find_files_to_repair(*storage)) == [
        (1, "/a", "under_replicated", 0, 1, 1, 10),
        (1, "/b", "last_copy", 0, 1, 2, 80),
        (1, "/c", "corrupt", 1, 0, 0, 0),
    ]


def test_rack_loss_exposure(storage):
    expected = [(1, "/default-rack", 1, 40, 0), (1, "/r1", 1, 10, 1)]
    assert rows_of(blocks.compute_rack_loss_exposure(*storage)) == expected


def test_decommission_progress(storage):
    expected = [(4, 1, "h4", 3, 2, 90, False), (6, 1, "h6", 0, 0, 0, True)]
    assert rows_of(blocks.compute_decommission_progress(*storage)) == expected


def test_disk_balance(frame):
    readings = [(1, 0, 0), (1, 3, 900), (2, 0, 450), (3, 0, 150), (3, 3, None)]
    heartbeats_df = frame(
        "node_heartbeats",
        *[(n, 1, at(s), at(s), used, 1000) for n, s, used in readings],
    )
    assert rows_of(
        heartbeats.compute_disk_balance(heartbeats_df),
        "node_id",
        "cluster_pct",
        "bytes_to_move",
    ) == [
        (1, 50.0, pytest.approx(300)),
        (2, 50.0, 0.0),
        (3, 50.0, pytest.approx(-250)),
    ]


def test_disk_fill_forecast_for_growing_flat_full_and_single_reading_disks(frame):
    usage = {1: [100, 200, 300], 2: [500, 500], 3: [800, 900], 4: [1]}
    readings = [
        (node, at(10 * k), used) for node in usage for k, used in enumerate(usage[node])
    ]
    heartbeat_rows = [
        (node, 1, time, time, used, 1000) for node, time, used in readings
    ]
    assert rows_of(
        heartbeats.forecast_disk_fill(frame("node_heartbeats", *heartbeat_rows), 80)
    ) == [
        (1, 3, pytest.approx(10), pytest.approx(50)),
        (2, 2, 0.0, None),
        (3, 2, pytest.approx(10), 0.0),
    ]


def test_queue_exceeds_share_by_memory_or_vcores(cluster):
    assert rows_of(load.queue_shares(*cluster)) == [(1, "spring", 1100, 8, 1.1, 90.0)]


def test_master_shares(cluster):
    assert rows_of(load.master_shares(*cluster)) == [(1, "spring", 2, 300, 200.0, 10.0)]


def test_user_shares(cluster):
    expected = [
        (1, "spring", "ann", 600, 500.0, 10.0),
        (1, "spring", "bob", 900, 500.0, 3.0),
    ]
    assert rows_of(load.user_shares(*cluster)) == expected


def test_concurrent_applications(cluster):
    result = load.concurrent_applications(cluster[0], HORIZON, most=2)
    assert rows_of(result) == [(1, "spring", 2, 1, 32.0)]


def test_waiting_requests(cluster):
    assert rows_of(load.waiting_requests(cluster[0], HORIZON)) == [
        (1, "spring", 2, 500, 25.0)
    ]


def test_node_overcommit(cluster):
    assert rows_of(load.node_overcommit(*cluster)) == [(1, 1000, 10, 1100, 8, 3.0)]


def test_failures_by_host(frame):
    task_ends = [
        make_task_end_event("a", 0, "x", 7, True),
        make_task_end_event("a", 1, "x", 9),
        make_task_end_event("a", 2, "y", 1),
    ]
    lines = frame(
        "event_log_lines",
        *task_ends,
        task_ends[0],
        make_task_end_event("b", 0, "x", 5, True),
    )
    expected = [("x", 3, 2, pytest.approx(2 / 3), 2, 2, 12), ("y", 1, 0, 0.0, 1, 0, 0)]
    assert rows_of(tasks.count_failures_by_host(lines)) == expected


def test_straggler_must_exceed_multiple_of_median_duration(frame):
    task_ends = [make_task_end_event("a", n, "x", 10) for n in range(3)]
    task_ends += [
        make_task_end_event("a", 3, "y", 20),
        make_task_end_event("a", 4, "y", 21),
        make_task_end_event("a", 5, "z", 99, True),
    ]
    lines = frame(
        "event_log_lines", *task_ends, make_task_end_event("few", 0, "z", 500)
    )
    result = tasks.count_stragglers_by_host(lines, slowdown=2, min_tasks=5)
    assert rows_of(result) == [("x", 3, 0, 0.0, 0), ("y", 2, 1, 0.5, 11)]


def test_candles_do_not_overflow_on_max_decimal_values(frame):
    max_decimal = Decimal("9999999999.99999999")
    amount_fields = "price decimal(18,8), quantity decimal(18,8)"
    schema = f"market string, traded_at timestamp_ntz, trade_id long, {amount_fields}"
    trades = frame(
        schema,
        *[("m", at(), trade_id, max_decimal, max_decimal) for trade_id in range(200)],
    )
    result = rows_of(candles(trades), "trades", "volume", "vwap")
    assert result == [(200, 200 * max_decimal, pytest.approx(1e10))]


def test_site_sections(frame):
    urls = [
        "https://A.example.org/en/1?x=1&utm_source=s",
        "http://a.example.org:80/en/1#top",
    ]
    urls += [
        "https://a.example.org//en/2?butm_=1",
        "https://a.example.org",
        "no address",
        None,
    ]
    assert rows_of(site_sections(frame("pages", *enumerate(urls)))) == [
        (None, None, 2, 0, 0, 0, 0),
        ("a.example.org", None, 1, 1, 1, 0, 0),
        ("a.example.org", "en", 3, 2, 2, 1, 1),
    ]


def test_jobs_use_first_start_and_end_events(frame):
    def make_job_start(
        job_id: int | None, epoch_millis: int, stage_ids: list[int] | None
    ) -> str:
        fields = {
            "Job ID": job_id,
            "Submission Time": epoch_millis,
            "Stage IDs": stage_ids,
        }
        return json.dumps({"Event": "SparkListenerJobStart", **fields})

    def make_job_end(job_id: int, epoch_millis: int | None, result: str | None) -> str:
        fields = {
            "Job ID": job_id,
            "Completion Time": epoch_millis,
            "Job Result": {"Result": result},
        }
        return json.dumps({"Event": "SparkListenerJobEnd", **fields})

    def from_epoch_seconds(seconds: int) -> datetime:
        return datetime(1970, 1, 1, second=seconds)

    lines = frame(
        "event_log_lines",
        ("a", 2, 1, make_job_start(0, 9000, [1])),
        ("a", 1, 7, make_job_start(0, 1000, [1, 2, 2])),
        ("a", 1, 8, make_job_end(0, 2000, "JobSucceeded")[:-1]),
        ("a", 1, 9, make_job_end(0, 4000, "JobFailed")),
        ("a", 2, 2, make_job_end(0, 3000, "JobSucceeded")),
        ("a", 2, 3, make_job_end(1, 5000, "JobSucceeded")),
        ("a", 2, 4, make_job_start(1, 7000, [])),
        ("a", 2, 5, make_job_start(2, 8000, None)),
        ("a", 2, 6, make_job_end(2, None, None)),
        ("a", 2, 7, make_job_end(3, 9000, "JobSucceeded")),
        ("a", 2, 8, make_job_start(None, 9000, [4])),
        ("b", 1, 1, make_job_start(0, 2000, [0])),
    )
    assert rows_of(applications.jobs(lines)) == [
        ("a", 0, from_epoch_seconds(1), from_epoch_seconds(4), 3000, "JobFailed", 3),
        (
            "a",
            1,
            from_epoch_seconds(7),
            from_epoch_seconds(5),
            -2000,
            "JobSucceeded",
            0,
        ),
        ("a", 2, from_epoch_seconds(8), None, None, None, None),
        ("b", 0, from_epoch_seconds(2), None, None, "Unfinished", 1),
    ]


def test_stage_attempts_interpolate_quartiles_using_first_end_event_per_task(frame):
    def make_task_end(
        task_id, attempt_id, duration_ms, failed=False, shuffle_bytes=None
    ) -> str:
        task_info = {
            "Task ID": task_id,
            "Launch Time": 0,
            "Finish Time": duration_ms,
            "Failed": failed,
        }
        metrics = shuffle_bytes and {
            "Shuffle Read Metrics": {"Remote Bytes Read": shuffle_bytes},
            "Shuffle Write Metrics": {"Shuffle Bytes Written": 10 * shuffle_bytes},
            "Disk Bytes Spilled": 100 * shuffle_bytes,
        }
        fields = {
            "Stage Attempt ID": attempt_id,
            "Task Info": task_info,
            "Task Metrics": metrics,
        }
        return json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": 4, **fields})

    events = [
        *[
            make_task_end(1, 0, 10, shuffle_bytes=1),
            make_task_end(2, 0, 20, shuffle_bytes=2),
            make_task_end(3, 0, 20),
            make_task_end(4, 0, 100, True),
        ],
        *[
            make_task_end(5, 0, None),
            make_task_end(1, 0, 999, True, 7),
            make_task_end(None, 0, 999),
            make_task_end(6, None, 999),
        ],
        *[
            make_task_end(7, 1, 0),
            make_task_end(8, 1, 0),
            make_task_end(9, 1, 6),
            make_task_end(10, 2, None, True),
        ],
    ]
    lines = frame(
        "event_log_lines", *[("a", 1, n, line) for n, line in enumerate(events)]
    )
    assert rows_of(tasks.summarise_stage_attempts(lines)) == [
        ("a", 4, 0, 5, 1, 17.5, 20.0, 40.0, 100, 5.0, 3, 30, 300),
        ("a", 4, 1, 3, 0, 0.0, 0.0, 3.0, 6, None, 0, 0, 0),
        ("a", 4, 2, 1, 1, None, None, None, None, None, 0, 0, 0),
    ]


@pytest.mark.parametrize("short_series", [0, 3, 100])
def test_stage_attempts_are_independent_of_short_series_threshold(
    frame, as_at_scale, short_series
):
    # Synthetic events, including duplicates, a truncated line and a task with no timestamps.
    long_stage = [
        make_task_end_event("long", n, "h", 10 * (n // 2), failed=n == 0)
        for n in range(9)
    ]
    untimed_event = {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": 0,
        "Stage Attempt ID": 0,
    }
    edge_cases = [
        ("untimed", 1, 1, json.dumps(untimed_event | {"Task Info": {"Task ID": 1}}))
    ]
    edge_cases += [
        ("long", 2, 1, long_stage[0][3][:-9]),
        ("long", 2, 2, None),
        make_task_end_event(None, 1, "h", 5),
    ]
    short_stage = [
        make_task_end_event("short", 1, "h", 4),
        make_task_end_event("short", 2, "h", 12),
    ]
    lines = frame(
        "event_log_lines",
        *long_stage,
        *long_stage[:4],
        *edge_cases,
        *short_stage,
        *short_stage,
    )
    assert rows_of(tasks.summarise_stage_attempts(lines, short_series)) == [
        ("long", 0, 0, 9, 1, 10.0, 20.0, 30.0, 40, 2.0, 0, 0, 0),
        ("short", 0, 0, 2, 0, 6.0, 8.0, 10.0, 12, 1.5, 0, 0, 0),
        ("untimed", 0, 0, 1, 0, None, None, None, None, None, 0, 0, 0),
    ]
    assert (
        rows_of(tasks.summarise_stage_attempts(frame("event_log_lines"), short_series))
        == []
    )
