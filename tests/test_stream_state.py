"""Tests for keyed state with timeouts and stream-stream outer joins across restarts and crashes."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tarn.session import temporary_settings
from tarn.streaming import alerts, failures, state
from tarn.streaming.clock import declare_complete
from tarn.streaming.runtime import count_dropped_late_rows, join_settings
from tests.helpers import at, delete_last_commit, sort_rows, rows_of


@pytest.fixture
def deliver(spark, frame, folder):
    """Append rows to each source of a job, run the job to completion and return its query."""

    def run(job, sources: dict[str, list], **options):
        for table, rows in sources.items():
            frame(table, *rows).coalesce(1).write.parquet(
                f"{folder}/{table}", mode="append"
            )
        query = job(
            spark,
            *[f"{folder}/{table}" for table in sources],
            f"{folder}/out",
            **options,
        )
        query.awaitTermination()
        return query

    return run


def make_capture_row(cluster_id: int, captured_at: datetime, backlog: int) -> tuple:
    return 0, cluster_id, captured_at, "/", f"Under replicated blocks: {backlog}"


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def reference_alerts(readings: list[tuple]) -> list[tuple]:
    rows = []
    end_time = max(time for _, time, _ in readings)
    deduplicated = {
        (cluster_id, time): backlog for cluster_id, time, backlog in sorted(readings)
    }
    for cluster_id in {cluster_id for cluster_id, _ in deduplicated}:
        episode, cluster_readings = [], [
            (time, n) for (key, time), n in deduplicated.items() if key == cluster_id
        ]
        for time, backlog in [*cluster_readings, (end_time, None)]:
            timeout_at = episode and episode[-1][0] + timedelta(seconds=300)
            if episode and (time > timeout_at or backlog == 0):
                close_event = (
                    ("timed_out", timeout_at)
                    if time > timeout_at
                    else ("cleared", time)
                )
                rows.append(
                    (
                        cluster_id,
                        episode[0][0],
                        *close_event,
                        len(episode),
                        max(n for _, n in episode),
                    )
                )
                episode = []
            if backlog:
                rows += [(cluster_id, time, "opened", time, 1, backlog)] * (not episode)
                episode.append((time, backlog))
    return sort_rows(rows)


def test_alerts_match_reference_across_batch_boundaries(spark, deliver, folder):
    rng = random.Random(0)
    readings = [
        (rng.randrange(4), at(150 * rng.randrange(20), rng.randrange(2)), backlog)
        for backlog in rng.choices([0, 3, 9], k=70)
    ]
    # The final event time is one microsecond past cluster 7's timeout and exactly at cluster 8's.
    readings += [(7, at(3000, 400), 1), (8, at(3000, 401), 1), (9, at(3300, 401), 2)]
    first_batch = [row for row in readings if row[1] <= at(1500)] + [
        (6, at(1400), 1),
        (6, at(1500), 0),
    ]
    second_batch = [row for row in readings if row[1] >= at(1500)] + [(6, at(1500), 5)]

    deliver(
        alerts.follow_backlogs,
        {"report_captures": [make_capture_row(*row) for row in first_batch]},
    )
    delete_last_commit(f"{folder}/out/results")
    declare_complete(spark, f"{folder}/out", at(3300, 401))
    late_rows = [make_capture_row(5, at(1499), 4)] * 2
    query = deliver(
        alerts.follow_backlogs,
        {
            "report_captures": [make_capture_row(*row) for row in second_batch]
            + late_rows
        },
    )
    assert rows_of(state.read_results(spark, f"{folder}/out")) == reference_alerts(
        first_batch + second_batch
    )
    assert state.count_late_rows(spark, f"{folder}/out") == 2
    assert count_state_rows(query) == 2


def test_custom_state_function_receives_rows_in_order_within_allowed_lateness(
    spark, deliver, folder
):
    state_function = state.StateFunction(
        step=lambda acc, time, backlog: (f"{acc or ''}{backlog}", []),
        expire=lambda acc, time: [(acc, time)],
        timeout=timedelta(seconds=20),
        returns="seen string, ended_at timestamp_ntz",
    )
    batches = [
        [(1, at(10), 3), (1, at(0), 1)],
        [(1, at(5), 2), (None, at(6), 7), (2, at(99), 0)],
    ]
    for batch in batches:
        captures = {"report_captures": [make_capture_row(*row) for row in batch]}
        deliver(
            alerts.follow_backlogs,
            captures,
            function=state_function,
            lateness=timedelta(seconds=5),
        )
    expired = rows_of(state.read_results(spark, f"{folder}/out"))
    assert expired == [(None, "7", at(26)), (1, "123", at(30))]


def test_matched_and_unmatched_failures_are_appended_once_with_bounded_state(
    spark, deliver, folder
):
    def make_failure(container_id: int, app_id: str, ended_at: datetime) -> dict:
        return {
            "container_id": container_id,
            "app_id": app_id,
            "ended_at": ended_at,
            "exit_code": 1,
        }

    def make_error_line(seconds: int, file: str = "f") -> tuple:
        return (
            file,
            seconds,
            "a",
            None,
            f"{at(seconds):%y/%m/%d %H:%M:%S} ERROR X: {file}{seconds}",
        )

    def run_join(containers: list, lines: list):
        sources = {"container_allocations": containers, "log_lines": lines}
        return deliver(failures.match_errors, sources)

    def read_output_rows() -> list[tuple]:
        df = failures.read_failure_errors(spark, f"{folder}/out")
        return rows_of(df, "container_id", "error_lines", "last_error_at", "last_error")

    first_batch = [
        make_failure(1, "a", at(300)),
        make_failure(2, "a", at(300, 1)),
        make_failure(3, "quiet", at(300)),
    ]
    run_join(
        [*first_batch, first_batch[0]],
        [
            make_error_line(-1),
            make_error_line(0),
            make_error_line(0),
            make_error_line(360, "g"),
        ],
    )
    assert read_output_rows() == []
    delete_last_commit(f"{folder}/out/failures")
    unmatched_failures = [make_failure(n, "quiet", at(100 * n)) for n in range(10, 100)]
    query = run_join(
        unmatched_failures,
        [
            make_error_line(360),
            make_error_line(360, "g"),
            *map(make_error_line, range(361, 10_000, 100)),
        ],
    )
    expected_first_batch = [
        (1, 3, at(360), "g360"),
        (2, 2, at(360), "g360"),
        (3, 0, None, None),
    ]
    assert (
        read_output_rows()[:3] == expected_first_batch
        and count_state_rows(query) < 20
        and not count_dropped_late_rows(query)
    )

    declare_complete(spark, f"{folder}/out", at(20_000))
    assert (
        count_dropped_late_rows(
            run_join(
                [make_failure(4, "a", at(400))],
                [make_error_line(1), make_error_line(2)],
            )
        )
        == 3
    )
    assert read_output_rows() == expected_first_batch + [
        (n, 0, None, None) for n in range(10, 100)
    ]


def test_join_disables_rocksdb_preallocation_unless_session_enables_it(spark):
    fallocate_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    assert join_settings(spark)[fallocate_key] == "false"
    with temporary_settings(spark, {fallocate_key: "true"}):
        assert join_settings(spark)[fallocate_key] == "true"


JOIN_STATE_V2_CHANGELOG_CONF = {
    "spark.sql.streaming.join.stateFormatVersion": "2",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@pytest.mark.parametrize("begun_with", [{}, JOIN_STATE_V2_CHANGELOG_CONF])
def test_failure_join_restarts_from_snapshots_or_legacy_checkpoint(
    spark, deliver, folder, begun_with
):
    # Synthetic containers and log lines, including nulls and duplicates.
    container_exits = [
        (1, "a", at(60), 1),
        (2, None, at(60), 1),
        (3, "", at(60), 1),
        (4, "a", None, 1),
    ]
    columns = "container_id", "app_id", "ended_at", "exit_code"
    containers = [
        dict(zip(columns, row))
        for row in [*container_exits, container_exits[0], (5, "a", at(60), None)]
    ]

    def make_error_line(app_id: str | None, seconds: int) -> tuple:
        return (
            "f",
            seconds,
            app_id,
            None,
            f"{at(seconds):%y/%m/%d %H:%M:%S} ERROR X: {seconds}",
        )

    lines = [
        make_error_line("a", 1),
        make_error_line("a", 1),
        make_error_line(None, 2),
        make_error_line("", 3),
        ("f", 4, "a", None, None),
    ]
    with temporary_settings(spark, begun_with):
        deliver(
            failures.match_errors,
            {"container_allocations": containers, "log_lines": lines},
        )
    declare_complete(spark, f"{folder}/out", at(1000))
    deliver(
        failures.match_errors,
        {"container_allocations": [], "log_lines": [make_error_line("a", 70)]},
    )

    df = failures.read_failure_errors(spark, f"{folder}/out")
    result = rows_of(df, "container_id", "error_lines", "last_error")
    assert result == [(1, 2, "70"), (2, 0, None), (3, 1, "3")]
    state_dir = Path(folder, "out/failures/_checkpoint/state")
    assert len({path.parent for path in state_dir.glob("*/0/**/*.zip")}) == (
        7 if begun_with else 4
    )
    assert any(state_dir.rglob("*.changelog")) == bool(begun_with)
