"""Tests for idle time, overlap joins and rule matching against brute-force reference results."""

import json
import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarn.health.housekeeping import RULES_SCHEMA, plan_housekeeping
from tarn.history.executors import compute_executor_lifetimes
from tarn.operators.intervals import compute_uncovered_time
from tarn.operators.joins import TooLargeToCompareError, condition_join, overlap_join
from tarn.usage.load import episode_workload
from tests.helpers import at, sort_rows, explain_plan, rows_of


def test_uncovered_time_matches_bitmap_reference_with_skewed_key(frame, as_at_scale):
    rng = random.Random(0)
    spans = {
        "huge": (100, 9000),
        "open": (5, None),
        "unborn": (None, 9),
        "backward": (9, 5),
    }
    spans |= {"idle": (3, 10), **{f"k{n}": (n, 40) for n in range(12)}}

    def make_random_interval(key: str, start_limit: int) -> tuple:
        start = rng.randrange(start_limit)
        bounds = [start, start + rng.randint(-1, 9)]
        return key, *(None if rng.random() < 0.1 else bound for bound in bounds)

    interval_keys = [key for key in [*spans, "no span"] if key != "idle"]
    intervals = [make_random_interval("huge", 9500) for _ in range(3000)] + [
        ("huge", 2000, 6000)
    ]
    intervals += [
        make_random_interval(key, 50) for key in interval_keys for _ in range(6)
    ] * 2
    expected = []
    for key, (start, end) in spans.items():
        key_intervals = [row[1:] for row in intervals if row[0] == key]
        metrics = None, None, None
        if None not in (start, end):
            covered_ticks = {
                tick
                for bounds in key_intervals
                if None not in bounds
                for tick in range(*bounds)
            }
            bitmap = "".join(
                "x" if tick in covered_ticks else " " for tick in range(start, end)
            )
            metrics = len(bitmap), bitmap.count(" "), max(map(len, bitmap.split("x")))
        expected.append((key, start, end, *metrics, len(key_intervals)))
    schema = "key string, start long, end long"
    input_dfs = frame(schema, *[(k, *bounds) for k, bounds in spans.items()]), frame(
        schema, *intervals
    )
    intervals_df = input_dfs[1].withColumn("one", lit(1))
    result = compute_uncovered_time(
        input_dfs[0], intervals_df, ["key"], "start", "end", F.count("one").alias("n")
    )
    assert rows_of(result) == sort_rows(expected)


def test_executor_lifetime_ends_at_removal_or_falls_back_to_application_end(frame):
    def make_task_end(
        task_id: int, executor_id: str, start: int, end: int, reason: str = "Success"
    ) -> tuple:
        times = {"Launch Time": start, "Finish Time": end}
        task_info = {"Task ID": task_id, "Executor ID": executor_id, **times}
        return (
            "a",
            "TaskEnd",
            {"Task Info": task_info, "Task End Reason": {"Reason": reason}},
        )

    events = [
        (
            "a",
            "ExecutorAdded",
            {"Executor ID": 1, "Timestamp": 10, "Executor Info": {"Host": "h"}},
        ),
        ("a", "ExecutorAdded", {"Executor ID": "1", "Timestamp": 0}),
        ("a", "ExecutorAdded", {"Executor ID": "2", "Timestamp": 20}),
        ("b", "ExecutorAdded", {"Executor ID": "1", "Timestamp": 20}),
        *[
            make_task_end(1, "1", 5, 20),
            make_task_end(2, "1", 15, 30, "ExecutorLostFailure"),
            make_task_end(2, "1", 0, 99),
        ],
        *[make_task_end(3, "1", 45, 48), make_task_end(4, "3", 0, 9)],
        ("a", "ExecutorRemoved", {"Executor ID": "1", "Timestamp": 50}),
        ("a", "ExecutorRemoved", {"Executor ID": "3", "Timestamp": 50}),
        ("a", "ApplicationEnd", {"Timestamp": 100}),
    ]
    lines = [
        (
            app_id,
            1,
            line_no,
            json.dumps({"Event": f"SparkListener{event_type}", **fields}),
        )
        for line_no, (app_id, event_type, fields) in enumerate(events)
    ]
    assert rows_of(
        compute_executor_lifetimes(frame("event_log_lines", *lines)).drop(
            "added_at", "ended_at"
        )
    ) == [
        ("a", "1", "h", 40, 1, 17, 15),
        ("a", "2", None, 80, 0, 80, 80),
        ("b", "1", None, None, 0, None, None),
    ]


def test_overlap_join_returns_each_pair_once_for_any_interval_length(
    frame, as_at_scale
):
    rng = random.Random(0)

    def make_random_intervals(count: int) -> list[tuple]:
        starts = [rng.randint(-3000, 3000) for _ in range(count)]
        lengths = rng.choices([-1, 0, 1, 4, 5, 16, 17, 300, 1024, 10**9], k=count)
        return [
            (rng.choice("aab"), s, s + length) for s, length in zip(starts, lengths)
        ]

    left_rows = (
        make_random_intervals(300)
        + [("a", 64, 80)] * 300
        + [(None, 0, 9), ("a", None, 9), ("a", 0, None)]
    )
    right_rows = make_random_intervals(60) + [
        ("a", 48, 64),
        ("a", 80, 96),
        ("a", 64, 80),
        (None, 0, 9),
    ]
    input_dfs = frame("k string, a long, b long", *left_rows), frame(
        "k string, c long, d long", *right_rows
    )
    assert rows_of(
        overlap_join(*input_dfs, ["k"], ("a", "b"), ("c", "d"))
    ) == sort_rows(
        (left_key, a, b, c, d, min(b, d) - max(a, c))
        for left_key, a, b in left_rows
        for right_key, c, d in right_rows
        if None not in (left_key, a, b)
        and left_key == right_key
        and max(a, c) < min(b, d)
    )


def test_open_episode_overlaps_running_containers_but_not_adjacent_ones(frame):
    schema = "cluster_id long, started_at timestamp_ntz, ended_at timestamp_ntz"
    episodes = frame(schema, (1, at(0), at(10)), (1, at(20), None), (2, at(0), at(10)))
    containers = frame(
        f"{schema}, app_id string, exit_code int, memory_mb long",
        *[(1, at(9.5), None, "a", None, 2), (1, at(10), at(20), "b", 1, 1)],
        *[(1, None, at(5), "b", 1, 1), (1, at(25), at(26), "a", 9, None)],
    )
    assert rows_of(episode_workload(episodes, containers, at(30))) == [
        (1, at(0), at(10), 1, 1, 0, 0.5, 1.0),
        (1, at(20), None, 2, 1, 1, 11.0, 20.0),
        (2, at(0), at(10), 0, 0, 0, 0.0, 0.0),
    ]


def test_overlapping_rules_match_brute_force_without_extra_shuffle(frame, as_at_scale):
    rng, now = random.Random(0), at(86_400)
    prefixes = ["/", "/a", "/a/", "/a/b", "/A", "/a_b", "/%"]
    rules = [
        (n, rng.choice(prefixes), rng.randrange(3), rng.choice([None, 5, 9]), f"do {n}")
        for n in range(12)
    ]
    modified_times = [None, at(), at(0, 1), at(-86_400), now, at(86_401)]
    files = [
        (
            n,
            f"{rng.choice([*prefixes, 'bare'])}/f",
            rng.randrange(11),
            rng.choice(modified_times),
        )
        for n in range(300)
    ]
    expected = []
    for cluster_id, path, size, modified_at in files:
        matched_ids = [
            rule_id
            for rule_id, prefix, min_age_days, size_limit, _ in rules
            if prefix == "/" or path.startswith(prefix.rstrip("/") + "/")
            if modified_at
            and modified_at <= now - timedelta(min_age_days)
            and size < (size_limit or 99)
        ]
        match_fields = (
            (",".join(map(str, matched_ids)), matched_ids[0], f"do {matched_ids[0]}")
            if matched_ids
            else None
        )
        expected.append(
            (
                cluster_id,
                path,
                size,
                modified_at,
                *(match_fields or (None, None, "keep")),
            )
        )
    schema = "cluster_id long, path string, size_bytes long, modified_at timestamp_ntz"
    blocks = frame(schema, *files)
    result = plan_housekeeping(blocks, frame(RULES_SCHEMA, *rules), now)
    assert len(re.findall(r"\) Exchange\n", explain_plan(result))) == 1
    assert rows_of(result) == expected
    assert set(
        rows_of(plan_housekeeping(blocks, frame(RULES_SCHEMA), now), "action")
    ) == {("keep",)}


@pytest.mark.parametrize("limits", [{"most_rows": 2}, {"most_bytes": 1000}])
def test_condition_join_rejects_right_side_exceeding_size_limits(frame, limits):
    paths_df = frame("path string", ("x",))
    rules_df = frame("prefix string", *[("x" * 500,)] * 3)
    with pytest.raises(TooLargeToCompareError, match="at most .* rows and .* bytes"):
        condition_join(
            paths_df, rules_df, col("path").startswith(col("prefix")), **limits
        )
