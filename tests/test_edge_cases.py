"""Test report boundary conditions on small synthetic inputs with hand-computed results."""

import json
import re
from datetime import date

import pytest

from tarn.functions.addresses import with_url_parts
from tarn.health.blocks import audit_replicas
from tarn.health.scorecard import build_daily_scorecard
from tarn.history import tasks
from tarn.history.triage import diagnose_failures
from tarn.jobs import get_all_jobs
from tarn.sources.schemas import SCHEMAS
from tarn.usage import load
from tarn.usage.summaries import compare_periods
from tarn.warehouse.reports import lapsed_customers
from tests.helpers import at, explain_plan, rows_of, create_df


def test_subqueries_preserve_three_valued_logic_and_use_equi_joins(frame, as_at_scale):
    orders = [
        (10, 1, at(-9)),
        (11, 1, at(-1)),
        (12, 1, at(-1)),
        (13, 1, None),
        (20, 2, at(-1)),
    ]
    orders += [
        (30, 3, at(-1)),
        (40, 4, at(-1)),
        (50, 5, at(-1)),
        (51, 5, at()),
        (60, 6, None),
    ]
    flags = [
        (11, "R"),
        (12, "r"),
        (12, "r"),
        (20, "R"),
        (20, None),
        (30, "A"),
        (30, None),
    ]
    tables = {
        "customer": frame(
            "c_custkey long, c_name string", *[(n, None) for n in range(1, 8)]
        ),
        "orders": frame(
            "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz",
            *orders,
            (9, None, at(5)),
        ),
        "lineitem": frame("l_orderkey long, l_returnflag string", *flags),
    }
    report_df = lapsed_customers(tables, at())
    day = date(2025, 3, 9)
    assert not re.search("NestedLoop|Cartesian", explain_plan(report_df))
    assert rows_of(report_df) == [
        (1, None, 3, 12, day, 2, True),
        (2, None, 1, 20, day, 2, False),
        (3, None, 1, 30, day, 2, None),
        (4, None, 1, 40, day, 0, True),
    ]


def test_triage_uses_first_end_event_and_requires_failed_job_or_container(frame):
    def make_task_end(app_id: str, task_id: int, failed: bool, **reason: str) -> tuple:
        reason = {name.replace("_", " "): value for name, value in reason.items()}
        info = {"Task ID": task_id, "Failed": failed}
        return app_id, {
            "Event": "SparkListenerTaskEnd",
            "Task Info": info,
            "Task End Reason": reason,
        }

    def make_job_end(app_id: str, job_id: int, result: str) -> tuple:
        fields = {"Job ID": job_id, "Job Result": {"Result": result}}
        return app_id, {"Event": "SparkListenerJobEnd", **fields}

    events = [
        make_job_end("a", 1, "JobFailed"),
        make_job_end("c", 1, "JobSucceeded"),
        make_job_end("c", 1, "JobFailed"),
    ]
    events += [
        make_task_end("a", 1, False),
        make_task_end("a", 1, True, Reason="Y"),
        make_task_end("a", 2, True, Reason="Y"),
    ]
    events += [
        make_task_end("a", 3, True, Reason="Y", Class_Name="X"),
        make_task_end("c", 1, True),
    ]
    events += [make_task_end("a", 4, True), make_task_end("a", 5, True)]
    lines = [
        (app_id, 1, line_no, json.dumps(event))
        for line_no, (app_id, event) in enumerate(events)
    ]
    containers_df = frame(
        "app_id string, exit_code int, memory_mb long, peak_memory_mb long",
        *[("b", 137, 1, 2), ("b", 1, 2, 2), ("b", 0, 1, 2), ("c", None, 1, 2)],
    )
    logs = [("g", 1, "a", None, "25/03/09 02:00:00 ERROR L: second")] * 2
    logs += [("f", 9, "a", None, "25/03/09 02:00:00 FATAL L:  first ")]
    logs += [("f", 1, "a", None, "25/03/09 01:00:00 WARN L: no ERROR here")]
    triage_df = diagnose_failures(
        frame("event_log_lines", *lines), containers_df, frame("log_lines", *logs)
    )
    assert rows_of(triage_df) == [
        ("a", 1, 4, "X", 0, 0, 2, at(), " first "),
        ("b", 0, 0, None, 2, 1, 0, None, None),
    ]


def test_user_share_limit_is_exclusive_and_applies_to_vcores(frame):
    containers_df = frame(
        "cluster_id long, queue string, user_name string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, memory_mb long, vcores int",
        *[
            (1, "spring", "u", at(0), at(10), 50, 2),
            (1, "spring", "u", at(7.5), None, None, 1),
        ],
        *[
            (1, "spring", "v", at(0), at(5), 50, 1),
            (1, "spring", "v", at(5), at(9), 50, 1),
        ],
        *[
            (1, "default", "u", at(18), None, 1, 0),
            (1, "default", "v", at(3), at(3), 99, 9),
        ],
    )
    nodes_df = frame("cluster_id long, memory_mb long, vcores int", (1, 100, 4))
    assert rows_of(load.dominant_user_shares(containers_df, nodes_df, at(20))) == [
        (1, "default", "u", 0.0, 0.01, 2.0, at(18)),
        (1, "spring", "u", 0.5, 0.75, 2.5, at(7.5)),
        (1, "spring", "v", 0.5, 0.5, 0.0, None),
    ]


def test_applications_are_pending_until_first_start_and_limit_is_inclusive(frame):
    containers_df = frame(
        "cluster_id long, app_id string, requested_at timestamp_ntz, started_at timestamp_ntz, "
        "ended_at timestamp_ntz",
        *[(1, "pauses", at(0), at(3), at(4)), (1, "pauses", at(5), at(6), at(8))],
        *[(1, "pauses", at(5), None, at(15)), (1, "never", at(2), None, at(3))],
        *[(1, "early", at(8), at(1), at(9)), (1, "empty", at(5), at(5), at(5))],
    )
    actual = rows_of(load.application_concurrency(containers_df, at(20), most=2))
    assert actual == [(1, 3, 2, 2, 1, at(2), 1.0, 7.0)]


def test_urls_are_parsed_by_position_and_invalid_urls_have_null_parts(frame):
    valid_urls = {
        "HTTP+x://a@b:c@É_X.org:080/P?q#f?#": (
            "http+x",
            "É_x.org",
            80,
            "/P",
            "q",
            "f?#",
            None,
        ),
        "a://h:123456?#": ("a", "h:123456", None, "", "", "", None),
        "a://[::1]:?utm_source=&utm_source=b": ("a", "[::1]:", None, "", ..., None, ""),
        "a://h/@?xutm_source=a&utm_source=%20=?&b": (
            "a",
            "h",
            None,
            "/@",
            ...,
            None,
            "%20=?",
        ),
        "a://h\u2028#?utm_source=a": (
            "a",
            "h\u2028",
            None,
            "",
            None,
            "?utm_source=a",
            None,
        ),
    }
    invalid_urls = [
        None,
        "",
        "h/p",
        "1a://h",
        "a:/h",
        "a://u@:80/",
        "a://h/ ",
        "a://h#\n",
        "a?://h",
    ]
    df = frame(
        "given string, url string",
        *[(url, url) for url in [*valid_urls, *invalid_urls]],
    )
    actual = {
        row[0]: row[1:] for row in rows_of(with_url_parts(df, "url", "utm_source"))
    }
    for url, parts in valid_urls.items():
        assert actual.pop(url) == (
            True,
            *(url.split("?", 1)[1] if p is ... else p for p in parts),
        )
    assert actual == dict.fromkeys(invalid_urls, (False, *[None] * 7))


def test_executor_summary_deduplicates_tasks_and_treats_missing_metrics_as_zero(frame):
    def make_task_end(
        task_id: int, executor_id: str | None, locality: str | None, *times: int
    ) -> str:
        info = {"Task ID": task_id, "Executor ID": executor_id, "Locality": locality}
        metrics = dict(zip(["Executor Run Time", "JVM GC Time"], times))
        fields = {
            "Task Info": {**info, "Failed": task_id == 2},
            "Task Metrics": metrics,
        }
        return json.dumps({"Event": "SparkListenerTaskEnd", **fields})

    events = [
        make_task_end(1, "1", "NODE_LOCAL", 30, 10),
        make_task_end(1, "2", "ANY", 99, 99),
        make_task_end(2, "1", None, 10),
    ]
    events += [
        make_task_end(3, "01", "process_local", 0, 5),
        make_task_end(4, None, "RACK_LOCAL", 1, 1),
    ]
    lines_df = frame(
        "event_log_lines",
        *[("a", 1, line_no, event) for line_no, event in enumerate(events)],
    )
    assert rows_of(tasks.summarise_executors(lines_df)) == [
        ("a", "01", 1, 0, 0, 5, None, 0, 0, 0, 1),
        ("a", "1", 2, 1, 40, 10, 0.25, 0, 1, 0, 1),
    ]


def test_replica_audit_counts_distinct_live_nodes_and_matches_whole_path_segments(
    frame,
):
    blocks_df = frame(
        "block_id long, cluster_id long, path string, target_replicas int, size_bytes long",
        *[(1, 1, "/d/a", 2), (2, 1, "/d", 1), (3, 1, "/d_old/a", 1), (4, 1, "/D/a", 1)],
    )
    replicas = [(1, 1), (1, 1), (1, 3), (1, 9), (2, 3), (3, 1), (3, 2), (4, 2), (7, 1)]
    nodes_df = frame(
        "node_id long, state string", (1, "LIVE"), (2, "LIVE"), (3, "live")
    )
    audit_df = audit_replicas(
        blocks_df, frame("block_replicas", *replicas), nodes_df, ["/", "/d"]
    )
    assert rows_of(audit_df) == [
        ("/", 1, 4, 1, 1, 1, 1, 25.0),
        ("/d", 1, 2, 1, 1, 0, 0, 50.0),
    ]


def test_scorecard_attributes_app_errors_to_cluster_of_first_container(frame):
    captures = [(1, 1, at(), "/", "Under replicated blocks: 4")] * 2 + [
        (2, 1, at(9), "/", None)
    ]
    containers_df = frame(
        "container_id long, cluster_id long, app_id string, requested_at timestamp_ntz, "
        "exit_code int",
        *[(2, 1, "a", at(), 0), (1, 2, "a", at(), 1)],
    )
    error = "25/03/10 00:00:00 ERROR L: m"
    logs_df = frame(
        "log_lines", *[("f", 1, "a", None, error)] * 2, ("f", 2, "other", None, error)
    )
    assert rows_of(
        build_daily_scorecard(
            frame("report_captures", *captures), containers_df, logs_df
        )
    ) == [
        (1, date(2025, 3, 9), 2, 4, 1, 0, 0),
        (2, date(2025, 3, 9), 0, None, 1, 1, 0),
        (2, date(2025, 3, 10), 0, None, 0, 0, 1),
    ]


def test_multiset_operations_keep_duplicates_and_treat_null_users_as_equal(frame):
    requests = [(1, None, at(-1))] * 3 + [
        (1, None, at()),
        (1, "u", at(-1)),
        (1, "U", at()),
    ]
    containers_df = frame(
        "cluster_id long, user_name string, requested_at timestamp_ntz", *requests
    )
    assert rows_of(
        compare_periods(containers_df, at()), "operation", "user_name", "copies"
    ) == [
        *[("except", "u", 1), ("except_all", None, 2), ("except_all", "u", 1)],
        *[("intersect", None, 1), ("intersect_all", None, 1)],
        *[("union", None, 1), ("union", "U", 1), ("union", "u", 1)],
        *[("union_all", None, 4), ("union_all", "U", 1), ("union_all", "u", 1)],
    ]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        create_df(spark, schema, []).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    "market_indicators backtest_moving_averages market_correlations value_daily_holdings "
    "executor_lifetimes query_event_paths backlog_episode_workload map_reduce_turnover_bars "
    "udaf_mergeable_memory_use stream_backlog_alerts stream_failure_errors update_rows".split(),
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert get_all_jobs()[name](spark, empty_dir).collect() == []
