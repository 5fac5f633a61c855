"""Stateful replication backlog alerts that open, clear and time out as captures arrive."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarn.health.reports import POLL_KEY, parse_admin_backlog
from tarn.streaming.runtime import read_parquet_stream
from tarn.streaming.state import StateFunction, start_stateful_stream

ALERT_TIMEOUT = timedelta(minutes=5)

Alert = tuple[datetime, int, int]


def backlog_alerts(timeout: timedelta = ALERT_TIMEOUT) -> StateFunction:
    """Build the state function that tracks backlog alerts.

    An alert opens on a nonzero backlog, clears on a zero backlog, and times out if no poll
    arrives within ``timeout``.
    """
    output_schema = (
        "opened_at timestamp_ntz, transition string, changed_at timestamp_ntz, polls bigint, "
        "peak_blocks bigint"
    )
    return StateFunction(_handle_poll, _handle_timeout, timeout, output_schema)


def polls(captures: DataFrame) -> DataFrame:
    """Parse ``backlog`` from batch or streaming captures, dropping those without a reading."""
    return captures.select(*POLL_KEY, parse_admin_backlog().alias("backlog")).dropna(
        subset="backlog"
    )


def follow_backlogs(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
    function: StateFunction | None = None,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Apply a state function, by default ``backlog_alerts``, to each cluster's polls.

    Readings with the same timestamp are reduced to their maximum. Read the output with
    ``state.read_results``.
    """
    readings = polls(read_parquet_stream(spark, source, "report_captures"))
    function = function or backlog_alerts()
    aggregations = {"backlog": "max"}
    return start_stateful_stream(
        readings,
        ["cluster_id"],
        "polled_at",
        aggregations,
        function,
        destination,
        interval,
        lateness,
    )


def _handle_poll(
    alert: Alert | None, at: datetime, backlog: int
) -> tuple[Alert | None, list[tuple]]:
    if not backlog:
        return None, _build_transition_rows(alert, "cleared", at) if alert else []
    if not alert:
        alert = at, 1, backlog
        return alert, _build_transition_rows(alert, "opened", at)
    opened_at, poll_count, peak_backlog = alert
    return (opened_at, poll_count + 1, max(peak_backlog, backlog)), []


def _handle_timeout(alert: Alert, at: datetime) -> list[tuple]:
    return _build_transition_rows(alert, "timed_out", at)


def _build_transition_rows(alert: Alert, transition: str, at: datetime) -> list[tuple]:
    opened_at, poll_count, peak_backlog = alert
    return [(opened_at, transition, at, poll_count, peak_backlog)]
