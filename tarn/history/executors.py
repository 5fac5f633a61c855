"""Executor lifetime and idle time metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, when

from tarn.functions.times import from_epoch_millis
from tarn.history.events import first_event_of_kind, read_events, read_tasks
from tarn.operators.intervals import compute_uncovered_time
from tarn.operators.joins import lookup_join
from tarn.plans.workspace import materialize

EXECUTOR_KEY = ["app_id", "executor_id"]
EXECUTOR_LOST_REASON = "ExecutorLostFailure"

_LIFECYCLE_EVENTS = {
    "added": "ExecutorAdded",
    "removed": "ExecutorRemoved",
    "closed": "ApplicationEnd",
}


def compute_executor_lifetimes(lines: DataFrame) -> DataFrame:
    """Compute the lifetime, idle time and lost task count of each added executor.

    A lifetime ends at the executor's removal, falling back to the end of the application. A lost
    task does not end it. Idle time is time with no running task, regardless of task concurrency at
    other times; task intervals are clipped to the lifetime. All three durations are null if the
    start or end is missing.
    """
    tasks = read_tasks(lines, "executor_id", "reason", "launched", "finished").select(
        *EXECUTOR_KEY,
        col("launched").alias("start"),
        col("finished").alias("end"),
        (col("reason") == EXECUTOR_LOST_REASON).alias("is_lost"),
    )
    lost_count = count_if("is_lost").alias("lost_tasks")
    return compute_uncovered_time(
        _get_executor_intervals(lines), tasks, EXECUTOR_KEY, "start", "end", lost_count
    ).select(
        *EXECUTOR_KEY,
        "host",
        from_epoch_millis("start").alias("added_at"),
        from_epoch_millis("end").alias("ended_at"),
        col("length").alias("lifetime_ms"),
        "lost_tasks",
        col("uncovered").alias("idle_ms"),
        col("longest_gap").alias("longest_idle_ms"),
    )


def _get_executor_intervals(lines: DataFrame) -> DataFrame:
    """Return each executor's ``host``, ``start`` and ``end`` from the first event of each kind."""
    fields = ["timestamp", "executor_host"]
    events = read_events(
        lines, list(_LIFECYCLE_EVENTS.values()), "own_executor_id", *fields
    )
    executor_id = when(
        col("kind") != _LIFECYCLE_EVENTS["closed"], col("own_executor_id")
    )
    first_events = materialize(
        events.groupBy("app_id", executor_id.alias("executor_id")).agg(
            *[
                first_event_of_kind(kind, *fields).alias(name)
                for name, kind in _LIFECYCLE_EVENTS.items()
            ]
        )
    )

    def get_event_time(name: str) -> Column:
        epoch_ms = col(name)["timestamp"]
        return when(from_epoch_millis(epoch_ms).isNotNull(), epoch_ms)

    executors = first_events.dropna(subset=["executor_id", "added"]).drop("closed")
    app_ends = first_events.dropna(subset="closed").select("app_id", "closed")
    return lookup_join(executors, app_ends, ["app_id"], "left").select(
        *EXECUTOR_KEY,
        col("added.executor_host").alias("host"),
        get_event_time("added").alias("start"),
        coalesce(get_event_time("removed"), get_event_time("closed")).alias("end"),
    )
