"""Diagnose failed applications from event logs, container allocations and application logs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from tarn.functions.numbers import sum_or_zero
from tarn.history.events import POSITION_COLUMNS, read_events
from tarn.logs import records
from tarn.operators.latest import first_per_key
from tarn.plans.sizing import spread
from tarn.usage.containers import has_failed

JOB_FAILED_RESULT = "JobFailed"


def diagnose_failures(
    event_lines: DataFrame, containers: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Return one row of diagnostics per application with a failed job or container.

    ``top_cause`` is the most frequent cause of task failure (the exception, falling back to the end
    reason), with ties broken lexicographically. ``over_memory`` counts failed containers that
    exceeded their requested memory. Each source is read once and aggregated separately, and the
    results are unioned rather than joined.
    """
    summaries = [
        _summarise_event_failures(event_lines),
        _summarise_container_failures(containers),
        _summarise_log_errors(log_lines),
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    )
    cause_sort_key = struct((-col("failed_tasks")).alias("rarity"), "cause")
    top_cause = F.min(when(col("cause").isNotNull(), cause_sort_key))["cause"]

    def sum_columns(*names: str) -> list:
        return [sum_or_zero(name).alias(name) for name in names]

    return (
        combined.groupBy("app_id")
        .agg(
            *sum_columns("failed_jobs", "failed_tasks"),
            top_cause.alias("top_cause"),
            *sum_columns("failed_containers", "over_memory", "error_lines"),
            F.min("error")["logged_at"].alias("first_error_at"),
            F.min("error")["message"].alias("first_error"),
        )
        .where(col("failed_jobs") + col("failed_containers") > 0)
    )


def _summarise_event_failures(lines: DataFrame) -> DataFrame:
    """Count failed jobs and tasks, using only the first end event of each, even if it succeeded."""
    fields = ["job_id", "job_result", "task_id", "failed", "exception", "reason"]
    is_task = col("kind") == "TaskEnd"
    end_events = read_events(spread(lines), ["JobEnd", "TaskEnd"], *fields).select(
        "app_id",
        is_task.alias("is_task"),
        when(is_task, col("task_id")).otherwise(col("job_id")).alias("id"),
        *POSITION_COLUMNS,
        when(is_task, col("failed"))
        .otherwise(col("job_result") == JOB_FAILED_RESULT)
        .alias("bad"),
        when(is_task & col("failed"), coalesce("exception", "reason")).alias("cause"),
    )
    return (
        first_per_key(
            end_events.dropna(subset="id"),
            ["app_id", "is_task", "id"],
            POSITION_COLUMNS,
        )
        .where("bad")
        .groupBy("app_id", "cause")
        .agg(
            count_if(~col("is_task")).alias("failed_jobs"),
            count_if("is_task").alias("failed_tasks"),
        )
    )


def _summarise_container_failures(containers: DataFrame) -> DataFrame:
    return (
        containers.where(has_failed())
        .groupBy("app_id")
        .agg(
            count("*").alias("failed_containers"),
            count_if(col("peak_memory_mb") > col("memory_mb")).alias("over_memory"),
        )
    )


def _summarise_log_errors(lines: DataFrame) -> DataFrame:
    return (
        records.parse_error_headers(lines.dropna(subset="app_id"))
        .groupBy("app_id")
        .agg(
            count_distinct(*records.LINE_KEYS).alias("error_lines"),
            F.min(struct("logged_at", *records.LINE_KEYS, "message")).alias("error"),
        )
    )
