"""Task metrics aggregated by stage, executor, host and locality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    try_divide,
    try_subtract,
    when,
)

from tarn.functions.columns import holds
from tarn.functions.numbers import sum_or_zero
from tarn.history.events import read_tasks
from tarn.operators.joins import lookup_join
from tarn.operators.ordered import MAX_WINDOW_ROWS
from tarn.operators.quantiles import build_distribution, quantile, value_count
from tarn.plans.workspace import checkpoint

STAGE_ATTEMPT_KEY = ["app_id", "stage_id", "attempt"]
SUCCESS = "Success"

_BYTE_METRICS = ("shuffle_read_bytes", "shuffle_write_bytes", "spill_bytes")
_LOCALITIES = ("PROCESS_LOCAL", "NODE_LOCAL", "RACK_LOCAL")


def read_tasks_with_duration(lines: DataFrame, *field_names: str) -> DataFrame:
    """Return tasks with their ``duration`` in milliseconds, null if either timestamp is missing."""
    duration = try_subtract("finished", "launched")
    tasks = read_tasks(lines, "launched", "finished", *field_names, duration=duration)
    return tasks.select("app_id", "duration", *field_names)


def summarise_stage_attempts(
    lines: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Aggregate tasks, failures, exact duration quartiles, skew and I/O bytes per stage attempt."""
    tasks = read_tasks_with_duration(
        lines, "stage_id", "attempt", "failed", *_BYTE_METRICS
    )
    count_columns = {"tasks": lit(1), "failed_tasks": holds(col("failed")).cast("int")}
    checkpointed = checkpoint(tasks.dropna(subset=STAGE_ATTEMPT_KEY)).withColumns(
        count_columns
    )
    durations = build_distribution(
        checkpointed,
        STAGE_ATTEMPT_KEY,
        "duration",
        *count_columns,
        *_BYTE_METRICS,
        short_series=max_window_rows,
    )
    median = quantile("duration", 0.5)
    return durations.groupBy(*STAGE_ATTEMPT_KEY).agg(
        F.sum("tasks").alias("tasks"),
        F.sum("failed_tasks").alias("failed_tasks"),
        quantile("duration", 0.25).alias("p25_ms"),
        median.alias("p50_ms"),
        quantile("duration", 0.75).alias("p75_ms"),
        F.max("duration").alias("max_ms"),
        when(median > 0, F.max("duration") / median).alias("skew"),
        *[sum_or_zero(name).alias(name) for name in _BYTE_METRICS],
    )


def summarise_executors(lines: DataFrame) -> DataFrame:
    """Aggregate tasks, failures, run time, GC time ratio and locality counts per executor."""
    tasks = read_tasks(lines, "executor_id", "failed", "run_ms", "gc_ms", "locality")
    locality = col("locality")
    return (
        tasks.dropna(subset="executor_id")
        .groupBy("app_id", "executor_id")
        .agg(
            count("*").alias("tasks"),
            count_if("failed").alias("failed_tasks"),
            sum_or_zero("run_ms").alias("run_ms"),
            sum_or_zero("gc_ms").alias("gc_ms"),
            try_divide(sum_or_zero("gc_ms"), F.sum("run_ms")).alias("gc_share"),
            *[count_if(locality == name).alias(name.lower()) for name in _LOCALITIES],
            (count("*") - count_if(locality.isin(*_LOCALITIES))).alias(
                "other_locality"
            ),
        )
    )


def count_stragglers_by_host(
    lines: DataFrame, slowdown: float = 1.5, min_tasks: int = 4
) -> DataFrame:
    """Count successful tasks per host that took over ``slowdown`` times their stage's median.

    Stage attempts with fewer than ``min_tasks`` tasks are excluded, as their median is unreliable.
    """
    tasks = read_tasks_with_duration(lines, "stage_id", "attempt", "host", "reason")
    tasks = checkpoint(tasks.where(col("reason") == SUCCESS).drop("reason").dropna())
    medians = (
        build_distribution(tasks, STAGE_ATTEMPT_KEY, "duration")
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(quantile("duration", 0.5).alias("median"), value_count().alias("peers"))
        .where(col("peers") >= min_tasks)
    )
    excess_ms = when(
        col("duration") > slowdown * col("median"), col("duration") - col("median")
    )
    return (
        lookup_join(tasks, medians, STAGE_ATTEMPT_KEY)
        .groupBy("host")
        .agg(
            count("*").alias("tasks"),
            count(excess_ms).alias("stragglers"),
            (count(excess_ms) / count("*")).alias("straggler_share"),
            sum_or_zero(excess_ms).alias("excess_ms"),
        )
    )


def count_failures_by_host(lines: DataFrame) -> DataFrame:
    """Count failed tasks per host and sum their run time.

    Failures across many applications suggest a faulty host; failures confined to one suggest an
    application problem.
    """
    failed = col("failed")
    per_application = (
        read_tasks(lines, "host", "failed", "run_ms")
        .dropna(subset="host")
        .groupBy("host", "app_id")
        .agg(
            count("*").alias("tasks"),
            count_if(failed).alias("failed_tasks"),
            F.sum(when(failed, col("run_ms"))).alias("lost_ms"),
        )
    )
    return per_application.groupBy("host").agg(
        F.sum("tasks").alias("tasks"),
        F.sum("failed_tasks").alias("failed_tasks"),
        (F.sum("failed_tasks") / F.sum("tasks")).alias("failure_share"),
        count("*").alias("apps"),
        count_if(col("failed_tasks") > 0).alias("apps_with_failures"),
        sum_or_zero("lost_ms").alias("lost_ms"),
    )


def compute_duration_quantiles(lines: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 task durations per locality, with rank error 1 / ``accuracy``."""
    percentiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = percentile_approx("duration", list(percentiles.values()), accuracy)
    return (
        read_tasks_with_duration(lines, "locality")
        .dropna(subset="duration")
        .groupBy("locality")
        .agg(
            count("*").alias("tasks"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )
