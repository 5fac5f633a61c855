"""Streaming jobs that process the event logs of running applications."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    timestamp_millis,
    try_subtract,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.numbers import floor_div
from tarn.functions.times import from_epoch_millis
from tarn.history.events import first_event_of_kind, read_events
from tarn.plans.workspace import checkpoint
from tarn.streaming.runtime import duration, read_parquet_stream, start_foreach_batch
from tarn.streaming.sinks import UpsertSink

REFRESH_INTERVAL = timedelta(seconds=10)
JOB_DEADLINE = timedelta(seconds=60)

_JOB_KEY = ["app_id", "job_id"]
_IDS_PER_PAGE = 2**12


def application_history(destination: str) -> UpsertSink:
    return UpsertSink(f"{destination}/applications", ["app_id"])


def refresh_history(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Incrementally update ``application_history`` from new event log files.

    The streaming state holds the job and task IDs seen so far, so duplicate events have no
    effect. IDs are bucketed into pages of consecutive values, which spreads a very large
    application across many state keys. Each micro-batch upserts the counts of the changed pages,
    then re-aggregates all pages of the affected applications.
    """
    event_kinds = ["ApplicationStart", "ApplicationEnd", "JobStart", "TaskEnd"]
    fields = ["app_name", "user_name", "timestamp", "job_id", "task_id"]
    events = read_events(
        read_parquet_stream(spark, source, "event_log_lines"), event_kinds, *fields
    )
    is_job = col("kind") == "JobStart"
    is_task = col("kind") == "TaskEnd"
    job_or_task_id = when(is_job, col("job_id")).when(is_task, col("task_id"))

    def count_distinct_ids(condition: Column) -> Column:
        return size(collect_set(when(condition, job_or_task_id))).cast("long")

    page = coalesce(floor_div(job_or_task_id, _IDS_PER_PAGE), lit(0))
    page_stats = events.groupBy("app_id", page.alias("page")).agg(
        first_event_of_kind(
            "ApplicationStart", "app_name", "user_name", "timestamp"
        ).alias("start"),
        first_event_of_kind("ApplicationEnd", "timestamp").alias("end"),
        count_distinct_ids(is_job).alias("jobs"),
        count_distinct_ids(is_task).alias("tasks"),
    )
    page_sink = UpsertSink(f"{destination}/pages", ["app_id", "page"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        page_sink.write(batch_df, batch_id)
        current_pages = page_sink.read(
            batch_df.sparkSession, batch_id, batch_df.select("app_id")
        )
        application_history(destination).write(
            _aggregate_applications(current_pages), batch_id
        )

    return start_foreach_batch(page_stats, write_batch, destination, interval, "update")


def match_job_ends(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Match job start events to end events within the deadline; see ``job_deadlines``.

    A start is written immediately and upserted when a matching end is seen, regardless of arrival
    order. Lines are parsed once, and the only state is one row of timestamps per job and
    deadline-sized time bucket. Without ``lateness`` there is no watermark, so no event is dropped
    as late and state is never evicted.
    """
    lines = read_parquet_stream(spark, source, "event_log_lines")
    is_start = col("kind") == "JobStart"
    deadline_ms = JOB_DEADLINE // timedelta(milliseconds=1)
    event_ms = when(is_start, col("submitted")).otherwise(col("completed"))
    bucket_start = event_ms - pmod(event_ms, lit(deadline_ms))
    # An end event can match starts in its own time bucket or the previous one.
    buckets = when(is_start, array(bucket_start)).otherwise(
        array(bucket_start, bucket_start - deadline_ms)
    )
    events = (
        read_events(lines, ["JobStart", "JobEnd"], "job_id", "submitted", "completed")
        .where(col("job_id").isNotNull() & from_epoch_millis(event_ms).isNotNull())
        .withColumn("period", explode(buckets))
        .withColumn("period", timestamp_millis("period"))
    )
    if lateness is not None:
        events = events.withWatermark("period", duration(lateness + 2 * JOB_DEADLINE))
    start_ms = col("start")
    end_ms = array_min(
        F.filter("ends", lambda end: end.between(start_ms, start_ms + deadline_ms))
    )
    job_times = (
        events.groupBy(*_JOB_KEY, "period")
        .agg(
            collect_set(when(is_start, event_ms)).alias("starts"),
            collect_set(when(~is_start, event_ms)).alias("ends"),
        )
        .withColumn("start", explode("starts"))
        .select(*_JOB_KEY, from_epoch_millis(start_ms), from_epoch_millis(end_ms))
        .toDF(*_JOB_KEY, "submitted_at", "completed_at")
    )
    return start_foreach_batch(
        job_times, _starts(destination).write, destination, interval, "update"
    )


def job_deadlines(spark: SparkSession, destination: str) -> DataFrame:
    """Return each job start with its earliest end within the deadline; ``overdue`` if none yet."""
    return (
        _starts(destination)
        .read(spark)
        .withColumn("overdue", col("completed_at").isNull())
    )


def _starts(destination: str) -> UpsertSink:
    return UpsertSink(f"{destination}/starts", [*_JOB_KEY, "submitted_at"])


def _aggregate_applications(pages: DataFrame) -> DataFrame:
    start_event = F.min("start")
    end_event = F.min("end")
    return pages.groupBy("app_id").agg(
        start_event["app_name"].alias("app_name"),
        start_event["user_name"].alias("user_name"),
        from_epoch_millis(start_event["timestamp"]).alias("started_at"),
        from_epoch_millis(end_event["timestamp"]).alias("ended_at"),
        end_event.isNotNull().alias("completed"),
        try_subtract(end_event["timestamp"], start_event["timestamp"]).alias(
            "duration_ms"
        ),
        F.sum("jobs").alias("jobs"),
        F.sum("tasks").alias("tasks"),
    )
