"""Join failed containers to the errors their applications logged around the time of failure."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_set, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.numbers import or_zero
from tarn.functions.times import from_instant
from tarn.logs import records
from tarn.streaming.joins import outer_join_within, apply_watermark
from tarn.streaming.runtime import join_settings, read_parquet_stream, start_file_sink
from tarn.usage.containers import has_failed

BEFORE_FAILURE = timedelta(minutes=5)
AFTER_FAILURE = timedelta(minutes=1)

_FAILURE_KEY = ["container_id", "app_id", "ended_at"]


def failed_containers(containers: DataFrame) -> DataFrame:
    return (
        containers.where(has_failed())
        .select(*_FAILURE_KEY, "exit_code")
        .dropna(subset="ended_at")
    )


def match_errors(
    spark: SparkSession,
    container_source: str,
    log_source: str,
    destination: str,
    interval: timedelta | None = None,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append each failure once no further error can match it; see ``read_failure_errors``.

    This requires both watermarks to advance, through new data or ``clock.declare_complete``. Rows
    more than ``lateness`` behind both streams are dropped and are counted by
    ``runtime.count_dropped_late_rows``.

    Errors are pre-aggregated per application and second, so a failure joins to at most 361 rows
    regardless of log volume. Duplicate rows in either stream do not affect the result.
    """

    def add_watermark(df: DataFrame, time_col: str) -> DataFrame:
        return apply_watermark(df, time_col, lateness, destination, {"app_id": ""})

    failures = failed_containers(
        read_parquet_stream(spark, container_source, "container_allocations")
    )
    lines = read_parquet_stream(spark, log_source, "log_lines").dropna(subset="app_id")
    errors = records.parse_error_headers(lines).select(
        "app_id", "logged_at", *records.LINE_KEYS, "message"
    )
    error_struct = struct(
        from_instant("logged_at").alias("at"), *records.LINE_KEYS, "message"
    )
    errors_per_second = (
        add_watermark(errors, "logged_at")
        .dropDuplicates(["app_id", "logged_at", *records.LINE_KEYS])
        .groupBy("app_id", "logged_at")
        .agg(
            count("line_no").alias("lines"),
            F.max(when(col("line_no").isNotNull(), error_struct)).alias("last"),
        )
    )
    joined_df = outer_join_within(
        add_watermark(failures, "ended_at"),
        errors_per_second,
        ["app_id"],
        "ended_at",
        "logged_at",
        BEFORE_FAILURE,
        AFTER_FAILURE,
    )
    line_counts = collect_set(struct("last.at", "lines"))["lines"]
    total_lines = aggregate(
        line_counts, lit(0).cast("long"), lambda acc, n: acc + or_zero(n)
    )
    aggregated_df = joined_df.groupBy(*_FAILURE_KEY).agg(
        F.max("exit_code").alias("exit_code"),
        total_lines.alias("error_lines"),
        F.max("last")["at"].alias("last_error_at"),
        F.max("last")["message"].alias("last_error"),
    )
    result_df = aggregated_df.dropna(subset="exit_code").withColumn(
        "ended_at", from_instant("ended_at")
    )
    return start_file_sink(
        result_df, _table_path(destination), interval, join_settings(spark, interval)
    )


def read_failure_errors(spark: SparkSession, destination: str) -> DataFrame:
    return spark.read.parquet(_table_path(destination))


def _table_path(destination: str) -> str:
    return f"{destination}/failures"
