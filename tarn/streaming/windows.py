"""Event-time aggregations: tumbling, sliding and session windows, and late-arrival counts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, session_window
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.numbers import or_zero, sum_or_zero
from tarn.functions.times import (
    HOUR,
    floor_time,
    from_instant,
    timestamp_ntz_lit,
    to_instant,
)
from tarn.sources.versions import AppendTable
from tarn.streaming.runtime import (
    checkpoint_path,
    duration,
    read_parquet_stream,
    start_file_sink,
    start_foreach_batch,
)
from tarn.streaming.sinks import UpsertSink

HALF_MINUTE = timedelta(seconds=30)
SESSION_GAP = timedelta(minutes=30)
_USER_KEY = ["cluster_id", "user_name"]


def hourly_requests_table(destination: str) -> UpsertSink:
    return UpsertSink(destination, ["window_start", "cluster_id", "queue"])


def transfer_load_table(destination: str) -> UpsertSink:
    return UpsertSink(destination, ["window_start", "cluster_id"])


def total_requests(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
    lateness: timedelta = HOUR,
) -> StreamingQuery:
    """Upsert hourly request totals into ``hourly_requests_table``, including the current hour.

    A window's state is evicted once event time reaches ``lateness`` past its end. Requests that
    arrive for it after that are dropped and reported by ``runtime.count_dropped_late_rows``.
    """
    requests = _with_event_time(
        read_parquet_stream(spark, source, "container_allocations"),
        "requested_at",
        lateness,
    )
    totals = requests.groupBy(
        F.window("time", duration(HOUR)), "cluster_id", "queue"
    ).agg(
        count("*").alias("requests"),
        sum_or_zero("memory_mb").alias("memory_mb"),
        sum_or_zero("vcores").alias("vcores"),
    )
    write_batch = hourly_requests_table(destination).write
    return start_foreach_batch(
        _with_window_start(totals), write_batch, destination, interval, "update"
    )


def track_transfers(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the load per 90-second window, sliding every 30 seconds, into ``transfer_load_table``.

    Without ``lateness`` no heartbeat is dropped as late, at the cost of one state row per window.
    """
    heartbeats = _with_event_time(
        read_parquet_stream(spark, source, "node_heartbeats"), "sent_at", lateness
    )
    window = F.window("time", duration(3 * HALF_MINUTE), duration(HALF_MINUTE))
    transfer_load = heartbeats.groupBy(window, "cluster_id").agg(
        count("*").alias("deliveries"),
        avg("transfers").alias("mean_transfers"),
        F.max("transfers").alias("max_transfers"),
    )
    write_batch = transfer_load_table(destination).write
    return start_foreach_batch(
        _with_window_start(transfer_load), write_batch, destination, interval, "update"
    )


def count_until_closed(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
    lateness: timedelta = HALF_MINUTE,
) -> StreamingQuery:
    """Count heartbeats per 30-second window and cluster; see ``read_late_heartbeat_counts``.

    A window closes once an earlier batch has a heartbeat at least ``lateness`` past its end.
    Spark's watermark would drop late rows without reporting their window, so the maximum event
    time is stored in each version's metadata instead, and late rows are counted as dropped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = AppendTable(batch_df.sparkSession, destination)
        if table.has_version(batch_id):
            return
        max_time_iso = table.notes(batch_id - 1)["newest"] if batch_id else None
        max_time = max_time_iso and datetime.fromisoformat(max_time_iso)
        window_start = floor_time("sent_at", HALF_MINUTE)
        is_late = (
            window_start <= timestamp_ntz_lit(max_time - lateness - HALF_MINUTE)
            if max_time
            else lit(False)
        )
        counts = batch_df.groupBy(window_start.alias("window_start"), "cluster_id").agg(
            count_if(~is_late).alias("accepted"),
            count_if(is_late).alias("dropped"),
            F.max("sent_at").alias("newest"),
        )

        def advance_max_time(written_df: DataFrame) -> dict:
            timestamps = [max_time, written_df.agg(F.max("newest")).first()[0]]
            return {"newest": max(filter(None, timestamps), default=None)}

        table.append(counts, version=batch_id, review=advance_max_time)

    heartbeats = read_parquet_stream(spark, source, "node_heartbeats")
    return start_foreach_batch(heartbeats, write_batch, destination, interval)


def read_late_heartbeat_counts(spark: SparkSession, destination: str) -> DataFrame:
    """Read the counts of accepted and dropped (late) heartbeats per window and cluster."""
    return (
        AppendTable(spark, destination)
        .read()
        .groupBy("window_start", "cluster_id")
        .agg(F.sum("accepted").alias("accepted"), F.sum("dropped").alias("dropped"))
    )


def follow_sessions(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
    lateness: timedelta = timedelta(minutes=1),
) -> StreamingQuery:
    """Sessionize requests by user and write sessions as they close; see ``read_user_sessions``."""
    requests = read_parquet_stream(spark, source, "container_allocations").dropna(
        subset="user_name"
    )
    sessions = (
        _with_event_time(requests, "requested_at", lateness)
        .groupBy(session_window("time", duration(SESSION_GAP)), *_USER_KEY)
        .agg(count("*").alias("count"), F.sum("memory_mb").alias("sum"))
    )
    # Merge sessions before the shuffle so that a very active user does not skew one task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return start_file_sink(_to_sessions(sessions), destination, interval, settings)


def read_user_sessions(spark: SparkSession, destination: str) -> DataFrame:
    """Read closed sessions from the output table and open sessions from the state store.

    Read between batches: a session that closes during the read would appear in both.
    """
    state = spark.read.format("statestore").load(checkpoint_path(destination))
    open_sessions = _to_sessions(state.select("value.*"))
    return (
        spark.read.schema(open_sessions.schema)
        .parquet(destination)
        .unionByName(open_sessions)
    )


def _to_sessions(session_windows: DataFrame) -> DataFrame:
    return session_windows.select(
        *_USER_KEY,
        from_instant("session_window.start").alias("session_start"),
        (from_instant("session_window.end") - lit(SESSION_GAP)).alias(
            "last_request_at"
        ),
        col("count").alias("requests"),
        or_zero("sum").alias("memory_mb"),
    )


def _with_event_time(
    df: DataFrame, time_col: str, lateness: timedelta | None
) -> DataFrame:
    df = df.withColumn("time", to_instant(time_col))
    return df if lateness is None else df.withWatermark("time", duration(lateness))


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.select(
        from_instant("window.start").alias("window_start"), *df.columns[1:]
    )
