"""Queries that replay a data directory's tables through the streaming jobs in several deliveries."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.numbers import floor_div
from tarn.functions.times import epoch_micros, to_micros
from tarn.logs.records import parse_header_time
from tarn.sources.tables import read_table, read_tables
from tarn.streaming import (
    alerts,
    applications,
    failures,
    ingest,
    nodes,
    state,
    wallets,
    windows,
)
from tarn.streaming.replay import (
    assign_deliveries_by_time,
    assign_deliveries_round_robin,
    replay,
    replay_sources,
)
from tarn.trades.landing import summarize_files
from tarn.versioned.changelog import VERSION

HEARTBEAT_DELIVERY = timedelta(minutes=2)


def watch_replication_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root path's replication status, updated incrementally as captures arrive."""
    captures = read_table(spark, data_dir, "report_captures")
    destination = replay(
        captures, assign_deliveries_by_time(captures, "polled_at"), ingest.watch_path
    )
    return ingest.status_table(destination).read(spark).drop("fsck_pct")


def ingest_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed line into the raw zone exactly once and summarize each trade file."""
    lines = read_table(spark, data_dir, "landed_trades")
    destination = replay(
        lines, assign_deliveries_by_time(lines, "landed_at"), ingest.ingest_lines
    )
    return summarize_files(ingest.raw_zone_table(destination).read(spark))


def stream_dedup_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate heartbeats, regardless of how late the duplicates arrive."""
    heartbeats = read_table(spark, data_dir, "node_heartbeats")
    destination = replay(
        heartbeats,
        assign_deliveries_by_time(heartbeats, "received_at"),
        ingest.store_heartbeats,
    )
    deduplicated = ingest.heartbeat_table(destination).read(spark)
    return deduplicated.select(
        "node_id", "sent_at", "received_at", "used_bytes", "transfers"
    )


def stream_tumbling_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate container requests by cluster and queue over hourly tumbling windows."""
    requests = read_table(spark, data_dir, "container_allocations")
    destination = replay(
        requests,
        assign_deliveries_by_time(requests, "requested_at"),
        windows.total_requests,
    )
    return windows.hourly_requests_table(destination).read(spark)


def stream_sliding_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cluster's transfer load over 90-second windows that slide every 30 seconds."""
    heartbeats = read_table(spark, data_dir, "node_heartbeats")
    destination = replay(
        heartbeats,
        assign_deliveries_by_time(heartbeats, "received_at"),
        windows.track_transfers,
    )
    return windows.transfer_load_table(destination).read(spark)


def stream_late_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the heartbeats that arrived before and after their 30-second window closed."""
    heartbeats = read_table(spark, data_dir, "node_heartbeats")
    delivery_id = floor_div(epoch_micros("received_at"), to_micros(HEARTBEAT_DELIVERY))
    return windows.read_late_heartbeat_counts(
        spark, replay(heartbeats, delivery_id, windows.count_until_closed)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's requests with a 30-minute inactivity gap."""
    requests = read_table(spark, data_dir, "container_allocations")
    destination = replay(
        requests,
        assign_deliveries_by_time(requests, "requested_at"),
        windows.follow_sessions,
    )
    return windows.read_user_sessions(spark, destination)


def stream_disk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert with host, rack and model for each heartbeat reporting a nearly full disk."""
    heartbeats, inventory = read_tables(spark, data_dir, "node_heartbeats", "datanodes")
    start_query = partial(nodes.raise_disk_alerts, nodes=inventory)
    destination = replay(
        heartbeats, assign_deliveries_by_time(heartbeats, "received_at"), start_query
    )
    return nodes.read_disk_alerts(spark, destination)


def stream_node_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's transitions between live and dead, using the 90-second timeout."""
    heartbeats = read_table(spark, data_dir, "node_heartbeats")
    destination = replay(
        heartbeats,
        assign_deliveries_by_time(heartbeats, "sent_at"),
        nodes.follow_liveness,
    )
    return nodes.read_node_transitions(spark, destination)


def refresh_application_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running and completed applications, updated incrementally from their event logs."""
    lines = read_table(spark, data_dir, "event_log_lines")
    destination = replay(
        lines, assign_deliveries_round_robin("line_no"), applications.refresh_history
    )
    return applications.application_history(destination).read(spark)


def stream_job_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each job start to its end, flagging jobs that do not end within a minute as overdue."""
    lines = read_table(spark, data_dir, "event_log_lines")
    destination = replay(
        lines, assign_deliveries_round_robin("line_no"), applications.match_job_ends
    )
    return applications.job_deadlines(spark, destination)


def upsert_wallet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed into an empty versioned table and return the final wallets."""
    feed = read_table(spark, data_dir, "wallet_feed")
    destination = replay(
        feed, assign_deliveries_round_robin("change_id"), wallets.apply_changes
    )
    return wallets.open_wallet_log(spark, destination).state().drop(VERSION)


def stream_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's replication alerts as they open, clear or time out after five minutes."""
    captures = read_table(spark, data_dir, "report_captures")
    complete_through = alerts.polls(captures).agg(F.max("polled_at")).first()[0]
    delivery_id = assign_deliveries_by_time(captures, "polled_at")
    return state.read_results(
        spark, replay(captures, delivery_id, alerts.follow_backlogs, complete_through)
    )


def stream_failure_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed container to errors logged from five minutes before to one minute after."""
    containers, lines = read_tables(
        spark, data_dir, "container_allocations", "log_lines"
    )
    last_failure_at = (
        failures.failed_containers(containers).agg(F.max("ended_at")).first()[0]
    )
    complete_through = (
        last_failure_at
        and last_failure_at + failures.BEFORE_FAILURE + failures.AFTER_FAILURE
    )
    sources = [
        (df, assign_deliveries_by_time(df, time_col))
        for df, time_col in ((containers, "ended_at"), (lines, parse_header_time()))
    ]
    return failures.read_failure_errors(
        spark, replay_sources(sources, failures.match_errors, complete_through)
    )
