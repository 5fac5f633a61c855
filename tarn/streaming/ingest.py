"""Streaming ingestion jobs that deduplicate records on write."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarn.health.heartbeats import HEARTBEAT_KEY
from tarn.health.reports import parse_status
from tarn.operators.latest import first_per_key
from tarn.streaming.runtime import read_parquet_stream, start_foreach_batch
from tarn.streaming.sinks import InsertOnlySink
from tarn.trades.promotion import LINE_KEY

WATCH_INTERVAL = timedelta(seconds=30)


def status_table(destination: str) -> InsertOnlySink:
    return InsertOnlySink(destination, ["capture_id"], "polled_at")


def raw_zone_table(destination: str) -> InsertOnlySink:
    return InsertOnlySink(destination, LINE_KEY, "landed_at")


def heartbeat_table(destination: str) -> InsertOnlySink:
    return InsertOnlySink(destination, HEARTBEAT_KEY, "sent_at")


def watch_path(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = WATCH_INTERVAL,
    path: str = "/",
) -> StreamingQuery:
    """Append a row to ``status_table`` for every capture of the watched path."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        status_table(destination).write(batch_df.distinct(), batch_id)

    statuses = parse_status(read_parquet_stream(spark, source, "report_captures"), path)
    return start_foreach_batch(statuses, write_batch, destination, interval)


def ingest_lines(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Ingest landed lines into ``raw_zone_table`` unchanged; validation happens at promotion."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_zone_table(destination).write(batch_df.distinct(), batch_id)

    return start_foreach_batch(
        read_parquet_stream(spark, source, "landed_trades"),
        write_batch,
        destination,
        interval,
    )


def store_heartbeats(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate heartbeats into ``heartbeat_table``, keeping the first delivery of each."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        heartbeat_table(destination).write(
            first_per_key(batch_df, HEARTBEAT_KEY, ["received_at"]), batch_id
        )

    heartbeats = read_parquet_stream(spark, source, "node_heartbeats")
    return start_foreach_batch(heartbeats, write_batch, destination, interval)
