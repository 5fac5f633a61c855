"""Apply the wallet change feed to a change log, committing one version per micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tarn.functions.columns import holds
from tarn.functions.times import timestamp_ntz_lit, utc_now
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import AppendTable
from tarn.streaming.runtime import read_parquet_stream, start_foreach_batch
from tarn.streaming.sinks import UpsertSink
from tarn.versioned.changelog import DELETE, OP, TIME, VERSION, ChangeLog, operation
from tarn.versioned.wallets import CHANGE_ORDER, KEY, get_latest_changes


def apply_changes(
    spark: SparkSession,
    source: str,
    destination: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Commit each micro-batch of the feed as one change log version; see ``open_wallet_log``.

    Changes are compared with a narrow index of each wallet's latest change, not the full log.
    Deletes stay in the index as tombstones, so a stale update cannot restore a deleted wallet.
    """
    index = UpsertSink(f"{destination}/newest", KEY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = _log_table(batch_df.sparkSession, destination)
        if not log.has_version(batch_id):
            changes = checkpoint(get_latest_changes(batch_df))
            index_rows = _to_index_rows(batch_df.limit(0))
            if batch_id:
                index_rows = index.read(
                    batch_df.sparkSession, batch_id - 1, changes.select(*KEY)
                )
            log_rows = _build_log_rows(changes, index_rows, batch_id)
            log.append(
                log_rows, version=batch_id, notes=ChangeLog(log_rows, KEY).notes()
            )
        index.write(_to_index_rows(log.read([batch_id])), batch_id)

    return start_foreach_batch(
        read_parquet_stream(spark, source, "wallet_feed"),
        write_batch,
        destination,
        interval,
    )


def open_wallet_log(spark: SparkSession, destination: str) -> ChangeLog:
    return ChangeLog.open(_log_table(spark, destination))


def _log_table(spark: SparkSession, destination: str) -> AppendTable:
    return AppendTable(spark, f"{destination}/log")


def _to_index_rows(changes: DataFrame) -> DataFrame:
    is_present = (col(OP) != DELETE).alias("was_present")
    return changes.select(*KEY, struct(*CHANGE_ORDER).alias("newest"), is_present)


def _build_log_rows(
    changes: DataFrame, index_rows: DataFrame, version: int
) -> DataFrame:
    is_stale = holds(col("newest") >= struct(*CHANGE_ORDER))
    metadata_columns = {
        OP: operation(col("was_present"), col(OP) != DELETE),
        VERSION: lit(version).cast("long"),
        TIME: timestamp_ntz_lit(utc_now()),
    }
    new_changes = changes.join(index_rows, KEY, "left").where(~is_stale)
    return new_changes.withColumns(metadata_columns).drop("newest", "was_present")
