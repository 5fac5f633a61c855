"""Shared source, checkpoint and startup helpers for streaming jobs."""

from collections import Counter
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarn.functions.times import to_micros
from tarn.plans.sizing import get_shuffle_partitions
from tarn.plans.workspace import is_local_mode
from tarn.session import temporary_settings
from tarn.sources.schemas import SCHEMAS
from tarn.sources.storage import HadoopStorage

_MAX_FILE_AGE = "3650000d"
_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_ALLOW_FALLOCATE_CONF = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
_JOIN_STATE_FORMAT_CONF = "spark.sql.streaming.join.stateFormatVersion"


def read_parquet_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, using the named table's schema.

    Files must be complete when they appear. No file is skipped because of its age, so backfilled
    files with old modification times are read too. The trade-off is that the stream tracks every
    file name, at around a hundred bytes each.
    """
    if not HadoopStorage(spark).exists(path):
        raise FileNotFoundError(
            f"Cannot follow {table_name}: there is no folder {path}"
        )
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.parquet(path, recursiveFileLookup=True)


def checkpoint_path(destination: str) -> str:
    return f"{destination}/_checkpoint"


def duration(delta: timedelta) -> str:
    return f"{to_micros(delta)} microseconds"


def join_settings(
    spark: SparkSession, interval: timedelta | None = None
) -> dict[str, str]:
    """Return state store settings for stream-stream joins. Session settings take precedence.

    A join uses many small state stores, and RocksDB would preallocate 4 MB of disk for each.
    Every row enters the state but few are retained, so a job that stops after each delivery
    checkpoints snapshots. With changelog checkpointing, each restart would replay every change.
    """
    defaults = {_ALLOW_FALLOCATE_CONF: "false"}
    if interval is None:
        defaults[_CHANGELOG_CHECKPOINTING_CONF] = "false"
    if spark.conf.get(_STATE_PROVIDER_CONF, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
        # Use one state store per partition instead of four. Existing checkpoints keep their format.
        defaults[_JOIN_STATE_FORMAT_CONF] = "3"
    return {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }


def start_file_sink(
    df: DataFrame,
    destination: str,
    interval: timedelta | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Write finalized rows to Spark's file sink, which commits each batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", destination)
    return _start(df.sparkSession, writer, destination, interval, settings or {})


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    destination: str,
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its ID. A batch may be retried after a crash."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    # These jobs emit results immediately, so a no-data micro-batch would have nothing to write.
    return _start(
        df.sparkSession, writer, destination, interval, {_NO_DATA_BATCHES_CONF: "false"}
    )


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the rows dropped by the watermark in the query's recent batches.

    Rows that were pre-aggregated before the stateful operator count as one.
    """
    return sum(count_late_rows_by_batch(query).values())


def count_late_rows_by_batch(query: StreamingQuery) -> Counter[int]:
    late_counts: Counter[int] = Counter()
    for progress in query.recentProgress:
        for operator in progress.stateOperators:
            late_counts[progress.batchId] += operator.numRowsDroppedByWatermark
    return late_counts


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    destination: str,
    interval: timedelta | None,
    settings: Mapping[str, str],
) -> StreamingQuery:
    """Start the query, triggering every ``interval``. If None, process available files and stop."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=duration(interval))
    # Unless the session overrides it, keep state on disk in RocksDB and upload only the changelog.
    defaults = {
        _STATE_PROVIDER_CONF: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_CONF: "true",
    }
    base_settings = {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }
    if is_local_mode(spark):
        # Each state partition writes files in every batch, and local mode cannot scale out.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        base_settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    with temporary_settings(spark, {**base_settings, **settings}):
        return writer.option("checkpointLocation", checkpoint_path(destination)).start()
