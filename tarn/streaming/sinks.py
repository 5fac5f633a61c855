"""Idempotent sinks that commit each micro-batch as one table version.

Batch IDs are consecutive. Every 8th batch also compacts the last 8 batches, every 64th the last
64, and so on. The table as of any batch can therefore be read from a few directories, and each
row is rewritten only a few times, however long the stream runs. Compacted data is sorted and each
batch filters on its own timestamps or keys, so Parquet statistics let it skip the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarn.functions.times import day_of, epoch_micros
from tarn.operators.latest import last_per_key
from tarn.plans.pruning import (
    MOST_RANGES,
    build_pruning_filter,
    compute_covering_ranges,
    in_ranges,
)
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import VERSION_COL, AppendTable

FAN_IN = 8
_DAY, _AT = "day", "at_micros"


@dataclass(frozen=True)
class InsertOnlySink:
    """Sink that keeps the first row per key, regardless of how late a duplicate arrives.

    Batches are deduplicated against the table itself, so there is no growing streaming state.
    The table is partitioned by the day of ``time``, which must be equal for rows with the same
    key, and each batch is checked only against the time ranges it covers. The compacted key
    index holds only keys and timestamps, in a separate directory.
    """

    root: str
    keys: Sequence[str]
    time: str
    fan_in: int = FAN_IN

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys. ``df`` must be unique by key and is evaluated only once."""
        spark = df.sparkSession
        table = AppendTable(spark, self.root)
        key_index = self._summaries(spark)
        if not table.has_version(batch_id):
            df = df.withColumn(_DAY, day_of(self.time))
            if batch_id:
                df = checkpoint(df)
                df = df.join(self.keys_around(df, batch_id), list(self.keys), "anti")
            table.append(df, version=batch_id, partition_by=[_DAY])
        if (
            ids_to_compact := _get_compacted_batches(batch_id, self.fan_in)
        ) and not key_index.has_version(batch_id):
            new_keys = self._keys_of(table.read([batch_id]))
            merged_keys = (
                self._keys_in(spark, ids_to_compact)
                .union(new_keys)
                .hint("rebalance", _DAY)
            )
            sorted_keys = merged_keys.sortWithinPartitions(_DAY, _AT)
            key_index.append(sorted_keys, version=batch_id, partition_by=[_DAY])

    def read(self, spark: SparkSession) -> DataFrame:
        return AppendTable(spark, self.root).read().drop(_DAY)

    def keys_around(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys stored before ``batch_id`` within time ranges that cover ``df``."""
        event_micros = epoch_micros(self.time)
        daily_bounds = (
            df.groupBy(day_of(self.time))
            .agg(F.min(event_micros), F.max(event_micros))
            .collect()
        )
        time_ranges = [row[1:] for row in daily_bounds]
        # Finer ranges cost two more passes over the batch and only pay off on sorted, compacted data.
        if batch_id >= self.fan_in or len(time_ranges) > MOST_RANGES:
            time_ranges = compute_covering_ranges(df, event_micros)
        existing_keys = self._keys_in(
            df.sparkSession, get_covering_batches(0, batch_id, self.fan_in)
        )
        is_in_range = col(_DAY).isin([row[0] for row in daily_bounds]) & in_ranges(
            col(_AT), time_ranges
        )
        return existing_keys.where(is_in_range).select(*self.keys)

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, epoch_micros(self.time).alias(_AT), _DAY)

    def _summaries(self, spark: SparkSession) -> AppendTable:
        return AppendTable(spark, f"{self.root}/_keys")

    def _keys_in(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        compacted_ids = [
            batch_id
            for batch_id in batch_ids
            if _get_compacted_batches(batch_id, self.fan_in)
        ]
        uncompacted_ids = [
            batch_id for batch_id in batch_ids if batch_id not in compacted_ids
        ]
        key_dfs = [self._summaries(spark).read(compacted_ids)] if compacted_ids else []
        key_dfs += (
            [self._keys_of(AppendTable(spark, self.root).read(uncompacted_ids))]
            if uncompacted_ids
            else []
        )
        return reduce(DataFrame.union, key_dfs)


@dataclass(frozen=True)
class UpsertSink:
    """Sink that keeps the latest row per key. A compacting batch stores the merged rows instead."""

    root: str
    keys: Sequence[str]
    fan_in: int = FAN_IN

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. ``df`` must be unique by key."""
        table = AppendTable(df.sparkSession, self.root)
        if table.has_version(batch_id):
            # Spark commits state only when the batch is evaluated, so a retry must evaluate it too.
            df.write.format("noop").mode("append").save()
            return
        if ids_to_compact := _get_compacted_batches(batch_id, self.fan_in):
            updates = df.withColumn(VERSION_COL, lit(batch_id))
            df = self._latest(
                table.read(ids_to_compact, with_version=True).unionByName(updates)
            )
            df = df.orderBy(*self.keys)
        table.append(df, version=batch_id)

    def read(
        self,
        spark: SparkSession,
        batch_id: int | None = None,
        key_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of ``batch_id``, which defaults to the latest batch.

        ``key_filter`` holds values for some key columns and is applied before aggregation.
        """
        table = AppendTable(spark, self.root)
        batch_id = table.latest_version() if batch_id is None else batch_id
        versions = table.read(
            get_covering_batches(0, batch_id + 1, self.fan_in), with_version=True
        )
        if key_filter is not None:
            if batch_id + 1 >= self.fan_in and self.keys[0] in key_filter.columns:
                versions = versions.where(
                    build_pruning_filter(key_filter, self.keys[0])
                )
            versions = versions.join(
                key_filter.distinct(), key_filter.columns, "semi"
            ).select(versions.columns)
        return self._latest(versions)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.keys, [VERSION_COL]).drop(VERSION_COL)


def _span(batch_id: int, fan_in: int) -> int:
    """Return the number of batches this batch covers after compaction, including itself."""
    span = 1
    while (batch_id + 1) % (span * fan_in) == 0:
        span *= fan_in
    return span


def get_covering_batches(start: int, end: int, fan_in: int) -> list[int]:
    """Return the fewest batch IDs that cover ``start`` (inclusive) to ``end`` (exclusive)."""
    batch_ids = []
    while end > start:
        batch_ids.append(end - 1)
        end -= _span(end - 1, fan_in)
    return batch_ids


def _get_compacted_batches(batch_id: int, fan_in: int) -> list[int]:
    return get_covering_batches(
        batch_id + 1 - _span(batch_id, fan_in), batch_id, fan_in
    )
