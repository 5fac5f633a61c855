"""Materialized aggregates of a table, refreshed incrementally from its change log."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tarn.functions.numbers import sum_or_zero
from tarn.operators.joins import lookup_join
from tarn.sources.versions import SnapshotTable
from tarn.versioned.changelog import VERSION, ChangeLog


@dataclass(frozen=True)
class MaterializedTotals:
    """Row count (``entries``) and sums of ``measures`` for each value of ``group_by``."""

    table: SnapshotTable
    group_by: str
    measures: Sequence[str]

    def reflected_version(self) -> int:
        return self.table.notes()["reflects"]

    def build(self, log: ChangeLog, version: int) -> None:
        """Fully recompute the totals as of ``version``."""
        self._store(
            self._narrowed(log).state(version).withColumn("entries", lit(1)), version
        )

    def refresh(self, log: ChangeLog) -> bool:
        """Refresh the totals to the log's latest version; return False if already up to date.

        For each changed key, the old row is subtracted and the new row is added.
        """
        from_version = self.reflected_version()
        to_version = log.latest_version()
        if to_version is None or to_version <= from_version:
            return False
        changed_keys_df = (
            log.rows.where(col(VERSION) > from_version).select(*log.keys).distinct()
        )
        filtered_log = replace(
            log,
            rows=lookup_join(
                self._narrowed(log).rows, changed_keys_df, log.keys, "semi"
            ),
        )

        def build_delta(image_column: str, sign: int) -> Column:
            row_image = col(image_column)
            return struct(
                row_image[self.group_by].alias(self.group_by),
                when(row_image.isNotNull(), sign).alias("entries"),
                *[(row_image[name] * sign).alias(name) for name in self.measures],
            )

        deltas_df = filtered_log.differences(from_version, to_version).select(
            inline(array(build_delta("old", -1), build_delta("new", 1)))
        )
        self._store(self.table.read().unionByName(deltas_df), to_version)
        return True

    def _narrowed(self, log: ChangeLog) -> ChangeLog:
        unused_columns = set(log.values) - {self.group_by, *self.measures}
        return replace(log, rows=log.rows.drop(*unused_columns))

    def _store(self, df: DataFrame, version: int) -> None:
        totals_df = df.groupBy(self.group_by).agg(
            *[sum_or_zero(name).alias(name) for name in ["entries", *self.measures]]
        )
        self.table.write(
            totals_df.where(col("entries") > 0), notes={"reflects": version}
        )
