"""A table stored as a change log, with time travel to any version.

Each commit writes only the changed rows, which suits frequently updated tables.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tarn.functions.columns import holds
from tarn.functions.numbers import or_zero
from tarn.functions.times import timestamp_ntz_lit
from tarn.operators.joins import lookup_join
from tarn.operators.latest import last_per_key
from tarn.operators.ordered import (
    following,
    previous_value,
    scan,
    choose_scanner,
    total,
)
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import AppendTable

VERSION = "commit_version"
TIME = "committed_at"
OP = "op"
INSERT, UPDATE, DELETE = "I", "U", "D"


class ExpiredVersionError(LookupError):
    """Raised when a read requires history that has been expired."""


@dataclass(frozen=True)
class ChangeLog:
    """A change log whose ``rows`` hold the keys, ``VERSION``, ``TIME``, ``OP`` and full post-image.

    There is at most one row per key and version. If history has been expired, snapshots
    are available only from ``base_version`` and ``base_time`` onward.
    """

    rows: DataFrame
    keys: Sequence[str]
    base_version: int | None = None
    base_time: datetime | None = None

    @classmethod
    def open(cls, table: AppendTable) -> "ChangeLog":
        """Load a change log from a table whose first version stores the ``notes`` metadata."""
        log_df = table.read()
        metadata = table.notes(table.versions()[0])
        base_time = metadata["base_time"] and datetime.fromisoformat(
            metadata["base_time"]
        )
        return cls(log_df, metadata["keys"], metadata["base_version"], base_time)

    def save(self, root: str) -> AppendTable:
        """Write the log to a new location, to which further versions can be appended."""
        table = AppendTable(self.rows.sparkSession, root)
        if table.exists():
            raise FileExistsError(f"There is already a table at {root}")
        table.append(self.rows, notes=self.notes())
        return table

    def notes(self) -> dict:
        return {
            "keys": list(self.keys),
            "base_version": self.base_version,
            "base_time": self.base_time,
        }

    @property
    def values(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in {*self.keys, VERSION, TIME, OP}
        ]

    def latest_version(self) -> int | None:
        max_version = self.rows.agg(F.max(VERSION)).first()[0]
        return self.base_version if max_version is None else max_version

    def state(
        self, version: int | None = None, time: datetime | None = None
    ) -> DataFrame:
        """Return the snapshot as of a version or timestamp (inclusive), by default the latest."""
        visible_df = self.rows.where(self._up_to(version))
        if time is not None:
            if self.base_time is not None and time < self.base_time:
                raise ExpiredVersionError(
                    f"The history begins at {self.base_time}, after {time}"
                )
            visible_df = visible_df.where(col(TIME) <= timestamp_ntz_lit(time))
        latest_df = last_per_key(visible_df.drop(TIME), self.keys, [VERSION])
        return latest_df.where(col(OP) != DELETE).select(
            *self.keys, VERSION, *self.values
        )

    def differences(
        self, old_version: int | None, new_version: int | None
    ) -> DataFrame:
        """Return the keys whose values differ between two versions; None means the latest.

        The values are in the ``old`` and ``new`` structs, which are null where the key is
        absent. Both snapshots are computed in a single pass over the log.
        """
        old_filter = self._up_to(old_version)
        new_filter = self._up_to(new_version)
        return (
            self.rows.where(old_filter | new_filter)
            .groupBy(*self.keys)
            .agg(
                max_by(self._image(), when(old_filter, col(VERSION))).alias("old"),
                max_by(self._image(), when(new_filter, col(VERSION))).alias("new"),
            )
            .where(~col("old").eqNullSafe(col("new")))
        )

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Return the net inserts, deletes and update pre- and post-images between two versions."""
        is_update = col("old").isNotNull() & col("new").isNotNull()

        def build_change(image_col: str, update_type: str, default_type: str) -> Column:
            change_type = when(is_update, update_type).otherwise(default_type)
            return struct(
                change_type.alias("change_type"), col(image_col).alias("image")
            )

        images = array(
            build_change("old", "update_preimage", "delete"),
            build_change("new", "update_postimage", "insert"),
        )
        return (
            self.differences(old_version, new_version)
            .select(*self.keys, inline(images))
            .where(col("image").isNotNull())
            .select(*self.keys, "change_type", "image.*")
        )

    def history(self) -> DataFrame:
        """Return each version's commit time and its inserted, updated, deleted and live row counts.

        The live row count is derived from each key's state transitions, not from the operation
        counts, so it stays correct when a missing key is deleted or an existing key is inserted.
        """
        is_live = (col(OP) != DELETE).cast("long")
        transitions_df = choose_scanner(self.rows, self.keys)(
            self.rows.select(*self.keys, VERSION, TIME, OP),
            self.keys,
            [VERSION],
            was_live=previous_value(is_live),
        )
        operations = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}
        versions_df = transitions_df.groupBy(VERSION).agg(
            F.max(TIME).alias(TIME),
            *[count_if(col(OP) == op).alias(name) for name, op in operations.items()],
            F.sum(is_live - or_zero("was_live")).alias("live_rows"),
        )
        return scan(versions_df, [], [VERSION], live_rows=total("live_rows"))

    def validity_periods(self) -> DataFrame:
        """Return one SCD Type 2 row per period of unchanged values; the end is exclusive."""
        images_df = self.rows.select(
            *self.keys, VERSION, TIME, self._image().alias("image")
        )
        scanner = choose_scanner(self.rows, self.keys)
        changed_df = scanner(
            images_df, self.keys, [VERSION], before=previous_value("image")
        ).where(~col("image").eqNullSafe(col("before")))
        periods_df = scanner(
            changed_df.drop("before"),
            self.keys,
            [VERSION],
            end=following(struct(VERSION, TIME)),
        )
        return periods_df.where(col("image").isNotNull()).select(
            *self.keys,
            col(VERSION).alias("from_version"),
            col("end")[VERSION].alias("to_version"),
            col(TIME).alias("valid_from"),
            col("end")[TIME].alias("valid_to"),
            "image.*",
        )

    def expire(self, keep_from: int) -> "ChangeLog":
        """Return the log with history up to ``keep_from`` compacted to inserts at that version."""
        if self.base_version is not None and keep_from <= self.base_version:
            return self
        base_time = self.rows.where(self._up_to(keep_from)).agg(F.max(TIME)).first()[0]
        base_df = self.state(keep_from).withColumns(
            {
                VERSION: lit(keep_from).cast("long"),
                TIME: timestamp_ntz_lit(base_time or datetime.min),
                OP: lit(INSERT),
            }
        )
        compacted_df = self.rows.where(col(VERSION) > keep_from).unionByName(base_df)
        return replace(
            self, rows=compacted_df, base_version=keep_from, base_time=base_time
        )

    def _image(self) -> Column:
        return when(col(OP) != DELETE, struct(*self.values))

    def _up_to(self, version: int | None) -> Column:
        if version is None:
            return lit(True)
        if self.base_version is not None and version < self.base_version:
            raise ExpiredVersionError(
                f"Version {version} has expired; the history begins at {self.base_version}"
            )
        return col(VERSION) <= version


def operation(was_present: Column, is_present: Column) -> Column:
    return when(~is_present, DELETE).when(holds(was_present), UPDATE).otherwise(INSERT)


def upsert(
    table: AppendTable,
    source_df: DataFrame,
    time: datetime,
    is_delete: Column | None = None,
) -> int:
    """Commit the source rows as the log's next version and return the version number.

    Each row updates or inserts its key, or deletes it if the row matches ``is_delete``. Only the
    history of the affected keys is shuffled.
    """
    source_df = checkpoint(source_df)
    is_upsert = lit(True) if is_delete is None else ~holds(is_delete)

    def build_changes(log: ChangeLog) -> DataFrame:
        keys = list(log.keys)
        if (
            duplicate := source_df.groupBy(*keys)
            .count()
            .where(col("count") > 1)
            .first()
        ):
            raise ValueError(f"A version can change a key only once: {duplicate}")
        history_df = lookup_join(
            log.rows.select(*keys, VERSION, OP), source_df.select(*keys), keys, "semi"
        )
        existing_df = (
            replace(log, rows=history_df)
            .state()
            .select(*keys, lit(True).alias("_present"))
        )
        return source_df.join(existing_df, keys, "left").select(
            *keys,
            operation(col("_present"), is_upsert).alias(OP),
            *[when(is_upsert, col(name)).alias(name) for name in log.values],
        )

    return _append_version(table, build_changes, time, {"operation": "upsert"})


def roll_back(table: AppendTable, version: int, time: datetime) -> int:
    """Restore the table to ``version`` in a new commit and return the new version number.

    History is preserved, so the rollback can itself be rolled back.
    """

    def build_changes(log: ChangeLog) -> DataFrame:
        op = operation(col("old").isNotNull(), col("new").isNotNull())
        return log.differences(None, version).select(*log.keys, op.alias(OP), "new.*")

    return _append_version(
        table, build_changes, time, {"operation": "rollback", "to": version}
    )


def _append_version(
    table: AppendTable,
    build_changes: Callable[[ChangeLog], DataFrame],
    time: datetime,
    metadata: dict,
) -> int:
    """Commit the changes as a new version, using optimistic concurrency control.

    The storage version is chosen before reading, so the later of two concurrent writers fails.
    """
    storage_version = table.latest_version() + 1
    log = ChangeLog.open(table)
    latest_version = log.latest_version()
    commit_version = 0 if latest_version is None else latest_version + 1
    commit_cols = {
        VERSION: lit(commit_version).cast("long"),
        TIME: timestamp_ntz_lit(time),
    }
    table.append(
        build_changes(log).withColumns(commit_cols),
        version=storage_version,
        notes=metadata,
    )
    return commit_version
