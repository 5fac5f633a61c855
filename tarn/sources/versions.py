"""Versioned Parquet tables in which each commit adds an immutable, numbered directory.

Data is written to a hidden staging directory, then renamed to ``table_version=N`` on commit.
An interrupted job therefore leaves the table unchanged, and no job ever deletes data. If two
writers commit the same version, the second fails. This requires a file system with atomic
directory renames, such as HDFS.
"""

import json
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, regexp_extract
from pyspark.sql.types import LongType, StructField, StructType

from tarn.functions.times import utc_now
from tarn.plans.sizing import rebalance_for_write
from tarn.plans.workspace import make_unique_name
from tarn.sources.storage import HadoopStorage

VERSION_COL = "table_version"
_FOLDER_PREFIX = f"{VERSION_COL}="
_COMMIT_FILE = "_commit.json"
_PARTITION_COL = "_part"

PreCommitHook = Callable[[DataFrame], Mapping[str, Any] | None]


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


class _VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = HadoopStorage(spark)

    def versions(self) -> list[int]:
        names = self._storage.names_in(self.root)
        suffixes = [
            n.removeprefix(_FOLDER_PREFIX)
            for n in names
            if n.startswith(_FOLDER_PREFIX)
        ]
        return sorted(map(int, suffixes))

    def exists(self) -> bool:
        return bool(self.versions())

    def has_version(self, version: int) -> bool:
        return self._storage.exists(self.folder(version))

    def latest_version(self) -> int:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No table has been written at {self.root}")
        return versions[-1]

    def folder(self, version: int) -> str:
        return f"{self.root}/{_FOLDER_PREFIX}{version}"

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the custom commit metadata of a version, by default the latest."""
        return self._details(version)["notes"]

    def schema(self, version: int | None = None) -> StructType:
        return StructType.fromJson(self._details(version)["schema"])

    def history(self) -> DataFrame:
        """Return one row per version, with its commit timestamp and its notes as JSON."""
        commits = {version: self._details(version) for version in self.versions()}
        return self.spark.createDataFrame(
            [
                (v, _parse_commit_time(commit), json.dumps(commit["notes"]))
                for v, commit in commits.items()
            ],
            "version bigint, written_at timestamp_ntz, notes string",
        )

    def version_at(self, timestamp: datetime) -> int:
        """Return the latest version as of a UTC timestamp."""
        versions = self.versions()
        num_committed = bisect_right(
            versions, timestamp, key=lambda v: _parse_commit_time(self._details(v))
        )
        if not num_committed:
            raise FileNotFoundError(f"There was no table at {self.root} at {timestamp}")
        return versions[num_committed - 1]

    def partition_columns(self) -> list[str]:
        return self._details(None)["partition_by"]

    def _details(self, version: int | None) -> dict[str, Any]:
        version_dir = self.folder(self.latest_version() if version is None else version)
        return json.loads(self._storage.read_text(f"{version_dir}/{_COMMIT_FILE}"))

    def _read_folder(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _read_below_root(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        read_schema = StructType([*schema, StructField(VERSION_COL, LongType())])
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )

    def _commit(
        self,
        df: DataFrame,
        version: int | None,
        partition_by: Sequence[str],
        notes: Mapping[str, Any] | None,
        review: PreCommitHook | None,
        reused: Sequence[str] = (),
    ) -> int:
        if version is None:
            version = max(self.versions(), default=-1) + 1
        staging_dir = f"{self.root}/{make_unique_name('_draft')}"
        df.write.partitionBy(*partition_by).parquet(staging_dir)
        hook_notes = (
            review(self._read_folder(staging_dir, df.schema)) if review else None
        )
        metadata = {
            "written_at": utc_now(),
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
            "reused": list(reused),
            "notes": {**(notes or {}), **(hook_notes or {})},
        }
        self._storage.write_text(
            f"{staging_dir}/{_COMMIT_FILE}", json.dumps(metadata, default=str)
        )
        self._storage.move(staging_dir, self.folder(version))
        return version


class SnapshotTable(_VersionedTable):
    """A table in which every version is a full snapshot.

    A *partition* here is the directory for one value of the first partition column, such as
    ``table_version=0/day=2025-03-03``. A version may reuse partitions from earlier versions.
    """

    def write(
        self,
        df: DataFrame,
        *,
        replaces: int | None = None,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        review: PreCommitHook | None = None,
        keep_layout: bool = False,
        reused: Sequence[str] = (),
    ) -> int:
        """Commit ``df`` as the next version and return the version number.

        ``replaces`` is the version that ``df`` was derived from; the write fails if a newer one
        has been committed since. ``review`` is a pre-commit hook that receives the staged data
        and may raise to abort the commit or return additional notes. ``keep_layout`` skips
        rebalancing ``df``. ``reused`` lists existing partitions to include in the new version.
        """
        if not keep_layout:
            df = rebalance_for_write(df, list(partition_by))
        version = None if replaces is None else replaces + 1
        return self._commit(df, version, partition_by, notes, review, reused)

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if self._details(version).get("reused"):
            return self._read_parts(self._parts(version), self.schema(version))
        return self._read_folder(self.folder(version), self.schema(version))

    def split(
        self, version: int, condition: Column
    ) -> tuple[int, DataFrame, list[str]]:
        """Return the match count, all rows of the affected partitions, and the other partitions.

        An unpartitioned table is always returned in full.
        """
        df = self.read(version)
        if not self._details(version)["partition_by"]:
            return df.where(condition).count(), df, []
        return self._split_off(version, df, df.where(condition).select(_part()))

    def split_by_keys(
        self, version: int, keys_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return all rows of the partitions containing any of the keys, and the other partitions."""
        df = self.read(version)
        if not self._details(version)["partition_by"]:
            return df, []
        matched_df = df.select(*keys_df.columns, _part()).join(
            keys_df.distinct(), keys_df.columns, "semi"
        )
        return self._split_off(version, df, matched_df)[1:]

    def _split_off(
        self, version: int, df: DataFrame, matched_df: DataFrame
    ) -> tuple[int, DataFrame, list[str]]:
        match_counts = {
            unquote(name): count
            for name, count in matched_df.groupBy(_PARTITION_COL).count().collect()
        }
        unaffected_partitions = [
            name for name in self._parts(version) if name not in match_counts
        ]
        affected_df = (
            self._read_parts(list(match_counts), df.schema)
            if match_counts
            else df.limit(0)
        )
        return sum(match_counts.values()), affected_df, unaffected_partitions

    def _parts(self, version: int) -> list[str]:
        written_partitions = [
            name for name in self._storage.names_in(self.folder(version)) if "=" in name
        ]
        reused_partitions = self._details(version).get("reused", [])
        return [
            *(f"{_FOLDER_PREFIX}{version}/{name}" for name in written_partitions),
            *reused_partitions,
        ]

    def _read_parts(self, partitions: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.root}/{partition}" for partition in partitions]
        return self._read_below_root(paths, schema).select(*schema.names)


class AppendTable(_VersionedTable):
    """An append-only table in which every version holds only the newly added rows."""

    def append(
        self,
        df: DataFrame,
        *,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        review: PreCommitHook | None = None,
        evolve: bool = False,
    ) -> int:
        """Append ``df`` as a new version and return its number. Existing files are not modified.

        Columns are matched by name, and missing ones are filled with nulls. New columns are
        rejected unless ``evolve`` is set; type changes are always rejected. ``partition_by``
        applies only to the first version, and later versions inherit it. Appends rarely span
        many partitions, so the data is not repartitioned before writing.
        """
        has_predecessor = version is not None and self.has_version(version - 1)
        previous_version = (
            version - 1 if has_predecessor else max(self.versions(), default=None)
        )
        if previous_version is not None:
            metadata = self._details(previous_version)
            partition_by = metadata["partition_by"]
            df = conform_to_schema(
                df, StructType.fromJson(metadata["schema"]), allow_new_columns=evolve
            )
        return self._commit(df, version, partition_by, notes, review)

    def read(
        self, versions: Sequence[int] | None = None, with_version: bool = False
    ) -> DataFrame:
        """Read the given versions (all by default) using the schema of the latest among them.

        ``with_version`` adds each row's version as the ``VERSION_COL`` column.
        """
        schema = self.schema(max(versions) if versions else None)
        paths = [self.root] if versions is None else list(map(self.folder, versions))
        df = self._read_below_root(paths, schema)
        return df.select(*schema.names, *([VERSION_COL] if with_version else []))


def conform_to_schema(
    df: DataFrame, schema: StructType, allow_new_columns: bool = False
) -> DataFrame:
    """Align ``df`` to ``schema``, with any new columns last, or raise ``SchemaMismatchError``."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    new_columns = [name for name in df.columns if name not in expected_types]
    if new_columns and not allow_new_columns:
        raise SchemaMismatchError(f"Unknown columns: {', '.join(new_columns)}")
    for name, data_type in df.dtypes:
        if expected_types.get(name, data_type) != data_type:
            raise SchemaMismatchError(
                f"Column {name} is {data_type}, expected {expected_types[name]}"
            )
    missing_fields = [field for field in schema if field.name not in df.columns]
    filled_df = df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    return filled_df.select(*schema.names, *new_columns)


def publish(
    df: DataFrame, destination: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the next version of the table at ``destination`` and read it back."""
    table = SnapshotTable(df.sparkSession, destination)
    return table.read(table.write(df, partition_by=partition_by))


def _part() -> Column:
    """Return the partition directory a row was read from. Only available before a shuffle."""
    partition_pattern = rf".*/({_FOLDER_PREFIX}\d+/[^/]+)/"
    return regexp_extract(input_file_name(), partition_pattern, 1).alias(_PARTITION_COL)


def _parse_commit_time(metadata: Mapping[str, Any]) -> datetime:
    return datetime.fromisoformat(metadata["written_at"])
