"""Backup and restore of the warehouse, with one snapshot per four-hour slot.

A snapshot is a directory named after its slot, containing a copy of each table and a manifest.
The manifest is written last and atomically, so a snapshot is complete if and only if it has one.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join
from pyspark.sql.types import StructType

from tarn.operators.fingerprint import compute_fingerprint
from tarn.plans.sizing import rebalance_for_write
from tarn.plans.workspace import make_unique_name
from tarn.sources.storage import HadoopStorage
from tarn.warehouse.catalog import (
    identifier,
    partition_columns,
    replace_table_via_staging,
    list_tables,
)

SLOT_HOURS = 4
MANIFEST_FILE = "manifest.json"
_SLOT_FORMAT = "%Y-%m-%dT%H"
_MAX_CONCURRENT_TABLES = 4


class CorruptBackupError(RuntimeError):
    """Raised when a table backup is missing or does not match its manifest entry."""


@dataclass(frozen=True)
class _ManifestEntry:
    """Metadata for one table backup, stored as one JSON line in the manifest."""

    slot: str
    table_name: str
    folder: str
    schema: dict
    partition_by: list[str]
    row_count: int
    checksum: str


def floor_to_slot(timestamp: datetime) -> datetime:
    return datetime(
        timestamp.year,
        timestamp.month,
        timestamp.day,
        timestamp.hour - timestamp.hour % SLOT_HOURS,
    )


def snapshot_path(backup_root: str, slot: datetime) -> str:
    return f"{backup_root}/{slot.strftime(_SLOT_FORMAT)}"


def list_complete_slots(spark: SparkSession, backup_root: str) -> list[datetime]:
    """Return the slots that have a manifest, oldest first."""
    storage = HadoopStorage(spark)
    names = [
        n
        for n in storage.names_in(backup_root)
        if storage.exists(f"{backup_root}/{n}/{MANIFEST_FILE}")
    ]
    return [datetime.strptime(name, _SLOT_FORMAT) for name in names]


def back_up(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    backup_root: str,
    timestamp: datetime,
    partitioning: Mapping[str, Sequence[str]] | None = None,
) -> datetime:
    """Copy the tables into the snapshot for ``timestamp`` and return its slot.

    A complete snapshot is left unchanged. An interrupted one is written again, leaving the
    orphaned files in place.
    """
    storage = HadoopStorage(spark)
    slot = floor_to_slot(timestamp)
    snapshot_dir = snapshot_path(backup_root, slot)
    if storage.exists(f"{snapshot_dir}/{MANIFEST_FILE}"):
        return slot

    def back_up_table(name: str) -> _ManifestEntry:
        df = tables[name]
        folder = make_unique_name("table")
        partition_by = list((partitioning or {}).get(name, ()))
        path = f"{snapshot_dir}/{folder}"
        rebalance_for_write(df, partition_by).write.parquet(
            path, partitionBy=partition_by
        )
        fingerprint = compute_fingerprint(_read_copy(spark, path, df.schema))
        return _ManifestEntry(
            slot.isoformat(),
            name,
            folder,
            df.schema.jsonValue(),
            partition_by,
            *fingerprint,
        )

    lines = [
        json.dumps(asdict(entry))
        for entry in _run_concurrently(spark, back_up_table, tables)
    ]
    storage.write_text(f"{snapshot_dir}/{MANIFEST_FILE}", "\n".join(lines))
    return slot


def back_up_database(
    spark: SparkSession, database: str, backup_root: str, timestamp: datetime
) -> datetime:
    """Back up every catalog table in the database, preserving its partitioning."""
    qualified_names = {
        name: identifier(database, name) for name in list_tables(spark, database)
    }
    tables = {name: spark.table(table) for name, table in qualified_names.items()}
    partitioning = {
        name: partition_columns(spark, table) for name, table in qualified_names.items()
    }
    return back_up(spark, tables, backup_root, timestamp, partitioning)


def read_manifests(spark: SparkSession, backup_root: str) -> DataFrame:
    """Return one row per table in each complete snapshot."""
    schema = (
        "slot timestamp_ntz, table_name string, row_count bigint, checksum string, "
        "schema struct<fields: array<struct<name: string>>>"
    )
    paths = [
        f"{snapshot_path(backup_root, s)}/{MANIFEST_FILE}"
        for s in list_complete_slots(spark, backup_root)
    ]
    column_names = array_join("schema.fields.name", ",").alias("column_names")
    manifests_df = spark.read.json(paths, schema)
    return manifests_df.select(
        "slot", "table_name", "row_count", column_names, "checksum"
    )


def restore(spark: SparkSession, backup_root: str, database: str) -> datetime | None:
    """Restore the database's tables from the latest complete snapshot.

    All table backups are verified before any table is replaced. Returns the restored slot, or
    None without making changes if there is no complete snapshot.
    """
    slots = list_complete_slots(spark, backup_root)
    if not slots:
        return None
    snapshot_dir = snapshot_path(backup_root, slots[-1])
    manifest = HadoopStorage(spark).read_text(f"{snapshot_dir}/{MANIFEST_FILE}")
    entries = [_ManifestEntry(**json.loads(line)) for line in manifest.splitlines()]
    verified_dfs = _run_concurrently(
        spark, lambda entry: _verified(spark, snapshot_dir, entry), entries
    )
    for entry, df in zip(entries, verified_dfs):
        replace_table_via_staging(df, database, entry.table_name, entry.partition_by)
    return slots[-1]


def _run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], tables: Iterable[T]
) -> list[R]:
    """Run one job per table concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        # Wrap each call separately so it gets its own copy of the job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), table)
            for table in tables
        ]
        return [future.result() for future in futures]


def _read_copy(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path).select(*map(identifier, schema.names))
    )


def _verified(
    spark: SparkSession, snapshot_dir: str, entry: _ManifestEntry
) -> DataFrame:
    path = f"{snapshot_dir}/{entry.folder}"
    schema = StructType.fromJson(entry.schema)
    label = f"{entry.table_name} in {snapshot_dir}"

    def get_non_partition_dtypes(df: DataFrame) -> list[tuple[str, str]]:
        return df.drop(*entry.partition_by).dtypes

    try:
        backup_df = _read_copy(spark, path, schema)
        # An empty partitioned backup has no data files to infer a schema from.
        if entry.row_count and get_non_partition_dtypes(
            spark.read.parquet(path)
        ) != get_non_partition_dtypes(backup_df):
            raise CorruptBackupError(f"The columns of {label} have changed")
    except AnalysisException as error:
        raise CorruptBackupError(f"The copy of {label} is gone") from error
    if compute_fingerprint(backup_df) != (entry.row_count, entry.checksum):
        raise CorruptBackupError(f"The rows of {label} have changed")
    return backup_df
