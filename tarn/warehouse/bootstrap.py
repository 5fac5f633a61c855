"""Idempotent initialization of the data lake, intended to run on every startup."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tarn.sources.storage import HadoopStorage
from tarn.sources.versions import conform_to_schema
from tarn.warehouse.catalog import (
    create_database,
    identifier,
    partition_columns,
    replace_table_via_staging,
)

# Directories for raw data, processed data and event logs.
ZONES = ("datasets", "datasets_processed", "spark-logs")


class TableInitResult(NamedTuple):
    """``action`` is 'created', 'loaded' (the table existed but was empty) or 'kept'."""

    table_name: str
    action: str
    row_count: int


def bootstrap_warehouse(
    spark: SparkSession, root: str, database: str, sources: Mapping[str, DataFrame]
) -> list[TableInitResult]:
    """Create the zones, the database and its tables under ``root`` if they do not exist.

    Non-empty tables are never modified. This is safe because loads are all-or-nothing: an
    interrupted load leaves the table missing or empty, so the next run loads it again.
    """
    storage = HadoopStorage(spark)
    for zone in ZONES:
        storage.make_folder(f"{root}/{zone}")
    create_database(spark, database, database_path(root, database))
    return [_init_table(spark, database, name, df) for name, df in sources.items()]


def database_path(root: str, database: str) -> str:
    return f"{root}/warehouse/{database}.db"


def _init_table(
    spark: SparkSession, database: str, name: str, source_df: DataFrame
) -> TableInitResult:
    table = identifier(database, name)
    if not spark.catalog.tableExists(table):
        action = "created"
        replace_table_via_staging(source_df, database, name)
    elif spark.table(table).isEmpty():
        action = "loaded"
        conformed_df = conform_to_schema(source_df, spark.table(table).schema)
        replace_table_via_staging(
            conformed_df, database, name, partition_columns(spark, table)
        )
    else:
        action = "kept"
    return TableInitResult(name, action, spark.table(table).count())
