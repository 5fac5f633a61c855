"""Helpers for creating and loading catalog tables."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, median, pmod, regexp_extract

from tarn.functions.columns import any_of
from tarn.functions.numbers import BLOCK_BYTES
from tarn.plans.sizing import (
    estimate_size_bytes,
    rebalance_for_write,
    get_max_partition_bytes,
)
from tarn.plans.workspace import checkpoint, new_scratch_path, make_unique_name

# The largest power of two that does not exceed spark.sql.sources.bucketing.maxBuckets.
_MAX_BUCKETS = 2**16
_EXPANSION_FACTOR = 3
_STAGING_PREFIX = "tarn_staged_"


def identifier(*parts: str) -> str:
    """Quote a database, table or column name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_sql_string(text: str) -> str:
    """Quote a string literal for SQL clauses that do not accept parameter markers."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {quote_sql_string(location)}"
    )


def create_unique_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database located in the shared scratch directory."""
    name = make_unique_name(label)
    create_database(spark, name, new_scratch_path(spark, label))
    return name


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """List the tables in a database, excluding views and leftover staging tables."""
    tables = [t for t in spark.catalog.listTables(database) if not t.isTemporary]
    names = [t.name for t in tables if t.tableType != "VIEW"]
    return sorted(name for name in names if not name.startswith(_STAGING_PREFIX))


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]


def get_table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return [row["data_type"] for row in details if row["col_name"] == "Location"][-1]


def list_table_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``path`` and ``length`` of a table's data files without opening them."""
    files_df = spark.read.load(
        get_table_location(spark, table), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select("path", "length")


def save_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace a managed table and read it back from the catalog."""
    rebalance_for_write(df, list(partition_by)).write.saveAsTable(
        table, "parquet", "overwrite", list(partition_by)
    )
    return df.sparkSession.table(table).select(*map(identifier, df.columns))


def replace_table_via_staging(
    df: DataFrame, database: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Replace a table by fully writing a staging table and then renaming it.

    An interrupted job leaves the old table or, if stopped between the drop and the rename, no
    table. Partial data is never visible. The next call drops any leftover staging table.
    """
    spark = df.sparkSession
    staging_name = f"{_STAGING_PREFIX}{name}"
    location = f"{unquote(spark.catalog.getDatabase(database).locationUri)}/{make_unique_name(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {identifier(database, staging_name)}")
    rebalance_for_write(df, list(partition_by)).write.saveAsTable(
        identifier(database, staging_name),
        "parquet",
        partitionBy=list(partition_by),
        path=location,
    )
    spark.sql(f"DROP TABLE IF EXISTS {identifier(database, name)}")
    spark.sql(
        f"ALTER TABLE {identifier(database, staging_name)} RENAME TO {identifier(database, name)}"
    )


def choose_bucket_count(largest_df: DataFrame) -> int:
    """Choose a power of two giving at least one bucket per core and about four blocks per bucket."""
    num_cores = largest_df.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(num_cores, estimate_size_bytes(largest_df) // (4 * BLOCK_BYTES))
    return min(1 << (min_buckets - 1).bit_length(), _MAX_BUCKETS)


def save_bucketed(df: DataFrame, table: str, key: str, num_buckets: int) -> DataFrame:
    """Save a table bucketed by ``key``. Co-bucketed tables join and aggregate without a shuffle.

    Rows are rebalanced by bucket first; otherwise each task would write one file per bucket.
    """
    bucketed_df = df.withColumn("_bucket", pmod(F.hash(key), lit(num_buckets)))
    writer = bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write
    writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
        table, "parquet", "overwrite"
    )
    return read_bucketed(df.sparkSession, table)


def read_bucketed(spark: SparkSession, table: str) -> DataFrame:
    """Read a bucketed table, falling back to a plain Parquet scan if a bucket is skewed.

    A bucketed scan reads each bucket in a single task. A plain scan splits the skewed bucket
    across tasks, at the cost of a shuffle for this table only.
    """
    bucket_id = regexp_extract("path", r"_(\d+)\.[^/]*\z", 1)
    bucket_sizes_df = (
        list_table_files(spark, table)
        .groupBy(bucket_id)
        .agg(F.sum("length").alias("bytes"))
    )
    max_bytes, median_bytes = bucket_sizes_df.agg(
        F.max("bytes"), median("bytes")
    ).first()
    df = spark.table(table)
    if max_bytes and max_bytes > max(
        _EXPANSION_FACTOR * median_bytes, get_max_partition_bytes(spark)
    ):
        return spark.read.schema(df.schema).parquet(get_table_location(spark, table))
    return df


def route(
    df: DataFrame, database: str, routes: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Write the rows matching each route's condition to its own table, scanning the source once."""
    matched_df = checkpoint(df.where(any_of(routes.values())))
    return {
        name: save_table(matched_df.where(condition), identifier(database, name))
        for name, condition in routes.items()
    }
