"""Size estimation and size-based partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

_FIELD_BYTES = 8
_TINY_TABLE_BYTES = 512 * 1024


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Conservatively approximate the in-memory size from each row's JSON. Scans the data once."""
    row_bytes = octet_length(to_json(struct("*"))) + _FIELD_BYTES * (
        len(df.columns) + 1
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a file."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def choose_num_partitions(df: DataFrame) -> int:
    """Size a shuffle that AQE will not coalesce: the session setting, or fewer for small data."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _TINY_TABLE_BYTES,
    )
    return min(get_shuffle_partitions(spark), target_partitions)


def spread(df: DataFrame, is_light: bool = False) -> DataFrame:
    """Repartition across all cores if the input is too small to be split on read.

    Use before expensive parsing. Large inputs already have enough splits and are not shuffled,
    nor are tiny inputs, where the shuffle would cost more than the parsing. Set ``is_light`` for
    cheap parsing, to also skip the shuffle when there is at least one input file per core.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if _TINY_TABLE_BYTES < estimate_size_bytes(df) <= get_max_partition_bytes(spark):
        return (
            df
            if is_light and len(df.inputFiles()) >= num_cores
            else df.repartition(num_cores)
        )
    return df


def rebalance_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rebalance by the partition columns before a partitioned write, to avoid small files.

    Small partitions get one file instead of one per task, while large partitions are still
    split across as many tasks as their size requires.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df
