"""Partitioned datasets that rely on directory-based partition discovery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tarn.plans.sizing import rebalance_for_write
from tarn.sources.versions import conform_to_schema


class PartitionedDataset:
    """Parquet files in Hive-style ``column=value`` directories, with no catalog registration.

    Every ``read`` lists the directories again, so partitions written by any tool are visible
    immediately. Filters on partition columns benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.folder = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.folder)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Idempotent."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced_df = rebalance_for_write(
            conform_to_schema(df, self.schema), self.partition_by
        )
        return rebalanced_df.write.partitionBy(*self.partition_by)
