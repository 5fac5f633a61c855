"""A versioned table that quarantines rows that fail validation."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when

from tarn.functions.columns import holds
from tarn.sources.versions import SnapshotTable

_OUTCOME_COL = "outcome"


class ValidatedTable:
    """Stores accepted and quarantined rows as two partitions of each version.

    Both are written in one pass and committed atomically, so every row is in exactly one of them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = SnapshotTable(spark, root)

    def write(self, df: DataFrame, is_accepted: Column) -> dict[str, int]:
        """Write the next version and return both row counts, also saved in its commit metadata."""
        is_valid = holds(is_accepted)
        observation = Observation()
        labeled_df = df.observe(
            observation,
            count_if(is_valid).alias("accepted"),
            count_if(~is_valid).alias("quarantined"),
        ).withColumn(_OUTCOME_COL, when(is_valid, "accepted").otherwise("quarantined"))
        self.versions.write(
            labeled_df,
            partition_by=[_OUTCOME_COL],
            keep_layout=True,
            review=lambda _: observation.get,
        )
        return observation.get

    def accepted(self) -> DataFrame:
        return self._read("accepted")

    def quarantined(self) -> DataFrame:
        return self._read("quarantined")

    def _read(self, outcome: str) -> DataFrame:
        return (
            self.versions.read().where(col(_OUTCOME_COL) == outcome).drop(_OUTCOME_COL)
        )
