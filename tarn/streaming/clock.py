"""Advance the watermark of an idle stream.

Event time only advances when rows arrive, so a stream's final results can stay pending forever.
A caller that knows the sources are complete up to a timestamp, such as a scheduler or a finished
backfill, can declare it here. The job then emits the pending results in its next micro-batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarn.plans.workspace import make_unique_name
from tarn.sources.storage import HadoopStorage


def declare_complete(
    spark: SparkSession, destination: str, complete_through: datetime
) -> None:
    """Signal to the job writing to ``destination`` that all rows up to this time have arrived."""
    HadoopStorage(spark).write_text(
        f"{_folder(destination)}/{make_unique_name('tick')}", str(complete_through)
    )


def ticks(spark: SparkSession, destination: str) -> DataFrame:
    """Return a stream of the declared completeness timestamps, in the ``through`` column."""
    HadoopStorage(spark).make_folder(_folder(destination))
    tick_lines = spark.readStream.text(_folder(destination))
    return tick_lines.select(col("value").cast("timestamp_ntz").alias("through"))


def _folder(destination: str) -> str:
    return f"{destination}/clock"
