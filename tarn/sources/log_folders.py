"""Readers that load directories of raw log files into the line tables used by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from tarn.functions.text import empty_to_null
from tarn.sources.text_files import read_lines


def read_event_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read Spark's rolling event logs under ``spark.eventLog.dir`` as ``event_log_lines``."""
    path_regex = r"/eventlog_v2_([^/]+)/events_(\d+)_[^/]*\z"
    return read_lines(spark, f"{log_dir}/eventlog_v2_*/events_*").select(
        regexp_extract("source", path_regex, 1).alias("app_id"),
        regexp_extract("source", path_regex, 2).cast("int").alias("file_no"),
        "line_no",
        "line",
    )


def read_text_logs(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read text logs as ``log_lines``. ``app_id`` is parsed from the path; ``logger`` is null."""
    app_id = regexp_extract("source", r"/(application_\d+_\d+)/", 1)
    return read_lines(spark, path_glob).select(
        col("source").alias("log_file"),
        "line_no",
        empty_to_null(app_id).alias("app_id"),
        lit(None).cast("string").alias("logger"),
        "line",
    )
