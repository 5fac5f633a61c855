"""Summaries of the files landed in the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, length, trim


def summarize_files(lines: DataFrame) -> DataFrame:
    """Compute per-file statistics for reconciliation against the sender's control totals."""
    return lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(trim("line") == "").alias("blank_lines"),
        F.sum(length("line")).alias("total_chars"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("line_no").alias("last_line_no"),
    )
