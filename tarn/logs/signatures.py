"""Stable signatures for grouping recurring errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, regexp_replace, sha2, trim

from tarn.functions.columns import ColumnOrName
from tarn.functions.text import ascii_lower
from tarn.logs.records import LINE_KEYS, parse_error_headers


def signature(message: ColumnOrName) -> Column:
    """Normalise a message by masking paths and numbers, lowercasing and collapsing spaces."""
    trimmed = trim(regexp_replace(message, " +", " "))
    without_paths = regexp_replace(trimmed, "(?<![^ ])/[^ ]*", "<path>")
    return regexp_replace(ascii_lower(without_paths), "[0-9]+", "#")


def count_signatures(lines: DataFrame) -> DataFrame:
    """Aggregate ERROR and FATAL records by signature: record count, file count and time range."""
    return (
        parse_error_headers(lines)
        .select(*LINE_KEYS, "logged_at", signature("message").alias("signature"))
        .distinct()
        .groupBy("signature")
        .agg(
            sha2("signature", 256).alias("signature_hash"),
            count("*").alias("records"),
            count_distinct("log_file").alias("files"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )
