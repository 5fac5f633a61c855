"""Read text files line by line or whole, recording the source file of each row.

Files are selected by a glob pattern. Matching directories are read recursively.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    url_decode,
)

from tarn.functions.numbers import or_zero
from tarn.operators.joins import lookup_join
from tarn.operators.ordered import scan, total
from tarn.plans.workspace import checkpoint
from tarn.sources.storage import HadoopStorage

_SPLIT_KEYS = ["uri", "split"]
_CONTENT_COLUMN_BY_FORMAT = {
    "text": ("value", "string"),
    "binaryFile": ("content", "binary"),
}


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``source``, ``line_no`` (1-based) and ``line`` for every line of the matching files.

    Large files are read in multiple splits. Line numbers come from a running total of the
    per-split line counts, which avoids sorting the lines themselves.
    """
    lines = _open(spark, pattern, "text").withColumn(
        "id", monotonically_increasing_id()
    )
    lines = checkpoint(lines)
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("lines"), F.max("id").alias("last_id")
    )
    offsets = scan(split_stats, ["uri"], ["split"], up_to=total("lines")).select(
        *_SPLIT_KEYS, _source_path(), (col("up_to") - col("last_id")).alias("offset")
    )
    return lookup_join(lines, offsets, _SPLIT_KEYS).select(
        "source",
        (col("id") + col("offset")).alias("line_no"),
        col("value").alias("line"),
    )


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``source`` and the binary ``content`` of every non-empty matching file."""
    return _open(spark, pattern, "binaryFile").select(_source_path(), "content")


def build_file_inventory(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the line count, size in bytes and SHA-256 checksum of each matching file."""
    line_counts = (
        _open(spark, pattern, "text")
        .groupBy("uri")
        .count()
        .select(_source_path(), "count")
    )
    checksums = read_whole_files(spark, pattern).select(
        "source",
        length("content").cast("long").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )
    return checksums.join(line_counts, "source", "left").select(
        "source", or_zero("count").alias("line_count"), "size_bytes", "sha256"
    )


def _open(spark: SparkSession, pattern: str, file_format: str) -> DataFrame:
    content_col, data_type = _CONTENT_COLUMN_BY_FORMAT[file_format]
    if not HadoopStorage(spark).has_match(pattern):
        return spark.createDataFrame(
            [], f"uri string, split bigint, {content_col} {data_type}"
        )
    return spark.read.load(pattern, file_format, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        content_col,
    )


def _source_path() -> Column:
    """URL-decode the file URI, preserving literal plus signs."""
    return url_decode(replace("uri", lit("+"), lit("%2B"))).alias("source")
