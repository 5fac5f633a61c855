"""Storage usage by file and directory, aggregated from the block inventory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    ln,
    row_number,
    sequence,
    struct,
    when,
)

from tarn.functions.numbers import BLOCK_BYTES, MIB, ceil_div, floor_div, sum_or_zero
from tarn.functions.text import parent_folder, path_segments
from tarn.operators.ordered import add_row_numbers
from tarn.sources.versions import SnapshotTable

SIZE_LIMITS = (2**10, 2**15, 2**20, 2**24, BLOCK_BYTES)
MAX_TOP_ROWS = 2**16


def files(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks into files by cluster and path. Blocks being written count as 0 bytes."""
    return blocks.groupBy("cluster_id", "path").agg(
        count("*").alias("blocks"),
        sum_or_zero("size_bytes").alias("size_bytes"),
        sum_or_zero(col("size_bytes") * col("target_replicas")).alias(
            "replicated_bytes"
        ),
    )


def compute_directory_usage(blocks: DataFrame, max_depth: int = 3) -> DataFrame:
    """Roll up file, block and byte totals for the root and each directory down to ``max_depth``."""
    capped_depth = greatest(least(F.size("segments") - 1, lit(max_depth)), lit(0))
    directory = concat(lit("/"), array_join(F.slice("segments", 1, col("depth")), "/"))
    return (
        files(blocks)
        .withColumn("segments", path_segments("path"))
        .withColumn("depth", explode(sequence(lit(0), capped_depth)))
        .groupBy("cluster_id", directory.alias("directory"), "depth")
        .agg(
            count("*").alias("files"),
            F.sum("blocks").alias("blocks"),
            F.sum("size_bytes").alias("logical_bytes"),
            F.sum("replicated_bytes").alias("replicated_bytes"),
        )
    )


def find_folders_to_compact(
    blocks: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find folders with at least two files smaller than a block, with their target file count."""
    return (
        files(blocks)
        .groupBy("cluster_id", parent_folder("path").alias("folder"))
        .agg(
            count("*").alias("files"),
            count_if(col("size_bytes") < block_bytes).alias("small_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("size_bytes").alias("min_bytes"),
            F.max("size_bytes").alias("max_bytes"),
            avg("size_bytes").alias("mean_bytes"),
        )
        .where(col("small_files") >= 2)
        .withColumn(
            "files_needed", greatest(ceil_div("total_bytes", block_bytes), lit(1))
        )
    )


def compute_size_distribution(
    blocks: DataFrame, limits: Sequence[int] = SIZE_LIMITS
) -> DataFrame:
    """Compute each cluster's cumulative block size distribution at ``limits`` in a single pass."""
    size = col("size_bytes")

    def build_bucket_stats(limit: int) -> Column:
        size_within_limit = when(size <= limit, size)
        return struct(
            lit(limit).cast("long").alias("limit_bytes"),
            count(size_within_limit).alias("blocks"),
            (count(size_within_limit) / count("*")).alias("share"),
            floor_div(sum_or_zero(size_within_limit), MIB).alias("total_mib"),
            exp(avg(ln(when(size_within_limit > 0, size)))).alias(
                "geometric_mean_bytes"
            ),
        )

    return (
        blocks.where(size.isNotNull())
        .groupBy("cluster_id")
        .agg(array(*map(build_bucket_stats, limits)).alias("limits"))
        .select("cluster_id", inline("limits"))
    )


def largest_files(
    blocks: DataFrame, page_size: int, offset: int = 0, top_rows: int = MAX_TOP_ROWS
) -> DataFrame:
    """Return one page of files by descending size. A total ordering keeps pagination stable.

    A page within the first ``top_rows`` files is selected by a single task. Later pages use
    a distributed sort and row numbering, so that no task has to hold all preceding pages.
    """
    sort_keys = [desc("size_bytes"), "path", "cluster_id"]
    listing = files(blocks).select("cluster_id", "path", "blocks", "size_bytes")
    if offset + page_size > top_rows:
        is_on_page = col("position").between(offset + 1, offset + page_size)
        return add_row_numbers(listing, sort_keys, "position").where(is_on_page)
    position = row_number().over(Window.orderBy(*sort_keys)).cast("long") + offset
    page = listing.orderBy(*sort_keys).offset(offset).limit(page_size)
    return page.select(position.alias("position"), "*")


def export_listing(blocks: DataFrame, destination: str) -> DataFrame:
    """Write all blocks, largest first. Reading the output files by name preserves the order."""
    listing = add_row_numbers(
        blocks.select("block_id", "size_bytes", "owner_name", "path"),
        [desc_nulls_last("size_bytes"), asc_nulls_first("owner_name"), "block_id"],
        "position",
    )
    table = SnapshotTable(blocks.sparkSession, destination)
    return table.read(table.write(listing, keep_layout=True))
