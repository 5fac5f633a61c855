"""File layout utilities: compaction, Z-ordering and per-file statistics for data skipping."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    shiftleft,
    shiftright,
)
from pyspark.sql.types import TimestampNTZType

from tarn.functions.numbers import BLOCK_BYTES, floor_div, or_zero, to_wide_decimal
from tarn.functions.times import epoch_millis, timestamp_ntz_lit
from tarn.operators.fingerprint import compute_fingerprint
from tarn.operators.joins import lookup_join
from tarn.operators.ordered import scan, total
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import SnapshotTable

FILE_PATH_COLUMN = "_metadata.file_path"


def compact(
    df: DataFrame,
    destination: str,
    partition_by: Sequence[str],
    target_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compact a file-backed DataFrame into files of about ``target_bytes``.

    Each partition's files are grouped into bins by cumulative size, and each bin becomes one
    file, so a large partition is rewritten by many tasks. The new table version at
    ``destination`` is committed only if its fingerprint matches that of the source files.
    """
    source_df = df.select("*", col(FILE_PATH_COLUMN).alias("_file"))
    file_sizes = df.select(
        *partition_by,
        col(FILE_PATH_COLUMN).alias("_file"),
        col("_metadata.file_size").alias("_bytes"),
    ).distinct()
    cumulative_sizes = scan(file_sizes, partition_by, ["_file"], _end=total("_bytes"))
    file_bins = checkpoint(
        cumulative_sizes.withColumn(
            "_lot", floor_div(col("_end") - col("_bytes"), target_bytes)
        )
    )
    num_bins = max(file_bins.select(*partition_by, "_lot").distinct().count(), 1)
    compacted_df = (
        lookup_join(source_df, file_bins.select("_file", "_lot"), ["_file"])
        .repartitionByRange(num_bins, *partition_by, "_lot")
        .select(*df.columns)
    )

    def validate_fingerprint(written_df: DataFrame) -> dict:
        before = compute_fingerprint(df)
        after = compute_fingerprint(written_df)
        if before != after:
            raise RuntimeError(f"Compaction changed the rows from {before} to {after}")
        return after._asdict()

    table = SnapshotTable(df.sparkSession, destination)
    return table.read(
        table.write(
            compacted_df,
            partition_by=partition_by,
            keep_layout=True,
            review=validate_fingerprint,
        )
    )


def count_files_per_partition(
    df: DataFrame, partition_by: Sequence[str], output_col: str
) -> DataFrame:
    return df.groupBy(*partition_by).agg(
        count_distinct(FILE_PATH_COLUMN).alias(output_col)
    )


def with_z_value(df: DataFrame, columns: Sequence[str], bits: int = 16) -> DataFrame:
    """Add ``z_value``, the Z-order (Morton) code of ``columns``.

    Each integer or timestamp column is min-max scaled to ``bits`` bits, with nulls mapped to 0.
    The bits are then interleaved, with the first column in the least significant position.
    """
    if bits * len(columns) > 63:
        raise ValueError("The interleaved bits must fit a signed 64-bit number")
    values = [
        (
            epoch_millis(name)
            if df.schema[name].dataType == TimestampNTZType()
            else col(name)
        )
        for name in columns
    ]
    ranges = df.agg(*[array(F.min(value), F.max(value)) for value in values]).first()

    def min_max_scale(value: Column, low: int | None, high: int | None) -> Column:
        if low == high:
            return lit(0).cast("long")
        span = to_wide_decimal(lit(high)) - lit(low)
        return or_zero(
            call_function(
                "div", (to_wide_decimal(value) - lit(low)) * (2**bits - 1), span
            )
        )

    scaled_cols = [f"_scaled{index}" for index in range(len(columns))]
    interleaved_bits = [
        shiftleft(shiftright(name, bit).bitwiseAND(1), bit * len(scaled_cols) + index)
        for index, name in enumerate(scaled_cols)
        for bit in range(bits)
    ]
    return (
        df.withColumns(
            {n: min_max_scale(v, *r) for n, v, r in zip(scaled_cols, values, ranges)}
        )
        .withColumn(
            "z_value", reduce(lambda acc, x: acc.bitwiseOR(x), interleaved_bits)
        )
        .drop(*scaled_cols)
    )


def write_z_ordered(
    df: DataFrame, columns: Sequence[str], id_col: str, destination: str
) -> DataFrame:
    """Write a table Z-ordered by ``columns``, so filters on any of them can skip most files.

    ``id_col`` is a tiebreaker that lets a heavily skewed ``z_value`` be split across files.
    """
    sorted_df = with_z_value(df, columns).orderBy("z_value", id_col)
    table = SnapshotTable(df.sparkSession, destination)
    return table.read(table.write(sorted_df, keep_layout=True))


def compute_file_statistics(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row count and each column's min, max and null count per ``file``.

    The column statistics are prefixed with ``min_``, ``max_`` and ``null_``.
    ``extra_aggs`` are additional aggregates to compute per file.
    """
    column_stats = [
        stat
        for name in columns
        for stat in (
            F.min(name).alias(f"min_{name}"),
            F.max(name).alias(f"max_{name}"),
            count_if(col(name).isNull()).alias(f"null_{name}"),
        )
    ]
    per_file = df.groupBy(col(FILE_PATH_COLUMN).alias("file"))
    return per_file.agg(*extra_aggs, count("*").alias("row_count"), *column_stats)


def can_skip(column: str, start: datetime | int, end: datetime | int) -> Column:
    """Return a ``compute_file_statistics`` predicate for files that cannot match ``[start, end)``."""
    low, high = (
        timestamp_ntz_lit(v) if isinstance(v, datetime) else lit(v)
        for v in (start, end)
    )
    file_min = col(f"min_{column}")
    file_max = col(f"max_{column}")
    return file_min.isNull() | (file_max < low) | (file_min >= high)
