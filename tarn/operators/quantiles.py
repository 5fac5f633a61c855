"""Exact quantiles and ranks, without shuffling all values of a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, floor, greatest, lit, when

from tarn.functions.numbers import ceil_div, floor_div
from tarn.operators.ordered import forward_fill, scan, split_by_series_length, total


def build_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *sum_cols: str,
    short_series: int = 0
) -> DataFrame:
    """Build the cumulative distribution of ``value_col`` for each key.

    Group the result by ``keys`` and aggregate it with ``quantile`` and ``value_count``.
    ``sum_cols`` are additional columns to sum, since rows with equal values may be merged.

    Keys with up to about ``short_series`` rows use a plain window: one shuffle instead of three.
    This reads the input several times, so it suits materialized data with many small groups.
    """
    if short_series:
        short_df, long_df = split_by_series_length(
            df.select(*keys, value_col, *sum_cols), keys, short_series
        )
        window = Window.partitionBy(*keys).orderBy(value_col)
        frame_start = Window.unboundedPreceding
        running_frame = window.rowsBetween(frame_start, Window.currentRow)
        full_frame = window.rowsBetween(frame_start, Window.unboundedFollowing)
        return short_df.withColumns(
            {
                "_up_to": count(value_col).over(running_frame),
                "_values": count(value_col).over(full_frame),
            }
        ).unionByName(build_distribution(long_df, keys, value_col, *sum_cols))

    subtotals = [F.sum(name).alias(name) for name in sum_cols]
    counts_df = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("_copies"), *subtotals
    )
    cumulative_df = scan(
        counts_df,
        keys,
        [value_col],
        _up_to=total("_copies"),
        _onward=total("_copies").backwards(),
    )
    total_count = col("_up_to") + col("_onward") - col("_copies")
    return cumulative_df.select(
        *keys, value_col, *sum_cols, "_up_to", total_count.alias("_values")
    )


def value_count() -> Column:
    """Aggregate ``build_distribution`` output to the number of non-null values."""
    return F.max("_values")


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate ``build_distribution`` output to a linearly interpolated quantile."""

    def value_at(index: Column) -> Column:
        return F.min(when(col("_up_to") > index, col(value_col))).cast("double")

    position = (col("_values") - 1) * probability
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def rank_descending(
    df: DataFrame, keys: Sequence[str], score_col: str, id_col: str
) -> DataFrame:
    """Rank each key's rows by descending ``score_col``, breaking ties by the unique ``id_col``.

    Adds ``position``, ``rank``, ``dense_rank``, ``at_least`` (the number of rows with an equal or
    higher score) and ``members`` (the key's row count).
    """
    # Precede each group of tied scores with a sentinel row that holds the group size.
    tie_counts_df = df.groupBy(*keys, score_col).agg(count("*").alias("_tied"))
    is_data_row = col("_tied").isNull()
    ranked_df = scan(
        df.unionByName(tie_counts_df, allowMissingColumns=True),
        keys,
        [desc(score_col), is_data_row, id_col],
        position=total(is_data_row.cast("long")),
        dense_rank=total((~is_data_row).cast("long")),
        at_least=total("_tied"),
        _run=forward_fill("_tied"),
        _onward=total(is_data_row.cast("long")).backwards(),
    )
    return ranked_df.where(is_data_row).select(
        *df.columns,
        "position",
        (col("at_least") - col("_run") + 1).alias("rank"),
        "dense_rank",
        "at_least",
        (col("position") + col("_onward") - 1).alias("members"),
    )


def tile(position: Column, row_count: Column, num_tiles: int) -> Column:
    """Return the position's ``ntile`` bucket. Buckets are near-equal in size, larger ones first."""
    base_size = floor_div(row_count, num_tiles)
    remainder = row_count % num_tiles
    return (
        when(position <= remainder * (base_size + 1), ceil_div(position, base_size + 1))
        .otherwise(ceil_div(position - remainder, greatest(base_size, lit(1))))
        .cast("int")
    )
