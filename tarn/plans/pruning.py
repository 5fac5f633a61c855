"""Data-skipping filters for looking up a set of keys in sorted files.

A join scans its entire other side, whereas a predicate on literals is pushed down to Parquet
statistics to skip files, row groups and pages. These filters keep every matching row but allow
false positives, so a join is still required. Their size is bounded regardless of the key count.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, percentile_approx, signum
from pyspark.sql.types import IntegralType

from tarn.functions.columns import any_of

MOST_RANGES, MOST_LISTED = 32, 1024

_CELLS_PER_DOUBLING = 32


def compute_covering_ranges(
    df: DataFrame, value: Column, max_ranges: int = MOST_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` sorted, inclusive ranges that cover all non-null integer values.

    The ranges exclude the widest gaps, so a few outliers do not pull in everything between them
    and the other values. Gaps are found between log-scale buckets centered on the median. About
    4,000 buckets span 64 bits, and outliers do not reduce the resolution for other values.
    """
    values_df = df.select(value.cast("long").alias("value")).dropna()
    median = values_df.agg(percentile_approx("value", 0.5, 100)).first()[0]
    if median is None:
        return []
    distance = col("value").cast("double") - float(median)
    bucket = signum(distance) * floor(log2(F.abs(distance) + 1) * _CELLS_PER_DOUBLING)
    bounds = values_df.groupBy(bucket).agg(F.min("value"), F.max("value")).collect()
    mins, maxes = zip(*sorted(row[1:] for row in bounds))
    gaps = {i: mins[i] - maxes[i - 1] - 1 for i in range(1, len(bounds))}
    splits = [
        0,
        *sorted(i for i in nlargest(max_ranges - 1, gaps, key=gaps.get) if gaps[i]),
        len(bounds),
    ]
    return [(mins[start], maxes[end - 1]) for start, end in pairwise(splits)]


def in_ranges(value: Column, ranges: list[tuple[int, int]]) -> Column:
    return any_of(value.between(lower, upper) for lower, upper in ranges)


def build_pruning_filter(
    df: DataFrame, key_col: str, most_listed: int = MOST_LISTED
) -> Column:
    """Build an IN-list or range predicate that matches null and every ``key_col`` value in ``df``."""
    key = col(key_col)
    distinct_keys = [row[0] for row in df.select(key).distinct().take(most_listed + 1)]
    if len(distinct_keys) <= most_listed:
        return key.isin(distinct_keys) | key.isNull()
    if isinstance(df.schema[key_col].dataType, IntegralType):
        return in_ranges(key, compute_covering_ranges(df, key)) | key.isNull()
    return key.between(*df.agg(F.min(key), F.max(key)).first()) | key.isNull()
