"""Deduplication and top-N selection by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, min_by, row_number, struct

from tarn.functions.columns import ColumnOrName


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], flat: bool = False
) -> DataFrame:
    """Return the last row for each key by ``order``, with nulls sorting first.

    Partial aggregation means each task shuffles at most one row per key. See ``first_per_key``
    for ``flat``.
    """
    if flat:
        return _get_first_row_per_key(rows, keys, [desc(name) for name in order])
    return _deduplicate_by_key(rows, keys, order, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], flat: bool = False
) -> DataFrame:
    """Return the first row for each key by ``order``.

    The default aggregate packs all columns into a struct, which prevents column pruning, and
    shuffles the ``order`` columns twice. ``flat`` uses a window instead: each task still shuffles
    at most one row per key, but only the required columns, once each. It does not support streaming.
    """
    if flat:
        return _get_first_row_per_key(rows, keys, order)
    return _deduplicate_by_key(rows, keys, order, min_by)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based ``position`` column.

    Spark limits each task's output to ``n`` rows per key before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= n)


def _get_first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*[name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(agg_fn(values, struct(*order)).alias("_row"))
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)
