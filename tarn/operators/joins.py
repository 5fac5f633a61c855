"""Lookup, as-of, range, interval overlap and non-equi joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tarn.functions.columns import hashable
from tarn.operators.ordered import forward_fill, scan
from tarn.plans.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    measure_size_bytes,
    get_shuffle_partitions,
)
from tarn.plans.workspace import checkpoint, materialize

MOST_CONDITION_ROWS = 10_000
MOST_CONDITION_BYTES = 2**23

_MAX_HOT_KEYS = 1_000
_HOT_TASK_SHARE = 0.25
_SALTS_PER_TASK = 64
_BITS_PER_SCALE = 2


class TooLargeToCompareError(ValueError):
    """Raised when a table is too large for a broadcast nested loop join."""


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension with one or a few rows per key (inner, left, semi or anti).

    A dimension within the session's broadcast threshold is broadcast. Otherwise, the fact
    rows of each hot key, including null, are salted, and the matching dimension rows are
    replicated once per salt.
    """
    on, broadcast_threshold = list(on), get_broadcast_threshold(facts.sparkSession)
    if estimate_size_bytes(dimension) <= broadcast_threshold:
        return facts.join(dimension, on, how)
    # Spark often overestimates the size of an aggregate of a large table, so measure it.
    if broadcast_threshold >= 0:
        dimension = checkpoint(dimension)
        if measure_size_bytes(dimension) <= broadcast_threshold:
            return facts.join(broadcast(dimension), on, how)

    # Cast to the fact table's key types, since equal values of different widths hash differently.
    key_hash = xxhash64(*[col(key).try_cast(facts.schema[key].dataType) for key in on])
    # Safe to broadcast because the top-k sketch bounds the number of hot keys.
    hot_keys = broadcast(_find_hot_keys(facts, key_hash))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(hot_keys, key_hash == col("_hash"), "left")
        return joined.select(*rows.columns, salt.alias("_salt"))

    num_salts = coalesce("_salts", lit(1))
    # The partition ID spreads exact duplicates across salts and is stable across task retries.
    fact_salt = pmod(
        xxhash64(spark_partition_id(), *map(hashable, facts.schema)), num_salts
    )
    salted_dimension = with_salt(dimension, explode(sequence(lit(0), num_salts - 1)))
    return (
        with_salt(facts, fact_salt)
        .join(salted_dimension, [*on, "_salt"], how)
        .drop("_salt")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    left_id_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time.

    ``right`` must have at most one row per key and time. Its columns are null if there is no
    match within ``tolerance``. Both sides are unioned and forward-filled, avoiding a pairwise join.
    """
    right_cols = [name for name in right.columns if name not in keys]
    candidates = right.dropna(subset=[*keys, right_time_col]).select(
        *keys, col(right_time_col).alias("_time"), struct(*right_cols).alias("_offer")
    )
    combined = left.withColumn("_time", col(left_time_col)).unionByName(
        candidates, allowMissingColumns=True
    )
    is_left = col("_offer").isNull()
    matched = scan(
        combined, keys, ["_time", is_left, left_id_col], _match=forward_fill("_offer")
    )
    match = col("_match")
    if tolerance is not None:
        match = when(col("_time") - match[right_time_col] <= lit(tolerance), match)
    return matched.where(is_left).select(
        *left.columns, *[match[name].alias(name) for name in right_cols]
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to the half-open intervals with the same key that contain it.

    Positions are integers. Each interval is indexed under the one or two cells it intersects
    on a grid sized to about its own length, and each point probes one cell of every grid in use.
    The cost therefore scales with the number of matches, and there is no bin width to tune.
    """
    scaled = _with_grid_scale(intervals, start_col, end_col)
    indexed = scaled.withColumn("_cell", _explode_grid_cells(start_col, end_col))
    probes = points.withColumn("_scale", explode(_collect_grid_scales(scaled)))
    return (
        probes.withColumn("_cell", _cell(col(point_col)))
        .join(indexed, [*keys, "_scale", "_cell"])
        .where((col(start_col) <= col(point_col)) & (col(point_col) < col(end_col)))
        .drop("_scale", "_cell")
    )


def overlap_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    large_bounds: tuple[str, str],
    small_bounds: tuple[str, str],
) -> DataFrame:
    """Join overlapping half-open intervals by key, adding the shared length as ``overlap``.

    Each bounds tuple names an integer start and end column. Two intervals are matched on the grid
    sized to the longer one, where each intersects one or two cells, and are emitted only for their
    first shared cell. There is no cell width to tune, no deduplication, and two short intervals are
    never compared on a coarse grid. Rows of ``large`` in hot cells are salted by ``lookup_join``.
    """
    large = _with_grid_scale(large, *large_bounds)
    small = materialize(_with_grid_scale(small, *small_bounds))

    def assign_cells(
        df: DataFrame, bounds: tuple[str, str], other: DataFrame, is_small: bool
    ) -> DataFrame:
        """Assign each interval to cells on its own grid and on the other side's coarser grids."""

        def make_grid_key(scale: Column, small_owns_grid: bool) -> Column:
            return struct(
                scale.alias("_scale"), lit(small_owns_grid).alias("_few_hosts")
            )

        min_scale = col("_scale") + int(is_small)
        coarser_scales = F.filter(
            _collect_grid_scales(other), lambda scale: scale >= min_scale
        )
        probe_grids = transform(
            coarser_scales, lambda scale: make_grid_key(scale, not is_small)
        )
        grid_keys = inline(
            array_append(probe_grids, make_grid_key(col("_scale"), is_small))
        )
        exploded = df.select(*df.drop("_scale").columns, grid_keys)
        return exploded.withColumn("_cell", _explode_grid_cells(*bounds))

    cell_keys = ["_few_hosts", "_scale", "_cell"]
    start = greatest(large_bounds[0], small_bounds[0])
    end = least(large_bounds[1], small_bounds[1])
    small_cells = materialize(assign_cells(small, small_bounds, large, True))
    return (
        lookup_join(
            assign_cells(large, large_bounds, small, False),
            small_cells,
            [*keys, *cell_keys],
        )
        .where((start < end) & (_cell(start) == col("_cell")))
        .withColumn("overlap", end - start)
        .drop(*cell_keys)
    )


def condition_join(
    rows: DataFrame,
    small: DataFrame,
    condition: Column,
    how: str = "inner",
    most_rows: int = MOST_CONDITION_ROWS,
    most_bytes: int = MOST_CONDITION_BYTES,
) -> DataFrame:
    """Join on an arbitrary condition, with no equi-join keys required (inner, left, semi or anti).

    ``rows`` is not shuffled. Each row is compared with every row of ``small``, so ``small`` is
    measured before it is broadcast and rejected if it exceeds ``most_rows`` or ``most_bytes``.
    """
    small = checkpoint(small.limit(most_rows + 1))
    if small.count() > most_rows or measure_size_bytes(small) > most_bytes:
        raise TooLargeToCompareError(
            f"A join without keys takes at most {most_rows} rows and {most_bytes} bytes on its "
            f"small side ({', '.join(small.columns)}); split that table, or join on a key"
        )
    return rows.join(broadcast(small), condition, how)


def _with_grid_scale(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Keep positive-length intervals and add the ``_scale`` of a grid with cells at least as long."""
    length = col(end_col) - col(start_col)
    scale = least(ceil(log2(length) / _BITS_PER_SCALE) * _BITS_PER_SCALE, lit(62))
    return intervals.where(length > 0).withColumn("_scale", scale.cast("int"))


def _collect_grid_scales(scaled: DataFrame) -> Column:
    """Collect the distinct grid scales into an array literal. There are at most 32."""
    return lit(scaled.agg(collect_set("_scale")).first()[0]).cast("array<int>")


def _cell(position: Column) -> Column:
    return call_function("shiftright", position.cast("long"), col("_scale"))


def _explode_grid_cells(start_col: str, end_col: str) -> Column:
    return explode(sequence(_cell(col(start_col)), _cell(col(end_col) - 1)))


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the ``_hash`` and salt count (``_salts``) of each key large enough to skew a task.

    A top-k sketch finds the keys in one pass without a shuffle. Each key's salt count is
    proportional to its row count, and high enough for hashing to distribute its rows evenly.
    """
    top_k = call_function("approx_top_k", key_hash, lit(_MAX_HOT_KEYS))
    key_counts = rows.agg(count("*").alias("rows"), top_k.alias("top")).select(
        "rows", inline("top")
    )
    tasks_per_key = (
        col("count") / col("rows") * get_shuffle_partitions(rows.sparkSession)
    )
    return checkpoint(
        key_counts.where(tasks_per_key > _HOT_TASK_SHARE).select(
            col("item").alias("_hash"),
            ceil(tasks_per_key * _SALTS_PER_TASK).alias("_salts"),
        )
    )
