"""Skew-resistant window functions for series of any length.

``Window.partitionBy(key)`` sends all rows of a key to one task. Here the rows are instead
range-partitioned into slices of similar size, regardless of key. Each slice is evaluated
independently, and a series that spans slices is then merged with the state of preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    first,
    flatten,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    when,
)

from tarn.functions.columns import ColumnOrName, all_of, column
from tarn.functions.numbers import or_zero
from tarn.plans.sizing import get_shuffle_partitions, choose_num_partitions
from tarn.plans.workspace import checkpoint

SLICE, BLOCK = "_slice", "_block"
MAX_WINDOW_ROWS = 2**16
_POSITION_COL = "_place"
# monotonically_increasing_id stores the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33
_DRAWS_PER_SERIES, _LONG_KEYS_PER_TASK = 256, 4


@dataclass(frozen=True)
class Running:
    """A running aggregate over the rows of a series, up to and including the current row.

    ``fold`` accumulates ``value`` over a window, and must also accept its own output as input.
    ``merge`` combines the state of earlier slices, which may be null, with a later state.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda state: state
    is_backwards: bool = False

    def backwards(self) -> "Running":
        """Return the same aggregate, computed from the end of the series to the current row."""
        return replace(self, is_backwards=True)


def total(value: ColumnOrName) -> Running:
    """Return the cumulative sum, treating nulls as 0."""
    return Running(
        column(value),
        lambda values, window: F.sum(values).over(_cumulative_frame(window)),
        lambda earlier, later: or_zero(earlier) + or_zero(later),
        or_zero,
    )


def running_max(value: ColumnOrName) -> Running:
    return Running(
        column(value),
        lambda values, window: F.max(values).over(_cumulative_frame(window)),
        greatest,
    )


def forward_fill(value: ColumnOrName) -> Running:
    """Return the last non-null value up to and including the current row."""
    return Running(
        column(value),
        lambda values, window: last(values, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        lambda earlier, later: coalesce(later, earlier),
    )


def first_in_series(value: ColumnOrName) -> Running:
    """Return the value of the first row of the series, even if it is null."""
    return Running(
        _wrap_in_struct(value),
        lambda values, window: first(values).over(_cumulative_frame(window)),
        coalesce,
        lambda state: state["value"],
    )


def previous_value(value: ColumnOrName) -> Running:
    """Return the previous row's value (lag), or null for the first row."""

    def make_state(previous: Column, current: Column) -> Column:
        return struct(previous.alias("before"), current.alias("current"))

    def merge(earlier: Column, later: Column) -> Column:
        return make_state(
            coalesce(later["before"], earlier["current"]), later["current"]
        )

    wrapped = _wrap_in_struct(value)
    return Running(
        make_state(when(lit(False), wrapped), wrapped),
        lambda values, window: merge(lag(values).over(window), values),
        merge,
        lambda state: state["before"]["value"],
    )


def following(value: ColumnOrName) -> Running:
    """Return the next row's value (lead), or null for the last row."""
    return previous_value(value).backwards()


def trailing_values(value: ColumnOrName, count: int) -> Running:
    """Return the values of the last ``count`` rows as an array, preserving nulls."""

    def tail(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)

    return Running(
        array(column(value)),
        lambda values, window: tail(
            flatten(collect_list(values).over(window.rowsBetween(1 - count, 0)))
        ),
        lambda earlier, later: coalesce(tail(concat(earlier, later)), later),
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **figures: Running,
) -> DataFrame:
    """Add one column per running aggregate in ``figures``, computed per key in the given order.

    ``order`` must be unique within a key. Null keys are treated like any other key.
    """
    slice_window = Window.partitionBy(SLICE, *keys)
    windows = {
        name: _order_window(slice_window, _POSITION_COL, agg)
        for name, agg in figures.items()
    }
    partial_aggs = {
        name: agg.fold(agg.value, windows[name]) for name, agg in figures.items()
    }
    is_last_row = lead(_POSITION_COL).over(slice_window.orderBy(_POSITION_COL)).isNull()
    # Spark cannot tell that a slice's rows are already co-located. Repartitioning by slice ID moves
    # each slice as one shuffle block and avoids the collisions of hash partitioning.
    sliced_df = range_partition(rows, [*keys, *order]).repartitionById(
        choose_num_partitions(rows), SLICE
    )
    partial_df = checkpoint(
        sliced_df.withColumns({**partial_aggs, "_closes_part": is_last_row})
    )
    states = {name: col(name) for name in figures}
    if not partial_df.where(col(SLICE) > 0).isEmpty():
        join_cond = all_of(
            col(name).eqNullSafe(col(f"_of{name}")) for name in [SLICE, *keys]
        )
        # Safe to broadcast: at most two carry-over rows per slice, regardless of row and key counts.
        partial_df = partial_df.join(
            broadcast(_carried(partial_df, keys, figures)), join_cond, "left"
        )
        states = {
            n: figures[n].merge(col(f"_carried{n}"), state)
            for n, state in states.items()
        }
    return partial_df.select(
        *[name for name in rows.columns if name not in figures],
        *[agg.finish(states[name]).alias(name) for name, agg in figures.items()],
    )


def choose_scanner(
    df: DataFrame, keys: Sequence[str], most_rows: int = MAX_WINDOW_ROWS
) -> Callable[..., DataFrame]:
    """Return ``scan``, or a plain window equivalent if no key has more than ``most_rows`` rows.

    The window needs one shuffle and no checkpoint. The check reads the keys once, so it is best
    suited to a materialized table. The choice is also valid for any subset of that table.
    """
    fits_in_window = df.groupBy(*keys).count().where(col("count") > most_rows).isEmpty()
    return _scan_with_window if fits_in_window else scan


def prepare_scan(
    df: DataFrame, keys: Sequence[str], most_rows: int = MAX_WINDOW_ROWS
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Return the DataFrame and its ``choose_scanner`` result, for several compute-heavy scans.

    Short series are repartitioned by key across all tasks, which Spark would not do for so little
    data. Subsequent windows then need no further shuffle.
    """
    scanner = choose_scanner(df, keys, most_rows)
    return (
        df if scanner is scan else df.repartition(choose_num_partitions(df), *keys)
    ), scanner


def split_by_series_length(
    df: DataFrame, keys: Sequence[str], most_rows: int = MAX_WINDOW_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that fit a plain window and rows of skewed keys (over about ``most_rows``).

    Key sizes are estimated by sampling, like slice boundaries, but no key is split between the
    outputs. Only the few largest keys per shuffle partition count as skewed, which bounds the
    broadcast size. Any remaining key is only a fraction of a partition.
    """
    key = struct(*keys)
    fraction = min(1.0, _DRAWS_PER_SERIES / most_rows)
    top_keys_df = (
        df.sample(fraction, seed=0)
        .groupBy(key.alias("_long"))
        .count()
        .where(col("count") > fraction * most_rows)
        .orderBy(desc("count"))
        .limit(_LONG_KEYS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    skewed_keys_df = broadcast(checkpoint(top_keys_df).select("_long"))
    is_skewed = key == col("_long")
    return df.join(skewed_keys_df, is_skewed, "anti"), df.join(
        skewed_keys_df, is_skewed, "semi"
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The result stays globally sorted."""
    sliced_df = checkpoint(range_partition(rows, order))
    preceding_window = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        sliced_df.groupBy(SLICE)
        .agg(F.count("*").alias("_rows"))
        .select(SLICE, or_zero(F.sum("_rows").over(preceding_window)).alias("_offset"))
    )
    row_number = col("_offset") + _row_in_slice() + 1
    # Safe to broadcast: one offset per slice.
    return sliced_df.join(broadcast(offsets_df), SLICE).select(
        row_number.alias(output_col), *rows.columns
    )


def range_partition(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows into sorted slices of similar size, with ascending IDs in ``SLICE``.

    The boundaries are sampled, so checkpoint the result before reading it more than once.
    """
    sorted_df = rows.orderBy(*order).withColumn(
        _POSITION_COL, monotonically_increasing_id()
    )
    return sorted_df.withColumn(SLICE, shiftright(_POSITION_COL, _ROW_BITS).cast("int"))


def split_into_blocks(
    rows: DataFrame, order: Sequence[ColumnOrName], block_size: int
) -> DataFrame:
    """Like ``range_partition``, but assign ascending ``BLOCK`` IDs of up to ``block_size`` rows."""
    block_start = col(_POSITION_COL) - _row_in_slice() % block_size
    return range_partition(rows, order).select(*rows.columns, block_start.alias(BLOCK))


def _scan_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **figures: Running,
) -> DataFrame:
    key_window = Window.partitionBy(*keys)
    df, windows = rows, dict.fromkeys(figures, key_window.orderBy(*order))
    # Row numbers allow the sort order to be reversed, at the cost of an extra sort.
    if any(agg.is_backwards for agg in figures.values()):
        df = rows.withColumn(
            _POSITION_COL, F.row_number().over(key_window.orderBy(*order))
        )
        windows = {
            name: _order_window(key_window, _POSITION_COL, agg)
            for name, agg in figures.items()
        }
    return df.select(
        *[name for name in rows.columns if name not in figures],
        *[
            agg.finish(agg.fold(agg.value, windows[name])).alias(name)
            for name, agg in figures.items()
        ],
    )


def _carried(
    partial_df: DataFrame, keys: Sequence[str], figures: dict[str, Running]
) -> DataFrame:
    """Compute the state carried over from other slices into each slice's first and last series.

    Only those series can cross a slice boundary. A slice propagates its last row's forward
    aggregates to later slices, and its first row's backward aggregates to earlier slices.
    """

    def boundary_row(
        select_by: Callable[[Column, str], Column], is_backwards: bool
    ) -> Column:
        state_cols = [
            when(lit(agg.is_backwards == is_backwards), col(name)).alias(name)
            for name, agg in figures.items()
        ]
        return select_by(struct(*keys, *state_cols), _POSITION_COL)

    boundaries_df = (
        partial_df.where((_row_in_slice() == 0) | col("_closes_part"))
        .groupBy(SLICE)
        .agg(
            array(boundary_row(min_by, True), boundary_row(max_by, False)).alias(
                "_ends"
            )
        )
        .select(SLICE, inline("_ends"))
    )
    # Merge the two boundary rows of a slice that contains only one series. There are few enough
    # boundary rows to sort in a single task.
    states_df = (
        boundaries_df.coalesce(1)
        .groupBy(SLICE, *keys)
        .agg(*[any_value(name, True).alias(name) for name in figures])
    )
    key_window = Window.partitionBy(*keys)
    windows = {
        name: _order_window(key_window, SLICE, agg) for name, agg in figures.items()
    }
    cumulative_aggs = {
        name: agg.fold(col(name), windows[name]) for name, agg in figures.items()
    }
    return states_df.withColumns(cumulative_aggs).select(
        *[col(name).alias(f"_of{name}") for name in [SLICE, *keys]],
        *[lag(name).over(windows[name]).alias(f"_carried{name}") for name in figures],
    )


def _row_in_slice() -> Column:
    return col(_POSITION_COL).bitwiseAND(2**_ROW_BITS - 1)


def _order_window(window: WindowSpec, order_col: str, agg: Running) -> WindowSpec:
    return window.orderBy(desc(order_col) if agg.is_backwards else asc(order_col))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _wrap_in_struct(value: ColumnOrName) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return struct(column(value).alias("value"))
