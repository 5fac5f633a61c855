"""Linear recurrences and trailing windows for series of any length.

Rows must have a consecutive 0-based index within their key, which ``ordered.scan`` can compute.
The index splits a series into fixed-size blocks, and no window is larger than a block unless the
series are known to be short.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from tarn.functions.numbers import floor_div, or_zero
from tarn.plans.workspace import checkpoint

BLOCK_ROWS = 2**10


class RecurrenceStep(NamedTuple):
    """One step of the recurrence ``result = factor * previous + term``, starting from 0."""

    factor: Column
    term: Column


def exponential_smoothing(
    value: Column, alpha: float, is_first: Column, gap: Column | int = 1
) -> RecurrenceStep:
    """Build the step for an exponential moving average, seeded with the first row's value.

    A null value leaves the average unchanged. ``gap`` is the number of steps since the last
    value; the skipped steps are treated as having the value 0.
    """
    factor = when(is_first, 0.0).otherwise(F.pow(lit(1 - alpha), lit(gap)))
    term = when(is_first, value).otherwise(alpha * value)
    return RecurrenceStep(when(value.isNotNull(), factor), term)


def solve_recurrences(
    rows: DataFrame,
    keys: Sequence[str],
    place: str,
    block_rows: int = BLOCK_ROWS,
    longest: int | None = None,
    **steps: RecurrenceStep,
) -> DataFrame:
    """Add the result of each linear recurrence as a column. A null factor is 1, a null term 0.

    Steps are composed with a prefix scan within each block, doubling the span on every pass. The
    per-block steps form a shorter recurrence, whose results are the initial values of the next
    blocks. Nothing is divided by a power of a factor, so long series neither overflow nor lose
    precision. Null keys are treated like any other key.

    Pass ``longest`` if the rows are already partitioned by key and no key exceeds that row count.
    Results then propagate between blocks within each partition, without a checkpoint or a shuffle.
    """
    if block_rows < 2:
        raise ValueError("A block needs at least two rows")
    step_cols = {
        name: RecurrenceStep(f"_factor_{name}", f"_term_{name}") for name in steps
    }
    initial_cols = {"_block": floor_div(place, block_rows)}
    for name, (factor, term) in step_cols.items():
        initial_cols[factor] = coalesce(steps[name].factor.cast("double"), lit(1.0))
        initial_cols[term] = or_zero(steps[name].term.cast("double"))

    block_window = Window.partitionBy(*keys, "_block").orderBy(place)
    partial_df = _compose_steps(
        rows.withColumns(initial_cols), step_cols, block_window, block_rows
    )
    if longest is None:
        partial_df = _carry_by_join(
            checkpoint(partial_df), keys, place, step_cols, block_rows
        )
    else:
        partial_df = _carry_by_window(
            partial_df, keys, place, step_cols, block_rows, longest
        )
    results = {name: F.col(term) for name, (_, term) in step_cols.items()}
    for name, (factor, _) in step_cols.items():
        if f"_before_{name}" in partial_df.columns:
            results[name] += F.col(factor) * or_zero(f"_before_{name}")
    passthrough_cols = [name for name in rows.columns if name not in steps]
    return partial_df.select(
        *passthrough_cols, *[result.alias(name) for name, result in results.items()]
    )


def with_trailing_windows(
    rows: DataFrame,
    keys: Sequence[str],
    place: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that read at most ``lookback`` rows back, such as lags and moving frames.

    ``build_columns`` receives the ordered window. Each block's last rows are replicated to the next.
    """
    block_size = max(block_rows, 4 * lookback)
    block_id = floor_div(place, block_size)
    target_blocks = explode(
        sequence(block_id, floor_div(F.col(place) + lookback, block_size))
    )
    return (
        rows.withColumn("_block", target_blocks)
        .withColumns(
            dict(build_columns(Window.partitionBy(*keys, "_block").orderBy(place)))
        )
        .where(F.col("_block") == block_id)
        .drop("_block")
    )


def _compose_steps(
    rows: DataFrame,
    step_cols: Mapping[str, RecurrenceStep],
    window: WindowSpec,
    max_rows: int,
) -> DataFrame:
    """Compose each row's steps with all preceding ones, in windows of at most ``max_rows`` rows."""
    for offset in (2**power for power in range((max_rows - 1).bit_length())):
        composed = {}
        for factor, term in step_cols.values():
            composed[factor] = F.col(factor) * lag(factor, offset, 1.0).over(window)
            composed[term] = F.col(factor) * lag(term, offset, 0.0).over(
                window
            ) + F.col(term)
        rows = rows.withColumns(composed)
    return rows


def _carry_by_join(
    df: DataFrame,
    keys: Sequence[str],
    place: str,
    step_cols: Mapping[str, RecurrenceStep],
    block_rows: int,
) -> DataFrame:
    """Join each row to its block's initial values. Does nothing if no block is full."""
    block_ends_df = df.where(F.col(place) % block_rows == block_rows - 1)
    if block_ends_df.isEmpty():
        return df
    blocks_df = block_ends_df.select(
        *keys, F.col("_block").alias(place), *sum(step_cols.values(), ())
    )
    block_steps = {
        name: RecurrenceStep(*map(F.col, step)) for name, step in step_cols.items()
    }
    carry_df = solve_recurrences(
        blocks_df, keys, place, block_rows, **block_steps
    ).select(
        struct(*keys, (F.col(place) + 1).alias("_block")).alias("_part"),
        *[F.col(name).alias(f"_before_{name}") for name in step_cols],
    )
    return df.withColumn("_part", struct(*keys, "_block")).join(
        carry_df, "_part", "left"
    )


def _carry_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    place: str,
    step_cols: Mapping[str, RecurrenceStep],
    block_rows: int,
    longest: int,
) -> DataFrame:
    """Add each block's initial values to its rows, for series that each lie in one partition."""
    is_block_end = F.col(place) % block_rows == block_rows - 1
    block_step_cols = {
        name: RecurrenceStep(*[f"_whole{col}" for col in step])
        for name, step in step_cols.items()
    }
    end_values = {
        f"_whole{col}": when(is_block_end, F.col(col))
        for col in sum(step_cols.values(), ())
    }
    # A key's block-end rows share one window partition. Other rows stay partitioned by block.
    block_end_window = Window.partitionBy(*keys, "_within").orderBy(place)
    marked_df = rows.withColumns(
        {**end_values, "_within": when(~is_block_end, F.col("_block"))}
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(place)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _compose_steps(
        marked_df, block_step_cols, block_end_window, longest // block_rows
    ).withColumns(
        {
            f"_before_{name}": last(step.term, True).over(preceding_window)
            for name, step in block_step_cols.items()
        }
    )
