"""Time-bounded stream-stream outer joins."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, unix_micros

from tarn.functions.columns import all_of
from tarn.functions.numbers import floor_div
from tarn.functions.times import to_micros, to_instant
from tarn.streaming.clock import ticks
from tarn.streaming.runtime import duration

# Spark tracks the watermark in milliseconds and drops rows that fall exactly on it.
_RESOLUTION = timedelta(milliseconds=1)


def apply_watermark(
    df: DataFrame,
    time_col: str,
    lateness: timedelta,
    destination: str,
    placeholder_keys: Mapping[str, object],
) -> DataFrame:
    """Convert ``time_col`` from ``timestamp_ntz`` to an instant and set a watermark on it.

    Rows may be up to ``lateness`` behind the latest event time. Each ``clock.declare_complete``
    call also advances the watermark by adding a sentinel row. Its other columns are null, except
    for the join keys in ``placeholder_keys``, because Spark would filter out a null key before the
    watermark. For the same reason, filter out sentinel rows on an aggregate, not an input column.
    """
    delay = lateness + _RESOLUTION
    sentinel_df = ticks(df.sparkSession, destination).select(
        (col("through") + delay).alias(time_col),
        *[lit(v).alias(k) for k, v in placeholder_keys.items()],
    )
    combined_df = df.unionByName(sentinel_df, allowMissingColumns=True)
    return combined_df.withColumn(time_col, to_instant(time_col)).withWatermark(
        time_col, duration(delay)
    )


def outer_join_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Left join each row to the right rows from ``before`` to ``after`` its event time, inclusive.

    Both time columns must have watermarks. An unmatched left row is emitted with nulls once the
    watermark passes its time bound, and rows that can no longer match are evicted from state.
    State is keyed by join key and time bucket, so a hot key is spread across tasks and each row is
    compared only with rows close in time. ``right_time_col`` is dropped so that the result can be
    aggregated by ``left_time_col``.
    """

    def time_bucket(timestamp: Column) -> Column:
        return floor_div(unix_micros(timestamp), max(to_micros(before + after), 1))

    left_ts = col(left_time_col)
    right_ts = col(right_time_col)
    right_aliases = {name: f"_right{name}" for name in [*keys, "_period"]}
    candidate_buckets = explode(
        sequence(time_bucket(right_ts - after), time_bucket(right_ts + before))
    )
    bucketed_right = right.withColumn("_period", candidate_buckets).withColumnsRenamed(
        right_aliases
    )
    keys_match = all_of(
        col(left_key) == col(right_key) for left_key, right_key in right_aliases.items()
    )
    return (
        left.withColumn("_period", time_bucket(left_ts))
        .join(
            bucketed_right,
            keys_match & (right_ts >= left_ts - before) & (right_ts <= left_ts + after),
            "left",
        )
        .drop("_period", right_time_col, *right_aliases.values())
    )
