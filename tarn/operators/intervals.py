"""Sweep-line operators for intervals and time windows."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    bool_or,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from tarn.functions.columns import to_lossless_json
from tarn.functions.numbers import floor_div, or_zero, to_wide_decimal
from tarn.functions.times import epoch_micros, to_micros
from tarn.operators.dominance import SLAB_ROWS, count_dominated_points
from tarn.operators.ordered import following, running_max, forward_fill, scan, total


def label_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_active: Column,
    run_end_col: str,
) -> DataFrame:
    """Return the active rows, each labeled with the time of the next inactive row.

    That time identifies a run of consecutive active rows and is null for a run that is still
    open, so grouping by it yields the runs (gaps and islands).
    """
    run_end = forward_fill(when(~is_active, col(time_col))).backwards()
    return scan(df, keys, [time_col], **{run_end_col: run_end}).where(is_active)


def compute_load_over_time(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    loads: Mapping[str, Column],
) -> DataFrame:
    """Sum the loads of half-open intervals into a step function, from ``at`` to ``until``.

    An interval with a null end is open-ended. The last step of each key has a null ``until``.
    """
    deltas = _compute_load_deltas(intervals, keys, start_col, end_col, loads)
    net_deltas = deltas.groupBy(*keys, "at").agg(
        *[F.sum(name).alias(name) for name in loads]
    )
    running_totals = {name: total(name) for name in loads}
    return scan(net_deltas, keys, ["at"], **running_totals, until=following("at"))


def compute_load_at(
    instants: DataFrame,
    time_col: str,
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    loads: Mapping[str, Column],
) -> DataFrame:
    """Sum the loads of the intervals containing each distinct key and time in ``instants``."""
    queries = instants.select(
        *keys, col(time_col).alias("at"), lit(True).alias("_asked")
    )
    net_deltas = (
        _compute_load_deltas(intervals, keys, start_col, end_col, loads)
        .unionByName(queries, allowMissingColumns=True)
        .groupBy(*keys, "at")
        .agg(
            bool_or("_asked").alias("_asked"),
            *[F.sum(name).alias(name) for name in loads],
        )
    )
    running_totals = scan(
        net_deltas, keys, ["at"], **{name: total(name) for name in loads}
    )
    return running_totals.where("_asked").select(
        *keys, col("at").alias(time_col), *loads
    )


def compute_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
    window_duration: timedelta,
) -> DataFrame:
    """Compute the count, sum and max of ``value_col`` over each row's inclusive trailing window.

    Time is split into periods of ``window_duration``. A row's window is then a prefix of its own
    period plus a suffix of the previous one, so even the max can use running aggregates.
    Adds ``window_rows``, ``window_sum`` and ``window_max``.
    """
    time_micros = epoch_micros(time_col)
    window_micros = to_micros(window_duration)
    # Each row is copied into three roles. On ties: own-period value, query, next-period value.
    prefix_role, query_role, suffix_role = range(3)
    role = col("_role")
    roles = explode(lit([prefix_role, query_role, suffix_role]))
    events = df.select("*", time_micros.alias("_at"), roles.alias("_role")).withColumns(
        {
            "_period": floor_div("_at", window_micros)
            + (role == suffix_role).cast("long"),
            "_phase": pmod("_at", lit(window_micros)),
        }
    )
    prefix = when(role == prefix_role, col(value_col))
    suffix = when(role == suffix_role, col(value_col))
    scanned = scan(
        events,
        [*keys, "_period"],
        ["_phase", "_role", id_col],
        _head_rows=total((role == prefix_role).cast("long")),
        _head_sum=total(prefix),
        _head_max=running_max(prefix),
        _tail_rows=total((role == suffix_role).cast("long")).backwards(),
        _tail_sum=total(suffix).backwards(),
        _tail_max=running_max(suffix).backwards(),
    )
    return scanned.where(role == query_role).select(
        *df.columns,
        (col("_head_rows") + col("_tail_rows")).alias("window_rows"),
        (col("_head_sum") + col("_tail_sum")).alias("window_sum"),
        greatest("_head_max", "_tail_max").alias("window_max"),
    )


def compute_marked_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
    is_marked: Column,
    slab_rows: int = SLAB_ROWS,
) -> DataFrame:
    """Measure how each marked interval overlaps the other intervals with the same key.

    Returns ``overlapping``, ``overlapping_marked`` and ``overlap_ms``, for which each overlap
    is rounded down to milliseconds. Intervals must be half-open and of positive length.

    The overlap count is the number of other intervals started before its end, minus those ended
    by its start. The overlap duration is the integral of the number of open intervals. Both are
    differences of running totals, so hot keys cost no more per row than other keys.
    """
    spans = intervals.select(
        *keys,
        col(id_col).alias("_id"),
        is_marked.alias("_marked"),
        epoch_micros(start_col).alias("_start"),
        epoch_micros(end_col).alias("_end"),
    )
    events = spans.select("*", explode(lit([1, -1])).alias("_sign"))
    is_start = col("_sign") == 1
    sign = col("_sign")
    event_micros = when(is_start, col("_start")).otherwise(col("_end"))
    event_ms = to_wide_decimal(floor_div(event_micros, 1_000))
    scanned = scan(
        events,
        keys,
        [event_micros, "_sign", "_id"],
        _begun=total(is_start.cast("long")),
        _ended=total((~is_start).cast("long")),
        _marked_begun=total((is_start & col("_marked")).cast("long")),
        _marked_ended=total((~is_start & col("_marked")).cast("long")),
        _signed_ms=total(event_ms * sign),
    )

    def count_overlaps(started_col: str, ended_col: str) -> Column:
        return F.sum(when(is_start, -col(ended_col)).otherwise(col(started_col))) - 1

    overlap_integral = event_ms * (col("_begun") - col("_ended") - 1) - col(
        "_signed_ms"
    )
    overlaps = (
        scanned.where("_marked")
        .groupBy("_id", *keys)
        .agg(
            count_overlaps("_begun", "_ended").alias("overlapping"),
            count_overlaps("_marked_begun", "_marked_ended").alias(
                "overlapping_marked"
            ),
            F.sum(overlap_integral * -sign).cast("long").alias("_ticks"),
        )
    )
    return overlaps.join(
        _count_partial_milliseconds(spans, keys, slab_rows), "_id", "left"
    ).select(
        col("_id").alias(id_col),
        *keys,
        "overlapping",
        "overlapping_marked",
        (col("_ticks") - or_zero("_unfinished")).alias("overlap_ms"),
    )


def compute_uncovered_time(
    spans: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Add ``length``, ``uncovered`` and ``longest_gap`` to ``spans``, which has one row per key.

    Positions are integers. The half-open intervals may overlap and extend beyond the span, and
    cover nothing if either bound is null. All three metrics are null for a span with a null bound,
    and 0 for one that ends before it starts. ``extra_aggs`` are aggregated over a key's intervals.

    With intervals sorted by start, a gap lies between the running max end and the next start.
    The span is unioned with its intervals and sorted ahead of them, which avoids a join.
    """
    span_cols = [name for name in spans.columns if name not in keys]
    is_nonempty = col(start_col) < col(end_col)
    combined = intervals.withColumns(
        {
            "_from": when(is_nonempty, col(start_col)),
            "_to": when(is_nonempty, col(end_col)),
        }
    ).unionByName(
        spans.select(*keys, struct(*span_cols).alias("_own")), allowMissingColumns=True
    )
    # Intervals that cover nothing sort first, followed by the span, whose ``_from`` is also null.
    order = ["_from", col("_own").isNotNull(), "_to"]
    scanned = scan(
        combined.drop(start_col, end_col),
        keys,
        order,
        _span=forward_fill("_own"),
        _reach=running_max("_to"),
        _next=following("_from"),
    )
    span_start = col("_span")[start_col]
    span_end = col("_span")[end_col]
    gap_start = greatest("_reach", span_start)
    gap_end = least("_next", span_end)
    gap = when(
        (span_end - span_start).isNotNull(),
        when(gap_start < gap_end, gap_end - gap_start).otherwise(0),
    )
    gap_stats = scanned.groupBy(*keys).agg(
        any_value("_own", True).alias("_span"),
        F.sum(gap).alias("uncovered"),
        F.max(gap).alias("longest_gap"),
        *extra_aggs,
    )
    length = (
        when(span_start > span_end, 0).otherwise(span_end - span_start).alias("length")
    )
    metric_cols = gap_stats.drop(*keys, "_span").columns
    return gap_stats.dropna(subset="_span").select(
        *keys, "_span.*", length, *metric_cols
    )


def _count_partial_milliseconds(
    spans: DataFrame, keys: Sequence[str], slab_rows: int
) -> DataFrame:
    """Count each marked span's overlaps that are overstated by counting millisecond boundaries.

    An overlap is overstated by 1 ms when its start has a larger sub-millisecond offset than its
    end. Which endpoints bound it depends on the relative position of the other span. Each of the
    four cases reduces to a dominance count, which avoids a pairwise join.
    """
    start, end = col("_start"), col("_end")
    start_offset = pmod(start, lit(1_000))
    end_offset = pmod(end, lit(1_000))
    if spans.where(start_offset > 0).isEmpty():
        return spans.select("_id", lit(0).alias("_unfinished")).limit(0)
    always = lit(True)
    is_marked = col("_marked")
    is_overcounted = end_offset < start_offset

    def make_point(
        overlap_case: str,
        condition: Column,
        x: Column,
        y: Column,
        z: Column,
        sign: int = 0,
    ) -> Column:
        """Build a data point, or a query point if ``sign`` is nonzero."""
        group = to_lossless_json(struct(lit(overlap_case).alias("_way"), *keys))
        values = {
            "x": x,
            "y": y,
            "z": z,
            "weight": lit(int(not sign)),
            "sign": lit(sign),
        }
        fields = [value.cast("long").alias(name) for name, value in values.items()]
        return when(condition, struct(group.alias("group"), *fields))

    points = array(
        make_point("around", always, start, -end, lit(0)),
        make_point("around", is_marked & is_overcounted, start + 1, 1 - end, lit(1), 1),
        make_point("inside", is_overcounted, -start, end, lit(0)),
        make_point("inside", is_marked, -start, end, lit(1), 1),
        make_point("over the start", always, start, end, end_offset),
        make_point("over the start", is_marked, start + 1, end, start_offset, 1),
        make_point("over the start", is_marked, start + 1, start + 1, start_offset, -1),
        make_point("over the end", always, -start, -end, 999 - start_offset),
        make_point("over the end", is_marked, -start, 1 - end, 999 - end_offset, 1),
        make_point("over the end", is_marked, 1 - end, 1 - end, 999 - end_offset, -1),
    )
    points_df = spans.select(col("_id").alias("id"), inline(array_compact(points)))
    counts = count_dominated_points(points_df, slab_rows).withColumnRenamed("id", "_id")
    # Every span contains itself, so subtract the self-match from the "around" case.
    correction = (col("below") - is_overcounted.cast("long")).alias("_unfinished")
    return spans.where(is_marked).join(counts, "_id").select("_id", correction)


def _compute_load_deltas(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    loads: Mapping[str, Column],
) -> DataFrame:
    def make_delta(time_col: str, sign: int) -> Column:
        signed_loads = [
            (load.cast("long") * sign).alias(name) for name, load in loads.items()
        ]
        return struct(col(time_col).alias("at"), *signed_loads)

    is_nonempty = col(start_col).isNotNull() & (
        col(end_col).isNull() | (col(start_col) < col(end_col))
    )
    deltas = intervals.where(is_nonempty).select(
        *keys, inline(array(make_delta(start_col, 1), make_delta(end_col, -1)))
    )
    return deltas.where(col("at").isNotNull())
