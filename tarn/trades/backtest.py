"""Backtest trading strategies on historical closing prices."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    ln,
    max_by,
    struct,
    when,
)

from tarn.functions.numbers import or_zero, to_wide_decimal
from tarn.operators.ordered import (
    MAX_WINDOW_ROWS,
    running_max,
    previous_value,
    prepare_scan,
    total,
)
from tarn.operators.recurrences import BLOCK_ROWS, with_trailing_windows
from tarn.trades.candles import MARKET, MINUTE_START

FAST, SLOW, FEE = (3, 5, 10), (20, 50, 200), 0.001

_RUN_KEY = [*MARKET, "fast", "slow"]
_TICKS_PER_UNIT = 10**8


def moving_average_backtest(
    closes: DataFrame,
    fast_periods: Sequence[int] = FAST,
    slow_periods: Sequence[int] = SLOW,
    fee: float = FEE,
    max_window_rows: int = MAX_WINDOW_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Backtest a moving average crossover strategy for each market and pair of periods.

    The strategy is long while the fast average exceeds the slow one, and flat until both exist.
    A position takes effect from the next close. Equity starts at 1, and each position change
    costs the fraction ``fee`` of it. Averages are derived from one cumulative sum of integer
    ticks, so comparisons are exact and longer periods cost no more to compute.
    """
    if (
        not fast_periods
        or not slow_periods
        or min(*fast_periods, *slow_periods) < 1
        or not 0 <= fee < 1
    ):
        raise ValueError(
            "A backtest needs lengths of at least 1, and a fee from 0 to below 1"
        )
    (closes, scan), close = prepare_scan(closes, MARKET, max_window_rows), col(
        "close_price"
    )
    cumulative = scan(
        closes,
        MARKET,
        [MINUTE_START],
        seen=total(lit(1)),
        ticks=total(to_wide_decimal(close * _TICKS_PER_UNIT)),
        before=previous_value(close),
    ).withColumn("place", col("seen") - 1)
    offsets = {
        period + lag for period in (0, *fast_periods, *slow_periods) for lag in (0, 1)
    }

    def build_lagged_totals(window: WindowSpec) -> dict[str, Column]:
        return {
            f"ticks_{offset}": F.lag("ticks", offset).over(window) for offset in offsets
        }

    def is_long(fast: int, slow: int, lag: int) -> Column:
        def rolling_sum(period: int) -> Column:
            return col(f"ticks_{lag}") - or_zero(f"ticks_{lag + period}")

        has_enough_history = col("seen") - lag >= max(fast, slow)
        return has_enough_history & (
            rolling_sum(fast) * slow > rolling_sum(slow) * fast
        )

    def build_position_struct(fast: int, slow: int) -> Column:
        signals = [
            is_long(fast, slow, 0).alias("is_long"),
            is_long(fast, slow, 1).alias("was"),
        ]
        return struct(lit(fast).alias("fast"), lit(slow).alias("slow"), *signals)

    with_lags = with_trailing_windows(
        cumulative, MARKET, "place", max(offsets), build_lagged_totals, block_rows
    )
    grid = [
        build_position_struct(*pair)
        for pair in product(sorted(set(fast_periods)), sorted(set(slow_periods)))
    ]
    log_return = when(
        col("was"), ln(close.cast("double") / col("before").cast("double"))
    )
    log_cost = when(col("is_long") != col("was"), math.log1p(-fee))
    returns = with_lags.select("*", inline(array(*grid))).select(
        *_RUN_KEY,
        "place",
        (col("is_long") & ~col("was")).alias("enters"),
        (or_zero(log_return) + or_zero(log_cost)).alias("growth"),
    )
    equity_curve = scan(returns, _RUN_KEY, ["place"], log_equity=total("growth"))
    with_peak = scan(
        equity_curve,
        _RUN_KEY,
        ["place"],
        peak=running_max(greatest("log_equity", lit(0.0))),
    )
    return with_peak.groupBy(*_RUN_KEY).agg(
        count("*").alias("closes"),
        count_if("enters").alias("entries"),
        exp(max_by("log_equity", "place")).alias("final_equity"),
        (1 - exp(F.min(col("log_equity") - col("peak")))).alias("max_drawdown"),
    )
