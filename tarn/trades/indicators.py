"""Technical indicators on each market's price series, for analysis and model features."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, greatest, lit, ln, stddev_samp, try_divide, when

from tarn.operators import ordered
from tarn.operators.ordered import (
    MAX_WINDOW_ROWS,
    running_max,
    previous_value,
    prepare_scan,
    total,
)
from tarn.operators.recurrences import (
    BLOCK_ROWS,
    RecurrenceStep,
    exponential_smoothing,
    solve_recurrences,
    with_trailing_windows,
)
from tarn.trades.candles import MARKET, MINUTE_START


@dataclass(frozen=True)
class IndicatorPeriods:
    """Indicator periods, in rows.

    The smoothing factor is 2 / (ema + 1) for the EMA and 1 / rsi for the RSI's gains and losses.
    """

    ema: int = 20
    rsi: int = 14
    volatility: int = 20

    def __post_init__(self) -> None:
        if min(self.ema, self.rsi, self.volatility) < 2:
            raise ValueError("A period has to span at least two rows")


def indicators(
    closes: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
    short_series: int = MAX_WINDOW_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add log return, EMA, RSI, volatility and drawdown to materialized close prices.

    Each market is one continuous series, spanning days and minutes without trades. ``rsi`` is
    null until the price first changes, and ``volatility`` until there is a full window of returns.

    While the price is flat, the smoothed gains and losses decay at the same rate and would
    eventually both underflow to 0. They are therefore carried forward from the last price change,
    which preserves their ratio, and the decay is deferred until the next change.
    """
    (closes, scan_fn), close = prepare_scan(closes, MARKET, short_series), col(
        "close_price"
    )
    indexed = scan_fn(
        closes,
        MARKET,
        [MINUTE_START],
        place=total(lit(1)),
        before=previous_value(close),
        peak=running_max(close),
    ).withColumns(
        {
            "place": col("place") - 1,
            "change": (close - col("before")).cast("double"),
            "log_return": ln(close.cast("double") / col("before").cast("double")),
        }
    )
    row_index = col("place")
    change = col("change")
    updates_rsi = (change != 0) | (row_index == 1)
    with_last_change = scan_fn(
        indexed,
        MARKET,
        [MINUTE_START],
        moved_at=running_max(when(updates_rsi, row_index)),
    )
    with_prev_change = scan_fn(
        with_last_change,
        MARKET,
        [MINUTE_START],
        moved_before=previous_value("moved_at"),
    )

    def smooth_positive_changes(delta: Column) -> RecurrenceStep:
        positive_delta = when(updates_rsi, greatest(delta, lit(0.0)))
        return exponential_smoothing(
            positive_delta,
            1 / periods.rsi,
            row_index == 1,
            row_index - col("moved_before"),
        )

    def compute_volatility(window: WindowSpec) -> dict[str, Column]:
        stddev = stddev_samp("log_return").over(
            window.rowsBetween(1 - periods.volatility, 0)
        )
        return {"volatility": when(row_index >= periods.volatility, stddev)}

    smoothed = solve_recurrences(
        with_trailing_windows(
            with_prev_change,
            MARKET,
            "place",
            periods.volatility,
            compute_volatility,
            block_rows,
        ),
        MARKET,
        "place",
        block_rows,
        longest=None if scan_fn is ordered.scan else short_series,
        ema=exponential_smoothing(
            close.cast("double"), 2 / (periods.ema + 1), row_index == 0
        ),
        rises=smooth_positive_changes(change),
        falls=smooth_positive_changes(-change),
    )
    return smoothed.select(
        *closes.columns,
        "log_return",
        "ema",
        (100 * try_divide("rises", col("rises") + col("falls"))).alias("rsi"),
        "volatility",
        ((col("peak") - close).cast("double") / col("peak").cast("double")).alias(
            "drawdown"
        ),
    )
