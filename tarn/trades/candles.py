"""OHLCV candle aggregation."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from tarn.functions.times import HOUR, MINUTE, floor_time
from tarn.plans.workspace import materialize

MARKET, MINUTE_START = ["market"], "minute_start"


def candles(
    trades: DataFrame, period: timedelta = HOUR, start_col: str = "hour_start"
) -> DataFrame:
    """Compute open, high, low, close, volume and VWAP per market and period."""
    trade_order = struct("traded_at", "trade_id")
    turnover = F.sum(col("price").cast("double") * col("quantity").cast("double"))
    return trades.groupBy(
        "market", floor_time("traded_at", period).alias(start_col)
    ).agg(
        min_by("price", trade_order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", trade_order).alias("close_price"),
        count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
        (turnover / F.sum("quantity").cast("double")).alias("vwap"),
    )


def minute_closes(trades: DataFrame) -> DataFrame:
    """Return ``close_price`` per market and minute with a trade, materialized for reuse."""
    minute_candles = candles(trades, MINUTE, MINUTE_START)
    return materialize(minute_candles.select(*MARKET, MINUTE_START, "close_price"))
