"""Pairwise covariance and correlation of market returns.

The result has one row per market pair, but is computed without a row-level self-join on hour.
Markets are hashed into buckets (panels) and hours are split into chunks (stretches). Each pair of
buckets is processed as a small matrix per chunk, and the partial moments are then merged.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    ln,
    pmod,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tarn.functions.numbers import floor_div
from tarn.functions.times import HOUR, epoch_micros, to_micros
from tarn.plans.workspace import materialize
from tarn.trades.candles import candles
from tarn.usercode.notebooks import apply_to_cogroups

PANEL_MARKETS, STRETCH_HOURS = 256, 1024
MIN_STDDEV = 1e-9

_PAIR_KEY = ["market_a", "market_b"]
_MOMENTS = ["mean_a", "mean_b", "sum_aa", "sum_bb", "sum_ab"]
_MOMENTS_SCHEMA = (
    "market_a string, market_b string, hours long, "
    + " double, ".join(_MOMENTS)
    + " double"
)


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute ``log_return`` per ``market`` and ``hour`` (since the epoch).

    An hour is included only if the previous hour also has a trade.
    """
    hour = floor_div(epoch_micros("hour_start"), to_micros(HOUR))
    close = col("close")
    exploded_closes = candles(trades).select(
        "market",
        col("close_price").cast("double").alias("close"),
        posexplode(array(hour, hour + 1)).alias("age", "hour"),
    )
    current_close, prev_close = (
        F.max(when(col("age") == lag, close)) for lag in (0, 1)
    )
    return (
        exploded_closes.groupBy("market", "hour")
        .agg(ln(current_close / prev_close).alias("log_return"))
        .dropna()
    )


def correlations(
    returns: DataFrame,
    markets_per_bucket: int = PANEL_MARKETS,
    hours_per_chunk: int = STRETCH_HOURS,
) -> DataFrame:
    """Compute sample covariance and Pearson correlation per market pair over their shared hours.

    Both are null if the pair shares only one hour. The correlation is also null if either
    market's standard deviation over the shared hours is below ``MIN_STDDEV``.
    """
    returns = materialize(
        returns.withColumn("stretch", floor_div("hour", hours_per_chunk))
    )
    num_buckets = max(
        -(-returns.select("market").distinct().count() // markets_per_bucket), 1
    )
    bucket = pmod(xxhash64("market"), lit(num_buckets)).cast("int")
    left = returns.withColumns(
        {"low": bucket, "high": explode(sequence(bucket, lit(num_buckets - 1)))}
    )
    right = returns.withColumns(
        {"low": explode(sequence(lit(0), bucket)), "high": bucket}
    )
    partial_moments = apply_to_cogroups(
        left,
        right.toDF(*right.columns),
        ["stretch", "low", "high"],
        _compute_panel_moments,
        _MOMENTS_SCHEMA,
    )

    pair_window = Window.partitionBy(*_PAIR_KEY)
    hours = col("hours")
    mean_offsets = {
        f"off_{side}": col(f"mean_{side}")
        - F.sum(hours * col(f"mean_{side}")).over(pair_window)
        / F.sum(hours).over(pair_window)
        for side in "ab"
    }

    def covariance(x: str, y: str) -> Column:
        comoment = col(f"sum_{x}{y}") + hours * col(f"off_{x}") * col(f"off_{y}")
        return try_divide(F.sum(comoment), F.sum(hours) - 1)

    stddevs = [sqrt(covariance(side, side)) for side in "ab"]
    raw_corr = try_divide(covariance("a", "b"), stddevs[0] * stddevs[1])
    clamped_corr = greatest(least(raw_corr, lit(1.0)), lit(-1.0))
    return (
        partial_moments.withColumns(mean_offsets)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum(hours).alias("hours"),
            covariance("a", "b").alias("covariance"),
            when(least(*stddevs) >= MIN_STDDEV, clamped_corr).alias("correlation"),
        )
    )


def _compute_panel_moments(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Compute partial moments for the market pairs of two buckets within one time chunk.

    Sums are centered on each pair's own means, so a constant market has zero variance.
    """
    if left.empty or right.empty:
        return pd.DataFrame()
    combined = pd.concat([left, right]).drop_duplicates(["market", "hour"])
    pivoted = combined.pivot(
        index="market", columns="hour", values="log_return"
    ).sort_index()
    values = pivoted.to_numpy()
    markets = pivoted.index
    is_left = markets.isin(left["market"])
    is_right = markets.isin(right["market"])
    results = []
    for i, market in enumerate(markets):
        is_partner = (is_left[i] & is_right) | (is_right[i] & is_left)
        overlap_mask = ~np.isnan(values[i]) & ~np.isnan(values) & is_partner[:, None]
        partner_indices = i + np.flatnonzero(overlap_mask[i:].any(axis=1))
        overlap_mask, hours = overlap_mask[partner_indices], overlap_mask[
            partner_indices
        ].sum(axis=1)
        masked_returns = [
            np.where(overlap_mask, side, 0)
            for side in (values[i], values[partner_indices])
        ]
        means = [side.sum(axis=1) / hours for side in masked_returns]
        a, b = (
            (side - mean[:, None]) * overlap_mask
            for side, mean in zip(masked_returns, means)
        )
        sums = [(x * y).sum(axis=1) for x, y in ((a, a), (b, b), (a, b))]
        pair_columns = {
            "market_a": market,
            "market_b": markets[partner_indices],
            "hours": hours,
        }
        results.append(pd.DataFrame(pair_columns | dict(zip(_MOMENTS, means + sums))))
    return pd.concat(results)
