"""Entry points that run the trade jobs on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarn.plans.workspace import new_scratch_path
from tarn.sources.tables import read_table, read_tables, table_path
from tarn.sources.versions import publish
from tarn.trades import promotion
from tarn.trades.backtest import moving_average_backtest
from tarn.trades.candles import candles, minute_closes
from tarn.trades.correlations import correlations, hourly_returns
from tarn.trades.indicators import indicators
from tarn.trades.valuation import refresh_valuation

VALUATION_DATE_RANGE = date(2025, 3, 5), date(2025, 3, 9)


def promote_landed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote raw lines to the processed zone and return the typed, deduplicated trades."""
    processed_path = new_scratch_path(spark, "processed")
    promotion.promote(spark, table_path(data_dir, "landed_trades"), processed_path)
    return promotion.processed_trades_table(spark, processed_path).read()


def market_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly candles per market directly from the raw lines."""
    return publish(
        candles(_read_trades(spark, data_dir)), new_scratch_path(spark, "candles")
    )


def market_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log return, EMA, RSI, volatility and drawdown per market and minute."""
    features = indicators(minute_closes(_read_trades(spark, data_dir)))
    return publish(features, _new_processed_path(spark, "indicators"))


def backtest_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each market while its fast moving average is above its slow one."""
    results = moving_average_backtest(minute_closes(_read_trades(spark, data_dir)))
    return publish(results, _new_processed_path(spark, "backtests"))


def market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of hourly returns for each pair of markets."""
    pair_stats = correlations(hourly_returns(_read_trades(spark, data_dir)))
    return publish(pair_stats, _new_processed_path(spark, "correlations"))


def value_daily_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the end-of-day wallet holdings of each asset at the last traded price."""
    wallets, change_feed = read_tables(spark, data_dir, "wallets", "wallet_feed")
    trades = _read_trades(spark, data_dir)
    return refresh_valuation(
        wallets,
        change_feed,
        trades,
        *VALUATION_DATE_RANGE,
        _new_processed_path(spark, "valuation"),
    )


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotion.extract_valid_trades(read_table(spark, data_dir, "landed_trades"))


def _new_processed_path(spark: SparkSession, table_name: str) -> str:
    return f"{new_scratch_path(spark, 'processed')}/{table_name}"
