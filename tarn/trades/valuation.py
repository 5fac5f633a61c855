"""End-of-day wallet holdings and their market value.

To avoid rescanning the change feed and the trades for every day, each is reduced to the latest row
per key and day. That row remains valid until the next one for the same key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
)

from tarn.functions.numbers import sum_or_zero
from tarn.functions.times import day_of
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import SnapshotTable
from tarn.versioned import edits
from tarn.versioned.changelog import DELETE
from tarn.versioned.wallets import KEY, rejection_reason

QUOTE_SUFFIX = "-QD"


def daily_holdings(
    wallets: DataFrame, change_feed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute end-of-day ``wallet_count`` and ``balance`` per ``day`` and ``asset``.

    Each day reflects a merge of all changes made up to that day, regardless of arrival time.
    """

    def build_version(time_col: str, change_id: Column, is_deleted: Column) -> Column:
        """Build a sortable row version. Nulls sort first, so a change wins a tie with the base row."""
        sort_keys = [col(time_col).alias("time"), change_id.alias("change_id")]
        return struct(
            *sort_keys, is_deleted.alias("is_gone"), "asset", "balance"
        ).alias("row")

    base_version = build_version("updated_at", lit(None).cast("long"), lit(False))
    change_version = build_version("changed_at", col("change_id"), col("op") == DELETE)
    versions = wallets.select(*KEY, lit(start_date).alias("day"), base_version).union(
        change_feed.where(rejection_reason().isNull()).select(
            *KEY, day_of("changed_at"), change_version
        )
    )
    return (
        _build_validity_ranges(versions, KEY, start_date, end_date)
        .where(~col("row.is_gone"))
        .groupBy("row.asset", "day", "last_day")
        .agg(count("*").alias("wallets"), sum_or_zero("row.balance").alias("balance"))
        .withColumn("day", _explode_days())
        .groupBy("day", "asset")
        .agg(
            F.sum("wallets").alias("wallet_count"),
            F.sum("balance").cast("decimal(30,8)").alias("balance"),
        )
    )


def daily_prices(trades: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the last trade's price and time per day and market, forward-filled without limit."""
    row = struct(col("traded_at").alias("priced_at"), "trade_id", "price").alias("row")
    versions = trades.select("market", day_of("traded_at").alias("day"), row)
    return _build_validity_ranges(versions, ["market"], start_date, end_date).select(
        _explode_days().alias("day"), "market", "row.price", "row.priced_at"
    )


def valuation(
    wallets: DataFrame,
    change_feed: DataFrame,
    trades: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Value daily holdings over an inclusive date range; assets not yet traded get a null value."""
    if start_date > end_date:
        raise ValueError(f"The first day, {start_date}, lies after the last")
    holdings = daily_holdings(wallets, change_feed, start_date, end_date)
    market_value = col("balance").cast("double") * col("price").cast("double")
    return (
        holdings.withColumn("market", concat("asset", lit(QUOTE_SUFFIX)))
        .join(daily_prices(trades, start_date, end_date), ["day", "market"], "left")
        .select(
            *holdings.columns, "price", "priced_at", market_value.alias("market_value")
        )
    )


def refresh_valuation(
    wallets: DataFrame,
    change_feed: DataFrame,
    trades: DataFrame,
    start_date: date,
    end_date: date,
    path: str,
) -> DataFrame:
    """Atomically overwrite the date range in the table at ``path`` and return the full table."""
    valued_holdings = valuation(wallets, change_feed, trades, start_date, end_date)
    table = SnapshotTable(valued_holdings.sparkSession, path)
    if table.exists():
        edits.replace_where(
            table, col("day").between(start_date, end_date), checkpoint(valued_holdings)
        )
    else:
        edits.create_table(valued_holdings, path, ["day"])
    return table.read()


def _build_validity_ranges(
    versions: DataFrame, keys: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return the running maximum ``row`` per key, valid from ``day`` through ``last_day``."""
    window = Window.partitionBy(*keys).orderBy("day")
    valid_to = coalesce(date_sub(lead("day").over(window), 1), lit(end_date))
    return (
        versions.where(col("day") <= end_date)
        .groupBy(*keys, greatest("day", lit(start_date)).alias("day"))
        .agg(F.max("row").alias("row"))
        .withColumns({"row": F.max("row").over(window), "last_day": valid_to})
    )


def _explode_days() -> Column:
    return explode(sequence("day", "last_day"))
