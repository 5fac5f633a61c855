"""Turnover bars as a MapReduce job, since each bar's boundary depends on the previous bar's."""

from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby
from operator import add, itemgetter

from tarn.usercode.mapreduce import MapReduceJob, MapOutput

TRADE_COLUMNS = ["market", "traded_at", "price", "quantity"]
BAR_TURNOVER = 1000

# Amounts are fixed-point integers with 8 decimal places, so sums and comparisons are always exact.
_DECIMAL_SCALE = 8
_TURNOVER_UNIT = 10 ** (2 * _DECIMAL_SCALE)

Totals = tuple[int, int, int]


def turnover_bars(threshold: int | Decimal = BAR_TURNOVER) -> MapReduceJob:
    """Build a job that groups each market's daily trades into bars by turnover.

    A bar closes once its turnover reaches ``threshold``. Trades with the same timestamp go into
    the same bar, and excess turnover is not carried over.
    """
    return MapReduceJob(
        mapper=_map_trade,
        combiner=_added,
        reducer=partial(_reduce_to_bars, Fraction(threshold) * _TURNOVER_UNIT),
        key="market string, trade_date date",
        order="traded_at timestamp_ntz",
        returns="bar_no bigint, first_at timestamp_ntz, last_at timestamp_ntz, trades bigint, "
        "volume decimal(28,8), turnover double, closed boolean",
    )


def _map_trade(
    market: str, traded_at: datetime, price: Decimal, quantity: Decimal
) -> Iterator[MapOutput]:
    volume = int(quantity.scaleb(_DECIMAL_SCALE))
    yield (market, traded_at.date()), (traded_at,), (
        1,
        volume,
        volume * int(price.scaleb(_DECIMAL_SCALE)),
    )


def _added(one: Totals, other: Totals) -> Totals:
    return tuple(map(add, one, other))


def _reduce_to_bars(
    limit: Fraction, _key: tuple, trades: Iterator[tuple[tuple, Totals]]
) -> Iterator[tuple]:
    def build_bar(is_closed: bool) -> tuple:
        trade_count, volume, turnover = totals
        amounts = Decimal(volume).scaleb(-_DECIMAL_SCALE), turnover / _TURNOVER_UNIT
        return bar_number, first_at, last_at, trade_count, *amounts, is_closed

    bar_number, totals = 0, None
    for (last_at,), trades_at_timestamp in groupby(trades, itemgetter(0)):
        if totals is None:
            bar_number, first_at, totals = bar_number + 1, last_at, (0, 0, 0)
        totals = reduce(_added, map(itemgetter(1), trades_at_timestamp), totals)
        if totals[2] >= limit:
            yield build_bar(True)
            totals = None
    if totals:
        yield build_bar(False)
