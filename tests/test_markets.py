"""Test indicators, backtests, correlations and valuations against Python loops on synthetic data."""

import math
import random
import re
import statistics
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql.functions import col, lag

from tarn.operators.recurrences import (
    RecurrenceStep,
    solve_recurrences,
    with_trailing_windows,
)
from tarn.trades.backtest import moving_average_backtest
from tarn.trades.correlations import correlations
from tarn.trades.indicators import indicators
from tarn.trades.promotion import extract_valid_trades
from tarn.trades.valuation import refresh_valuation
from tests.helpers import at, sort_rows, explain_plan, rows_of

CLOSES_SCHEMA = "market string, minute_start timestamp_ntz, close_price decimal(18,8)"
TRADES_SCHEMA = (
    "trade_id long, market string, traded_at timestamp_ntz, price decimal(18,8)"
)


def random_walk(seed: int, length: int) -> list[Decimal]:
    rng, cents = random.Random(seed), 100_000
    return [Decimal(cents := cents + rng.randint(-3, 3)) / 100 for _ in range(length)]


def make_close_price_rows(markets: dict[str, list[Decimal]]) -> list[tuple]:
    return [
        (m, at(60 * n), price)
        for m, prices in markets.items()
        for n, price in enumerate(prices)
    ]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def is_close(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            )
        return actual_value == expected_value

    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row}\n{expected_row}"


def test_recurrences_and_lags_cross_nested_block_boundaries(frame, as_at_scale):
    rng, rows, expected = random.Random(0), [], []
    for key, length in {None: 9, "long": 70, "one": 1, "whole": 16}.items():
        result = 0.0
        terms = [rng.choice([None, -1.5, 2.0, 1e6]) for _ in range(length)]
        for position, term in enumerate(terms):
            factor = rng.choice([None, -0.5, 0.9, 1.1, 1.3])
            result = (1 if factor is None else factor) * result + (term or 0)
            rows.append((key, position, factor, term))
            expected.append(
                (*rows[-1], result, terms[position - 3] if position >= 3 else None)
            )
    df = frame("key string, place long, factor double, term double", *rows)
    solved_df = solve_recurrences(
        df, ["key"], "place", 4, result=RecurrenceStep(col("factor"), col("term"))
    )
    lagged_df = with_trailing_windows(
        solved_df,
        ["key"],
        "place",
        3,
        lambda window: {"old": lag("term", 3).over(window)},
        4,
    )
    assert_close(rows_of(lagged_df), expected)


def test_indicators_match_reference_for_long_series_with_flat_prices(
    frame, as_at_scale
):
    # As doubles, the average gain and loss would both underflow to 0 after about 10,000 flat rows.
    initial_prices = random_walk(0, 400)
    markets = {
        "A": [*initial_prices, *[initial_prices[-1]] * 11_000, *random_walk(1, 50)],
        "B": [Decimal(5)] * 25,
    }
    markets |= {
        "C": [Decimal(1)],
        "D": [Decimal(2), Decimal(2), Decimal(1), Decimal(4)],
    }
    expected = []
    for market, prices in markets.items():
        returns, ema, peak, avg_gain_loss = [], prices[0], prices[0], (0, 0)
        for n, price in enumerate(prices):
            ema = (2 * price + 19 * ema) / 21
            peak = max(peak, price)
            if n:
                returns.append(math.log(float(price) / float(prices[n - 1])))
                gain_loss = [
                    max(sign * (price - prices[n - 1]), Decimal(0)) for sign in (1, -1)
                ]
                avg_gain_loss = [
                    (x + 13 * avg) / 14 if n > 1 else x
                    for x, avg in zip(gain_loss, avg_gain_loss)
                ]
            rsi = (
                100 * avg_gain_loss[0] / sum(avg_gain_loss)
                if sum(avg_gain_loss)
                else None
            )
            volatility = statistics.stdev(returns[-20:]) if n >= 20 else None
            metrics = returns[-1] if n else None, ema, rsi, volatility, 1 - price / peak
            expected.append((market, at(60 * n), price, *metrics))
    result_df = indicators(
        frame(CLOSES_SCHEMA, *make_close_price_rows(markets)),
        short_series=100,
        block_rows=32,
    )
    assert_close(rows_of(result_df), expected)


def test_short_series_path_shuffles_once_and_matches_long_series_path(
    frame, as_at_scale
):
    markets = {
        "A": random_walk(0, 150),
        None: random_walk(1, 40),
        "whole": random_walk(2, 32),
        "one": random_walk(3, 1),
    }
    markets |= {
        "gaps": [*random_walk(4, 15), None, None, *random_walk(5, 30)],
        "still": [Decimal(5)] * 40,
    }
    closes_df = frame(CLOSES_SCHEMA, *make_close_price_rows(markets))
    short_series_df = indicators(closes_df, short_series=150, block_rows=16)
    plan = explain_plan(short_series_df)
    assert plan.count(") Exchange\n") == 1 and "Join" not in plan
    assert rows_of(short_series_df) == rows_of(
        indicators(closes_df, short_series=149, block_rows=16)
    )
    assert (
        rows_of(indicators(frame(CLOSES_SCHEMA), short_series=5, block_rows=16)) == []
    )


def test_keeps_latest_valid_trade_and_shuffles_only_required_columns(frame):
    def make_line(
        file_name: str, landed_at: datetime | None, trade_id: int, price: str
    ) -> tuple:
        return (
            file_name,
            trade_id,
            landed_at,
            f"{trade_id},a-b,2025-03-09 02:00:00.000,{price},1,buy",
        )

    lines = [
        make_line("z", at(0), 1, "1"),
        make_line("a", at(1), 1, "2"),
        make_line("b", at(2), 1, "-3"),
    ]
    lines += [
        make_line("z", None, 2, "4"),
        make_line("a", at(0), 2, "5"),
        ("c", 1, at(3), None),
    ]
    prices_df = extract_valid_trades(frame("landed_trades", *lines, *lines)).select(
        "trade_id", "price"
    )
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", explain_plan(prices_df))
    arrival_cols = {"landed_at", "file_name", "line_no"}
    assert set(re.findall(r"(\w+)#", shuffle_input)) == {
        "trade_id",
        "price",
        *arrival_cols,
    }
    assert rows_of(prices_df) == [(1, 2), (2, 5)]


def test_backtest_matches_reference(frame, as_at_scale):
    markets = {
        "A": random_walk(2, 300),
        "B": [Decimal("0.1")] * 30,
        "C": random_walk(3, 2),
    }
    fee, expected = 0.01, []
    for (market, prices), fast, slow in product(markets.items(), (1, 3), (3, 7)):
        equity = 1.0
        peak = 1.0
        drawdown = 0.0
        entries = 0
        was_long = False
        for n, price in enumerate(prices, 1):
            fast_sum, slow_sum = (sum(prices[:n][-length:]) for length in (fast, slow))
            is_long = n >= slow and fast_sum * slow > slow_sum * fast
            equity *= float(price / prices[n - 2]) if was_long else 1
            equity *= 1 - fee * (is_long != was_long)
            peak = max(peak, equity)
            drawdown = max(drawdown, 1 - equity / peak)
            entries = entries + (is_long > was_long)
            was_long = is_long
        expected.append((market, fast, slow, len(prices), entries, equity, drawdown))
    closes_df = frame(CLOSES_SCHEMA, *make_close_price_rows(markets))
    assert_close(
        rows_of(moving_average_backtest(closes_df, [3, 1, 3], [3, 7], fee, 50, 8)),
        expected,
    )
    with pytest.raises(ValueError, match="fee"):
        moving_average_backtest(closes_df, fee=1)


def test_correlations_match_reference_across_market_and_time_blocks(frame, as_at_scale):
    rng = random.Random(0)
    series = {
        market: {hour: rng.gauss(0, 0.1) for hour in rng.sample(range(-9, 30), size)}
        for market, size in {
            "A": 39,
            "B": 20,
            "Z": 20,
            "É": 1,
            "\uff21": 9,
            "😀": 9,
        }.items()
    }
    series["DOUBLING"] = {
        hour: math.log(2) if hour in series["B"] else 9.0 for hour in range(30)
    }
    expected = []
    for a, b in combinations_with_replacement(sorted(series), 2):
        if common_hours := series[a].keys() & series[b].keys():
            x, y = (
                [series[market][hour] for hour in common_hours] for market in (a, b)
            )
            covariance = statistics.covariance(x, y) if len(common_hours) > 1 else None
            has_variance = min(len(set(x)), len(set(y))) > 1
            correlation = statistics.correlation(x, y) if has_variance else None
            expected.append((a, b, len(common_hours), covariance, correlation))
    rows = [
        (market, *point)
        for market, hourly_returns in series.items()
        for point in hourly_returns.items()
    ]
    returns_df = frame("market string, hour long, log_return double", *rows)
    assert_close(rows_of(correlations(returns_df, 2, 8)), sort_rows(expected))


def test_valuation_applies_late_changes_and_rerun_overwrites_only_requested_days(
    frame, folder
):
    def noon(day: int) -> datetime:
        return datetime(2025, 3, day, 12)

    def run_valuation(
        changes: list[tuple], first_day: int, last_day: int
    ) -> list[tuple]:
        date_range = date(2025, 3, first_day), date(2025, 3, last_day)
        valuation_df = refresh_valuation(
            wallets_df, frame("wallet_feed", *changes), trades_df, *date_range, folder
        )
        rows = rows_of(
            valuation_df, "day", "asset", "wallet_count", "balance", "market_value"
        )
        return [(day.day, *rest) for day, *rest in rows]

    wallets_df = frame(
        "wallets", (1, "X", Decimal(5), None, None, noon(6)), (2, None, None)
    )
    midnight = datetime(2025, 3, 7)
    trades_df = frame(
        TRADES_SCHEMA,
        (1, "X-QD", noon(1), Decimal(2)),
        (2, "X-QD", midnight, Decimal(3)),
    )
    stale_delete = (1, 1, "D", noon(5))
    tied_update = (2, 1, "U", noon(6), "X", Decimal(-7))
    unpriced = None, 1, 0, None
    assert run_valuation(
        [stale_delete, tied_update, tied_update, (3, 2, "D", midnight)], 5, 7
    ) == [
        *[(5, *unpriced), (5, "X", 1, 5, 10.0), (6, *unpriced), (6, "X", 1, -7, -14.0)],
        (7, "X", 1, -7, -21.0),
    ]
    after_deletes = run_valuation([(4, 1, "D", noon(6)), (5, 2, "D", noon(1))], 6, 6)
    assert after_deletes == [
        (5, *unpriced),
        (5, "X", 1, 5, 10.0),
        (7, "X", 1, -7, -21.0),
    ]
