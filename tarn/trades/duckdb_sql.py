"""DuckDB SQL reference implementations of the trade jobs, used for comparison in tests."""

PROMOTE_LANDED_TRADES = r"""
WITH shaped AS MATERIALIZED (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f FROM landed_trades
    WHERE len(f) = 6 AND regexp_full_match(f[1], '\d{1,18}') AND f[2] <> ''
      AND regexp_full_match(f[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
      AND regexp_full_match(f[4], '\d{1,10}(\.\d{1,8})?')
      AND regexp_full_match(f[5], '\d{1,10}(\.\d{1,8})?') AND lower(f[6]) IN ('buy', 'sell')
)
SELECT f[1]::bigint AS trade_id, upper(f[2]) AS market,
       try_strptime(f[3], '%Y-%m-%d %H:%M:%S.%g') AS traded_at, f[4]::decimal(18,8) AS price,
       f[5]::decimal(18,8) AS quantity, lower(f[6]) AS side, traded_at::date AS trade_date,
       file_name
FROM shaped WHERE year(traded_at) > 0 AND price > 0 AND quantity > 0
QUALIFY row_number() OVER (PARTITION BY trade_id
                           ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
"""

MARKET_CANDLES = f"""
SELECT market, date_trunc('hour', traded_at) AS hour_start,
       first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY traded_at, trade_id) AS close_price,
       count(*) AS trades, sum(quantity)::decimal(28,8) AS volume,
       sum(price::double * quantity::double) / sum(quantity::double) AS vwap
FROM ({PROMOTE_LANDED_TRADES}) GROUP BY ALL
"""

_CLOSES = f"""
closes AS (
    SELECT market, date_trunc('minute', traded_at) AS minute_start,
           last(price ORDER BY traded_at, trade_id) AS close_price
    FROM ({PROMOTE_LANDED_TRADES}) GROUP BY ALL
)"""


def _ema_sql(values: str, alpha: str) -> str:
    return (
        f"list_reduce({values}, lambda before, x: {alpha} * x + (1 - {alpha}) * before)"
    )


MARKET_INDICATORS = f"""
WITH {_CLOSES}, changes AS (
    SELECT *, (close_price - lag(close_price) OVER w)::double AS change,
           ln(close_price::double / lag(close_price::double) OVER w) AS log_return
    FROM closes WINDOW w AS (PARTITION BY market ORDER BY minute_start)
), histories AS (
    SELECT *, list(close_price::double) OVER w AS prices,
           list(change) FILTER (change IS NOT NULL) OVER w AS moves,
           {_ema_sql("[greatest(move, 0) FOR move IN moves]", "1 / 14")} AS rises,
           {_ema_sql("[greatest(-move, 0) FOR move IN moves]", "1 / 14")} AS falls,
           stddev_samp(log_return) OVER (w ROWS 19 PRECEDING) AS deviation
    FROM changes WINDOW w AS (PARTITION BY market ORDER BY minute_start)
)
SELECT market, minute_start, close_price, log_return, {_ema_sql("prices", "2 / 21")} AS ema,
       100 * rises / nullif(rises + falls, 0) AS rsi,
       CASE WHEN len(moves) >= 20 THEN deviation END AS volatility,
       1 - close_price::double / list_max(prices) AS drawdown
FROM histories
"""

BACKTEST_MOVING_AVERAGES = f"""
WITH {_CLOSES}, positions AS (
    SELECT *, close_price::double / lag(close_price::double) OVER w AS ratio,
           row_number() OVER w >= slow AND slow * sum(close_price) OVER (w ROWS fast - 1 PRECEDING)
               > fast * sum(close_price) OVER (w ROWS slow - 1 PRECEDING) AS is_long
    FROM closes, unnest([3, 5, 10]) f(fast), unnest([20, 50, 200]) s(slow)
    WINDOW w AS (PARTITION BY market, fast, slow ORDER BY minute_start)
), factors AS (
    SELECT *, lag(is_long, 1, false) OVER w AS was,
           if(was, ratio, 1) * if(was != is_long, 0.999::double, 1) AS factor
    FROM positions WINDOW w AS (PARTITION BY market, fast, slow ORDER BY minute_start)
), equities AS (
    SELECT *, product(factor) OVER (PARTITION BY market, fast, slow ORDER BY minute_start) AS equity
    FROM factors
), peaks AS (
    SELECT *, max(equity) OVER (PARTITION BY market, fast, slow ORDER BY minute_start) AS peak
    FROM equities
)
SELECT market, fast, slow, count(*) AS closes, count(*) FILTER (is_long AND NOT was) AS entries,
       arg_max(equity, minute_start) AS final_equity,
       max(1 - equity / greatest(peak, 1)) AS max_drawdown
FROM peaks GROUP BY ALL
"""

MARKET_CORRELATIONS = f"""
WITH bars AS ({MARKET_CANDLES}), returns AS (
    SELECT x.market, x.hour_start, ln(x.close_price::double / y.close_price::double) AS r
    FROM bars x JOIN bars y ON x.market = y.market AND x.hour_start = y.hour_start + INTERVAL 1 HOUR
)
SELECT a.market AS market_a, b.market AS market_b, count(*) AS hours,
       covar_samp(a.r, b.r) AS covariance,
       CASE WHEN least(stddev_samp(a.r), stddev_samp(b.r)) >= 1e-9 THEN corr(a.r, b.r) END
           AS correlation
FROM returns a JOIN returns b ON a.hour_start = b.hour_start AND a.market <= b.market GROUP BY ALL
"""

VALUE_DAILY_HOLDINGS = f"""
WITH days AS (
    SELECT DATE '2025-03-05' + n::int AS day FROM range(5) numbers(n)
), changes AS (
    SELECT * FROM days JOIN wallet_feed ON changed_at < day + 1
    WHERE wallet_id IS NOT NULL AND op IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY day, wallet_id
                               ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT day, op IS NOT NULL AND coalesce(changed_at >= updated_at, true) AS applies, op,
           if(applies, c.asset, w.asset) AS held, if(applies, c.balance, w.balance) AS amount
    FROM (FROM days, wallets) w FULL JOIN changes c USING (day, wallet_id)
), holdings AS (
    SELECT day, held AS asset, count(*) AS wallet_count,
           coalesce(sum(amount), 0)::decimal(30,8) AS balance
    FROM merged WHERE NOT (applies AND op = 'D') GROUP BY ALL
), prices AS (
    SELECT * FROM days JOIN ({PROMOTE_LANDED_TRADES}) ON traded_at < day + 1
    QUALIFY row_number() OVER (PARTITION BY day, market ORDER BY traded_at DESC, trade_id DESC) = 1
)
SELECT h.*, price, traded_at AS priced_at, balance::double * price::double AS market_value
FROM holdings h LEFT JOIN prices p ON h.day = p.day AND market = asset || '-QD'
"""
