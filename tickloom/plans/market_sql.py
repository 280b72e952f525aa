"""DuckDB reference queries for market statistics. Recursive indicators are validated against plain loops instead."""

from tickloom.plans.common_sql import CANDLE_CTES, TICK_CTES

TICKER = f"""
WITH {TICK_CTES}
SELECT symbol, max(event_timestamp) AS last_at, arg_max(price, event_timestamp) AS last_price,
       arg_min(price, event_timestamp) AS first_price, max(price) AS high_price, min(price) AS low_price,
       last_price / first_price AS change_ratio, count(*) AS point_count
FROM points WHERE event_timestamp > (SELECT max(event_timestamp) FROM points) - INTERVAL 24 HOUR
GROUP BY symbol"""

TOP_MOVERS = f"""
WITH {TICK_CTES},
days AS (
    SELECT CAST(event_timestamp AS DATE) AS event_date, symbol, arg_min(price, event_timestamp) AS open_price,
           arg_max(price, event_timestamp) AS close_price, close_price / open_price AS change_ratio,
           CASE WHEN change_ratio > 1 THEN 'gainer' WHEN change_ratio < 1 THEN 'loser' END AS side
    FROM points GROUP BY 1, 2)
SELECT event_date, side,
       CAST(row_number() OVER (PARTITION BY event_date, side
                               ORDER BY if(side = 'gainer', -change_ratio, change_ratio), symbol) AS INT) AS place,
       symbol, open_price, close_price, change_ratio
FROM days WHERE side IS NOT NULL QUALIFY place <= 10"""

TIME_WEIGHTED_PRICES = f"""
WITH {TICK_CTES},
holds AS (
    SELECT *, least(lead(event_timestamp) OVER (PARTITION BY symbol ORDER BY event_timestamp),
                    event_timestamp + INTERVAL 60 SECOND) AS held_until,
           date_trunc('hour', event_timestamp) AS own_hour
    FROM points),
shares AS (
    SELECT *, epoch_us(least(held_until, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(event_timestamp, hour_start)) AS held
    FROM (SELECT *, unnest([own_hour, own_hour + INTERVAL 1 HOUR]) AS hour_start FROM holds))
SELECT symbol, hour_start, sum(price * held) / sum(held) AS weighted_price, sum(held) / 1e6 AS covered_seconds
FROM shares WHERE held > 0 GROUP BY ALL"""

TRAILING_TICK_STATS = f"""
WITH {TICK_CTES}
SELECT symbol, event_timestamp, price, count(*) OVER recent AS point_count, avg(price) OVER recent AS avg_price,
       max(price) OVER recent AS high_price, min(price) OVER recent AS low_price
FROM points
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(event_timestamp) RANGE 299999999 PRECEDING)"""

MAX_DRAWDOWN = f"""
WITH {TICK_CTES},
troughs AS (
    SELECT * FROM (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS peak_price FROM points)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak_price, event_timestamp) = 1)
SELECT symbol,
       (SELECT min(event_timestamp) FROM points p WHERE p.symbol = t.symbol AND p.price = peak_price) AS peak_at,
       peak_price, event_timestamp AS trough_at, price AS trough_price, 1 - price / peak_price AS drawdown
FROM troughs t"""

REALIZED_VOLATILITY = f"""
WITH {CANDLE_CTES}
SELECT symbol, date_trunc('hour', window_start) AS hour_start, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility, min(log_return) AS worst_return, max(log_return) AS best_return
FROM returns GROUP BY ALL"""

MOVING_AVERAGE_BANDS = f"""
WITH {CANDLE_CTES}
SELECT symbol, window_start, close_price, avg(close_price) OVER recent AS moving_avg,
       moving_avg + 2 * stddev_pop(close_price) OVER recent AS upper_band,
       moving_avg - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM closes
WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20"""

CROSSOVER_TRADES = f"""
WITH {CANDLE_CTES},
signals AS (
    SELECT *, row_number() OVER in_order >= 20 AND avg(close_price) OVER (in_order ROWS 4 PRECEDING)
              > 1.000000001 * avg(close_price) OVER (in_order ROWS 19 PRECEDING) AS is_on,
           arg_max(close_price, window_start) OVER (PARTITION BY symbol) AS last_close
    FROM closes WINDOW in_order AS (PARTITION BY symbol ORDER BY window_start)),
turns AS (
    SELECT *, lag(is_on, 1, false) OVER in_order AS buys FROM signals
    WINDOW in_order AS (PARTITION BY symbol ORDER BY window_start)
    QUALIFY buys <> lag(is_on, 2, false) OVER in_order),
trades AS (
    SELECT symbol, window_start AS entry_at, lead(window_start) OVER in_order AS exit_at, close_price AS entry_price,
           coalesce(lead(close_price) OVER in_order, last_close) AS exit_price
    FROM turns WINDOW in_order AS (PARTITION BY symbol ORDER BY window_start) QUALIFY buys)
SELECT *, exit_price / entry_price * 0.999 * 0.999 AS growth,
       product(growth) OVER (PARTITION BY symbol ORDER BY entry_at) AS equity
FROM trades"""

CONVERTED_PRICES = f"""
WITH {TICK_CTES},
rated AS (
    SELECT ticks.*, right(ticks.symbol, 3) = 'UDX' AS is_native,
           if(ticks.event_timestamp <= rates.event_timestamp + INTERVAL 5 MINUTE, rates, NULL) AS found
    FROM ticks ASOF LEFT JOIN (SELECT * FROM points WHERE length(symbol) = 6) rates
      ON right(ticks.symbol, 3) || 'UDX' = rates.symbol AND ticks.event_timestamp >= rates.event_timestamp)
SELECT symbol, event_timestamp, price, if(is_native, 1, found.price) AS rate,
       if(is_native, event_timestamp, found.event_timestamp) AS rate_at, price * rate AS converted_price
FROM rated"""

DAILY_BETA = f"""
WITH {CANDLE_CTES}
SELECT own.symbol, CAST(window_start AS DATE) AS candle_date, count(*) AS shared_minutes,
       CASE WHEN count(DISTINCT lead.log_return) > 1 THEN regr_slope(own.log_return, lead.log_return) END AS beta
FROM returns own JOIN returns lead USING (window_start)
WHERE lead.symbol = 'ZORUDX'
GROUP BY ALL HAVING count(*) >= 10"""

_CORRELATIONS_CTE = """
correlations AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
           corr(a.log_return, b.log_return) AS correlation
    FROM returns a JOIN returns b USING (window_start)
    WHERE a.symbol < b.symbol
    GROUP BY ALL
    HAVING count(*) >= 20 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return))"""

CORRELATED_PAIRS = f"WITH {CANDLE_CTES}, {_CORRELATIONS_CTE} SELECT * FROM correlations WHERE abs(correlation) >= 0.5"

CORRELATED_GROUPS = f"""
WITH RECURSIVE {CANDLE_CTES}, {_CORRELATIONS_CTE},
links AS (
    SELECT unnest([symbol_a, symbol_b]) AS member, unnest([symbol_b, symbol_a]) AS neighbour
    FROM correlations WHERE correlation >= 0.6),
reached AS (
    SELECT symbol, symbol AS member FROM returns
    UNION
    SELECT symbol, neighbour FROM reached JOIN links USING (member))
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol"""
