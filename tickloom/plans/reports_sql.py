"""DuckDB SQL equivalents of the reports and dashboard time series."""

from tickloom.plans.common_sql import CANDLE_COLUMNS, CANDLE_CTES, TICK_CTES

MINUTE_AVERAGES = f"""
WITH {TICK_CTES}
SELECT symbol, date_trunc('minute', event_timestamp) AS minute_bucket, avg(price) AS avg_price, count(*) AS tick_count
FROM ticks GROUP BY ALL"""

LATEST_MINUTE_AVERAGES = f"""
SELECT symbol, minute_bucket, avg_price FROM ({MINUTE_AVERAGES}) ORDER BY minute_bucket DESC, symbol LIMIT 100"""

LATEST_CANDLE_ROWS = f"""
WITH {CANDLE_CTES}
SELECT symbol, window_start, window_end, open_price, high_price, low_price, close_price, trade_count
FROM log
ORDER BY window_start DESC, symbol, trade_count DESC, close_price DESC, high_price DESC, low_price DESC,
         open_price DESC, window_end DESC
LIMIT 100"""

LATEST_CANDLES_PER_SYMBOL = f"""
WITH {CANDLE_CTES}
SELECT {CANDLE_COLUMNS}, CAST(row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS INT) AS recency
FROM current_candles QUALIFY recency <= 100"""

PRICE_SERIES = f"""
WITH {TICK_CTES}
SELECT row_number() OVER (ORDER BY event_timestamp, price) AS point_no, symbol, event_timestamp, price
FROM ticks
WHERE symbol = 'ZORUDX' AND event_timestamp >= TIMESTAMP '2024-02-29' AND event_timestamp < TIMESTAMP '2024-03-02'"""

CANDLE_SERIES = f"""
WITH {CANDLE_CTES}
SELECT symbol, window_start, close_price, high_price, low_price
FROM current_candles
WHERE window_start >= TIMESTAMP '2024-02-28' AND window_start < TIMESTAMP '2024-02-29 12:00:00'"""

FILLED_CANDLES = f"""
WITH {CANDLE_CTES},
aligned AS (
    SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next_start
    FROM current_candles WHERE window_start = date_trunc('minute', window_start))
SELECT symbol, window_start, open_price, high_price, low_price, close_price, trade_count, false AS is_filled
FROM aligned
UNION ALL
SELECT symbol, unnest(range(window_start + INTERVAL 1 MINUTE, next_start, INTERVAL 1 MINUTE)),
       close_price, close_price, close_price, close_price, 0, true
FROM aligned WHERE next_start <= window_start + INTERVAL 61 MINUTE"""

DOWNSAMPLED_PRICES = f"""
WITH {TICK_CTES}
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS bucket_start, event_timestamp, price
FROM points
WINDOW bucket AS (PARTITION BY symbol, time_bucket(INTERVAL 15 MINUTE, event_timestamp))
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY event_timestamp),
              row_number() OVER (bucket ORDER BY event_timestamp DESC),
              row_number() OVER (bucket ORDER BY price, event_timestamp),
              row_number() OVER (bucket ORDER BY price DESC, event_timestamp))"""
