"""DuckDB reference queries for the final output tables of the streaming jobs."""

from tickloom.plans.common_sql import (
    CANDLE_CTES,
    QUOTE_CTES,
    TICK_CTES,
    TOPIC_CTES,
    build_candles_query,
    epoch_ms,
)

CLOSED_CANDLES = f"""
WITH {TOPIC_CTES}
SELECT * FROM ({build_candles_query("topic_ticks", "msg_offset, msg_partition")})
WHERE window_end <= (SELECT max(event_timestamp) FROM topic_ticks) - INTERVAL 2 MINUTE"""

HOURLY_CANDLES = f"""
WITH {CANDLE_CTES}
SELECT symbol, date_trunc('hour', window_start) AS hour_start, first(open_price ORDER BY window_start) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY window_start) AS close_price, CAST(sum(trade_count) AS BIGINT) AS trade_count,
       count(*) AS candle_count
FROM current_candles GROUP BY ALL"""

DISTINCT_TOPIC_TICKS = f"WITH {TOPIC_CTES} SELECT DISTINCT event_time, event_timestamp, symbol, price FROM topic_ticks"

LATEST_PRICES = f"""
WITH {TOPIC_CTES}
SELECT symbol, max(event_timestamp) AS event_timestamp,
       last(price ORDER BY event_time, msg_offset, msg_partition) AS price, count(*) AS tick_count
FROM topic_ticks GROUP BY symbol"""

SLIDING_STATS = f"""
WITH {TICK_CTES}
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS tick_count,
       avg(price) AS avg_price, max(price) AS high_price, min(price) AS low_price
FROM (SELECT *, date_trunc('minute', event_timestamp) - to_minutes(unnest(range(5))) AS window_start FROM usable_ticks)
GROUP BY symbol, window_start"""

FEED_SESSIONS = f"""
WITH {TICK_CTES},
marked AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY symbol ORDER BY event_timestamp)
                                + INTERVAL 60 SECOND AS after_pause
    FROM ticks)
SELECT symbol, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at, count(*) AS tick_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS pauses FROM marked)
GROUP BY symbol, pauses"""

PRICE_JUMP_ALERTS = f"""
WITH {TOPIC_CTES},
taken AS (
    SELECT * FROM topic_ticks WHERE isfinite(price) AND price > 0
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY symbol ORDER BY broker_time, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT symbol, event_timestamp, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY broker_time, msg_partition, msg_offset) AS previous_price,
       price / previous_price AS price_ratio
FROM taken QUALIFY price_ratio NOT BETWEEN 0.99 AND 1.01"""

QUOTE_DELIVERIES = f"""
WITH {QUOTE_CTES}, {TOPIC_CTES}
SELECT response_id, msg_partition, msg_offset, symbol, {epoch_ms("broker_time")} - event_time AS delay_ms
FROM quotes JOIN topic_ticks USING (symbol, event_time)
WHERE delay_ms BETWEEN -300000 AND 300000"""

TRAFFIC = f"""
WITH {TOPIC_CTES}
SELECT msg_partition, date_trunc('minute', broker_time) AS minute_start, count(*) AS message_count,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes,
       count(reject_reason) AS rejected_count, count(reject_reason) / count(*) AS reject_rate
FROM topic_parsed GROUP BY ALL"""
