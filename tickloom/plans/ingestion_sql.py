"""DuckDB reference queries for the ingest jobs."""

from tickloom.plans.common_sql import (
    QUOTE_CTES,
    TICK_CTES,
    TOPIC_CTES,
    build_candles_query,
    build_watermark_ctes,
)

_TOPIC_ORDER = "msg_offset, msg_partition"
_DAILY_BATCH_CTES = build_watermark_ctes("CAST(broker_time AS DATE)")
_ON_TIME_TICKS = "(SELECT * FROM judged WHERE NOT is_late)"

TOPIC_CANDLES = f"WITH {TOPIC_CTES} {build_candles_query('topic_ticks', _TOPIC_ORDER)}"

LEDGER_AFTER_RESTART = f"""
WITH {TOPIC_CTES}, {build_watermark_ctes("broker_time >= TIMESTAMP '2024-03-01 00:00:30'")}
SELECT symbol, window_start, whole.trade_count AS raw_rows, whole.trade_count AS clean_rows,
       kept.trade_count, kept.open_price, kept.close_price
FROM ({build_candles_query("judged")}) whole LEFT JOIN ({build_candles_query(_ON_TIME_TICKS, _TOPIC_ORDER)}) kept USING (symbol, window_start)"""

RAW_ARCHIVE = (
    f"WITH {TOPIC_CTES} SELECT msg_partition, msg_offset, payload FROM messages"
)

CLEAN_ARCHIVE = f"""
WITH {TOPIC_CTES}
SELECT msg_partition, msg_offset, symbol, price, event_time, event_timestamp,
       CAST(event_timestamp AS DATE) AS event_date
FROM topic_ticks"""

CANDLES_FROM_DAILY_BATCHES = f"WITH {TOPIC_CTES}, {_DAILY_BATCH_CTES} {build_candles_query(_ON_TIME_TICKS, _TOPIC_ORDER)}"

CANDLE_REVISIONS = f"""
WITH {TOPIC_CTES}, {_DAILY_BATCH_CTES},
kept AS (SELECT *, date_trunc('minute', event_timestamp) AS window_start FROM {_ON_TIME_TICKS}),
revisions AS (SELECT DISTINCT batch AS batch_day, symbol, window_start FROM kept)
SELECT batch_day, window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
       first(price ORDER BY event_timestamp, {_TOPIC_ORDER}) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY event_timestamp, {_TOPIC_ORDER}) AS close_price, count(*) AS trade_count
FROM revisions JOIN kept USING (symbol, window_start)
WHERE batch <= batch_day
GROUP BY batch_day, window_start, symbol"""

REPAIRED_CANDLES = f"""
WITH {TOPIC_CTES}, {_DAILY_BATCH_CTES},
late AS (
    SELECT symbol, date_trunc('minute', event_timestamp) AS window_start, count(*) AS late_ticks
    FROM judged WHERE is_late GROUP BY ALL)
SELECT whole.*, late_ticks FROM ({build_candles_query("judged", _TOPIC_ORDER)}) whole JOIN late USING (symbol, window_start)"""

LOADED_TICKS = f"""
WITH {TOPIC_CTES}, {TICK_CTES}
SELECT event_time, event_timestamp, symbol, price, msg_partition, msg_offset FROM topic_ticks
UNION ALL
SELECT event_time, event_timestamp, symbol, price, NULL, NULL FROM ticks"""

TICKS_AFTER_TAKE_OVER = f"""
WITH {TOPIC_CTES}, {TICK_CTES},
skipped AS (
    SELECT msg_partition, max(msg_offset) AS last_offset FROM messages
    WHERE broker_time < TIMESTAMP '2024-02-29 12:00:00' GROUP BY msg_partition)
SELECT event_time, event_timestamp, symbol, price FROM topic_ticks LEFT JOIN skipped USING (msg_partition)
WHERE last_offset IS NULL OR msg_offset > last_offset
UNION ALL
SELECT event_time, event_timestamp, symbol, price FROM ticks"""

PROGRESS_FROM_LATEST_OFFSETS = f"""
WITH {TOPIC_CTES},
starts AS (
    SELECT msg_partition,
           coalesce(max(msg_offset) FILTER (broker_time < TIMESTAMP '2024-02-29 12:00:00') + 1, min(msg_offset))
               AS start_offset
    FROM messages GROUP BY msg_partition)
SELECT msg_partition, start_offset,
       count(*) FILTER (msg_offset >= start_offset) AS raw_rows,
       count(*) FILTER (msg_offset >= start_offset AND reject_reason IS NULL) AS clean_rows,
       max(msg_offset) + 1 AS next_offset
FROM starts JOIN topic_parsed USING (msg_partition)
GROUP BY msg_partition, start_offset"""

INGEST_BALANCE = f"""
WITH {TOPIC_CTES}
SELECT 'messages' AS measure, count(*) AS amount FROM messages
UNION ALL SELECT 'raw_rows', count(*) FROM messages
UNION ALL SELECT 'clean_rows', count(*) FROM topic_ticks
UNION ALL SELECT 'rejected_rows', count(reject_reason) FROM topic_parsed
UNION ALL SELECT 'symbols', count(DISTINCT symbol) FROM topic_ticks
UNION ALL SELECT 'candle_rows', count(*) FROM ({build_candles_query("topic_ticks")})
UNION ALL SELECT 'candle_ticks', count(*) FROM topic_ticks"""

QUOTE_CANDLES = f"""
WITH {QUOTE_CTES},
quote_ticks AS (
    SELECT response_id, symbol, CAST(CAST(price AS VARCHAR) AS DOUBLE) AS price,
           make_timestamp(event_time * 1000) AS event_timestamp
    FROM quotes)
{build_candles_query("quote_ticks", "response_id")}"""
